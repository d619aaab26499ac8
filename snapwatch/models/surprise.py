"""Rank the latest silent edits by how anomalous they are compared with routine corrections.

An edited disclosure has categorical features in three groups, called aspects:

- `fields`: the set of fields that changed together.
- `delay`: the bucketed time between the job and the edit.
- `edit`: the type of change to each field, such as a respelling or a tenfold increase.

The model is the smoothed frequency of each feature among earlier edits. Earlier snapshots provide
all three aspects, and the change history adds years of data for the first two. A disclosure's
score is the sum over all aspects of the highest feature surprisal, measured in bits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    ceil,
    col,
    concat_ws,
    count,
    datediff,
    desc,
    expr,
    format_string,
    greatest,
    lit,
    log2,
    nanvl,
    sort_array,
    struct,
    try_divide,
    when,
)

from snapwatch.functions.dates import parse_iso_date
from snapwatch.functions.text import parse_field_list
from snapwatch.operators.comparison import Comparison
from snapwatch.operators.edits import cell_edits, edit_kind
from snapwatch.operators.events import summarize_edits
from snapwatch.operators.running import preceding_count, with_running_aggregates
from snapwatch.operators.series import SnapshotSeries, date_literal
from snapwatch.operators.skew import lookup
from snapwatch.schema import DISCLOSURE_KEY, EDIT
from snapwatch.session import checkpoint

ASPECTS = ("fields", "delay", "edit")

_EDIT_KEY = ("snapshot_date", *DISCLOSURE_KEY)


def rank_latest_edits(series: SnapshotSeries, history: DataFrame) -> DataFrame:
    """Return one row per disclosure edited in the latest snapshot, ranked by 1-based `position`.

    `score` is the sum of the `<aspect>_bits` columns, and `reason` describes the rarest feature.
    """
    comparison = Comparison.consecutive(series)
    is_latest = col("snapshot_date") == date_literal(series.latest)
    edited = checkpoint(_edited_disclosures(comparison))
    features = checkpoint(_event_features(edited).union(_edit_features(comparison)))
    baseline = features.filter(~is_latest).union(
        _event_features(_past_events(history, series))
    )

    bits = {
        f"{aspect}_bits": expr(f"max(if(aspect = '{aspect}', bits, 0))")
        for aspect in ASPECTS
    }
    rarest = F.max(struct("bits", concat_ws(": ", "subject", "value").alias("wording")))
    scores = checkpoint(
        _add_surprisal_bits(features.filter(is_latest), baseline)
        .groupBy(*DISCLOSURE_KEY)
        .agg(
            sum(bits.values()).alias("score"),
            rarest["wording"].alias("reason"),
            *(value.alias(name) for name, value in bits.items()),
        )
        .join(edited.filter(is_latest).drop("snapshot_date"), list(DISCLOSURE_KEY))
    )
    ranked = with_running_aggregates(
        scores, [], [desc("score"), *DISCLOSURE_KEY], before=preceding_count()
    )
    return ranked.selectExpr("before + 1 AS position", *scores.columns)


def _add_surprisal_bits(features: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add surprisal `bits` using add-one smoothing, with one unseen-value bucket per subject."""
    subject_key = ["aspect", "subject"]
    feature_key = ["aspect", "subject", "value"]
    counts = checkpoint(baseline.groupBy(*feature_key).agg(count("*").alias("n_seen")))
    totals = counts.groupBy(*subject_key).agg(expr("sum(n_seen + 1) + 1 AS n_slots"))
    joined = lookup(
        lookup(features, counts, feature_key, "left", rescan=True),
        totals,
        subject_key,
        "left",
    )
    return joined.withColumn(
        "bits", expr("log2(coalesce(n_slots, 2) / (zeroifnull(n_seen) + 1))")
    )


def _field_set(fields: Column, is_row_change: Column) -> Column:
    names = array_join(sort_array(fields), ", ")
    return when(is_row_change, "whole ingredients").otherwise(names).alias("fields")


def _past_events(history: DataFrame, series: SnapshotSeries) -> DataFrame:
    """Return historical edit events, excluding those for the snapshot being ranked."""
    fields = parse_field_list("fields_changed")
    edit_date = parse_iso_date("new_date")
    return (
        history.filter(col("type_of_diff") == EDIT)
        .filter(~edit_date.eqNullSafe(date_literal(series.latest)))
        .distinct()
        .select(
            edit_date.alias("snapshot_date"),
            *DISCLOSURE_KEY,
            _field_set(fields, array_contains(fields, "upload_key")),
            datediff(edit_date, parse_iso_date("orig_date")).alias("days_after_job"),
        )
    )


def _edited_disclosures(comparison: Comparison) -> DataFrame:
    job_end_date = parse_iso_date("first_unmatched.job_end_date")
    return summarize_edits(comparison, _EDIT_KEY).select(
        *_EDIT_KEY,
        "first_unmatched.operator_name",
        _field_set(col("edited"), col("has_unpaired")),
        datediff("snapshot_date", job_end_date).alias("days_after_job"),
    )


def _event_features(events: DataFrame) -> DataFrame:
    days = col("days_after_job")
    delay_bucket = F.pow(2, ceil(log2(greatest(days, lit(1))))).cast("long")
    delay = (
        when(days < 0, "before the job ended")
        .when(days >= 0, format_string("up to %d days after the job", delay_bucket))
        .otherwise("without a valid job date")
    )
    stack_expr = (
        "stack(2, 'fields', 'changed together', fields, 'delay', 'edited', delay)"
    )
    return events.withColumn("delay", delay).selectExpr(
        *_EDIT_KEY, f"{stack_expr} AS (aspect, subject, value)"
    )


def _edit_features(comparison: Comparison) -> DataFrame:
    old, new = (col(name).try_cast("double") for name in ("old_value", "new_value"))
    ratio = nanvl(try_divide(new, old), lit(None))
    magnitude = (
        when(ratio >= 10, "raised tenfold or more")
        .when(ratio >= 2, "at least doubled")
        .when(ratio > 0.5, "adjusted")
        .when(ratio > 0.1, "at least halved")
        .when(ratio <= 0.1, "cut to a tenth or less")
        .otherwise("rewritten")
    )
    return (
        cell_edits(comparison)
        .withColumns({"kind": edit_kind(), "size": magnitude})
        .selectExpr(
            *_EDIT_KEY,
            "'edit' AS aspect",
            "field",
            "if(kind = 'value', size, kind) value",
        )
        .distinct()
    )
