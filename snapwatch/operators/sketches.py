"""Approximate statistics from mergeable sketches, which need one scan and shuffle only sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from snapwatch.functions.dates import parse_iso_date
from snapwatch.operators.ledger import first_seen_dates
from snapwatch.operators.series import SnapshotSeries, with_row_hash, filter_keyed_rows
from snapwatch.operators.skew import lookup
from snapwatch.schema import DISCLOSURE_KEY, ROW_KEY
from snapwatch.session import checkpoint

TRACKED_FIELDS = (*ROW_KEY, "operator_name", "cas_number")

# 2^14 entries give a standard error of 0.8% on a count and of at most 0.004 on an overlap.
_LOG2_SKETCH_SIZE = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def estimate_distinct_counts(
    snapshots: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Estimate each field's per-snapshot and cumulative distinct count using HyperLogLog."""
    # Hash values first because the HLL sketch ignores empty strings.
    sketches = (
        hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _LOG2_SKETCH_SIZE).alias(
            name
        )
        for name in fields
    )
    cumulative_window = Window.partitionBy("field").orderBy("snapshot_date")
    return (
        snapshots.groupBy("snapshot_date")
        .agg(*sketches)
        .unpivot("snapshot_date", list(fields), "field", "sketch")
        .withColumn("merged", hll_union_agg("sketch").over(cumulative_window))
        .select(
            "snapshot_date",
            "field",
            hll_sketch_estimate("sketch").alias("n_distinct"),
            hll_sketch_estimate("merged").alias("n_distinct_so_far"),
        )
    )


def estimate_snapshot_overlap(snapshots: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of each snapshot pair's distinct rows using Theta sketches."""
    sketches = SnapshotSeries.of(
        checkpoint(
            with_row_hash(snapshots)
            .select("snapshot_date", "row_hash.high")
            .groupBy("snapshot_date")
            .agg(theta_sketch_agg("high", _LOG2_SKETCH_SIZE))
        )
    )
    dates = lit(list(sketches.dates)).cast("array<date>")
    later_dates = F.filter(dates, lambda day: day > col("old_date"))
    union_sketch = theta_union("old", "new", _LOG2_SKETCH_SIZE)
    # Restrict the intersection to the union's sample so that identical sets give exactly 1.
    intersection_sketch = theta_intersection(
        theta_intersection("old", "new"), union_sketch
    )
    overlap = theta_sketch_estimate(intersection_sketch) / theta_sketch_estimate(
        union_sketch
    )
    return (
        sketches.rows.toDF("old_date", "old")
        .withColumn("new_date", explode(later_dates))
        .join(sketches.rows.toDF("new_date", "new"), "new_date")
        .select("old_date", "new_date", overlap.alias("overlap"))
    )


def estimate_publication_lag(snapshot: DataFrame, ledger: DataFrame) -> DataFrame:
    """Estimate per-state percentiles of the days from job end to a disclosure's first-seen date."""
    jobs = (
        filter_keyed_rows(snapshot)
        .groupBy(*DISCLOSURE_KEY)
        .agg(
            F.min(parse_iso_date("job_end_date")).alias("ended"),
            F.min("state_name").alias("state_name"),
        )
    )
    percentiles = (50, 90, 99)
    lag_percentiles = percentile_approx(
        "lag", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        lookup(jobs, first_seen_dates(ledger), ["upload_key"])
        .withColumn("lag", datediff("first_seen", "ended").cast("long"))
        .filter(isnotnull("lag"))
        .groupBy("state_name")
        .agg(
            count("*").alias("n_disclosures"),
            *(
                lag_percentiles[i].alias(f"p{p}_days")
                for i, p in enumerate(percentiles)
            ),
        )
    )
