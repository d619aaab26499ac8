"""Detect removals explained by a corrected API number or a refiling.

Disclosures are matched on a content hash. Match candidates are aggregated to a count and a minimum
key before the join, which avoids a many-to-many join between identical filings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
)

from snapwatch.functions.hashing import hash_sum, row_hash
from snapwatch.operators.comparison import Comparison, is_one_sided
from snapwatch.operators.series import SnapshotSeries, data_columns, filter_keyed_rows
from snapwatch.operators.skew import lookup
from snapwatch.schema import DISCLOSURE_KEY, PLACEHOLDER_API_NUMBER
from snapwatch.session import checkpoint, materialize_to_table

# Keys that the registry regenerates when a disclosure is refiled.
_FILING_KEYS = ("upload_key", "ingredient_key")


def find_moved_disclosures(comparison: Comparison) -> DataFrame:
    """Return removed disclosures whose upload key now appears under a different well."""
    removed, added = _removed_and_added(comparison, ignored=("api_number",))
    join_keys = [*comparison.scope, "upload_key"]
    candidates = added.groupBy(*join_keys).agg(
        F.min(struct("api_number", "content")).alias("first"),
        count("*").alias("n_candidates"),
    )
    return lookup(removed, candidates, join_keys, rescan=True).select(
        *comparison.disclosure_key,
        col("first.api_number").alias("new_api_number"),
        "n_candidates",
        (col("first.content") == col("content")).alias("same_content"),
    )


def find_refiled_disclosures(comparison: Comparison) -> DataFrame:
    """Return removed disclosures that were re-added with identical content and new filing keys."""
    removed, added = _removed_and_added(comparison, ignored=_FILING_KEYS)
    join_keys = [*comparison.well_key, "content"]
    candidates = added.groupBy(*join_keys).agg(
        F.min("upload_key").alias("new_upload_key"), count("*").alias("n_candidates")
    )
    return lookup(removed, candidates, join_keys, rescan=True).select(
        *comparison.disclosure_key,
        "new_upload_key",
        "n_candidates",
        col("n_old").alias("n_rows"),
    )


def removal_reasons(comparison: Comparison) -> DataFrame:
    """Label each removed disclosure with the first matching `reason`.

    In priority order: `moved` if its upload key exists under another well, `refiled` if its content
    exists under other filing keys, and `superseded` if another disclosure exists for the same well
    and job end date. Otherwise it is `unexplained`: the job is no longer publicly visible.

    Blank keys, dates and names never match. For the placeholder API number, the operator and well
    name must also match.
    """
    content_columns = [name for name in comparison.columns if name not in _FILING_KEYS]
    job_columns = ("job_end_date", "operator_name", "well_name")
    job_aggs = (expr(f"min(nullif({name}, '')) AS {name}") for name in job_columns)
    match_rules_sql = f"""stack(3,
        1, 'moved', array(nullif(upload_key, '')),
        2, 'refiled', cast(content AS array<string>),
        3, 'superseded', concat(
            array(nullif(api_number, ''), job_end_date),
            if(api_number = '{PLACEHOLDER_API_NUMBER}', array(operator_name, well_name), array())
        )
    ) AS (priority, reason, trace)"""
    rule_rows = checkpoint(
        filter_keyed_rows(comparison.rows)
        .withColumn("row_hash", row_hash(content_columns))
        .groupBy(*comparison.disclosure_key, "is_new")
        .agg(hash_sum("row_hash").alias("content"), *job_aggs)
        .withColumn(
            "stands",
            F.max("is_new").over(Window.partitionBy(*comparison.disclosure_key)),
        )
        .filter("is_new OR NOT stands")
    ).selectExpr(*comparison.disclosure_key, "stands", match_rules_sql)

    join_keys = [*comparison.scope, "reason", "trace"]
    matched_rules = (
        rule_rows.filter("forall(trace, part -> part IS NOT NULL)")
        .groupBy(*join_keys)
        .agg(expr("bool_or(stands) AND bool_or(NOT stands) AS applies"))
        .filter("applies")
    )
    reason_sql = (
        "coalesce(min_by(reason, if(applies, priority, NULL)), 'unexplained') AS reason"
    )
    return (
        lookup(
            rule_rows.filter("NOT stands"),
            matched_rules,
            join_keys,
            "left",
            rescan=True,
        )
        .groupBy(*comparison.disclosure_key)
        .agg(expr(reason_sql))
    )


def resolve_refiling_chains(series: SnapshotSeries) -> DataFrame:
    """Resolve each refiling to its final upload key by following all later refilings.

    Uses pointer jumping: each iteration joins every unresolved chain to its continuation. This
    doubles the chain length, so the iteration count is logarithmic in the number of snapshots.
    """
    edges = checkpoint(
        find_refiled_disclosures(Comparison.consecutive(series)).select(
            *DISCLOSURE_KEY,
            col("snapshot_date").alias("refiled_on"),
            col("new_upload_key").alias("final_upload_key"),
        )
    )
    join_keys = ["api_number", "final_upload_key"]
    refiling_dates = (
        edges.groupBy(*DISCLOSURE_KEY)
        .agg(collect_list("refiled_on"))
        .toDF(*join_keys, "dates")
    )
    next_refiling_date = array_min(
        F.filter("dates", lambda day: day > col("refiled_on"))
    )
    chains = checkpoint(
        lookup(edges, refiling_dates, join_keys, "left", rescan=True).select(
            *edges.columns,
            lit(1).cast("long").alias("n_hops"),
            next_refiling_date.alias("next_on"),
        )
    )
    while not (unresolved := chains.filter(isnotnull("next_on"))).isEmpty():
        continuations = chains.select(
            *DISCLOSURE_KEY,
            "refiled_on",
            struct("final_upload_key", "n_hops", "next_on"),
        ).toDF(*join_keys, "next_on", "rest")
        extended = lookup(
            unresolved, continuations, [*join_keys, "next_on"], rescan=True
        ).select(
            *DISCLOSURE_KEY,
            "refiled_on",
            "rest.final_upload_key",
            (col("n_hops") + col("rest.n_hops")).alias("n_hops"),
            "rest.next_on",
        )
        chains = materialize_to_table(
            chains.filter(isnull("next_on")).unionByName(extended)
        )

    published = (
        filter_keyed_rows(series.current())
        .select(*DISCLOSURE_KEY)
        .toDF(*join_keys)
        .distinct()
    )
    current = published.join(
        chains.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    return (
        lookup(
            chains,
            current.withColumn("is_current", lit(True)),
            join_keys,
            "left",
            rescan=True,
        )
        .select(*edges.columns, "n_hops", "is_current")
        .fillna({"is_current": False})
    )


def duplicate_disclosures(snapshot: DataFrame) -> DataFrame:
    """Return jobs, identified by well and end date, that have more than one disclosure."""
    content_columns = [
        name for name in data_columns(snapshot) if name not in _FILING_KEYS
    ]
    return (
        filter_keyed_rows(snapshot)
        .withColumn("row_hash", row_hash(content_columns))
        .groupBy(*DISCLOSURE_KEY)
        .agg(
            F.min(nullif("job_end_date", lit(""))).alias("job_end_date"),
            hash_sum("row_hash").alias("content"),
        )
        .filter(isnotnull("job_end_date"))
        .groupBy("api_number", "job_end_date")
        .agg(
            count("*").alias("n_disclosures"),
            count_distinct("content").alias("n_contents"),
            F.min("upload_key").alias("first_upload_key"),
        )
        .filter(col("n_disclosures") > 1)
    )


def _removed_and_added(
    comparison: Comparison, ignored: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    content_columns = [name for name in comparison.columns if name not in ignored]
    unmatched = checkpoint(
        comparison.disclosures(content=content_columns)
        .drop("status")
        .filter(is_one_sided())
    )
    return unmatched.filter(col("n_new") == 0), unmatched.filter(col("n_old") == 0)
