"""Encode a snapshot series compactly as validity periods (SCD Type 2) or row-level deltas.

Consecutive snapshots are nearly identical. Hash sums identify the disclosures that changed on each
date, and only their rows are shuffled; all others go straight from scan to write. Rows with null
keys are handled like any other rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    xxhash64,
)

from snapwatch.functions.aggregates import sum_or_zero
from snapwatch.functions.hashing import is_zero_hash_sum, hash_sum, row_hash
from snapwatch.operators.series import (
    SnapshotSeries,
    data_columns,
    date_literal,
    with_row_hash,
)
from snapwatch.operators.skew import LookupTable, group_wide_rows, replicate_rows
from snapwatch.schema import DISCLOSURE_KEY


def initialize_periods(snapshot: DataFrame) -> DataFrame:
    """Create one open validity period for each distinct row of a snapshot."""
    return group_wide_rows(
        snapshot.withColumnRenamed("snapshot_date", "valid_from"),
        DISCLOSURE_KEY,
        [*data_columns(snapshot), "valid_from"],
        date_literal(None).alias("valid_to"),
        count("*").alias("n_copies"),
    )


def extend_periods(open_periods: DataFrame, series: SnapshotSeries) -> DataFrame:
    """Update the stored `open_periods` with the later snapshots in `series`.

    A period is a maximal run of dates on which a row has the same `n_copies`. It spans
    `valid_from` (inclusive) to `valid_to` (exclusive), which is null while the period is open.
    """
    columns = data_columns(series.rows)
    changed_keys, deltas = _compute_deltas(open_periods, series)
    changed_periods, unchanged_periods = _split_by_changed(open_periods, changed_keys)

    dates = [date_literal(day) for day in series.dates]
    is_baseline = isnull("snapshot_date")
    as_of_filters = [
        is_baseline,
        *(is_baseline | (col("snapshot_date") <= day) for day in dates),
    ]
    # `copies[i]` is the row count as of `starts[i]`; `turns` holds the indexes where it changes.
    change_points_sql = f"filter(sequence(0, {len(dates)}), i -> copies[i] IS DISTINCT FROM get(copies, i - 1))"
    return unchanged_periods.unionByName(
        group_wide_rows(
            changed_periods.unionByName(deltas, allowMissingColumns=True),
            DISCLOSURE_KEY,
            columns,
            array(F.max("valid_from"), *dates).alias("starts"),
            array(
                *(
                    sum_or_zero("n_copies", where=condition)
                    for condition in as_of_filters
                )
            ).alias("copies"),
        )
        .withColumn("turns", expr(change_points_sql))
        .selectExpr("*", "posexplode(turns) AS (index, turn)")
        .selectExpr(
            *columns,
            "starts[turn] AS valid_from",
            "get(starts, get(turns, index + 1)) AS valid_to",
            "copies[turn] AS n_copies",
        )
        .filter("n_copies > 0")
    )


def differences(baseline: DataFrame, series: SnapshotSeries) -> DataFrame:
    """Return the rows inserted (positive `n_copies`) and deleted (negative) on each date of `series`.

    The first date is compared with `baseline`, whose `n_copies` are summed per distinct row.
    """
    _, deltas = _compute_deltas(baseline, series)
    return _net_row_counts(deltas)


def apply_differences(base_snapshot: DataFrame, deltas: DataFrame) -> DataFrame:
    """Reconstruct a snapshot by applying the inserts and deletes in `deltas` to `base_snapshot`."""
    changed_keys = LookupTable(
        _with_join_key(deltas).select("disclosure").distinct(), ["disclosure"]
    )
    changed_rows, unchanged_rows = _split_by_changed(base_snapshot, changed_keys)
    net_counts = _net_row_counts(
        deltas.unionByName(changed_rows.withColumn("n_copies", lit(1)))
    )
    return unchanged_rows.unionByName(replicate_rows(net_counts, "n_copies"))


def _compute_deltas(
    baseline: DataFrame, series: SnapshotSeries
) -> tuple[LookupTable, DataFrame]:
    """Return the changed disclosure keys and each change's signed rows (new minus old)."""
    columns = data_columns(series.rows)
    first_date = date_literal(min(series.dates, default=None))
    baseline_rows = baseline.withColumns(
        {"row_hash": row_hash(columns), "day": first_date}
    ).selectExpr(*columns, "row_hash", "-n_copies AS n_copies", "day AS snapshot_date")
    series_rows = series.in_pairs(with_row_hash(series.rows)).selectExpr(
        *columns, "row_hash", "if(is_new, 1, -1) AS n_copies", "snapshot_date"
    )
    changed_keys = LookupTable(
        _with_join_key(baseline_rows.union(series_rows))
        .groupBy("disclosure", "snapshot_date")
        .agg(hash_sum("row_hash", weight="n_copies").alias("balance"))
        .filter(~is_zero_hash_sum("balance"))
        .groupBy("disclosure")
        .agg(collect_list("snapshot_date").alias("dates")),
        ["disclosure"],
    )
    # Join before the union, so rows of unchanged disclosures are dropped before being materialized.
    baseline_rows, series_rows = (
        changed_keys.join(_with_join_key(rows), rescan=True)
        for rows in (baseline_rows, series_rows)
    )
    deltas = baseline_rows.union(series_rows).filter(
        "array_contains(dates, snapshot_date)"
    )
    return changed_keys, deltas.selectExpr("snapshot_date", *columns, "n_copies")


def _with_join_key(rows: DataFrame) -> DataFrame:
    """Add a non-null hash join key. Colliding disclosures are simply processed together."""
    return rows.withColumn("disclosure", xxhash64(*DISCLOSURE_KEY))


def _split_by_changed(rows: DataFrame, changed_keys: LookupTable) -> list[DataFrame]:
    """Split `rows` into those of changed disclosures and those of unchanged disclosures."""
    return [
        changed_keys.join(_with_join_key(rows), how, rescan=True).drop("disclosure")
        for how in ("left_semi", "left_anti")
    ]


def _net_row_counts(rows: DataFrame) -> DataFrame:
    columns = [name for name in rows.columns if name != "n_copies"]
    net_counts = group_wide_rows(
        rows, DISCLOSURE_KEY, columns, F.sum("n_copies").alias("n_copies")
    )
    return net_counts.filter("n_copies <> 0")
