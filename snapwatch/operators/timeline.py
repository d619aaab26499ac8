"""Disclosure history across all snapshots, which a pairwise audit cannot capture.

All operators start from one row per date and disclosure. A per-disclosure window or array therefore
holds at most one entry per snapshot, regardless of how many rows the disclosure has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_position,
    bool_or,
    col,
    collect_list,
    count_if,
    element_at,
    get,
    isnotnull,
    lag,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    when,
)

from snapwatch.functions.hashing import merge_hash_sums
from snapwatch.operators.comparison import (
    Comparison,
    hash_balance,
    is_one_sided,
    count_by_side,
    disclosure_status,
)
from snapwatch.operators.fingerprints import compute_versions
from snapwatch.operators.impact import status_counts
from snapwatch.operators.series import SnapshotSeries, date_literal, filter_keyed_rows
from snapwatch.schema import DISCLOSURE_KEY


def snapshot_churn(series: SnapshotSeries) -> DataFrame:
    """Count added, removed, changed and unchanged disclosures between consecutive snapshots.

    `n_shifted` counts the unchanged disclosures whose set of source files differs.
    """
    comparison = Comparison.consecutive(series)
    key = comparison.disclosure_key
    counts = (
        filter_keyed_rows(comparison.rows)
        .groupBy(*key, "raw_filename")
        .agg(*count_by_side(), hash_balance())
        .groupBy(*key)
        .agg(
            bool_or(isnotnull("raw_filename") & is_one_sided()).alias("files_differ"),
            F.sum("n_old").alias("n_old"),
            F.sum("n_new").alias("n_new"),
            merge_hash_sums("balance").alias("balance"),
        )
        .withColumn("status", disclosure_status())
        .groupBy("snapshot_date")
        .agg(
            *status_counts("added", "removed", "changed", "unchanged"),
            count_if((col("status") == "unchanged") & col("files_differ")).alias(
                "n_shifted"
            ),
        )
    )
    date_pairs = series.calendar().select("snapshot_date", "previous_date").dropna()
    return date_pairs.join(counts, "snapshot_date", "left").fillna(0)


def disclosure_lifecycle(series: SnapshotSeries) -> DataFrame:
    """Return each disclosure's first and last seen dates, edit counts and current status."""
    appearances = col("seen")
    dates = appearances["snapshot_date"]
    versions = appearances["version"]
    edits = F.filter(versions, lambda version, i: version != get(versions, i - 1))
    status = (
        when(element_at(dates, -1) < date_literal(series.latest), "removed")
        .when(element_at(versions, -1) == versions[0], "original")
        .otherwise("edited")
    )
    return _collect_appearances(series).select(
        *DISCLOSURE_KEY,
        dates[0].alias("first_seen"),
        element_at(dates, -1).alias("last_seen"),
        _length(appearances).alias("n_snapshots"),
        _length(array_distinct(versions)).alias("n_versions"),
        _length(edits).alias("n_edits"),
        status.alias("status"),
    )


def find_returned_disclosures(series: SnapshotSeries) -> DataFrame:
    """Find each reappearance of a disclosure after a gap. `altered` flags a version change."""
    previous = lag(struct("snapshot_date", "snapshot_no", "version")).over(
        disclosure_window()
    )
    return (
        series.with_calendar(compute_versions(series.rows))
        .withColumn("before", previous)
        .select(
            *DISCLOSURE_KEY,
            col("snapshot_date").alias("returned_on"),
            col("before.snapshot_date").alias("last_seen"),
            (col("snapshot_no") - col("before.snapshot_no") - 1)
            .cast("long")
            .alias("n_missed"),
            (col("version") != col("before.version")).alias("altered"),
        )
        .filter(col("n_missed") > 0)
    )


def find_reverted_edits(series: SnapshotSeries) -> DataFrame:
    """Find edits that reverted a disclosure to one of its earlier versions."""
    steps_back = array_position(col("earlier.version"), col("now.version")).cast("int")
    versions_between = F.slice(col("earlier.version"), 1, col("steps_back") - 1)
    return (
        _collect_appearances(series)
        .filter(array_min("seen.version") != array_max("seen.version"))
        .select("*", posexplode("seen").alias("index", "now"))
        .withColumn("earlier", reverse(F.slice("seen", 1, col("index"))))
        .withColumn("steps_back", steps_back)
        .filter(col("steps_back") > 1)
        .select(
            *DISCLOSURE_KEY,
            col("now.snapshot_date").alias("reverted_on"),
            get("earlier.snapshot_date", col("steps_back") - 1).alias("restored_from"),
            _length(array_distinct(versions_between)).alias("n_versions_between"),
        )
    )


def get_last_appearances(series: SnapshotSeries) -> DataFrame:
    """Return the latest `snapshot_date` on which each disclosure appears."""
    last_date = F.max("snapshot_date").alias("snapshot_date")
    return filter_keyed_rows(series.rows).groupBy(*DISCLOSURE_KEY).agg(last_date)


def find_removed_disclosures(series: SnapshotSeries) -> DataFrame:
    """Return the last appearance of each disclosure missing from the latest snapshot."""
    return get_last_appearances(series).filter(
        col("snapshot_date") < date_literal(series.latest)
    )


def disclosure_window() -> WindowSpec:
    """Return a window partitioned by disclosure key and ordered by snapshot number."""
    return Window.partitionBy(*DISCLOSURE_KEY).orderBy("snapshot_no")


def _collect_appearances(series: SnapshotSeries) -> DataFrame:
    appearances = sort_array(collect_list(struct("snapshot_date", "version")))
    return (
        compute_versions(series.rows)
        .groupBy(*DISCLOSURE_KEY)
        .agg(appearances.alias("seen"))
    )


def _length(array: Column) -> Column:
    return size(array).cast("long")
