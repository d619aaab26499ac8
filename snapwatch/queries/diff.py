"""Diffs between the two latest snapshots at the disclosure, row and cell level."""

from pyspark.sql import DataFrame, SparkSession

from snapwatch.operators import cells, events, fingerprints, rows
from snapwatch.queries.inputs import compare_latest_pair, read_snapshots
from snapwatch.sources.tables import read_table


def change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the core audit, emitting an event per removed disclosure and per silently edited well."""
    return events.change_events(compare_latest_pair(spark, data_dir))


def removed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a lightweight audit that emits events only for removed disclosures."""
    return events.removal_events(compare_latest_pair(spark, data_dir))


def entity_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each disclosure is in the old snapshot, the new one or both."""
    return rows.disclosure_presence(compare_latest_pair(spark, data_dir))


def changed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disclosures in both snapshots whose rows differ, even if only in duplicate counts."""
    return rows.find_changed_disclosures(compare_latest_pair(spark, data_dir))


def row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct row of the shared disclosures with its count in each snapshot."""
    return rows.match_rows(compare_latest_pair(spark, data_dir))


def row_diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared, old-only and new-only rows for each edited well."""
    return rows.well_row_counts(compare_latest_pair(spark, data_dir))


def cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every changed cell."""
    return cells.differing_cells(compare_latest_pair(spark, data_dir))


def changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changed fields of each edited well, with and without added or deleted rows."""
    return events.changed_fields(compare_latest_pair(spark, data_dir))


def change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide record per shared disclosure showing which columns changed."""
    return cells.change_profile(compare_latest_pair(spark, data_dir))


def file_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source files that are new or whose row count changed."""
    return rows.find_row_count_drift(compare_latest_pair(spark, data_dir))


def vanished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source files missing from the latest snapshot, which can look like mass removals."""
    file_counts = rows.find_row_count_drift(
        compare_latest_pair(spark, data_dir), include_vanished=True
    )
    return file_counts.filter("n_new IS NULL").drop("n_new")


def normalized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's rows in canonical order, with canonical text and a hash."""
    return fingerprints.normalize_rows(read_snapshots(spark, data_dir).current())


def entity_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a digest per disclosure and snapshot, to compare versions without their rows."""
    return fingerprints.compute_fingerprints(
        read_table(spark, data_dir, "snapshot_rows")
    )
