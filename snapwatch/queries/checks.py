"""Data quality checks on snapshots."""

from pyspark.sql import DataFrame, SparkSession

from snapwatch.operators import curation, quality
from snapwatch.plans.snapshots import check_keys
from snapwatch.queries.inputs import compare_latest_pair, read_snapshots
from snapwatch.session import new_scratch_path
from snapwatch.sources.snapshot_store import SnapshotStore
from snapwatch.sources.tables import read_table


def snapshot_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and ambiguous keys per snapshot and quarantine rows with missing keys."""
    quarantine = SnapshotStore(spark, new_scratch_path(spark, "keyless"))
    return check_keys(read_snapshots(spark, data_dir), quarantine)


def header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current disclosures whose rows have conflicting values in a header column."""
    return quality.find_header_conflicts(read_snapshots(spark, data_dir).current())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and padded values per column and snapshot to detect broken exports."""
    return quality.profile_columns(read_table(spark, data_dir, "snapshot_rows"))


def uncurated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chemical ids and company names that are missing from the lookup tables."""
    return quality.find_uncurated_values(
        compare_latest_pair(spark, data_dir),
        read_table(spark, data_dir, "cas_lookup"),
        read_table(spark, data_dir, "company_lookup"),
    )


def curation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that curation dropped, delayed or altered, which the ledger may miss."""
    return curation.curation_gaps(
        read_table(spark, data_dir, "snapshot_rows"),
        read_table(spark, data_dir, "chem_records"),
    )
