"""Lifecycle queries that track disclosures, wells and operators across snapshots."""

from pyspark.sql import DataFrame, SparkSession

from snapwatch.operators import identity, refilings, similarity, timeline
from snapwatch.queries.inputs import compare_latest_pair, read_snapshots
from snapwatch.sources.tables import read_table


def snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed, changed and shifted-only disclosures between consecutive snapshots."""
    return timeline.snapshot_churn(read_snapshots(spark, data_dir))


def disclosure_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each disclosure was seen, its edit count and whether it is still as filed."""
    return timeline.disclosure_lifecycle(read_snapshots(spark, data_dir))


def returned_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disclosures that were removed and reappeared, possibly with edits no audit detected."""
    return timeline.find_returned_disclosures(read_snapshots(spark, data_dir))


def reverted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silent edits that were later reverted."""
    return timeline.find_reverted_edits(read_snapshots(spark, data_dir))


def moved_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest removals that are explained by a corrected well number."""
    return refilings.find_moved_disclosures(compare_latest_pair(spark, data_dir))


def refiled_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest removals whose content was refiled unchanged under new keys."""
    return refilings.find_refiled_disclosures(compare_latest_pair(spark, data_dir))


def removal_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the latest removals as moved, refiled, superseded or unexplained (needs review)."""
    return refilings.removal_reasons(compare_latest_pair(spark, data_dir))


def refiling_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each refiled disclosure to its final upload key, so old citations can be resolved."""
    return refilings.resolve_refiling_chains(read_snapshots(spark, data_dir))


def duplicate_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that are disclosed more than once in the current snapshot."""
    return refilings.duplicate_disclosures(read_snapshots(spark, data_dir).current())


def similar_refilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely edited refilings: current disclosures with ingredients close to a removed one."""
    return similarity.similar_refilings(read_snapshots(spark, data_dir))


def well_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group well numbers linked by corrections, to track a well across renumbering."""
    return identity.group_linked_wells(
        read_table(spark, data_dir, "snapshot_rows"),
        read_table(spark, data_dir, "change_history"),
    )


def operator_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group operator names linked by silent renames and the company lookup table."""
    return identity.group_linked_operators(
        read_table(spark, data_dir, "snapshot_rows"),
        read_table(spark, data_dir, "company_lookup"),
    )
