"""Queries that classify silent changes and measure their impact on the registry's data."""

from pyspark.sql import DataFrame, SparkSession

from snapwatch.operators import edits, impact
from snapwatch.queries.inputs import compare_consecutive_pairs, compare_latest_pair
from snapwatch.sources.tables import read_table


def edit_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest edits by field and kind to separate cosmetic from substantive changes."""
    return edits.count_edits_by_kind(compare_latest_pair(spark, data_dir))


def bulk_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find replacements applied to three or more disclosures at once, such as a rename."""
    return edits.bulk_edits(compare_consecutive_pairs(spark, data_dir))


def cas_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingredients whose chemical id was obscured, revealed, respelled or replaced."""
    cas_lookup = read_table(spark, data_dir, "cas_lookup")
    return edits.find_chemical_substitutions(
        compare_consecutive_pairs(spark, data_dir), cas_lookup
    )


def operator_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each company's disclosures removed or edited in the latest snapshot."""
    company_lookup = read_table(spark, data_dir, "company_lookup")
    return impact.company_change_rates(
        compare_latest_pair(spark, data_dir), company_lookup
    )


def regional_change_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest additions, removals and edits by county, by state and overall."""
    return impact.regional_changes(compare_latest_pair(spark, data_dir))


def restated_water_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in each state's water total into additions, removals and revisions."""
    return impact.restated_water_totals(compare_latest_pair(spark, data_dir))


def water_volume_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List revisions to each disclosure's water volume, excluding formatting-only changes."""
    return impact.water_volume_revisions(compare_consecutive_pairs(spark, data_dir))
