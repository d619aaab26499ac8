"""Queries for landing, validating, reading and retaining delivered files."""

from pyspark.sql import DataFrame, SparkSession

from snapwatch.operators import deliveries
from snapwatch.plans import intake
from snapwatch.queries.inputs import read_snapshots
from snapwatch.session import new_scratch_path
from snapwatch.sources.archives import inspect_archives
from snapwatch.sources.loose_csv import write_loose_csv
from snapwatch.sources.tables import read_table


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every delivery under its feed and date, and list the files with size and digest."""
    return intake.Landing(spark, new_scratch_path(spark, "landing")).land(
        _read_archives(spark, data_dir)
    )


def archive_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain each feed's current, previous and Saturday archives; one row per archive and role."""
    return intake.rotate_archives(
        _read_archives(spark, data_dir), new_scratch_path(spark, "shelf")
    )


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivery and quarantine unreadable ones with the failure reason."""
    quarantine = intake.Quarantine(spark, new_scratch_path(spark, "quarantine"))
    return intake.validate_deliveries(_read_archives(spark, data_dir), quarantine)


def scan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack all readable deliveries into a table of text rows tagged with their source file."""
    return intake.unpack_deliveries(
        _read_archives(spark, data_dir), new_scratch_path(spark, "unpacked")
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added to or dropped from a feed's deliveries."""
    return deliveries.schema_drift(inspect_archives(_read_archives(spark, data_dir)))


def scan_loose_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest snapshot as a folder of CSV files and read that folder as a delivery."""
    csv_path = new_scratch_path(spark, "delivery")
    write_loose_csv(read_snapshots(spark, data_dir).current(), csv_path)
    return intake.unpack_loose_delivery(
        spark, csv_path, new_scratch_path(spark, "unpacked")
    )


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_archives")
