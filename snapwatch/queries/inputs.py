"""Input loaders shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapwatch.operators.comparison import Comparison
from snapwatch.operators.series import SnapshotSeries
from snapwatch.schema import TABLE_SCHEMAS
from snapwatch.session import new_scratch_path
from snapwatch.sources.files import Folder
from snapwatch.sources.store import StoredTable
from snapwatch.sources.tables import read_table


def read_snapshots(
    spark: SparkSession, data_dir: str, name: str = "snapshot_rows"
) -> SnapshotSeries:
    """Read a table of snapshots, taking the dates from its partition folders if it has any."""
    rows = read_table(spark, data_dir, name)
    partitions = Folder(spark, f"{data_dir}/{name}.parquet").names(
        "snapshot_date=????-??-??"
    )
    if not partitions:
        return SnapshotSeries.of(rows)
    return SnapshotSeries(
        rows, tuple(date.fromisoformat(folder[-10:]) for folder in partitions)
    )


def compare_latest_pair(spark: SparkSession, data_dir: str) -> Comparison:
    return Comparison.latest(read_snapshots(spark, data_dir))


def compare_consecutive_pairs(spark: SparkSession, data_dir: str) -> Comparison:
    return Comparison.consecutive(read_snapshots(spark, data_dir))


def read_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshots(spark, data_dir, "chem_records").current()


def import_to_store(spark: SparkSession, data_dir: str, name: str) -> StoredTable:
    """Import an input table into a new store so that a job can modify it."""
    table = StoredTable(spark, new_scratch_path(spark, name), TABLE_SCHEMAS[name])
    table.start_from(read_table(spark, data_dir, name))
    return table
