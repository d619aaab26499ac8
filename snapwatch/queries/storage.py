"""Snapshot storage strategies. Each query writes to a new store and reads the result back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapwatch.plans.compact_stores import SnapshotDeltaStore, RowVersionTable
from snapwatch.plans.mirror import Mirror
from snapwatch.plans.snapshots import (
    RemovedRowsVault,
    get_current_and_previous,
    expire_snapshots,
)
from snapwatch.queries.inputs import read_snapshots
from snapwatch.session import new_scratch_path
from snapwatch.sources.snapshot_store import SnapshotStore


def snapshot_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all snapshots by date and return the current and previous ones."""
    return get_current_and_previous(_build_snapshot_store(spark, data_dir))


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire all snapshots except Saturdays and the latest two, and count the audit data lost."""
    return expire_snapshots(_build_snapshot_store(spark, data_dir))


def row_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table by loading earlier snapshots, then merging the latest one."""
    series = read_snapshots(spark, data_dir)
    versions = RowVersionTable(spark, new_scratch_path(spark, "row_versions"))
    versions.merge(series.only(series.dates[:-1]))
    versions.merge(series)
    return versions.read()


def snapshot_delta_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a mirror of the previous snapshot, writing only changed disclosures."""
    series = read_snapshots(spark, data_dir)
    mirror = Mirror(spark, new_scratch_path(spark, "mirror"))
    mirror.load(series.on(series.previous), series.previous)
    mirror.update(series.current(), series.latest)
    return mirror.read()


def restore_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 20)
) -> DataFrame:
    """Store a base snapshot plus deltas, then reconstruct the snapshot for `as_of`."""
    store = SnapshotDeltaStore(spark, new_scratch_path(spark, "differences"))
    store.extend(read_snapshots(spark, data_dir))
    return store.restore(as_of)


def removed_rows_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preserve the last published rows of every disclosure removed from the registry."""
    vault = RemovedRowsVault(spark, new_scratch_path(spark, "vault"))
    return vault.preserve(read_snapshots(spark, data_dir))


def _build_snapshot_store(spark: SparkSession, data_dir: str) -> SnapshotStore:
    series = read_snapshots(spark, data_dir)
    store = SnapshotStore(spark, new_scratch_path(spark, "snapshots"))
    store.put(series.rows, series.dates)
    return store
