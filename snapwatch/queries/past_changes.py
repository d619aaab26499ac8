"""Maintenance and analysis queries for the cumulative change history."""

from pyspark.sql import DataFrame, SparkSession

from snapwatch.operators import events, history
from snapwatch.plans import history as upkeep
from snapwatch.queries.inputs import (
    compare_latest_pair,
    read_snapshots,
    import_to_store,
)
from snapwatch.session import checkpoint, new_scratch_path
from snapwatch.sources.csv_tables import read_history_csv, write_history_csv
from snapwatch.sources.tables import read_table


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idempotently append the latest audit's events to the stored history and return it."""
    history_table = import_to_store(spark, data_dir, "change_history")
    upkeep.append_events(
        history_table,
        checkpoint(events.change_events(compare_latest_pair(spark, data_dir))),
    )
    return history_table.read()


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored history without the duplicates left by reruns and return it."""
    history_table = import_to_store(spark, data_dir, "change_history")
    upkeep.compact_history(history_table)
    return history_table.read()


def history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as `$`-quoted CSV and read it back."""
    path = new_scratch_path(spark, "history_csv")
    write_history_csv(_read_history(spark, data_dir), path)
    return read_history_csv(spark, path)


def flag_changed_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each current disclosure with its silent changes, to warn downstream users."""
    return history.flag_disclosures(
        read_snapshots(spark, data_dir).current(),
        read_table(spark, data_dir, "upload_ledger"),
        _read_history(spark, data_dir),
    )


def field_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each field is silently edited, by month."""
    return history.field_change_frequency(_read_history(spark, data_dir))


def change_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of time from first-seen date to change, in 30-day buckets."""
    ledger = read_table(spark, data_dir, "upload_ledger")
    return history.change_age_distribution(_read_history(spark, data_dir), ledger)


def most_changed_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 wells by number of audits in which they appear."""
    return history.most_changed_wells(_read_history(spark, data_dir))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_history")
