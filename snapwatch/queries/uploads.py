"""Queries for the first-seen upload ledger and the weekly reports of new uploads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapwatch.operators import ledger
from snapwatch.plans import ledger as upkeep
from snapwatch.queries.inputs import read_latest_records, import_to_store
from snapwatch.schema import UPLOAD_LEDGER_SCHEMA
from snapwatch.session import new_scratch_path
from snapwatch.sources.csv_tables import read_ledger_csv, write_ledger_csv
from snapwatch.sources.store import StoredTable
from snapwatch.sources.tables import read_table


def new_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploads that are not in the ledger, with their curated record counts."""
    return ledger.find_new_uploads(
        read_latest_records(spark, data_dir), _read_ledger(spark, data_dir)
    )


def update_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new uploads to the stored ledger and return it."""
    ledger_table = import_to_store(spark, data_dir, "upload_ledger")
    upkeep.register_uploads(ledger_table, read_latest_records(spark, data_dir))
    return ledger_table.read()


def reporting_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new uploads and uploads pending a weekly report. Nothing is written."""
    return ledger.reporting_backlog(
        _read_ledger(spark, data_dir), new_entities(spark, data_dir)
    )


def close_weekly_report(
    spark: SparkSession, data_dir: str, last_day: date = date(2023, 12, 30)
) -> DataFrame:
    """List uploads unreported as of `last_day`, mark them as reported and return the ledger."""
    ledger_table = import_to_store(spark, data_dir, "upload_ledger")
    reports_table = StoredTable(
        spark, new_scratch_path(spark, "weekly_reports"), UPLOAD_LEDGER_SCHEMA
    )
    upkeep.close_weekly_report(ledger_table, reports_table, last_day)
    return ledger_table.read()


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that are removed, unregistered or differ from the ledger in record count."""
    return ledger.reconcile_ledger(
        read_latest_records(spark, data_dir), _read_ledger(spark, data_dir)
    )


def weekly_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize additions to the registry by week."""
    return ledger.weekly_additions(_read_ledger(spark, data_dir))


def ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as CSV and read it back."""
    path = new_scratch_path(spark, "ledger_csv")
    write_ledger_csv(_read_ledger(spark, data_dir), path)
    return read_ledger_csv(spark, path)


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_ledger")
