"""Maintenance of the stored first-seen ledger."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from snapwatch.functions.dates import parse_iso_date, week_ending
from snapwatch.operators.ledger import to_ledger_rows, find_new_uploads, is_due
from snapwatch.sources.store import StoredTable


def register_uploads(
    ledger: StoredTable, records: DataFrame, label: str | None = None
) -> None:
    """Append the new uploads in `records` to the ledger without rewriting existing rows."""
    ledger.append(to_ledger_rows(find_new_uploads(records, ledger.read())), label)


def close_weekly_report(
    ledger: StoredTable, reports: StoredTable, last_day: date
) -> DataFrame:
    """Issue the weekly report ending on `last_day` and return its ledger rows."""
    report_date = last_day.isoformat()
    return _issue_report(
        ledger, reports, is_due(last_day), lit(report_date), f"report-{report_date}"
    )


def close_past_weeks(
    ledger: StoredTable, reports: StoredTable, today: date, run: str
) -> DataFrame:
    """Backfill the reports for all Saturdays up to `today`, each with its own week's uploads."""
    saturday = week_ending(parse_iso_date("date_added"))
    due_filter = is_due(today) & (saturday <= today)
    return _issue_report(
        ledger, reports, due_filter, saturday.cast("string"), f"reports-after-{run}"
    )


def _issue_report(
    ledger: StoredTable,
    reports: StoredTable,
    due_filter: Column,
    report_date: Column,
    label: str,
) -> DataFrame:
    """Append due rows to `reports` with all columns, then mark them as reported in the ledger."""
    rows = ledger.read()
    report_table = StoredTable(reports.spark, reports.folder.path, rows.schema)
    report_table.append(
        rows.filter(due_filter).withColumn("weekly_report", report_date), label
    )
    updated_report_date = when(due_filter, report_date).otherwise(col("weekly_report"))
    ledger.replace(rows.withColumn("weekly_report", updated_report_date), label)
    return report_table.read_label(label)
