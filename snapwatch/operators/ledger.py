"""Maintain and query the ledger of when each upload was first seen.

The ledger is also edited manually, so it may contain null or duplicate keys and malformed dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from snapwatch.functions.aggregates import nulls_last_struct, sum_or_zero
from snapwatch.functions.dates import parse_iso_date, week_ending
from snapwatch.schema import ATTEMPT_KEY


def find_new_uploads(
    records: DataFrame,
    ledger: DataFrame,
    scope: Sequence[str] = (),
    intraday_order: Sequence[str] = (),
) -> DataFrame:
    """Find uploads in the curated `records` that are not in the ledger.

    `date_added` is the upload's earliest `snapshot_date`, and `num_records` counts its resolved
    chemicals on that date. Both sides are reduced to one row per upload before the anti join.
    `scope` lists the columns that distinguish the ledgers of different registries, and
    `intraday_order` lists the columns that order snapshots with the same date.
    """
    join_key = [*scope, "upload_key"]
    earliest = F.min(struct("snapshot_date", *intraday_order, "num_records"))
    return (
        records.filter(isnotnull("upload_key"))
        .groupBy(*join_key, "snapshot_date", *intraday_order)
        .agg(count("bg_cas").alias("num_records"))
        .groupBy(*join_key)
        .agg(
            earliest["num_records"].alias("num_records"),
            earliest["snapshot_date"].cast("string").alias("date_added"),
            *(earliest[name].alias(name) for name in intraday_order),
        )
        .join(ledger.select(*join_key).distinct(), join_key, "left_anti")
    )


def to_ledger_rows(new_uploads: DataFrame) -> DataFrame:
    """Convert new uploads to unreported ledger rows, with a null `weekly_report`."""
    return new_uploads.withColumn("weekly_report", lit(None).cast("string"))


def reporting_backlog(ledger: DataFrame, new_uploads: DataFrame) -> DataFrame:
    """Return one row with the new upload count, last weekly report and unreported upload count."""
    return (
        ledger.select("weekly_report", lit(False).alias("is_added"))
        .union(to_ledger_rows(new_uploads).select("weekly_report", lit(True)))
        .agg(
            count_if("is_added").alias("n_added"),
            F.max("weekly_report").alias("last_report"),
            count_if(isnull("weekly_report")).alias("n_unreported"),
        )
    )


def feed_backlogs(accepted: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute each feed's ledger totals as of each of its `accepted` deliveries.

    A weekly report is labelled with its date and covers that whole day, so deliveries sort before
    the report of the same date. The ledger is pre-aggregated per delivery and report, so the window
    size is bounded by the number of days.
    """
    added_counts = ledger.groupBy(
        "feed", parse_iso_date("date_added").alias("arrival_date"), "attempt"
    ).agg(count("*").alias("n_added"), sum_or_zero("num_records").alias("n_records"))
    reported_counts = (
        ledger.filter(isnotnull("weekly_report"))
        .groupBy(
            "feed",
            "weekly_report",
            parse_iso_date("weekly_report").alias("arrival_date"),
        )
        .agg(count("*").alias("n_reported"))
    )
    deliveries = accepted.select(*ATTEMPT_KEY, lit(True).alias("is_delivery"))
    running_window = Window.partitionBy("feed").orderBy(
        "arrival_date", asc_nulls_last("attempt")
    )
    n_ledger, n_reported = (
        zeroifnull(F.sum(name).over(running_window))
        for name in ("n_added", "n_reported")
    )
    return (
        deliveries.join(added_counts, list(ATTEMPT_KEY), "full")
        .fillna({"n_added": 0, "n_records": 0})
        .unionByName(reported_counts, allowMissingColumns=True)
        .select(
            *ATTEMPT_KEY,
            "n_added",
            "n_records",
            (col("n_added") > 0).alias("published"),
            n_ledger.alias("n_ledger"),
            F.max("weekly_report").over(running_window).alias("last_report"),
            (n_ledger - n_reported).alias("n_unreported"),
            "is_delivery",
        )
        .filter("is_delivery")
        .drop("is_delivery")
    )


def is_due(end_date: date) -> Column:
    """Return whether a ledger row belongs in the weekly report ending on `end_date`."""
    is_unreported = isnull("weekly_report") & isnotnull("upload_key")
    return is_unreported & (parse_iso_date("date_added") <= end_date)


def first_seen_dates(ledger: DataFrame) -> DataFrame:
    """Return each upload's earliest valid `date_added` as the date column `first_seen`."""
    return ledger.groupBy("upload_key").agg(
        F.min(parse_iso_date("date_added")).alias("first_seen")
    )


def reconcile_ledger(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify uploads as `unregistered`, `gone`, `same` or `recounted`, with both record counts."""
    current_counts = (
        records.filter(isnotnull("upload_key"))
        .groupBy("upload_key")
        .agg(count("bg_cas").alias("current_records"))
    )
    ledger_entries = _earliest_entries(ledger, "date_added")
    status = (
        when(isnull("entry"), "unregistered")
        .when(isnull("current_records"), "gone")
        .when(col("entry.num_records") == col("current_records"), "same")
        .otherwise("recounted")
    )
    return ledger_entries.join(current_counts, "upload_key", "full").select(
        "upload_key",
        status.alias("status"),
        "entry.date_added",
        col("entry.num_records").alias("ledger_records"),
        "current_records",
    )


def weekly_additions(ledger: DataFrame) -> DataFrame:
    """Count the uploads and records first seen each week, with a running total of uploads."""
    dated_entries = ledger.withColumn("day", parse_iso_date("date_added")).filter(
        isnotnull("day")
    )
    # An unpartitioned window is safe here: there is only one row per calendar week.
    running_window = Window.orderBy("week_ending")
    return (
        _earliest_entries(dated_entries, "day")
        .groupBy(week_ending("entry.day").alias("week_ending"))
        .agg(
            count("*").alias("n_uploads"),
            sum_or_zero("entry.num_records").alias("n_records"),
        )
        .withColumn("total_uploads", F.sum("n_uploads").over(running_window))
    )


def _earliest_entries(ledger: DataFrame, date_column: str) -> DataFrame:
    return (
        ledger.filter(isnotnull("upload_key"))
        .groupBy("upload_key")
        .agg(F.min(nulls_last_struct(date_column, "num_records")).alias("entry"))
    )
