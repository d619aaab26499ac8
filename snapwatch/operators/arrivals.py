"""Validate logged downloads and report on the health of their feeds.

The registry only grows, so a download smaller than the current archive is treated as truncated.
This rule needs no sequential processing: the current archive is always the most recent of the
largest downloads so far, so a single running maximum finds it for every row.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    lit,
    regr_slope,
    struct,
    unix_date,
    when,
)

from snapwatch.functions.aggregates import sum_or_zero
from snapwatch.functions.dates import SATURDAY, is_on_weekdays, count_saturdays_between
from snapwatch.operators.running import (
    preceding_max,
    preceding_min,
    preceding_rows_window,
    with_running_aggregates,
)
from snapwatch.operators.series import date_literal
from snapwatch.session import checkpoint

_LOG_ORDER = ("arrival_date", "arrival_id")


def is_download_successful() -> Column:
    """Return whether a download attempt produced a file."""
    return isnotnull("n_bytes") & isnotnull("digest")


def skip_reason() -> Column:
    """Return `rejected` if a file is smaller than `current`, `unchanged` if equal, else null."""
    return when(_is_smaller_than_current(), "rejected").when(
        col("digest") == col("current.digest"), "unchanged"
    )


def is_retained(weekdays: Collection[int] = (SATURDAY,), force: bool = False) -> Column:
    """Return whether a classified file is kept as a weekly copy. `force` ignores `weekdays`."""
    is_due = lit(True) if force else is_on_weekdays("arrival_date", weekdays)
    return col("status").isin("accepted", "unchanged") & is_due


def classify_arrivals(
    log: DataFrame, weekdays: Collection[int] = (SATURDAY,), force: bool = False
) -> DataFrame:
    """Label attempts `failed`, `rejected`, `unchanged` or `accepted`, and add a `retain` flag."""
    status = coalesce(
        when(~is_download_successful(), "failed"), skip_reason(), lit("accepted")
    )
    return (
        _with_current_archive(log)
        .select("arrival_id", "feed", "arrival_date", status.alias("status"))
        .withColumn("retain", is_retained(weekdays, force))
    )


def find_rejection_streaks(log: DataFrame) -> DataFrame:
    """Find each streak of rejected downloads and the date a large enough download ended it.

    Grouping by the current archive yields exactly one streak plus the download that follows it.
    """

    def when_rejected(name: str) -> Column:
        return when(_is_smaller_than_current(), col(name))

    first_rejected = F.min(when(_is_smaller_than_current(), struct(*_LOG_ORDER)))
    return (
        _with_current_archive(log.filter(is_download_successful()))
        .groupBy("feed", "current")
        .agg(
            first_rejected["arrival_id"].alias("first_arrival_id"),
            first_rejected["arrival_date"].alias("first_date"),
            F.max(when_rejected("arrival_date")).alias("last_date"),
            count_if(_is_smaller_than_current()).alias("n_rejected"),
            count_distinct(when_rejected("digest")).alias("n_digests"),
            F.max(when(~_is_smaller_than_current(), col("arrival_date"))).alias(
                "ended_on"
            ),
        )
        .filter(col("n_rejected") > 0)
        .select(
            "first_arrival_id",
            "feed",
            "first_date",
            "last_date",
            "n_rejected",
            "n_digests",
            col("current.n_bytes").alias("blocking_bytes"),
            "ended_on",
        )
    )


def find_rollbacks(log: DataFrame) -> DataFrame:
    """Find downloads whose content passed the size check earlier and has since been superseded."""
    served_date = when(~_is_smaller_than_current(), col("arrival_date"))
    return (
        with_running_aggregates(
            checkpoint(_with_current_archive(log.filter(is_download_successful()))),
            ["feed", "digest"],
            _LOG_ORDER,
            first_served=preceding_min(served_date),
            last_served=preceding_max(served_date),
        )
        .filter(isnotnull("first_served") & (col("digest") != col("current.digest")))
        .select("arrival_id", "feed", "arrival_date", "first_served", "last_served")
    )


def find_download_gaps(log: DataFrame) -> DataFrame:
    """Find runs of days with no successful download, from a feed's first day to the log's last.

    The log is first aggregated to one row per feed and day, which bounds the window size. Days are
    then grouped by the last successful day before them, so each group spans one candidate gap.
    """
    log_end = date_literal(log.agg(F.max("arrival_date")).first()[0])
    success_date = when(col("is_covered"), col("arrival_date"))
    days = log.groupBy("feed", "arrival_date").agg(
        bool_or(is_download_successful()).alias("is_covered"),
        count("*").alias("n_attempts"),
    )
    # A successful sentinel row on the day after the log ends closes each feed's last gap.
    sentinels = (
        log.select("feed").distinct().select("feed", log_end + 1, lit(True), lit(0))
    )
    return (
        days.union(sentinels)
        .withColumn(
            "after",
            F.max(success_date).over(preceding_rows_window(["feed"], ["arrival_date"])),
        )
        .groupBy("feed", "after")
        .agg(
            coalesce(col("after") + 1, F.min("arrival_date")).alias("first_day"),
            (F.max("arrival_date") - 1).alias("last_day"),
            sum_or_zero("n_attempts", where=~col("is_covered")).alias("n_failed"),
        )
        .filter(col("first_day") <= col("last_day"))
        .select(
            "feed",
            "first_day",
            "last_day",
            (datediff("last_day", "first_day") + 1).cast("long").alias("n_days"),
            count_saturdays_between("first_day", "last_day").alias("n_saturdays"),
            "n_failed",
        )
    )


def fit_size_trend(log: DataFrame) -> DataFrame:
    """Fit a least-squares line to each feed's non-rejected sizes and forecast the next day's."""
    size = col("n_bytes")
    day = unix_date("arrival_date")
    slope = when(F.min(size) == F.max(size), 0.0).otherwise(regr_slope(size, day))
    return (
        _with_current_archive(log.filter(is_download_successful()))
        .filter(~_is_smaller_than_current())
        .groupBy("feed")
        .agg(
            count("*").alias("n_points"),
            slope.alias("bytes_per_day"),
            (F.max("arrival_date") + 1).alias("next_date"),
            (avg(size) + slope * (F.max(day) + 1 - avg(day))).alias("expected_bytes"),
            (F.min(day) < F.max(day)).alias("has_two_dates"),
        )
        .filter("has_two_dates")
        .drop("has_two_dates")
    )


def _with_current_archive(log: DataFrame) -> DataFrame:
    candidate = when(is_download_successful(), struct("n_bytes", *_LOG_ORDER, "digest"))
    return with_running_aggregates(
        log, ["feed"], _LOG_ORDER, current=preceding_max(candidate)
    )


def _is_smaller_than_current() -> Column:
    return coalesce(col("n_bytes") < col("current.n_bytes"), lit(False))
