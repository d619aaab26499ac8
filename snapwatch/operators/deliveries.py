"""Select inspected deliveries for auditing, pair them with a baseline and apply retention rules.

A feed delivers one archive per day, plus a few on retries, so windows partitioned by feed are
bounded by the number of days.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DateType, IntegerType, StringType

from snapwatch.functions.dates import SATURDAY
from snapwatch.operators.arrivals import is_retained, skip_reason
from snapwatch.operators.running import preceding_rows_window
from snapwatch.schema import ATTEMPT_KEY, DELIVERY_KEY, schema_of
from snapwatch.sources.archives import READABLE
from snapwatch.sources.landing import ARCHIVE_METADATA_SCHEMA

SCREENED_SCHEMA = schema_of(
    *ARCHIVE_METADATA_SCHEMA,
    "condition",
    ("columns", ArrayType(StringType())),
    "status",
    ("retained", BooleanType()),
    ("previous_date", DateType()),
    ("previous_attempt", IntegerType()),
    ("previous_columns", ArrayType(StringType())),
)


def screen(
    inspected: DataFrame,
    already_screened: DataFrame,
    order: Sequence[str] = ("arrival_date",),
    weekdays: Collection[int] = (SATURDAY,),
    force: bool = False,
) -> DataFrame:
    """Assign a status to newly `inspected` archives, sorted by `order` after `already_screened`.

    `status` is the first that applies: `late` if a later-dated archive arrived before it, `rejected`
    if it is smaller than the last accepted one, `unchanged` if it equals that one, `quarantined`
    if it is unreadable, and otherwise `accepted`. An accepted archive references the previously
    accepted one in `previous_date`, `previous_attempt` and `previous_columns`.
    """
    preceding_window = preceding_rows_window(
        ["feed"], ["is_pending", *order, "attempt"]
    )
    is_late = coalesce(
        col("arrival_date") < F.max("arrival_date").over(preceding_window), lit(False)
    )
    is_usable = (col("condition") == READABLE) & ~col("is_late")
    # Existing statuses are final: an already screened archive can be current only if accepted.
    is_candidate = when(col("is_pending"), is_usable).otherwise(is_accepted())
    size_sort_key = struct("n_bytes", "arrival_date", "attempt", "digest")
    current_archive = F.max(when(is_candidate, size_sort_key)).over(preceding_window)
    status = coalesce(
        col("status"),
        when(col("is_late"), "late"),
        skip_reason(),
        when(is_usable, "accepted").otherwise("quarantined"),
    )
    return (
        already_screened.withColumn("is_pending", lit(False))
        .unionByName(
            inspected.withColumn("is_pending", lit(True)), allowMissingColumns=True
        )
        .withColumn("is_late", is_late)
        .withColumn("current", current_archive)
        .withColumn("status", status)
        .withColumn("retained", is_retained(weekdays, force))
        .withColumns(_previous_delivery_columns(is_accepted(), preceding_window))
        .filter("is_pending")
        .select(*SCREENED_SCHEMA.names)
    )


def is_accepted() -> Column:
    return col("status") == "accepted"


def readable_pairs(inspected: DataFrame) -> DataFrame:
    """Pair each readable archive with its readable predecessor, dropping those without one.

    The predecessor is described by `previous_date`, `previous_attempt` and `previous_columns`.
    """
    preceding_window = preceding_rows_window(["feed"], ["arrival_date", "attempt"])
    paired = inspected.withColumns(
        _previous_delivery_columns(col("condition") == READABLE, preceding_window)
    )
    return paired.filter(isnotnull("previous_date"))


def latest_pairs(inspected: DataFrame) -> DataFrame:
    """Return the latest row of `readable_pairs` for each feed."""
    sort_key = struct("arrival_date", "attempt")
    is_last = sort_key == F.max(sort_key).over(Window.partitionBy("feed"))
    return (
        readable_pairs(inspected)
        .withColumn("is_last", is_last)
        .filter("is_last")
        .drop("is_last")
    )


def schema_drift(inspected: DataFrame) -> DataFrame:
    """Find columns that were `added` or `dropped` between consecutive readable archives."""
    added = array_except("columns", "previous_columns")
    dropped = array_except("previous_columns", "columns")
    change = when(array_contains("columns", col("column_name")), "added").otherwise(
        "dropped"
    )
    return (
        readable_pairs(inspected)
        .withColumn("column_name", explode(concat(added, dropped)))
        .select(*DELIVERY_KEY, "column_name", "previous_date", change.alias("change"))
    )


def find_late_arrivals(archives: DataFrame) -> DataFrame:
    """Return the feed and date of archives that landed after a later-dated one of the same feed."""
    later_dates_window = preceding_rows_window(["feed"], [desc("arrival_date")])
    is_late = (F.min("landed_at").over(later_dates_window) < col("landed_at")).alias(
        "is_late"
    )
    return archives.select(*DELIVERY_KEY, is_late).filter("is_late").drop("is_late")


def assign_archive_roles(screened: DataFrame) -> DataFrame:
    """Return archives to retain, one row per `role`: `current`, `previous`, `weekly` (one per day)."""
    recency_window = Window.partitionBy("feed").orderBy(
        desc("arrival_date"), desc("attempt")
    )
    recency_rank = when(is_accepted(), count_if(is_accepted()).over(recency_window))
    retained_attempt = when(col("retained"), col("attempt"))
    weekly_attempt = F.max(retained_attempt).over(Window.partitionBy(*DELIVERY_KEY))
    roles = array(
        when(col("age") == 1, "current").when(col("age") == 2, "previous"),
        when(col("attempt") == col("weekly"), "weekly"),
    )
    return screened.withColumns({"age": recency_rank, "weekly": weekly_attempt}).select(
        explode(array_compact(roles)).alias("role"), *ATTEMPT_KEY, "n_bytes", "digest"
    )


def _previous_delivery_columns(
    is_eligible: Column, preceding_window: WindowSpec
) -> dict[str, Column]:
    """For each eligible row, return the date, attempt and columns of the previous eligible row."""
    previous = F.max(
        when(is_eligible, struct("arrival_date", "attempt", "columns"))
    ).over(preceding_window)
    return {
        "previous_date": when(is_eligible, previous["arrival_date"]),
        "previous_attempt": when(is_eligible, previous["attempt"]),
        "previous_columns": when(is_eligible, previous["columns"]),
    }
