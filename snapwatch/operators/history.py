"""Query the cumulative history of change events. Duplicates left by reruns are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    row_number,
    substring,
)

from snapwatch.functions.dates import parse_iso_date
from snapwatch.functions.text import format_field_list, parse_field_list
from snapwatch.operators.ledger import first_seen_dates
from snapwatch.operators.series import filter_keyed_rows
from snapwatch.operators.skew import lookup
from snapwatch.schema import DISCLOSURE_KEY, EDIT, REMOVAL


def find_unrecorded_events(events: DataFrame, history: DataFrame) -> DataFrame:
    """Return distinct events not in `history`, using null-safe equality on the shared columns.

    Aggregates a tagged union instead of using an anti join, to deduplicate before the shuffle.
    """
    shared_columns = [name for name in history.columns if name in events.columns]
    return (
        events.select(*shared_columns, lit(False).alias("is_recorded"))
        .union(history.select(*shared_columns, lit(True)))
        .groupBy(*shared_columns)
        .agg(bool_or("is_recorded").alias("is_recorded"))
        .filter(~col("is_recorded"))
        .drop("is_recorded")
    )


def compacted(history: DataFrame) -> DataFrame:
    """Normalize the order of each field list and deduplicate the events."""
    normalized_fields = format_field_list(parse_field_list("fields_changed"))
    return history.withColumn("fields_changed", normalized_fields).distinct()


def field_change_frequency(history: DataFrame) -> DataFrame:
    """Count edit events and wells per month and field, with the share of that month's edit events."""
    # Append a null field to every event, so that the null group holds the monthly total.
    fields = array_append(parse_field_list("fields_changed"), lit(None).cast("string"))
    month_total = F.max("n_events").over(Window.partitionBy("month"))
    return (
        history.filter(
            (col("type_of_diff") == EDIT) & parse_iso_date("new_date").isNotNull()
        )
        .distinct()
        .withColumn("field", explode(fields))
        .groupBy(substring("new_date", 1, 7).alias("month"), "field")
        .agg(
            count("*").alias("n_events"), count_distinct("api_number").alias("n_wells")
        )
        .withColumn("share", col("n_events") / month_total)
        .filter(isnotnull("field"))
    )


def change_age_distribution(
    history: DataFrame, ledger: DataFrame, band_days: int = 30
) -> DataFrame:
    """Bucket events by days since the upload was first seen. `age_band` is null if unknown."""
    # Pre-aggregate to one row per upload, type and day before the join.
    daily_counts = (
        history.distinct()
        .groupBy("upload_key", "type_of_diff", parse_iso_date("new_date").alias("day"))
        .agg(count("*").alias("n_events"))
    )
    age_band = floor(datediff("day", "first_seen") / band_days)
    return (
        daily_counts.join(first_seen_dates(ledger), "upload_key", "left")
        .groupBy("type_of_diff", age_band.alias("age_band"))
        .agg(
            F.sum("n_events").alias("n_events"),
            count_distinct("upload_key").alias("n_uploads"),
        )
    )


def most_changed_wells(history: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` wells, ranked by the number of audits that detected a change in them."""
    sort_order = [desc("n_audits"), "api_number"]
    event_type = col("type_of_diff")
    top_wells = (
        history.filter(isnotnull("api_number"))
        .distinct()
        .groupBy("api_number")
        .agg(
            count_distinct("new_date").alias("n_audits"),
            count_if(event_type == REMOVAL).alias("n_removals"),
            count_if(event_type == EDIT).alias("n_edits"),
            F.min("new_date").alias("first_audit"),
            F.max("new_date").alias("last_audit"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
    )
    position = row_number().over(Window.orderBy(*sort_order)).cast("long")
    return top_wells.select(
        "api_number", position.alias("position"), *top_wells.columns[1:]
    )


def flag_disclosures(
    snapshot: DataFrame, ledger: DataFrame, history: DataFrame
) -> DataFrame:
    """Enrich each disclosure with its first-seen date and event statistics for its upload and well."""
    events = history.distinct()
    upload_stats = (
        events.unionByName(ledger, allowMissingColumns=True)
        .groupBy("upload_key")
        .agg(
            F.min("date_added").alias("date_added"),
            count("type_of_diff").alias("n_events"),
            bool_or(col("type_of_diff") == REMOVAL).alias("was_removed"),
            F.max("new_date").alias("last_event"),
        )
    )
    well_stats = events.groupBy("api_number").agg(count("*").alias("n_well_events"))
    flagged = filter_keyed_rows(snapshot).select(*DISCLOSURE_KEY).distinct()
    flagged = lookup(flagged, upload_stats, ["upload_key"], "left")
    flagged = lookup(flagged, well_stats, ["api_number"], "left")
    return flagged.fillna({"n_events": 0, "was_removed": False, "n_well_events": 0})
