"""Maintenance jobs for the stored change history."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DateType

from snapwatch.operators.comparison import Comparison
from snapwatch.operators.events import change_events
from snapwatch.operators.history import compacted, find_unrecorded_events
from snapwatch.operators.series import SnapshotSeries, split_into_batches
from snapwatch.schema import CHANGE_HISTORY_SCHEMA, EVENT_COLUMNS, schema_of
from snapwatch.session import checkpoint
from snapwatch.sources.csv_files import csv_write_options
from snapwatch.sources.files import Folder
from snapwatch.sources.store import EditionLog, StoredTable


def append_events(history: StoredTable, events: DataFrame) -> None:
    """Append any of the checkpointed `events` that are not already in the history.

    Duplicates must have the same `new_date`, so only history rows for the events' dates are read.
    """
    labels = [label for (label,) in events.select("new_date").distinct().collect()]
    if labels and history.current():
        existing_events = history.read().filter(col("new_date").isin(labels))
        events = checkpoint(find_unrecorded_events(events, existing_events))
        if events.isEmpty():
            return
    if labels:
        history.append(events)


def compact_history(history: StoredTable) -> None:
    """Compact the history. The old version remains current until the rewrite completes."""
    history.replace(compacted(history.read()))


def write_events(events: DataFrame, labels: Sequence[str], folder: Folder) -> None:
    """Write events as CSV to `events/date=<label>`, with a header-only file for empty labels."""
    writer = events.withColumn("date", col("new_date")).write.partitionBy("date")
    writer.options(**csv_write_options()).csv(f"{folder.path}/events")
    for label in labels:
        partition = f"events/{folder.partition_name('date', label)}"
        if not folder.has(partition):
            folder.write_text(
                f"{partition}/part-00000.csv", ",".join(events.columns) + "\n"
            )


def backfill_history(
    series: SnapshotSeries, store: str, dates_per_batch: int = 32
) -> DataFrame:
    """Audit every snapshot against the previous one, and return the stored history.

    All dates in a batch are audited in the same Spark jobs and marked finished as the last step.
    A restart processes only unfinished dates, and appending their events is idempotent.
    """
    spark = series.rows.sparkSession
    history = StoredTable(spark, f"{store}/history", CHANGE_HISTORY_SCHEMA)
    progress_table = StoredTable(
        spark, f"{store}/finished", schema_of(("snapshot_date", DateType()))
    )
    finished_dates = {day for (day,) in progress_table.read().collect()}
    previous_dates = dict(zip(series.dates[1:], series.dates))

    for batch in split_into_batches(
        [day for day in previous_dates if day not in finished_dates], dates_per_batch
    ):
        in_batch = col("snapshot_date").isin(*batch)
        batch_series = series.only(
            sorted({*batch, *(previous_dates[day] for day in batch)})
        )
        comparison = Comparison.consecutive(batch_series)
        comparison = replace(comparison, rows=comparison.rows.filter(in_batch))
        events = checkpoint(change_events(comparison).select(*EVENT_COLUMNS))
        with EditionLog(spark, f"{store}/audits").begin(
            f"backfill-{batch[-1]}"
        ) as folder:
            write_events(events, [str(day) for day in batch], folder)
        append_events(history, events)
        progress_table.append(batch_series.calendar().filter(in_batch).coalesce(1))
    return history.read()
