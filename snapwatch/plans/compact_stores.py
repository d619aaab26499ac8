"""Space-efficient storage formats for a snapshot series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import BooleanType, DateType, LongType

from snapwatch.operators.periods import (
    apply_differences,
    differences,
    extend_periods,
    initialize_periods,
)
from snapwatch.operators.series import SnapshotSeries, date_literal, split_into_batches
from snapwatch.schema import DATA_COLUMNS, schema_of
from snapwatch.session import checkpoint, default_settings
from snapwatch.sources.snapshot_store import SnapshotStore
from snapwatch.sources.store import StoredTable

# Limit the batch size: each date in a merge adds one counter per distinct row to the shuffle.
_DATES_PER_MERGE = 32
# Allowing more concurrent writers than `is_open` has values lets tasks skip the pre-write sort.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

_PERIODS_SCHEMA = schema_of(
    *DATA_COLUMNS,
    ("valid_from", DateType()),
    ("valid_to", DateType()),
    ("n_copies", LongType()),
    ("is_open", BooleanType()),
)
_DELTA_SCHEMA = schema_of(
    ("snapshot_date", DateType()), *DATA_COLUMNS, ("n_copies", LongType())
)


class RowVersionTable:
    """SCD Type 2 table that stores each row once per validity period.

    A merge writes the newly closed periods and all open ones. Closed periods are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(
            spark, path, _PERIODS_SCHEMA, partition_by=["is_open"]
        )

    def merge(self, series: SnapshotSeries) -> None:
        """Merge the snapshots dated after the last merged snapshot."""
        merged_dates = [date.fromisoformat(label) for label in self._table.labels()]
        for batch in split_into_batches(
            series.dates_after(max(merged_dates, default=None)), _DATES_PER_MERGE
        ):
            label = str(batch[-1])
            if self._table.current():
                open_periods = self._open_periods()
            else:
                open_periods = checkpoint(initialize_periods(series.on(batch[0])))
                batch = batch[1:]
            periods = extend_periods(open_periods, series.only(batch))
            with default_settings(self._table.spark, _CONCURRENT_WRITER_CONF):
                self._table.append(
                    periods.withColumn("is_open", isnull("valid_to")), label
                )

    def read(self) -> DataFrame:
        closed_periods = self._table.read().filter("NOT is_open").drop("is_open")
        return closed_periods.union(self._open_periods())

    def _open_periods(self) -> DataFrame:
        last_merge = self._table.read_editions(self._table.current()[-1:])
        return last_merge.filter("is_open").drop("is_open")


class SnapshotDeltaStore:
    """Stores the first snapshot in full and only the added and removed rows for each later date."""

    def __init__(self, spark: SparkSession, path: str):
        self.differences = SnapshotStore(spark, path, _DELTA_SCHEMA)

    def extend(self, series: SnapshotSeries) -> None:
        """Append the snapshots dated after the last stored snapshot."""
        if series.dates and not self.differences.dates():
            rows_with_counts = series.rows.withColumn("n_copies", lit(1).cast("long"))
            self.differences.put(rows_with_counts, series.dates[:1])
        stored = self.differences.read()
        if new_dates := series.dates_after(stored.latest):
            self.differences.put(
                differences(stored.rows, series.only(new_dates)), new_dates
            )

    def restore(self, as_of_date: date) -> DataFrame:
        """Reconstruct the latest snapshot as of `as_of_date`. Return no rows if there is none."""
        stored = self.differences.read()
        dates = [
            stored_date for stored_date in stored.dates if stored_date <= as_of_date
        ]
        rows = apply_differences(
            stored.only(dates[:1]).rows.drop("snapshot_date", "n_copies"),
            stored.only(dates[1:]).rows.drop("snapshot_date"),
        )
        return rows.select(
            date_literal(max(dates, default=None)).alias("snapshot_date"), "*"
        )
