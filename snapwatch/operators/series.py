"""Helpers for a table of full snapshots, each identified by `snapshot_date`."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import BooleanType, DateType, IntegerType

from snapwatch.functions.hashing import row_hash
from snapwatch.schema import DISCLOSURE_KEY, PROVENANCE_COLUMNS, schema_of
from snapwatch.sources.tables import literal_table

_CALENDAR_SCHEMA = schema_of(
    ("snapshot_date", DateType()),
    ("snapshot_no", IntegerType()),
    ("previous_date", DateType()),
    ("next_date", DateType()),
)
_SIDES_SCHEMA = schema_of(
    ("own_date", DateType()), ("snapshot_date", DateType()), ("is_new", BooleanType())
)


def filter_keyed_rows(rows: DataFrame) -> DataFrame:
    """Keep rows with a complete disclosure key, i.e. a non-null API number and upload key."""
    return rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in DISCLOSURE_KEY))


def data_columns(rows: DataFrame) -> tuple[str, ...]:
    """Return the non-provenance column names in schema order."""
    return tuple(name for name in rows.columns if name not in PROVENANCE_COLUMNS)


def with_row_hash(rows: DataFrame) -> DataFrame:
    """Add a `row_hash` column computed from all data columns."""
    return rows.withColumn("row_hash", row_hash(data_columns(rows)))


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a null of date type if `day` is None."""
    return expr(f"DATE '{day}'" if day else "date(NULL)")


def split_into_batches(items: Sequence, size: int) -> list[Sequence]:
    """Split `items` into consecutive batches of at most `size` elements."""
    return [items[start : start + size] for start in range(0, len(items), size)]


@dataclass(frozen=True)
class SnapshotSeries:
    """Snapshot rows and their sorted dates. At most one date per day keeps `dates` small."""

    rows: DataFrame
    dates: tuple[date, ...]

    @classmethod
    def of(cls, rows: DataFrame) -> "SnapshotSeries":
        """Build a series from `rows`, scanning only `snapshot_date` to collect the dates."""
        date_rows = rows.select("snapshot_date").distinct().collect()
        return cls(rows, tuple(sorted(day for (day,) in date_rows)))

    @property
    def latest(self) -> date | None:
        return self.dates[-1] if self.dates else None

    @property
    def previous(self) -> date | None:
        return self.dates[-2] if len(self.dates) > 1 else None

    def dates_after(self, day: date | None) -> list[date]:
        """Return the snapshot dates after `day`, or all dates if `day` is None."""
        return [
            snapshot_date
            for snapshot_date in self.dates
            if day is None or snapshot_date > day
        ]

    def on(self, day: date | None) -> DataFrame:
        """Return the snapshot for `day`, or an empty DataFrame if `day` is None."""
        return self.rows.filter(col("snapshot_date") == date_literal(day))

    def current(self) -> DataFrame:
        """Return the latest snapshot."""
        return self.on(self.latest)

    def only(self, dates: Sequence[date]) -> "SnapshotSeries":
        """Return the series filtered to the given dates."""
        return SnapshotSeries(
            self.rows.filter(col("snapshot_date").isin(*dates)), tuple(dates)
        )

    def calendar(self) -> DataFrame:
        """Return one row per date with zero-based `snapshot_no`, `previous_date` and `next_date`."""
        padded_dates = (None, *self.dates, None)
        calendar_rows = (
            (day, i, padded_dates[i], padded_dates[i + 2])
            for i, day in enumerate(self.dates)
        )
        return literal_table(self.rows.sparkSession, _CALENDAR_SCHEMA, calendar_rows)

    def with_calendar(self, rows: DataFrame) -> DataFrame:
        """Add the calendar columns, using a broadcast join on `snapshot_date` to avoid a shuffle."""
        return rows.join(broadcast(self.calendar()), "snapshot_date")

    def in_pairs(self, rows: DataFrame) -> DataFrame:
        """Assign each row to the new side of its own date and the old side of the next date.

        `snapshot_date` becomes the later date of the pair, and `is_new` indicates the side.
        """
        new_side = [(day, day, True) for day in self.dates]
        old_side = [(day, next_date, False) for day, next_date in pairwise(self.dates)]
        side_mapping = literal_table(
            rows.sparkSession, _SIDES_SCHEMA, new_side + old_side
        )
        return (
            rows.withColumnRenamed("snapshot_date", "own_date")
            .join(broadcast(side_mapping), "own_date")
            .drop("own_date")
        )
