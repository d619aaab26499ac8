"""Snapshot maintenance and retention, and archiving of removed rows that expiry would lose."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    inline,
    struct,
    when,
)
from pyspark.sql.types import DateType

from snapwatch.functions.dates import SATURDAY
from snapwatch.operators.quality import has_missing_key, check_key_integrity
from snapwatch.operators.series import SnapshotSeries, date_literal, with_row_hash
from snapwatch.operators.skew import LookupTable, lookup
from snapwatch.operators.timeline import find_removed_disclosures, get_last_appearances
from snapwatch.schema import DATA_COLUMNS, DISCLOSURE_KEY, schema_of
from snapwatch.session import checkpoint
from snapwatch.sources.snapshot_store import SnapshotStore
from snapwatch.sources.store import StoredTable

_VAULT_SCHEMA = schema_of(
    *DATA_COLUMNS, "raw_filename", ("last_seen", DateType()), ("removed_on", DateType())
)


def get_current_and_previous(store: SnapshotStore) -> DataFrame:
    """Return the `role`, date and row count of the two latest stored snapshots."""
    series = store.read()
    is_latest = col("snapshot_date") == date_literal(series.latest)
    role = when(is_latest, "current").otherwise("previous").alias("role")
    rows = series.only(series.dates[-2:]).rows
    return rows.groupBy(role, "snapshot_date").agg(count("*").alias("n_rows"))


def check_keys(series: SnapshotSeries, quarantine: SnapshotStore) -> DataFrame:
    """Quarantine rows with missing keys and return key integrity metrics for each snapshot."""
    quarantine.put(series.rows.filter(has_missing_key()), series.dates)
    return check_key_integrity(series.rows)


def expire_snapshots(
    store: SnapshotStore, weekdays: Collection[int] = (SATURDAY,), n_latest: int = 2
) -> DataFrame:
    """Expire all but the weekly and latest snapshots and return a retention report per date.

    `n_rows_lost` counts a date's distinct rows that appear in no retained snapshot. It is computed
    from row hashes only, before any snapshot is expired.
    """
    series = store.read()
    latest_dates = series.dates[::-1][:n_latest]
    retained_dates = [
        day for day in series.dates if day.weekday() in weekdays or day in latest_dates
    ]
    is_retained = col("snapshot_date").isin(retained_dates)
    report = checkpoint(
        with_row_hash(series.rows)
        .groupBy("row_hash", "snapshot_date")
        .agg(count("*").alias("n_copies"))
        .groupBy("row_hash")
        .agg(
            bool_or(is_retained).alias("survives"),
            collect_list(struct("snapshot_date", "n_copies")).alias("dates"),
        )
        .select("survives", inline("dates"))
        .groupBy("snapshot_date", is_retained.alias("kept"))
        .agg(
            F.sum("n_copies").alias("n_rows"),
            count_if(~col("survives")).alias("n_rows_lost"),
        )
    )
    store.expire(day for day in series.dates if day not in retained_dates)
    return report


class RemovedRowsVault(StoredTable):
    """Append-only table of removed disclosures' last published rows, by removal date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _VAULT_SCHEMA, partition_by=["removed_on"])

    def preserve(self, series: SnapshotSeries) -> DataFrame:
        """Append new removals from `series` and return the rows of all disclosures still removed.

        Rows stored by earlier runs are returned even if their snapshots have since expired,
        unless their disclosure has reappeared.
        """
        join_keys = [*DISCLOSURE_KEY, "last_seen"]
        earlier_editions = self.current()
        existing_keys = self.read().select(*join_keys).distinct()
        new_removals = LookupTable(
            series.with_calendar(find_removed_disclosures(series))
            .select(*DISCLOSURE_KEY, "snapshot_date", "next_date")
            .toDF(*join_keys, "removed_on")
            .join(existing_keys, join_keys, "left_anti"),
            join_keys,
        )
        if new_removals.n_rows:
            rows = series.rows.withColumnRenamed("snapshot_date", "last_seen")
            self.append(
                new_removals.join(rows, rescan=True).hint("rebalance", "removed_on")
            )
        if not earlier_editions:
            return self.read()

        last_appearances = existing_keys.join(
            get_last_appearances(series), list(DISCLOSURE_KEY)
        )
        reappeared = last_appearances.filter("snapshot_date > last_seen")
        still_removed = lookup(
            self.read(), reappeared, join_keys, "left_anti", rescan=True
        )
        return still_removed.select(*self.schema.names)
