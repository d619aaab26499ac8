"""Change feed of added, edited, removed and returned disclosures, built from a snapshot stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType

from snapwatch.operators.fingerprints import compute_fingerprints
from snapwatch.operators.series import SnapshotSeries, filter_keyed_rows
from snapwatch.operators.timeline import disclosure_window
from snapwatch.schema import DISCLOSURE_KEY, SNAPSHOT_ROWS_SCHEMA, schema_of
from snapwatch.session import checkpoint, run_concurrently
from snapwatch.sources.store import StoredTable
from snapwatch.streaming.inbox import read_inbox, start

_DATE_FIELD = ("snapshot_date", DateType())
_LAST_SEEN_SCHEMA = schema_of(
    _DATE_FIELD, *DISCLOSURE_KEY, ("n_rows", LongType()), "digest"
)
_CHANGES_SCHEMA = schema_of(
    _DATE_FIELD, *DISCLOSURE_KEY, "change", ("n_old", LongType()), ("n_new", LongType())
)


class DisclosureChangeFeed:
    """A change feed whose state is the processed dates and each disclosure's latest fingerprint."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.changes = StoredTable(spark, f"{path}/changes", _CHANGES_SCHEMA)
        self._last_seen = StoredTable(spark, f"{path}/last_seen", _LAST_SEEN_SCHEMA)
        self._dates = StoredTable(spark, f"{path}/dates", schema_of(_DATE_FIELD))

    def watch(self, inbox: str, every: str | None = None) -> StreamingQuery:
        """Start ingesting snapshots, which must arrive in the inbox complete and in date order.

        A partial snapshot would look like a mass removal, so move each one into the inbox as a
        single directory. The query fails on rows dated on or before the last processed date.
        """
        return start(
            read_inbox(self.spark, inbox, SNAPSHOT_ROWS_SCHEMA),
            self.path,
            self._process,
            every,
        )

    def _process(self, snapshots: DataFrame, label: str) -> None:
        processed_dates = sorted(
            day for (day,) in self._dates.read(before=label).collect()
        )
        # Any action on a micro-batch reads all its columns, so get the dates from its fingerprints.
        # Keep keyless rows until then, so that a snapshot with only keyless rows still counts.
        incoming = compute_fingerprints(snapshots, with_keyless=True).withColumn(
            "in_batch", lit(True)
        )
        last_seen = self._last_seen.read(before=label).withColumn(
            "in_batch", lit(False)
        )
        date_window = disclosure_window().orderBy("snapshot_date")
        lag_lead_cols = {
            "before": lag(struct("snapshot_date", "n_rows", "digest")).over(
                date_window
            ),
            "seen_next": lead("snapshot_date").over(date_window),
        }
        fingerprints = checkpoint(
            incoming.unionByName(last_seen).withColumns(lag_lead_cols)
        )
        batch = SnapshotSeries.of(fingerprints.filter("in_batch"))
        if processed_dates and batch.dates and batch.dates[0] <= processed_dates[-1]:
            raise ValueError(
                f"rows of {batch.dates[0]} came after the snapshot of {processed_dates[-1]}"
            )

        keyed_df = filter_keyed_rows(fingerprints)
        series = SnapshotSeries(keyed_df, (*processed_dates, *batch.dates))
        is_batch_date = col("snapshot_date").isin(*batch.dates)
        changes = _classify_changes(series.with_calendar(keyed_df)).filter(
            is_batch_date
        )
        run_concurrently(
            self.spark,
            lambda: self.changes.append(changes, label),
            lambda: self._last_seen.replace(
                keyed_df.filter(isnull("seen_next")), label
            ),
            lambda: self._dates.replace(series.calendar().coalesce(1), label),
        )


def _classify_changes(fingerprints: DataFrame) -> DataFrame:
    """Derive change events by comparing each fingerprint with the previous and next snapshots."""

    def build_change(
        date_col: str, change_type: Column, n_old: Column, n_new: Column
    ) -> Column:
        fields = {
            "snapshot_date": col(date_col),
            "change": change_type,
            "n_old": n_old,
            "n_new": n_new,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    n_rows = col("n_rows")
    zero = lit(0).cast("long")
    in_previous_snapshot = col("before.snapshot_date") == col("previous_date")
    current_change = (
        when(isnull("before"), "added")
        .when(~in_previous_snapshot, "returned")
        .when(col("before.digest") != col("digest"), "edited")
    )
    n_previous = when(in_previous_snapshot, col("before.n_rows")).otherwise(zero)
    removal = when(~col("seen_next").eqNullSafe(col("next_date")), "removed")
    candidate_changes = array(
        build_change("snapshot_date", current_change, n_previous, n_rows),
        build_change("next_date", removal, n_rows, zero),
    )
    return fingerprints.select(*DISCLOSURE_KEY, inline(candidate_changes)).filter(
        isnotnull("change")
    )
