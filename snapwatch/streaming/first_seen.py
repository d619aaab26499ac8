"""Maintain the first-seen ledger from a stream of curated snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snapwatch.operators.ledger import to_ledger_rows, find_new_uploads
from snapwatch.schema import CHEM_RECORDS_SCHEMA, UPLOAD_LEDGER_SCHEMA
from snapwatch.sources.store import StoredTable
from snapwatch.streaming.inbox import read_inbox, start


class FirstSeenTracker:
    """Records when each upload first appears.

    The ledger is the stream's only state, so an upload never expires and is never emitted twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.ledger = StoredTable(spark, f"{path}/ledger", UPLOAD_LEDGER_SCHEMA)
        self._emitted = StoredTable(spark, f"{path}/sightings", UPLOAD_LEDGER_SCHEMA)

    def watch(self, inbox_dir: str, every: str | None = None) -> StreamingQuery:
        """Start a query that records new uploads from complete snapshots arriving in date order."""

        def process_batch(records_df: DataFrame, batch_label: str) -> None:
            new_uploads_df = find_new_uploads(records_df, self.ledger.read())
            self._emitted.append(to_ledger_rows(new_uploads_df), batch_label)
            self.ledger.append(self._emitted.read_label(batch_label), batch_label)

        return start(
            read_inbox(self.spark, inbox_dir, CHEM_RECORDS_SCHEMA),
            self.path,
            process_batch,
            every,
        )

    def sightings(self) -> DataFrame:
        """Return the uploads added by the stream, excluding the ledger's initial entries."""
        return self._emitted.read().select("upload_key", "num_records", "date_added")
