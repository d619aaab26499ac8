"""Streaming jobs. Each replays a full stored table, with a stop and restart partway through."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, unix_micros

from snapwatch.plans.daily import FeedStore
from snapwatch.session import new_scratch_path
from snapwatch.sources.tables import read_table
from snapwatch.streaming.change_feed import watch_archives
from snapwatch.streaming.disclosure_feed import DisclosureChangeFeed
from snapwatch.streaming.feed_state import FeedStatus
from snapwatch.streaming.first_seen import FirstSeenTracker
from snapwatch.streaming.inbox import replay
from snapwatch.streaming.weekly_counts import WeeklyCounts


def stream_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit archives in the order they landed and return the change events."""
    store = FeedStore(spark, new_scratch_path(spark, "change_feed"))
    archives = read_table(spark, data_dir, "landed_archives")
    replay(archives, unix_micros("landed_at"), partial(watch_archives, store=store))
    return store.history.read().drop("attempt")


def stream_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream curated snapshots and emit each upload missing from the ledger once."""
    job = FirstSeenTracker(spark, new_scratch_path(spark, "first_seen"))
    job.ledger.start_from(read_table(spark, data_dir, "upload_ledger"))
    replay(
        read_table(spark, data_dir, "chem_records"),
        unix_date("snapshot_date"),
        job.watch,
    )
    return job.sightings()


def stream_feed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one status row per feed from download attempts, processed in log order."""
    job = FeedStatus(spark, new_scratch_path(spark, "feed_state"))
    replay(read_table(spark, data_dir, "arrival_log"), col("arrival_id"), job.watch)
    return job.read()


def stream_disclosure_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added, edited, removed and returned disclosures in a stream of full snapshots."""
    job = DisclosureChangeFeed(spark, new_scratch_path(spark, "disclosure_feed"))
    replay(
        read_table(spark, data_dir, "snapshot_rows"),
        unix_date("snapshot_date"),
        job.watch,
    )
    return job.changes.read()


def stream_weekly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct change events per week from an out-of-order stream."""
    job = WeeklyCounts(spark, new_scratch_path(spark, "weekly_counts"))
    replay(read_table(spark, data_dir, "change_history"), F.hash("new_date"), job.watch)
    return job.counts.read()
