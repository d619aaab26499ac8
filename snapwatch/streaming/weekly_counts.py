"""Weekly counts of silent removals and edits, updated incrementally as events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType

from snapwatch.functions.dates import parse_iso_date, week_ending
from snapwatch.functions.hashing import row_hash
from snapwatch.schema import CHANGE_HISTORY_SCHEMA, EVENT_COLUMNS, schema_of
from snapwatch.session import default_settings, estimate_task_count
from snapwatch.sources.store import StoredTable
from snapwatch.streaming.inbox import read_inbox, start

_COUNTS_SCHEMA = schema_of(
    ("week_ending", DateType()),
    "type_of_diff",
    ("n_events", LongType()),
    ("last_date", DateType()),
)
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def compute_weekly_counts(events_df: DataFrame) -> DataFrame:
    """Count distinct events per week and type in a streaming or batch DataFrame.

    A rerun can produce duplicate events at any time, so there is no watermark. To limit state
    size, events are deduplicated on their 128-bit hash.
    """
    day = parse_iso_date("new_date").alias("day")
    return (
        events_df.select(day, "type_of_diff", row_hash(EVENT_COLUMNS).alias("event"))
        .filter(isnotnull("day"))
        .dropDuplicates(["event"])
        .groupBy(week_ending("day").alias("week_ending"), "type_of_diff")
        .agg(count("*").alias("n_events"), F.max("day").alias("last_date"))
    )


class WeeklyCounts:
    """Persists the result of `compute_weekly_counts` over all events received in an inbox."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.counts = StoredTable(spark, f"{path}/counts", _COUNTS_SCHEMA)

    def watch(self, inbox_dir: str, every: str | None = None) -> StreamingQuery:
        """Start a query that counts events arriving in any order.

        State grows without bound, so the state store defaults to RocksDB.
        """
        counts_df = compute_weekly_counts(
            read_inbox(self.spark, inbox_dir, CHANGE_HISTORY_SCHEMA)
        )
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(estimate_task_count(self.spark))
        }
        with default_settings(
            self.spark, {**_ROCKSDB_STATE_STORE_CONF, **shuffle_conf}
        ):
            return start(
                counts_df, self.path, self.counts.replace, every, output_mode="complete"
            )
