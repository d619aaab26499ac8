"""Per-feed status table, updated incrementally from the log of download attempts.

The status table is the stream's state. Each feed's stored row is unioned with the micro-batch and
ordered before its first attempt. Outcomes are then derived from running maxima, so a high-volume
feed can be spread across many tasks.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType

from snapwatch.operators.arrivals import skip_reason, is_download_successful
from snapwatch.operators.running import (
    RunningAggregate,
    preceding_max,
    with_running_aggregates,
)
from snapwatch.operators.skew import LookupTable
from snapwatch.schema import ARRIVAL_LOG_SCHEMA, schema_of
from snapwatch.session import checkpoint, checkpoint_with_metrics
from snapwatch.sources.store import StoredTable
from snapwatch.streaming.inbox import read_inbox, start

_OUTCOMES = ("failed", "late", "rejected", "unchanged", "accepted")
_CURRENT_COLUMN_MAP = {
    "current_arrival_id": "arrival_id",
    "current_bytes": "n_bytes",
    "current_digest": "digest",
}
_STATUS_SCHEMA = schema_of(
    "feed",
    *((f"n_{outcome}", LongType()) for outcome in _OUTCOMES),
    ("current_arrival_id", LongType()),
    ("current_bytes", LongType()),
    "current_digest",
    ("latest_date", DateType()),
)


class FeedStatus:
    """Tracks each feed's attempt counts by outcome and its last accepted download."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._table = StoredTable(spark, f"{path}/status", _STATUS_SCHEMA)

    def watch(self, inbox_dir: str, every: str | None = None) -> StreamingQuery:
        """Start a query that classifies download attempts arriving in `arrival_id` order."""

        def process_batch(attempts_df: DataFrame, batch_label: str) -> None:
            self._table.replace(
                update_status(self._table.read(before=batch_label), attempts_df),
                batch_label,
            )

        return start(
            read_inbox(self.spark, inbox_dir, ARRIVAL_LOG_SCHEMA),
            self.path,
            process_batch,
            every,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("latest_date")


def update_status(status_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
    """Return the status table updated with a batch of new attempts."""
    state_df = status_df.withColumnsRenamed(
        {**_CURRENT_COLUMN_MAP, "latest_date": "arrival_date"}
    )
    df = attempts_df.withColumn("is_attempt", lit(True)).unionByName(
        state_df.withColumn("is_attempt", lit(False)), allowMissingColumns=True
    )
    success_date = when(is_download_successful(), col("arrival_date"))
    df = _with_running_aggregates(df, latest_date=preceding_max(success_date))
    exclusion_reason = when(~is_download_successful(), "failed").when(
        success_date < col("latest_date"), "late"
    )
    classified_df = _with_outcome(
        checkpoint(df.withColumn("excluded", exclusion_reason))
    )

    outcome = col("outcome")
    outcome_counts = (
        (
            zeroifnull(F.max(f"n_{name}"))
            + count_if(col("is_attempt") & (outcome == name))
        )
        for name in _OUTCOMES
    )
    last_accepted = F.max(
        when(outcome == "accepted", struct(*_CURRENT_COLUMN_MAP.values()))
    )
    return (
        classified_df.groupBy("feed")
        .agg(
            *outcome_counts,
            *(last_accepted[name] for name in _CURRENT_COLUMN_MAP.values()),
            F.max(success_date),
        )
        .toDF(*_STATUS_SCHEMA.names)
    )


def _with_running_aggregates(
    df: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    return with_running_aggregates(
        df, ["feed"], ["is_attempt", "arrival_id"], **aggregates
    )


def _with_outcome(df: DataFrame) -> DataFrame:
    """Add the `outcome` column in at most two passes.

    The current download is normally the largest preceding one, with ties going to the latest, so
    a running maximum finds it. The exception is a row logged with the current digest but a larger
    size: it counts as unchanged and must not raise the size threshold. Only feeds with such a row
    are reprocessed, sequentially and with constant state.
    """
    is_eligible = isnull("excluded")
    candidate = when(
        is_eligible, struct("n_bytes", "is_attempt", "arrival_id", "digest")
    )
    outcome = coalesce("excluded", skip_reason(), lit("accepted"))
    has_inflated_size = expr("outcome = 'unchanged' AND n_bytes > current.n_bytes")
    df, metrics = checkpoint_with_metrics(
        _with_running_aggregates(df, current=preceding_max(candidate)).withColumn(
            "outcome", outcome
        ),
        n_inflated=count_if(has_inflated_size),
    )
    if not metrics["n_inflated"]:
        return df
    affected_feeds_df = (
        df.filter(has_inflated_size)
        .select("feed", lit(True).alias("unsettled"))
        .distinct()
    )
    df = LookupTable(affected_feeds_df, ["feed"]).join(
        df.drop("current"), "left", rescan=True
    )
    needs_reprocessing = isnotnull("unsettled") & is_eligible
    reprocess_df = df.filter(needs_reprocessing).repartition("feed")
    reprocess_df = reprocess_df.sortWithinPartitions("feed", "is_attempt", "arrival_id")
    return df.filter(~needs_reprocessing).union(
        reprocess_df.mapInArrow(_screen_in_order, df.schema)
    )


def _screen_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        outcomes = []
        for row in batch.select(["feed", "n_bytes", "digest"]).to_pylist():
            has_current = current is not None and current["feed"] == row["feed"]
            if has_current and row["n_bytes"] < current["n_bytes"]:
                outcomes.append("rejected")
            elif has_current and row["digest"] == current["digest"]:
                outcomes.append("unchanged")
            else:
                outcomes.append("accepted")
                current = row
        outcome_index = batch.schema.get_field_index("outcome")
        yield batch.set_column(
            outcome_index, batch.field(outcome_index), pa.array(outcomes, pa.string())
        )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
