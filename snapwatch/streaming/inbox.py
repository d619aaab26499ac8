"""Helpers for running streaming jobs on Parquet files that arrive in an inbox directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from snapwatch.session import new_scratch_path


def read_inbox(spark: SparkSession, inbox_dir: str, schema: StructType) -> DataFrame:
    """Stream each inbox file once. A micro-batch includes all files that are new when it starts."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox_dir)
    )


def start(
    stream_df: DataFrame,
    store: str,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its label, checkpointing under `store`.

    An interrupted batch is retried with the same label, so writes to stored tables under that
    label happen exactly once. The query stops after processing all available files, unless `every`
    sets a trigger interval such as `10 minutes`.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
        )
        .option("checkpointLocation", f"{store}/progress")
        .trigger(**trigger)
        .start()
    )


def replay(
    df: DataFrame,
    order_col: Column,
    start_query: Callable[[str], StreamingQuery],
    n_waves: int = 2,
) -> None:
    """Replay a stored table through a streaming job, ordered by the integer column `order_col`.

    Rows are written to a new inbox in up to `n_waves` chunks covering equal ranges of `order_col`.
    `start_query` runs the job on that inbox after each chunk, so every run after the first is a
    restart.
    """
    inbox_dir = new_scratch_path(df.sparkSession, "inbox")
    min_value, max_value = df.agg(F.min(order_col), F.max(order_col)).first()
    if min_value is None:
        return
    range_width = (max_value - min_value) // n_waves + 1
    for lower_bound in range(min_value, max_value + 1, range_width):
        chunk_df = df.filter(
            order_col.between(
                lower_bound, min(lower_bound + range_width - 1, max_value)
            )
        )
        chunk_df.write.mode("append").parquet(inbox_dir)
        start_query(inbox_dir).awaitTermination()
