"""Spark session setup, configuration and checkpointing of intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES_KEY = "spark.snapwatch.broadcastBytes"
HOT_GROUP_ROWS_KEY = "spark.snapwatch.hotGroupRows"
ARCHIVE_SLICE_BYTES_KEY = "spark.snapwatch.archiveSliceBytes"

_DEFAULT_LIMITS = {
    BROADCAST_BYTES_KEY: 64 << 20,
    HOT_GROUP_ROWS_KEY: 100_000,
    ARCHIVE_SLICE_BYTES_KEY: 4 << 20,
}
_MAX_CONCURRENT_STEPS = 8
_BYTES_PER_TASK = 64 << 20

Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create the Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("snapwatch").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_size_limit(spark: SparkSession, key: str) -> int:
    """Return the configured or default value of a `spark.snapwatch.*` size setting."""
    return int(spark.conf.get(key, None) or _DEFAULT_LIMITS[key])


def estimate_task_count(spark: SparkSession, n_bytes: int = 0) -> int:
    """Estimate the task count for work whose cost Spark cannot infer from the rows.

    For rows that reference files, the count scales with the total file size, `n_bytes`.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(
        int(shuffle_partitions or spark.sparkContext.defaultParallelism),
        n_bytes // _BYTES_PER_TASK,
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, from `spark.checkpoint.dir`.

    If none is configured, only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="snapwatch-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint `df` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return checkpoint(df.observe(observation, *metric_columns)), observation.get


def materialize_to_table(df: DataFrame, compression_level: int = 3) -> DataFrame:
    """Materialize `df` as Parquet. Prefer this to `checkpoint` for wide or large data and in loops.

    Parquet is compressed and supports column pruning. Its size statistics also come from its files,
    whereas a checkpoint inherits its plan's size estimate. Joins multiply these estimates, so in a
    loop they grow to millions of digits and stall the optimizer.
    """
    path = new_scratch_path(df.sparkSession, "step")
    writer = df.write.option("parquet.compression.codec.zstd.level", compression_level)
    writer.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently to improve executor utilization.

    Waits for all steps to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
