"""The landing directory for delivery files, laid out as `feed=<feed>/<yyyy-MM-dd>.zip`.

Retries on the same day are stored next to the first attempt as `<yyyy-MM-dd>.attempt<n>.zip`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, sha2
from pyspark.sql.types import LongType

from snapwatch.functions.aggregates import sum_or_zero
from snapwatch.schema import ATTEMPT_SCHEMA, ATTEMPT_KEY, schema_of
from snapwatch.session import estimate_task_count
from snapwatch.sources import delivery_tasks
from snapwatch.sources.archives import with_attempt_number, run_task
from snapwatch.sources.files import Folder
from snapwatch.sources.tables import literal_table

ARCHIVE_METADATA_SCHEMA = schema_of(*ATTEMPT_SCHEMA, ("n_bytes", LongType()), "digest")


def save_archives(archives: DataFrame, path: str) -> int:
    """Save each archive unchanged from the executors and return the number of new files."""
    spark = archives.sparkSession
    saved_counts = run_task(
        _repartition_archives(archives),
        delivery_tasks.save_archives,
        schema_of(("n_saved", LongType())),
        root=Folder(spark, path).uri(),
    )
    return saved_counts.agg(sum_or_zero("n_saved")).first()[0]


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the attempt key, `n_bytes` and `path` of each file. Feeds are listed in parallel."""
    root = Folder(spark, path)
    feed_dirs = [(name,) for name in root.names(f"{delivery_tasks.FEED_PREFIX}*")]
    return run_task(
        literal_table(spark, schema_of("folder"), feed_dirs),
        delivery_tasks.list_archives,
        schema_of(*ATTEMPT_SCHEMA, ("n_bytes", LongType()), "path"),
        root=root.uri(),
    )


def describe_archives(archives: DataFrame) -> DataFrame:
    """Return the size and SHA-256 digest of each archive without unzipping it."""
    archives = _repartition_archives(archives)
    if "content" in archives.columns:
        n_bytes = octet_length("content").cast("long")
        return archives.select(*ATTEMPT_KEY, n_bytes, sha2("content", 256)).toDF(
            *ARCHIVE_METADATA_SCHEMA.names
        )
    return run_task(archives, delivery_tasks.hash_files, ARCHIVE_METADATA_SCHEMA)


def _repartition_archives(archives: DataFrame) -> DataFrame:
    """Repartition archives referenced by path. Archives with inline `content` are not shuffled."""
    archives = with_attempt_number(archives)
    if "content" in archives.columns:
        return archives.select(*ATTEMPT_KEY, "content")
    paths_df = archives.select(*ATTEMPT_KEY, "path", "n_bytes")
    return paths_df.repartition(
        estimate_task_count(archives.sparkSession), *ATTEMPT_KEY
    )
