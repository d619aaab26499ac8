"""Validation and extraction of zipped CSV deliveries.

`archives` is always a DataFrame with one row per zip file. It has the key columns (by default
`feed`, `arrival_date` and optionally `attempt`) and either the bytes in `content` or a `path` and
`n_bytes`. A small inline archive is opened by the task that scans it. A large one is spilled once
to the checkpoint directory and split by size into ranges of members, which are distributed across
tasks. Archive bytes are therefore only shuffled when the small archives' total size is too low to
keep the executors busy.

An archive is only known to be readable once it has been read to the end. Archives therefore go
through a cheap inspection first, and only those that are readable and needed are unpacked.
"""

import posixpath
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    bool_or,
    col,
    collect_set,
    count,
    flatten,
    isnull,
    lit,
    octet_length,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from snapwatch.functions.text import string_array
from snapwatch.schema import (
    ATTEMPT_KEY,
    DATA_COLUMNS,
    MALFORMED_FIELD,
    OTHER_CELLS_FIELD,
    ROW_KEY,
    schema_of,
)
from snapwatch.session import (
    ARCHIVE_SLICE_BYTES_KEY,
    BROADCAST_BYTES_KEY,
    get_checkpoint_dir,
    get_size_limit,
    estimate_task_count,
)
from snapwatch.sources import delivery_tasks
from snapwatch.sources.files import Folder
from snapwatch.sources.tables import literal_table

READABLE = "ok"

_SPLIT_SCHEMA = schema_of(
    "path",
    *((name, LongType()) for name in ("n_bytes", "first_member", "stop_member")),
    ("with_digest", BooleanType()),
)


def run_task(
    rows: DataFrame, task: Callable, schema: StructType, **kwargs
) -> DataFrame:
    """Apply a function from `delivery_tasks` to each partition of `rows`."""
    return rows.mapInArrow(
        partial(task, schema=to_arrow_schema(schema), **kwargs), schema
    )


def with_attempt_number(archives: DataFrame) -> DataFrame:
    """Add an `attempt` column with the value 1 if the column is missing."""
    return (
        archives
        if "attempt" in archives.columns
        else archives.withColumn("attempt", lit(1))
    )


def inspect_archives(
    archives: DataFrame,
    keys: Sequence[str] = ATTEMPT_KEY,
    *,
    count_records: bool = False,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each archive's `n_bytes`, `digest`, `condition` and, if readable, content metadata.

    `condition` is the first match among `broken`, `bad_encoding`, `no_csv`, `missing_key` and `ok`.
    `columns` is the union of all members' header names and `n_members` is the member count.
    With `count_records`, the records are also parsed to compute `n_rows` and `n_malformed`.
    """
    archives = with_attempt_number(archives)
    schema = schema_of(
        *(archives.schema[key] for key in keys),
        ("n_bytes", LongType()),
        "digest",
        ("damaged", BooleanType()),
        ("undecodable", BooleanType()),
        ("header", ArrayType(StringType())),
        ("n_rows", LongType()),
        ("n_malformed", LongType()),
    )
    check_task = partial(
        delivery_tasks.check_archives, aliases=aliases or {}, count=count_records
    )
    check_results = _map_archive_members(archives, keys, check_task, schema)
    is_missing_key = F.size(array_except(string_array(ROW_KEY), "header")) > 0
    condition = (
        when(bool_or("damaged"), "broken")
        .when(bool_or("undecodable"), "bad_encoding")
        .when(count("header") == 0, "no_csv")
        .when(bool_or(is_missing_key), "missing_key")
        .otherwise(READABLE)
    )
    content_aggs = {
        "columns": sort_array(array_distinct(flatten(collect_set("header")))),
        "n_members": count("header"),
    }
    if count_records:
        content_aggs.update(n_rows=F.sum("n_rows"), n_malformed=F.sum("n_malformed"))
    return check_results.groupBy(*keys).agg(
        F.max("n_bytes").alias("n_bytes"),
        F.max("digest").alias("digest"),
        condition.alias("condition"),
        *(
            when(condition == READABLE, agg).alias(name)
            for name, agg in content_aggs.items()
        ),
    )


def unpack_archives(
    archives: DataFrame,
    keys: Sequence[str] = ATTEMPT_KEY,
    *,
    columns: Sequence[str] = DATA_COLUMNS,
    other_cells: bool = False,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Unpack archives known to be readable into one row per CSV record, with raw string values.

    Columns are matched by name in each member, and missing ones are null. A record with the wrong
    field count has its fields in the `malformed` array, which is null for valid records. With
    `other_cells`, a map column of that name holds the values of all remaining columns.
    """
    archives = with_attempt_number(archives)
    schema = schema_of(
        *(archives.schema[key] for key in keys),
        "raw_filename",
        *columns,
        *([OTHER_CELLS_FIELD] if other_cells else []),
        MALFORMED_FIELD,
    )
    unzip_task = partial(delivery_tasks.unzip_records, aliases=aliases or {})
    return _map_archive_members(archives, keys, unzip_task, schema)


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Filter out malformed records and drop the `malformed` column."""
    return records.where(isnull("malformed")).drop("malformed")


def load_archive_file(spark: SparkSession, path: str) -> DataFrame:
    """Return a single-row `archives` DataFrame for `path`, keyed by file name in `archive`."""
    parent, name = posixpath.split(path)
    folder = Folder(spark, parent or ".")
    row = (name, f"{folder.uri()}/{quote(name)}", folder.size(name))
    return literal_table(
        spark, schema_of("archive", "path", ("n_bytes", LongType())), [row]
    )


def read_archive(
    spark: SparkSession,
    path: str,
    *,
    all_columns: bool = False,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a zip file as a snapshot, keeping only known data columns unless `all_columns` is set.

    Raises ValueError if the archive is not readable.
    """
    archive = load_archive_file(spark, path)
    metadata = inspect_archives(archive, ["archive"], aliases=aliases).first()
    if metadata.condition != READABLE:
        raise ValueError(f"{path} is not a readable delivery: {metadata.condition}")
    columns = [name for name in DATA_COLUMNS if name in metadata.columns]
    if all_columns:
        columns += [
            name for name in metadata.columns if name not in (*columns, "raw_filename")
        ]
    records = unpack_archives(archive, ["archive"], columns=columns, aliases=aliases)
    return filter_valid_records(records).drop("archive")


def _map_archive_members(
    archives: DataFrame, keys: Sequence[str], task: Callable, schema: StructType
) -> DataFrame:
    """Run `task` directly on small inline archives and on size-based splits of all others."""
    spark = archives.sparkSession
    split_bytes = get_size_limit(spark, ARCHIVE_SLICE_BYTES_KEY)
    is_inline = "content" in archives.columns
    if is_inline:
        size = octet_length("content").cast("long")
        archives = archives.select(*keys, "content", size.alias("n_bytes"))
    else:
        archives = archives.select(*keys, "path", "n_bytes")
    is_small = (col("n_bytes") <= split_bytes) & lit(is_inline)
    to_split_df = archives.where(~is_small)
    size_aggs = (
        F.sum(when(predicate, col("n_bytes"))) for predicate in (is_small, ~is_small)
    )
    [(small_bytes, to_split_bytes)] = archives.select(*size_aggs).collect()

    small_results = literal_table(spark, schema)
    if small_bytes is not None:
        small_df = archives.where(is_small)
        # A table this small may be scanned by a single task, and is cheap to repartition.
        if small_bytes < get_size_limit(spark, BROADCAST_BYTES_KEY):
            small_df = small_df.repartition(estimate_task_count(spark), *keys)
        small_results = run_task(small_df, task, schema)
    if to_split_bytes is None:
        return small_results
    spill_dir = (
        f"{get_checkpoint_dir(spark)}/archives-{spark.sparkContext.applicationId}"
    )
    splits = run_task(
        (
            to_split_df
            if is_inline
            else to_split_df.repartition(estimate_task_count(spark), *keys)
        ),
        delivery_tasks.share_out,
        schema_of(*(archives.schema[key] for key in keys), *_SPLIT_SCHEMA),
        share_bytes=split_bytes,
        spill_root=Folder(spark, spill_dir).uri(),
    )
    repartitioned_splits = splits.repartition(
        estimate_task_count(spark, to_split_bytes), *keys, "stop_member"
    )
    return small_results.union(run_task(repartitioned_splits, task, schema))
