"""Skew-tolerant joins, aggregations and row replication.

The registry's placeholder well, a very large disclosure or a heavily duplicated row would each send
all their rows to a single task. Adaptive query execution (AQE) cannot split a skewed join when one
side is aggregated on the join key or when a later step reuses its partitioning, so these helpers
detect hot keys explicitly.
"""

from collections.abc import Sequence
from math import ceil, inf, sqrt

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import LongType

from snapwatch.functions.text import quoted
from snapwatch.schema import schema_of
from snapwatch.session import (
    BROADCAST_BYTES_KEY,
    HOT_GROUP_ROWS_KEY,
    checkpoint,
    checkpoint_with_metrics,
    get_size_limit,
    estimate_task_count,
)
from snapwatch.sources.tables import literal_table

# Keys outside the top 10,000 each hold under 0.01% of the rows and get no skew handling.
_MAX_HOT_KEYS = 10_000
_CELL_OVERHEAD_BYTES = 16
_TILES_PER_TASK = 8
# With up to 200 partitions, a task streams shuffle output to disk; with more, it sorts in memory.
# So for wide rows, the partition count stays at 200 until partitions reach their maximum size.
_STREAMED_PARTITIONS = 200
_WIDE_ROWS_PER_TASK = 100_000
_MAX_WIDE_ROWS_PER_TASK = 500_000


def build_hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate matching keys with too many rows for one task, or None if there are none.

    Keys are identified by a 64-bit hash. A hash collision only routes a non-skewed key through the
    hot-key path and does not affect the result.
    """
    return _build_key_filter(_collect_hot_keys(_count_rows_by_key(rows, keys)), keys)


class LookupTable:
    """A checkpointed lookup table with one or two rows per key, for joins against skewed data.

    If its estimated size is within the broadcast limit, it is broadcast to avoid a shuffle.
    Otherwise, hot keys use a broadcast join and the remaining keys use a sort-merge join.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        column_size_exprs = (
            f"{_CELL_OVERHEAD_BYTES}L + coalesce(octet_length(string({quoted(name)})), 0)"
            for name in table.columns
        )
        self.table, metrics = checkpoint_with_metrics(
            table,
            n_rows=F.count("*"),
            n_bytes=expr(f"coalesce(sum({' + '.join(column_size_exprs)}), 0)"),
        )
        self.n_rows = metrics["n_rows"]
        self.is_small = metrics["n_bytes"] <= get_size_limit(
            table.sparkSession, BROADCAST_BYTES_KEY
        )

    def join(
        self, rows: DataFrame, how: str = "inner", *, rescan: bool = False
    ) -> DataFrame:
        """Join `rows` to the table. `how` is `inner`, `left`, `left_semi` or `left_anti`.

        If the table is too large to broadcast, `rows` is scanned more than once and is checkpointed
        first. Set `rescan` to skip the checkpoint when `rows` is read directly from storage.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), self.keys, how)
        rows = rows if rescan else checkpoint(rows)
        is_hot = build_hot_key_condition(rows, self.keys)
        if is_hot is None:
            return rows.join(self.table.hint("merge"), self.keys, how)
        non_skewed = rows.filter(~is_hot).join(self.table.hint("merge"), self.keys, how)
        skewed = rows.filter(is_hot).join(
            broadcast(self.table.filter(is_hot)), self.keys, how
        )
        return non_skewed.unionByName(skewed)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    rescan: bool = False,
) -> DataFrame:
    """Join potentially skewed `rows` to `table` through a single-use `LookupTable`."""
    return LookupTable(table, keys).join(rows, how, rescan=rescan)


class KeyPartitioner:
    """Partition wide rows by key, using statistics from one scan of the key columns.

    `n_tasks` is based on the row count, because Spark would use the compressed size, which greatly
    underestimates memory usage. `hot` is a predicate like that of `build_hot_key_condition`.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        spark = rows.sparkSession
        hot_hash_sql = f"if(weight > {get_size_limit(spark, HOT_GROUP_ROWS_KEY)}, key_hash, NULL) AS key_hash"
        key_stats = (
            _count_rows_by_key(rows, keys)
            .groupBy(expr(hot_hash_sql))
            .agg(F.sum("weight").alias("weight"))
            .orderBy(isnotnull("key_hash"), desc("weight"))
            .take(_MAX_HOT_KEYS + 1)
        )
        n_rows = sum(row.weight for row in key_stats)
        self.keys = list(keys)
        self.hot = _build_key_filter(
            [row for row in key_stats if row.key_hash is not None], keys
        )
        self.n_tasks = max(
            estimate_task_count(spark),
            min(ceil(n_rows / _WIDE_ROWS_PER_TASK), _STREAMED_PARTITIONS),
            ceil(n_rows / _MAX_WIDE_ROWS_PER_TASK),
        )

    def light(self, rows: DataFrame) -> DataFrame:
        """Filter out hot keys and repartition the remaining rows by key."""
        rows = rows if self.hot is None else rows.filter(~self.hot)
        return rows.repartition(self.n_tasks, *self.keys)


def group_wide_rows(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `rows.groupBy(*columns).agg(*aggregates)` for wide rows with few duplicates.

    Map-side partial aggregation would hold each task's input in memory while barely reducing it.
    Instead, rows are first repartitioned by `keys`, a subset of `columns`: rows with the same key
    are similar and compress well together. Hot-key rows, including exact duplicates, are salted
    across partitions and merged in a second shuffle. `rows` is scanned more than once, so it should
    be read directly from storage.
    """
    partitioner = KeyPartitioner(rows, keys)
    aggregated = partitioner.light(rows).groupBy(*columns).agg(*aggregates)
    if partitioner.hot is None:
        return aggregated
    skewed = rows.filter(partitioner.hot).repartition(
        partitioner.n_tasks, *columns, spark_partition_id()
    )
    return aggregated.union(skewed.groupBy(*columns).agg(*aggregates))


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_key_rows: float = inf
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys on both sides.

    Each hot key's output is split into a grid of tiles, one per pair of salt values, distributed
    across tasks. Both inputs are scanned twice, so they should be checkpointed. `max_key_rows` is a
    known upper bound on rows per key on either side; if it rules out hot keys, the extra scan is
    skipped.
    """
    spark = left.sparkSession
    if (max_key_rows + 1) ** 2 <= get_size_limit(spark, HOT_GROUP_ROWS_KEY):
        return left.join(right, list(keys))
    key_hash_expr = f"{_key_hash_sql(keys)} AS key_hash"
    key_stats = (
        left.selectExpr(key_hash_expr, "1D AS n_left", "0D AS n_right")
        .union(right.selectExpr(key_hash_expr, "0D", "1D"))
        .groupBy("key_hash")
        .agg(expr("sum(n_left) AS n_left"), expr("sum(n_right) AS n_right"))
        .selectExpr("*", "(n_left + 1) * (n_right + 1) AS weight")
    )
    tile_grids = [
        (key.key_hash, *_compute_tile_grid(spark, key))
        for key in _collect_hot_keys(key_stats)
    ]
    if not tile_grids:
        return left.join(right, list(keys))

    salt_columns = ["left_strip", "right_strip"]
    schema = schema_of(*((name, LongType()) for name in ("key_hash", *salt_columns)))
    salt_counts = broadcast(literal_table(spark, schema, tile_grids))

    def salt_and_replicate(
        df: DataFrame, salt_column: str, other_salt_column: str
    ) -> DataFrame:
        """Assign each row one salt and replicate it for every salt value of the other side."""
        return (
            df.selectExpr("*", key_hash_expr)
            .join(salt_counts, "key_hash", "left")
            .fillna(1, salt_columns)
            .withColumn(salt_column, pmod(xxhash64(*df.columns), salt_column))
            .withColumn(
                other_salt_column, explode(sequence(lit(0), col(other_salt_column) - 1))
            )
            .drop("key_hash")
            .repartition(estimate_task_count(spark), *keys, *salt_columns)
        )

    salted_right = salt_and_replicate(right, *reversed(salt_columns)).hint("merge")
    return (
        salt_and_replicate(left, *salt_columns)
        .join(salted_right, [*keys, *salt_columns])
        .drop(*salt_columns)
    )


def replicate_rows(rows: DataFrame, count: str) -> DataFrame:
    """Repeat each row the number of times given by the `count` column, then drop that column.

    Rows with very large counts are first split into chunks that are distributed across tasks.
    """
    spark = rows.sparkSession
    chunk_size = get_size_limit(spark, HOT_GROUP_ROWS_KEY)
    n_copies = col(count)
    chunks = (
        rows.filter(n_copies > chunk_size)
        .withColumn("offset", explode(sequence(lit(0), n_copies - 1, lit(chunk_size))))
        .repartition(estimate_task_count(spark), *rows.columns, "offset")
        .withColumn(count, least(n_copies - col("offset"), lit(chunk_size)))
        .drop("offset")
    )
    return (
        rows.filter(n_copies.between(1, chunk_size))
        .unionByName(chunks)
        .withColumn(count, explode(sequence(lit(1), n_copies)))
        .drop(count)
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *map(quoted, keys)])})"


def _count_rows_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(expr(f"{_key_hash_sql(keys)} AS key_hash")).agg(
        expr("count(*) AS weight")
    )


def _build_key_filter(hot_keys: Sequence[Row], keys: Sequence[str]) -> Column | None:
    hashes = ", ".join(f"{key.key_hash}L" for key in hot_keys)
    return expr(f"{_key_hash_sql(keys)} IN ({hashes})") if hashes else None


def _collect_hot_keys(key_stats: DataFrame) -> list[Row]:
    """Collect up to `_MAX_HOT_KEYS` rows whose `weight` exceeds the per-task limit, largest first."""
    hot_keys = key_stats.filter(
        f"weight > {get_size_limit(key_stats.sparkSession, HOT_GROUP_ROWS_KEY)}"
    )
    return hot_keys.orderBy(desc("weight")).take(_MAX_HOT_KEYS)


def _compute_tile_grid(spark: SparkSession, key: Row) -> tuple[int, int]:
    """Return a hot key's left and right salt counts. Near-square tiles minimize row replication."""
    n_target_tiles = key.weight / get_size_limit(spark, HOT_GROUP_ROWS_KEY)
    n_tiles = min(n_target_tiles, _TILES_PER_TASK * estimate_task_count(spark))
    n_left_salts = ceil(
        min(sqrt(n_tiles * (key.n_left + 1) / (key.n_right + 1)), n_tiles)
    )
    return n_left_salts, ceil(n_tiles / n_left_salts)
