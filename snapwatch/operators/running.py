"""Skew-tolerant running aggregates over ordered groups.

A window function processes each group in a single task. Hot groups are instead range-partitioned
into blocks: the window runs within each block, and the result is then combined with the aggregate
of the preceding blocks.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from snapwatch.operators.skew import build_hot_key_condition
from snapwatch.session import checkpoint, estimate_task_count


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function, and a function that merges two partial results."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_max(value: Column) -> RunningAggregate:
    """Return the maximum of `value` over preceding rows, or null if they have no non-null value."""
    return RunningAggregate(value, F.max, greatest)


def preceding_min(value: Column) -> RunningAggregate:
    """Return the minimum of `value` over preceding rows, or null if they have no non-null value."""
    return RunningAggregate(value, F.min, least)


def preceding_sum(value: Column) -> RunningAggregate:
    """Return the sum of `value` over preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def preceding_count() -> RunningAggregate:
    """Return the count of preceding rows, i.e. the zero-based row number."""
    return preceding_sum(lit(1))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per entry in `aggregates`, computed over the preceding rows in each group."""
    is_hot = build_hot_key_condition(rows, keys)
    if is_hot is None:
        return _aggregate_within_groups(rows, keys, order, aggregates)
    non_skewed = _aggregate_within_groups(rows.filter(~is_hot), keys, order, aggregates)
    return non_skewed.unionByName(
        _aggregate_across_blocks(rows.filter(is_hot), keys, order, aggregates)
    )


def preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all rows before the current one. Use only for small groups."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_within_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = preceding_rows_window(keys, order)
    return rows.withColumns(
        {
            name: agg.combine(agg.fold(agg.value).over(window), lit(None))
            for name, agg in aggregates.items()
        }
    )


def _aggregate_across_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    n_blocks = estimate_task_count(rows.sparkSession)
    # The tiebreaker lets duplicate rows span blocks. Both it and the sampled range boundaries are
    # nondeterministic, so checkpoint them to keep task retries consistent.
    rows_with_id = checkpoint(
        rows.withColumn("tie_break", monotonically_increasing_id())
    )
    blocks = checkpoint(
        rows_with_id.repartitionByRange(n_blocks, *keys, *order, "tie_break")
        .withColumns(
            {"block": spark_partition_id(), "hot_group": struct(lit(0), *keys)}
        )
        .drop("tie_break")
    )
    block_key = ["hot_group", "block"]
    block_window = preceding_rows_window(["hot_group"], ["block"])
    # Safe to broadcast: ranges do not overlap, so there is at most one row per hot key plus one
    # per block.
    prefix_aggregates = (
        blocks.groupBy(*block_key)
        .agg(*(agg.fold(agg.value).alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {
                name: agg.fold(col(name)).over(block_window)
                for name, agg in aggregates.items()
            }
        )
        .withColumnsRenamed({name: f"carried_{name}" for name in aggregates})
    )
    repartitioned = blocks.repartitionById(n_blocks, "block")
    return (
        _aggregate_within_groups(repartitioned, block_key, order, aggregates)
        .join(broadcast(prefix_aggregates), block_key)
        .select(
            *rows.columns,
            *(
                agg.combine(col(name), col(f"carried_{name}")).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )
