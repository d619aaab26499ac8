"""Tests that the skew helpers match native Spark results without producing a skewed partition."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, spark_partition_id

from snapwatch.operators import skew
from snapwatch.operators.components import find_connected_components
from snapwatch.operators.running import (
    preceding_count,
    preceding_max,
    preceding_min,
    with_running_aggregates,
)
from snapwatch.operators.skew import group_wide_rows, lookup, replicate_rows, tiled_join
from snapwatch.schema import schema_of
from snapwatch.sources.tables import literal_table
from tests.support import collect_multiset

pytestmark = pytest.mark.usefixtures("tight_limits")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which 80% of the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 5 > 0 THEN 0 WHEN id % 100 > 0 THEN id END AS key"
    return spark.range(0, 4000, 1, 4).selectExpr("id", key_expr, "hash(id) AS value")


def get_largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("budget", ["0", "10000", "10000000"])
def test_lookup(spark, skewed, how, budget):
    spark.conf.set("spark.snapwatch.broadcastBytes", budget)
    lookup_df = spark.range(0, 4000, 3).selectExpr("id AS key", "-id AS fact")
    joined_df = lookup(skewed, lookup_df, ["key"], how)
    assert collect_multiset(joined_df) == collect_multiset(
        skewed.join(lookup_df, "key", how)
    )
    assert get_largest_partition_fraction(joined_df) < 0.5


@pytest.mark.parametrize("content", ["id", "id % 3", "0"])
def test_group_wide_rows(skewed, content):
    df = skewed.withColumn("content", expr(content))
    group_columns = ["key", "content"]
    aggregates = (count("*"), F.max("value"))
    grouped_df = group_wide_rows(df, ["key"], group_columns, *aggregates)
    assert collect_multiset(grouped_df) == collect_multiset(
        df.groupBy(*group_columns).agg(*aggregates)
    )
    assert get_largest_partition_fraction(grouped_df) < 0.5


@pytest.mark.parametrize("n_rows", [1000, 4000])
def test_group_wide_rows_scales_partitions_with_row_count(spark, monkeypatch, n_rows):
    monkeypatch.setattr(skew, "_MAX_WIDE_ROWS_PER_TASK", 200)
    grouped_df = group_wide_rows(spark.range(n_rows), ["id"], ["id"], count("*"))
    assert get_largest_partition_fraction(grouped_df) * n_rows < 300


def test_tiled_join(spark, skewed):
    left_df = skewed.filter("id < 200")
    right_df = skewed.filter("id < 100").select("key", "value")
    joined_df = tiled_join(left_df, right_df, ["key"])
    assert collect_multiset(joined_df) == collect_multiset(
        left_df.join(right_df, "key")
    )
    assert get_largest_partition_fraction(joined_df) < 0.5


def test_replicate_rows(spark):
    df = spark.range(5).selectExpr("id", "array(0, 1, 3, 4, 1000)[id] AS n")
    replicated_df = replicate_rows(df, "n")
    assert collect_multiset(replicated_df) == {(1,): 1, (2,): 3, (3,): 4, (4,): 1000}
    assert get_largest_partition_fraction(replicated_df) < 0.5


def test_running_aggregates(skewed):
    value = col("value")
    aggregates = {
        "high": preceding_max(value),
        "low": preceding_min(value),
        "n": preceding_count(),
    }
    actual_df = with_running_aggregates(skewed, ["key"], [desc("id")], **aggregates)
    window = Window.partitionBy("key").orderBy(desc("id"))
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = (
        aggregate(value).over(window) for aggregate in (F.max, F.min, count)
    )
    assert collect_multiset(actual_df) == collect_multiset(
        skewed.select("*", *expected_columns)
    )
    assert get_largest_partition_fraction(actual_df) < 0.5


def test_duplicate_rows_are_numbered_across_partitions(spark):
    duplicates_df = spark.range(0, 1000, 1, 4).select(lit("same").alias("text"))
    numbered_df = with_running_aggregates(
        duplicates_df, [], ["text"], n=preceding_count()
    )
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1000))
    assert get_largest_partition_fraction(numbered_df) < 0.5


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain_nodes = [f"c{i:04d}" for i in range(600)]
    random.Random(1).shuffle(chain_nodes)
    hub_nodes = [f"h{i:04d}" for i in range(300)]
    memberships = [
        (node, f"l{i + offset}")
        for i, node in enumerate(chain_nodes)
        for offset in (0, 1)
    ]
    memberships += [*((node, "shared") for node in hub_nodes), ("alone", "own")]
    components_df = find_connected_components(
        literal_table(spark, schema_of("node", "link"), memberships)
    )
    expected = {
        (node, min(component), len(component)): 1
        for component in (chain_nodes, hub_nodes)
        for node in component
    }
    assert collect_multiset(components_df) == expected
