"""Connected components, in a number of iterations that is polylogarithmic in the longest path.

Each iteration runs the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), and merges edges locally within each partition. Leaf nodes are then
pruned, so later iterations process only the unresolved part of the graph.

An edge always points from a `node` to a smaller one, its `root`.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from snapwatch.operators.skew import LookupTable, lookup
from snapwatch.session import (
    HOT_GROUP_ROWS_KEY,
    checkpoint,
    checkpoint_with_metrics,
    get_size_limit,
    materialize_to_table,
)

_EDGES_PER_MERGE = 1_000_000


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Group the `node`s that share a `link`, directly or transitively.

    Returns `node`, `root` (the smallest node of its group) and `group_size` for groups of two or
    more. The nodes of a link are connected only to its smallest node, rather than pairwise.
    """
    memberships = checkpoint(memberships.select("node", "link").distinct())
    link_roots = (
        memberships.groupBy("link")
        .agg(F.min("node").alias("root"), count("*").alias("n_nodes"))
        .filter(col("n_nodes") > 1)
    )
    edges = find_component_roots(lookup(memberships, link_roots, ["link"], rescan=True))
    sizes = edges.groupBy("root").agg((count("*") + 1).alias("group_size"))
    roots = sizes.withColumn("node", col("root"))
    members = lookup(edges, sizes, ["root"], rescan=True)
    return members.unionByName(roots).select("node", "root", "group_size")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map every `node` directly to its `root`, the smallest node of its component.

    Input edges may point in either direction. Roots themselves have no output row.
    """
    edges = _merge_edges_locally(edges)
    pruned_edges = []
    while (unresolved := LookupTable(_find_unresolved_nodes(edges), ["node"])).n_rows:
        pruned_edges.append(unresolved.join(edges, "left_anti", rescan=True))
        active_edges = checkpoint(unresolved.join(edges, "left_semi", rescan=True))
        large_stars = checkpoint(
            _propagate_roots(active_edges, active_edges).distinct()
        )
        edges = _merge_edges_locally(_small_star(large_stars))
    for leaf_edges in reversed(pruned_edges):
        edges = materialize_to_table(edges.union(_propagate_roots(leaf_edges, edges)))
    return edges


def _min_neighbours(edges: DataFrame, key_column: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(key_column, "least")


def _propagate_roots(edges: DataFrame, parent_edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest neighbour in `parent_edges`, if any."""
    joined = lookup(
        edges, _min_neighbours(parent_edges, "root"), ["root"], "left", rescan=True
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return lookup(edges, _min_neighbours(edges, "node"), ["node"], rescan=True).select(
        new_node.alias("node"), col("least").alias("root")
    )


def _find_unresolved_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes that have several roots, or that have a root and are also a root themselves."""
    endpoints = edges.selectExpr("node", "true AS has_root").union(
        edges.selectExpr("root", "false")
    )
    is_unresolved = expr("bool_or(has_root) AND count(*) > 1 AS tangled")
    return endpoints.groupBy("node").agg(is_unresolved).filter("tangled").select("node")


def _merge_edges_locally(edges: DataFrame) -> DataFrame:
    """Merge edges within each partition, coalescing first so that more edges are co-located."""
    spark = edges.sparkSession
    distinct_edges, metrics = checkpoint_with_metrics(
        edges.select("node", "root").filter("node <> root").distinct(),
        n_edges=count("*"),
    )
    coalesced = distinct_edges.coalesce(
        metrics["n_edges"] // get_size_limit(spark, HOT_GROUP_ROWS_KEY) + 1
    )
    return materialize_to_table(
        coalesced.mapInArrow(_merge_partition, distinct_edges.schema).distinct()
    )


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_PER_MERGE:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map every node directly to the smallest node it is connected to within this batch."""
    nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
    endpoints = np.array(
        [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
    )
    root = np.arange(len(nodes))
    while np.ptp(root[endpoints], axis=0).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(non_roots), nodes.take(root[non_roots])], edges.schema
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
