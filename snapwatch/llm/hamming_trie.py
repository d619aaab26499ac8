"""Self-join 64-bit fingerprints by Hamming distance using a binary trie.

Node pairs are expanded from the root and pruned as soon as the distance between their prefixes
exceeds the maximum. Spark traverses the top of the trie, with one row per pair. Once both nodes of
a pair are small enough, a single task receives their subtries and finishes the traversal. Dense
branches are split further, so task input size stays bounded even if the fingerprints are skewed.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    shiftrightunsigned,
    struct,
)

from snapwatch.operators.skew import lookup
from snapwatch.session import (
    HOT_GROUP_ROWS_KEY,
    get_size_limit,
    estimate_task_count,
    materialize_to_table,
)

_BITS_PER_STEP = 4
_PAIRS_PER_BATCH = 1 << 15
_PAIRS_SCHEMA = "left long, right long, distance int"


def find_hamming_pairs(df: DataFrame, max_distance: int) -> DataFrame:
    """Find all pairs of distinct `fingerprint` values that differ in at most `max_distance` bits.

    Returns each pair once as `left`, `right` and `distance`. Nulls are ignored.
    """
    spark = df.sparkSession
    leaves = materialize_to_table(df.select("fingerprint").dropna().distinct())
    pairs = spark.range(1, numPartitions=1).selectExpr(
        "id AS left", "id AS right", "0 AS errors"
    )
    fits_in_task = col("size") <= get_size_limit(spark, HOT_GROUP_ROWS_KEY)
    subtrie_dfs = []
    for depth in range(_BITS_PER_STEP, 65, _BITS_PER_STEP):
        node_leaves = leaves.withColumn(
            "node", shiftrightunsigned("fingerprint", 64 - depth)
        )
        pairs = materialize_to_table(
            _expand_child_pairs(pairs, node_leaves, max_distance)
        )
        subtrie_dfs.append(
            _collect_subtrie_leaves(pairs.filter(fits_in_task), node_leaves, depth)
        )
        pairs = pairs.filter(~fits_in_task)
        if pairs.isEmpty():
            break

    def join_subtries(subtries: pa.Table) -> pa.Table:
        trie = _Trie(subtries["leaves"].combine_chunks().flatten().to_numpy())
        # Two subtries diverge at the root of their combined trie, so only the root is searched.
        # A single subtrie is self-joined, so all of its branch nodes are searched.
        branch_nodes = np.flatnonzero(trie.child[: 1 if len(subtries) == 2 else None])
        matches = list(trie.links(branch_nodes, max_distance)) or [
            np.empty((2, 0), np.uint64)
        ]
        left, right = np.concatenate(matches, axis=1)
        distance = np.bitwise_count(left ^ right).astype(np.int32)
        return pa.table(
            {
                "left": left.view(np.int64),
                "right": right.view(np.int64),
                "distance": distance,
            }
        )

    # Traversal costs far more than its input size suggests, so partitions must not be coalesced.
    task_inputs = reduce(DataFrame.union, subtrie_dfs).repartition(
        estimate_task_count(spark), "pair"
    )
    return task_inputs.groupBy("pair").applyInArrow(join_subtries, _PAIRS_SCHEMA)


def _expand_child_pairs(
    pairs: DataFrame, node_leaves: DataFrame, max_distance: int
) -> DataFrame:
    """Return the child pairs within `max_distance`, with the larger child's leaf count as `size`."""
    children = (
        node_leaves.groupBy("node")
        .agg(count("*").alias("size"))
        .groupBy(shiftrightunsigned("node", _BITS_PER_STEP))
        .agg(collect_list(struct("node", "size")))
    )
    step_distance = f"bit_count((a.node ^ b.node) & {2**_BITS_PER_STEP - 1})"
    return (
        pairs.join(children.toDF("left", "left_children"), "left")
        .join(children.toDF("right", "right_children"), "right")
        .withColumn("a", explode("left_children"))
        .withColumn("b", explode("right_children"))
        .filter("left <> right OR a.node <= b.node")
        .selectExpr(
            "a.node AS left",
            "b.node AS right",
            f"errors + {step_distance} AS errors",
            "greatest(a.size, b.size) AS size",
        )
        .filter(col("errors") <= max_distance)
    )


def _collect_subtrie_leaves(
    pairs: DataFrame, node_leaves: DataFrame, depth: int
) -> DataFrame:
    """Return one row per distinct node of each pair, with the `leaves` under that node."""
    pair_nodes = pairs.select(
        concat_ws("/", lit(depth), "left", "right").alias("pair"),
        explode(array_distinct(array("left", "right"))).alias("node"),
    )
    subtries = (
        lookup(
            node_leaves,
            pair_nodes.select("node").distinct(),
            ["node"],
            "left_semi",
            rescan=True,
        )
        .groupBy("node")
        .agg(collect_list("fingerprint").alias("leaves"))
    )
    return subtries.join(pair_nodes, "node").select("pair", "leaves")


class _Trie:
    """An array-backed, path-compressed binary trie with the root at index 0.

    All leaves under node `n` match `path[n]` on the prefix bits in `mask[n]`. Its children are
    `child[n]` and `child[n] + 1`. A leaf has a full mask and child 0.
    """

    def __init__(self, leaves: np.ndarray):
        leaves = np.sort(leaves.view(np.uint64))
        first = np.array([0])
        last = np.array([len(leaves) - 1])
        levels, n_nodes = [], 0
        while len(first):
            suffix_mask = leaves[first] ^ leaves[last]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> np.uint64(shift)
            is_branch = suffix_mask > 0
            n_nodes += len(first)
            child = np.where(is_branch, n_nodes + 2 * (np.cumsum(is_branch) - 1), 0)
            levels.append((leaves[first], ~suffix_mask, child))
            first, last = first[is_branch], last[is_branch]
            split = np.searchsorted(
                leaves, leaves[last] & ~(suffix_mask[is_branch] >> np.uint64(1))
            )
            first = np.ravel([first, split], "F")
            last = np.ravel([split - 1, last], "F")
        self.path, self.mask, self.child = map(np.concatenate, zip(*levels))

    def links(
        self, branch_nodes: np.ndarray, max_distance: int
    ) -> Iterator[np.ndarray]:
        """Yield 2 x N arrays of leaf pairs within `max_distance` that diverge at `branch_nodes`.

        The traversal is depth-first and batched to limit the number of pending pairs.
        """
        stack = [(self.child[branch_nodes], self.child[branch_nodes] + 1)]
        while stack:
            a, b = stack.pop()
            if len(a) > _PAIRS_PER_BATCH:
                stack += zip(np.array_split(a, 2), np.array_split(b, 2))
                continue
            mask_a, mask_b = self.mask[a], self.mask[b]
            distances = np.bitwise_count(
                (self.path[a] ^ self.path[b]) & mask_a & mask_b
            )
            candidates = np.flatnonzero(distances <= max_distance)
            shallow = np.where(mask_a <= mask_b, a, b)[candidates]
            deep = (a + b)[candidates] - shallow
            child = self.child[shallow]
            if (is_leaf_pair := child == 0).any():
                yield self.path[np.stack([shallow[is_leaf_pair], deep[is_leaf_pair]])]
                child = child[~is_leaf_pair]
                deep = deep[~is_leaf_pair]
            if len(child):
                stack.append(
                    (np.concatenate([child, child + 1]), np.concatenate([deep, deep]))
                )
