"""Test approximate nearest neighbour search against brute force."""

import numpy as np
import pytest

from snapwatch.llm import queries
from snapwatch.llm.neighbours import NeighbourIndex
from snapwatch.llm.routing import partition_graph
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_multiset

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(
    results: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k against exact search.

    Also asserts that every query has `k` results, nearest first, with exact cosine similarities.
    """
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_hits = 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -np.inf
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert all(
            row.score == pytest.approx(similarities[row.vec_id], abs=1e-14)
            for row in rows
        )
        kth_similarity = np.partition(similarities, -k)[-k]
        n_hits += sum(row.score > kth_similarity - 1e-12 for row in rows)
    return n_hits / (k * len(query_ids))


def test_graph_bisection_is_balanced_and_cuts_few_edges():
    rng = np.random.default_rng(0)
    neighbours = rng.integers(50, size=(200, 10)) + 50 * (np.arange(200) // 50)[:, None]
    partition_ids = partition_graph(neighbours, 2, rng)
    assert np.bincount(partition_ids).tolist() == [50] * 4
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.95


def test_clustered_vectors_need_few_probes_and_skewed_partition_is_tiled(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16))[np.arange(3000) % 40]
    vectors += rng.normal(0, 0.2, (3000, 16))
    vectors[::3] = vectors[0]
    vectors_df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    )
    index = NeighbourIndex(vectors_df, max_sample=1500, tile_bytes=200 * 16 * 8)
    results = index.search_with_recall(
        vectors_df.filter("vec_id % 5 = 0"), k=5
    ).collect()
    assert index.sizes.sum() == 3000 and index.sizes.max() >= 1000
    assert results[0].n_probes <= index.n_partitions / 4
    assert compute_recall(results, vectors, range(0, 3000, 5), 5) > 0.93
    assert [row.vec_id for row in sorted(results) if row.query_id == 15] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_large_table_gets_more_partitions_and_needs_few_probes(spark):
    def uniform_sql(seed_expr: str) -> str:
        return f"xxhash64({seed_expr}, axis) / pow(2, 63)"

    component_sql = f"{uniform_sql('id % 2000')} + 0.1 * {uniform_sql('-1 - id')}"
    vectors_df = spark.range(0, 270_000, 1, 4).selectExpr(
        "id AS vec_id",
        f"transform(sequence(1, 12), axis -> {component_sql}) AS embedding",
    )
    index = NeighbourIndex(vectors_df)
    results = index.search(
        vectors_df.filter("vec_id % 2701 = 0"), k=5, n_probes=8
    ).collect()
    vectors = np.stack(vectors_df.toArrow()["embedding"].to_numpy())
    assert (index.n_partitions, index.sizes.sum()) == (512, 270_000)
    assert compute_recall(results, vectors, range(0, 270_000, 2701), 5) > 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [(1, [1, 0]), (1, [1, 0]), (2, [0, 1e300]), (3, [0, 1e-300])]
    valid_rows += [(4, [-2, 0]), (4, [5, 5])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 0, 0],
    ]
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])],
    )
    result_df = NeighbourIndex(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (2, 3, 4)"), k=5, n_probes=1
    )
    assert sorted(collect_multiset(result_df).elements()) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 0.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, VECTORS_SCHEMA)
    assert NeighbourIndex(empty_df).search_with_recall(empty_df, k=5).collect() == []


def test_query_recall_on_sample_data(spark, large_sample_dir):
    rows = sorted(
        queries.read_corpus_table(spark, large_sample_dir, "embeddings").collect()
    )
    vectors = np.array([row.embedding for row in rows])
    results = queries.nearest_neighbours(spark, large_sample_dir).collect()
    assert compute_recall(results, vectors, range(0, len(rows), 50), 5) >= 0.9
