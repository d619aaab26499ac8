"""Approximate nearest neighbour (ANN) search by cosine similarity, over learned partitions.

Each vector is assigned to its most probable partition (see `routing`). Each query probes its top
partitions, and the candidates found there are reranked by exact cosine similarity. The number of
probes is calibrated empirically: a brute-force search for a sample of queries shows how far down
the router's ranking the true neighbours lie.

Within a partition, vectors and queries are joined in a grid of bounded-size tiles, so a skewed
partition is spread over many tasks. Candidate pairs are never materialised as DataFrame rows.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import isqrt, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from snapwatch.llm.ragged import to_list_array, lengths_to_offsets
from snapwatch.llm.routing import Router, train_router
from snapwatch.session import (
    BROADCAST_BYTES_KEY,
    get_size_limit,
    estimate_task_count,
    materialize_to_table,
)

Batches = Iterator[pa.RecordBatch]

_GRAPH_DEGREE = 10
_MIN_SAMPLE = 10_000
_MIN_SAMPLE_PER_PARTITION = 32
_SCORES_PER_BATCH = 1 << 21
# Well above the floating-point error of a cosine computed by matrix multiplication.
_ROUNDING_TOLERANCE = 1e-11
_MATCHES_SCHEMA = "query_id long, vec_id long, partition int, score double"


class NeighbourIndex:
    """A partitioned ANN index over `vec_id` and `embedding`, materialised in the shared folder.

    The partition count and the router's training sample grow with the square root of the row
    count. The sample is capped by the broadcast size limit and by `max_sample`, whose default
    allows 4,096 partitions. A tile holds about `tile_bytes` each of vectors and queries.

    Rows are dropped if the id is null, or if the vector is null, all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Duplicate ids keep the
    lexicographically smallest vector. Other columns are ignored. An empty index returns no matches.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        max_sample: int = 1 << 17,
        tile_bytes: int = 16 << 20,
        seed: int = 0,
    ):
        self._spark = embeddings.sparkSession
        self._seed = seed
        dim_counts = (
            _filter_valid_embeddings(embeddings)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        most_common = dim_counts.orderBy(desc("count"), "length").first()
        self._length = most_common.length if most_common else 1
        self._tile_rows = max(1, tile_bytes // (8 * self._length))
        vectors = materialize_to_table(self._one_per_id(embeddings))

        target_partitions = isqrt(vectors.count())
        sample_size = min(
            max(_MIN_SAMPLE, target_partitions * _MIN_SAMPLE_PER_PARTITION), max_sample
        )
        sample = _normalize_vectors(self._sample(vectors, sample_size, "training"))
        n_levels = int(
            log2(
                max(min(target_partitions, len(sample) / _MIN_SAMPLE_PER_PARTITION), 1)
            )
        )
        graph = self._neighbour_graph(sample) if n_levels else None
        self.router = train_router(sample, graph, n_levels, np.random.default_rng(seed))
        self.n_partitions = 2**n_levels

        partition_col = _apply_to_unit_vectors(
            self.router.home, self.n_partitions, "int"
        )
        self.vectors = materialize_to_table(
            vectors.withColumn("partition", partition_col)
        )
        self.sizes = self._counts(self.vectors)

    def recall_by_probes(self, k: int, n_queries: int = 500) -> np.ndarray:
        """Measure recall@k for 1, 2, ... probes, using a sample of indexed rows as queries."""
        queries = self._sample(self.vectors, n_queries, "calibration")

        def brute_force_search(batches: Batches) -> Batches:
            for batch in batches:
                yield from _exact_knn(k, queries, pa.table(batch)).to_batches()

        ground_truth = _top_k_matches(
            self.vectors.mapInArrow(brute_force_search, _MATCHES_SCHEMA), k
        ).toArrow()
        if not len(ground_truth):
            return np.ones(self.n_partitions)
        partition_ranks = np.argsort(
            self.router.ranking(_normalize_vectors(queries)), axis=1
        )
        query_idx = pc.index_in(
            ground_truth["query_id"], queries["vec_id"].combine_chunks()
        ).to_numpy()
        probe_ranks = partition_ranks[query_idx, ground_truth["partition"].to_numpy()]
        return np.cumsum(np.bincount(probe_ranks, minlength=self.n_partitions)) / len(
            ground_truth
        )

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Find the `k` nearest neighbours in each query's `n_probes` most probable partitions.

        `queries` has the same schema and validation rules as the indexed table, and may be of any
        size. Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the cosine similarity in
        double precision. Ties go to the smaller id, and the row with the query's own id is
        excluded. A query with too few candidates probes additional partitions, so it gets `k`
        results whenever the index has enough rows.
        """
        probes = _select_probe_partitions(
            self.router, self.sizes, n_probes, n_rows=k + 1
        )
        routed = materialize_to_table(
            self._one_per_id(queries).withColumn("partition", probes)
        )
        query_probes = routed.withColumn("partition", explode("partition"))
        query_strips, row_strips = (
            self._strips(n) for n in (self._counts(query_probes), self.sizes)
        )

        def group_by_tile(
            df: DataFrame,
            salt_col: str,
            n_salts: Column,
            replica_col: str,
            n_replicas: Column,
        ):
            """Salt each row into one strip, and replicate it to every strip of the other side."""
            return (
                df.filter(n_replicas > 0)
                .withColumn(salt_col, pmod(xxhash64("vec_id"), n_salts).cast("int"))
                .withColumn(replica_col, explode(sequence(lit(0), n_replicas - 1)))
                .repartition(
                    estimate_task_count(self._spark),
                    "partition",
                    "query_strip",
                    "row_strip",
                )
                .groupBy("partition", "query_strip", "row_strip")
            )

        def rerank(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            return _exact_knn(k, tile_queries, tile_candidates)

        matches = (
            group_by_tile(
                query_probes, "query_strip", query_strips, "row_strip", row_strips
            )
            .cogroup(
                group_by_tile(
                    self.vectors, "row_strip", row_strips, "query_strip", query_strips
                )
            )
            .applyInArrow(rerank, _MATCHES_SCHEMA)
        )
        return _top_k_matches(matches, k).select("query_id", "rank", "vec_id", "score")

    def search_with_recall(
        self, queries: DataFrame, k: int, target_recall: float = 0.97
    ) -> DataFrame:
        """Run `search` with the fewest probes that reach `target_recall` on a sample.

        Adds the columns `n_probes`, `n_partitions` and `sampled_recall`, the recall measured
        against brute-force search.
        """
        recall_curve = self.recall_by_probes(k)
        n_probes = min(
            int(np.searchsorted(recall_curve, target_recall)) + 1, self.n_partitions
        )
        return self.search(queries, k, n_probes).withColumns(
            {
                "n_probes": lit(n_probes),
                "n_partitions": lit(self.n_partitions),
                "sampled_recall": lit(float(recall_curve[n_probes - 1])),
            }
        )

    def _one_per_id(self, embeddings: DataFrame) -> DataFrame:
        valid_df = _filter_valid_embeddings(embeddings).filter(
            size("embedding") == self._length
        )
        return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    def _sample(self, vectors: DataFrame, n_rows: int, salt: str) -> pa.Table:
        max_rows = max(
            1, get_size_limit(self._spark, BROADCAST_BYTES_KEY) // (8 * self._length)
        )
        shuffled = vectors.orderBy(xxhash64(lit(f"{salt} {self._seed}"), "vec_id"))
        return shuffled.limit(min(n_rows, max_rows)).toArrow()

    def _neighbour_graph(self, sample: np.ndarray) -> np.ndarray:
        """Build the k-NN graph of `sample`, which is broadcast to the executors."""
        nodes = self._spark.range(len(sample), numPartitions=len(sample) // 1000 + 1)
        build_edges = partial(_build_knn_edges, sample.astype(np.float32))
        graph = (
            nodes.mapInArrow(build_edges, "id long, nearest array<long>")
            .toArrow()
            .sort_by("id")
        )
        return (
            pc.list_flatten(graph["nearest"])
            .to_numpy()
            .reshape(len(sample), _GRAPH_DEGREE)
        )

    def _counts(self, df: DataFrame) -> np.ndarray:
        counts = dict(df.groupBy("partition").count().collect())
        return np.array(
            [counts.get(partition, 0) for partition in range(self.n_partitions)]
        )

    def _strips(self, counts: np.ndarray) -> Column:
        """Return the number of strips (salt buckets) for a row's partition, given its row count."""
        n_strips = ", ".join(map(str, -(-counts // self._tile_rows)))
        return expr(f"array({n_strips})[partition]")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return embeddings.select(col("vec_id").cast("long"), "embedding").filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _select_probe_partitions(
    router: Router, partition_sizes: np.ndarray, n_probes: int, n_rows: int
) -> Column:
    """Select each vector's top `n_probes` partitions, adding more until they hold `n_rows` rows."""

    def route(unit_vectors: np.ndarray) -> pa.Array:
        ranking = router.ranking(unit_vectors)
        n_preceding_rows = (
            np.cumsum(partition_sizes[ranking], axis=1) - partition_sizes[ranking]
        )
        probe_mask = (np.arange(len(partition_sizes)) < n_probes) | (
            n_preceding_rows < n_rows
        )
        return to_list_array(
            ranking[probe_mask].astype(np.int32),
            lengths_to_offsets(probe_mask.sum(axis=1)),
        )

    return _apply_to_unit_vectors(route, len(partition_sizes), "array<int>")


def _apply_to_unit_vectors(
    route_fn: Callable, n_partitions: int, return_type: str
) -> Column:
    """Apply `route_fn` to normalised embeddings, in batches that shrink as `n_partitions` grows."""

    def route_in_batches(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _normalize_vectors(pa.table({"embedding": embeddings}))
        index_batches = _batch_row_indices(len(unit_vectors), n_partitions)
        return pa.concat_arrays(
            [pa.array(route_fn(unit_vectors[idx])) for idx in index_batches]
        )

    return arrow_udf(route_in_batches, return_type)("embedding")


def _scale_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Power-of-two scaling is exact and avoids overflow."""
    values = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    vectors = values.reshape(len(table), -1 if len(table) else 1)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _normalize_vectors(table: pa.Table) -> np.ndarray:
    vectors, norms = _scale_vectors(table)
    return vectors / norms[:, None]


def _batch_row_indices(n_rows: int, row_size: int) -> list[np.ndarray]:
    """Split the indices of `n_rows` rows into batches small enough to fit in memory."""
    return np.array_split(np.arange(n_rows), n_rows * row_size // _SCORES_PER_BATCH + 1)


def _top_n_indices_per_group(
    groups: np.ndarray, sort_keys: tuple[np.ndarray, ...], n: int
) -> np.ndarray:
    """Return the indices of the first `n` elements of each group, ordered by `sort_keys`."""
    order = np.lexsort((*sort_keys[::-1], groups))
    sorted_groups = groups[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < n
    ]


def _build_knn_edges(sample: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        for row_idx in _batch_row_indices(len(batch), len(sample)):
            nodes = batch["id"].to_numpy()[row_idx]
            similarities = sample[nodes] @ sample.T
            similarities[np.arange(len(nodes)), nodes] = -np.inf
            nearest = np.argpartition(similarities, -_GRAPH_DEGREE, axis=1)[
                :, -_GRAPH_DEGREE:
            ]
            adjacency_lists = to_list_array(
                nearest.ravel(), np.arange(len(nodes) + 1) * _GRAPH_DEGREE
            )
            yield pa.record_batch({"id": nodes, "nearest": adjacency_lists})


def _exact_knn(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return the exact `k` nearest `candidates` for each query.

    A matrix product selects a shortlist. Its rounding can differ even for identical vectors, so
    the final scores are recomputed pairwise, which makes them bit-identical across tiles.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(candidates):
        candidates = _drop_excess_duplicates(candidates, k + 1)
        (query_vecs, query_norms), (cand_vecs, cand_norms) = _scale_vectors(
            queries
        ), _scale_vectors(candidates)
        query_ids = queries["vec_id"].to_numpy()
        cand_ids = candidates["vec_id"].to_numpy()
        cand_unit_vecs = cand_vecs / cand_norms[:, None]

        def cosine_similarity(
            query_idx: np.ndarray, cand_idx: np.ndarray
        ) -> np.ndarray:
            return (query_vecs[query_idx] * cand_vecs[cand_idx]).sum(axis=1) / (
                query_norms[query_idx] * cand_norms[cand_idx]
            )

        for block in _batch_row_indices(len(queries), len(candidates)):
            approx_scores = (
                query_vecs[block] / query_norms[block, None] @ cand_unit_vecs.T
            )
            approx_scores[query_ids[block, None] == cand_ids] = -np.inf
            kth = max(len(candidates) - k, 0)
            query_idx, cand_idx = np.nonzero(
                approx_scores
                > np.partition(approx_scores, kth)[:, [kth]] - _ROUNDING_TOLERANCE
            )
            query_idx = block[query_idx]
            pair_batches = _batch_row_indices(len(query_idx), cand_vecs.shape[1])
            scores = np.concatenate(
                [
                    cosine_similarity(query_idx[idx], cand_idx[idx])
                    for idx in pair_batches
                ]
            )
            top_k = _top_n_indices_per_group(
                query_idx, (-scores, cand_ids[cand_idx]), k
            )
            results.append((query_idx[top_k], cand_idx[top_k], scores[top_k]))
    query_idx, cand_idx, scores = map(np.concatenate, zip(*results))
    match_columns = {
        name: candidates[name].take(cand_idx) for name in ("vec_id", "partition")
    }
    return pa.table(
        {
            "query_id": queries["vec_id"].take(query_idx),
            **match_columns,
            "score": scores,
        }
    )


def _drop_excess_duplicates(table: pa.Table, max_copies: int) -> pa.Table:
    """Keep each vector's `max_copies` smallest ids. The rest would always lose the tie-break."""
    vectors, _ = _scale_vectors(table)
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    return table.take(
        _top_n_indices_per_group(group_ids, (table["vec_id"].to_numpy(),), max_copies)
    )
