"""Mix sources to target weights using hash thresholds, without sorting the documents.

Each source's target size is split into full passes over the source and a remainder, which is filled
by the documents whose pseudo-random hash is below a threshold. To find the threshold, sizes are
summed by source and hash bucket, and the bucket where the cumulative sum reaches the remainder is
subdivided until it contains a single hash. The hash is independent of the budget, so the thresholds
are nested: a smaller mix is a subset of every larger mix with the same weights.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from snapwatch.llm.documents import unwrap_rows, word_count, wrap_rows
from snapwatch.operators.running import preceding_count, with_running_aggregates
from snapwatch.operators.skew import LookupTable
from snapwatch.session import checkpoint, materialize_to_table

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
Weighting = Callable[[DataFrame], DataFrame]

_HASH_BITS = 60
_BUCKET_BITS = 10


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in `weights`, falling back to `default`."""
    weight = lit(float(default))
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(source), float(value)).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `weights` round-robin in source code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_aggregates(
            sources, [], [asc_nulls_last("source")], rank=preceding_count()
        )
        weight = lit(list(map(float, weights)))[
            (col("rank") % len(weights)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("rank")

    return assign_weights


class Mixer:
    """Sample weighted mixes of any budget from a corpus, computing document sizes only once.

    `docs` requires `doc_id`, `text` and `source`, and is rescanned by `mixed`. `size` defaults to
    the word count, and null sizes count as 0. The budget is a multiple of the corpus size and is
    split across sources by weight. Each source is capped at `max_passes` times its own size: the
    excess is redistributed to the others, or left unused if all are capped. Each source ends up
    within half a document of its target.

    A null source is treated as a regular source. Sources with no size or weight contribute no rows.
    Rows with the same id and text are counted separately and sampled the same number of times.
    Empty input produces no rows. The result depends only on the rows and the `seed`, not on row
    order or partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weighting: Weighting,
        max_passes: int = 2,
        size: Column | None = None,
        seed: int = 0,
    ):
        self._docs, self._max_passes = docs, max_passes
        row_hash = xxhash64(lit(seed), "doc_id", "text")
        # Wrap the join key in a struct, which is never null, so rows with a null source still match.
        self._placing = {
            "group": struct("source"),
            "hash": shiftrightunsigned(row_hash, 64 - _HASH_BITS),
        }
        size = word_count() if size is None else zeroifnull(size).cast("long")
        key_columns = (column.alias(name) for name, column in self._placing.items())
        self._sizes = materialize_to_table(
            docs.select("doc_id", size.alias("size"), *key_columns)
        )
        self._coarse = checkpoint(
            _build_hash_histogram(self._sizes, _HASH_BITS - _BUCKET_BITS)
        )
        sources = self._coarse.groupBy("group").agg(F.sum("size").alias("source_size"))
        weighted = weighting(sources.select("group.source", "source_size"))
        self._sources = checkpoint(
            weighted.select(struct("source").alias("group"), "source_size", "weight")
        )

    def allocation(self, budget: float) -> DataFrame:
        """Return each row's `doc_id`, `source`, `size`, `copies`, `source_size` and `target`."""
        return (
            self._thresholds(budget)
            .join(self._sizes, rescan=True)
            .select(
                "doc_id", "group.source", "size", _copy_count(), "source_size", "target"
            )
        )

    def mixed(self, budget: float) -> DataFrame:
        """Return the sampled rows with all their columns, repeated once per allocated copy.

        Each pass is a separate scan. Adjacent duplicates would be packed into the same training
        sequence, where a model learns to copy the first instead of predicting the second.
        """
        thresholds = self._thresholds(budget)
        [(n_passes,)] = thresholds.table.selectExpr(
            "max(passes + int(threshold > 0))"
        ).collect()
        rows = thresholds.join(wrap_rows(self._docs, **self._placing), rescan=True)
        pass_dfs = (
            rows.filter(_copy_count() > pass_index)
            for pass_index in range(n_passes or 1)
        )
        return unwrap_rows(reduce(DataFrame.union, pass_dfs))

    def _targets(self, budget: float) -> DataFrame:
        """Compute targets by raising the size per unit weight until uncapped sources fill the budget."""
        if budget < 0:
            raise ValueError("the budget must not be negative")
        size = col("source_size")
        weight = greatest("weight", lit(0.0))
        cap = size * float(self._max_passes)
        size_per_weight = 0.0
        while True:
            is_capped = (weight > 0) & (cap <= size_per_weight * weight)
            [(remaining_budget, uncapped_weight)] = self._sources.select(
                budget * F.sum(size) - zeroifnull(F.sum(when(is_capped, cap))),
                F.sum(when(~is_capped, weight)),
            ).collect()
            if (
                not uncapped_weight
                or remaining_budget / uncapped_weight <= size_per_weight
            ):
                return self._sources.withColumn(
                    "target", least(cap, size_per_weight * weight)
                )
            size_per_weight = remaining_budget / uncapped_weight

    def _thresholds(self, budget: float) -> LookupTable:
        """Compute each source's full `passes` and the hash `threshold` for one extra copy."""
        passes = zeroifnull(floor(try_divide("target", "source_size")))
        sources = self._targets(budget).select(
            "group",
            "source_size",
            "target",
            passes.cast("int").alias("passes"),
            (col("target") - passes * col("source_size")).alias("wanted"),
            lit(0).cast("long").alias("threshold"),
        )
        histogram = self._coarse
        for suffix_bits in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
            sources = materialize_to_table(_refine_thresholds(sources, histogram))
            unresolved_buckets = sources.filter("bucket IS NOT NULL").select(
                "group", "bucket"
            )
            boundary_lookup = LookupTable(unresolved_buckets, ["group", "bucket"])
            if not boundary_lookup.n_rows:
                break
            bucketed = self._sizes.withColumn("bucket", shiftright("hash", suffix_bits))
            boundary_rows = boundary_lookup.join(bucketed, "left_semi", rescan=True)
            histogram = _build_hash_histogram(boundary_rows, suffix_bits - _BUCKET_BITS)
        return LookupTable(sources.drop("wanted", "bucket"), ["group"])


def _copy_count() -> Column:
    return (col("passes") + (col("hash") < col("threshold")).cast("int")).alias(
        "copies"
    )


def _build_hash_histogram(sizes: DataFrame, suffix_bits: int) -> DataFrame:
    """Aggregate the total size and the min and max hash by source and hash-prefix bucket."""
    return sizes.groupBy("group", shiftright("hash", suffix_bits).alias("bucket")).agg(
        F.sum("size").alias("size"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )


def _refine_thresholds(sources: DataFrame, histogram: DataFrame) -> DataFrame:
    """Advance each threshold to the bucket where the cumulative size reaches `wanted`.

    That `bucket` is returned for further refinement unless it contains a single hash, which is then
    included if that is at least as close to the target. A histogram has at most 2 ** `_BUCKET_BITS`
    buckets per source, so window partitions stay small.
    """
    cumulative_size = F.sum("size").over(Window.partitionBy("group").orderBy("bucket"))
    buckets = histogram.select(
        col("group").alias("of"),
        "bucket",
        "size",
        "low",
        "high",
        cumulative_size.alias("up_to"),
    )
    remainder = col("wanted") - (col("up_to") - col("size"))
    is_boundary = (
        (col("group") == col("of")) & (remainder > 0) & (remainder <= col("size"))
    )
    is_single_hash = col("low") == col("high")
    include_hash = (is_single_hash & (2 * remainder >= col("size"))).cast("int")
    return (
        sources.drop("bucket")
        .join(buckets, is_boundary, "left")
        .select(
            "group",
            "source_size",
            "target",
            "passes",
            zeroifnull(remainder).alias("wanted"),
            coalesce(col("low") + include_hash, "threshold").alias("threshold"),
            when(~is_single_hash, col("bucket")).alias("bucket"),
        )
    )
