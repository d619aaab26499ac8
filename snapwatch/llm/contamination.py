"""Detect benchmark contamination in documents using Wu-Manber multi-pattern search.

The patterns are the benchmark's word n-grams, and the alphabet is its vocabulary. The search tables
are broadcast and each document is searched within its partition, so the corpus is never shuffled.
A benchmark too large to broadcast is split into shards, with one pass over the corpus per shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length, zeroifnull

from snapwatch.llm.documents import doc_join_key, unwrap_rows, wrap_rows
from snapwatch.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    factorize_keys,
    range_coverage_mask,
    concat_ranges,
    row_sums,
)
from snapwatch.llm.words import (
    NON_ALPHANUMERIC,
    SPANS_SCHEMA,
    Words,
    hash_columns,
    make_text_udf,
)
from snapwatch.operators.running import preceding_sum, with_running_aggregates
from snapwatch.operators.skew import LookupTable
from snapwatch.session import (
    BROADCAST_BYTES_KEY,
    checkpoint,
    checkpoint_with_metrics,
    get_size_limit,
)

# Each word takes at least 2 bytes of text and at most 48 bytes of tables, excluding its string.
_TABLE_BYTES_PER_TEXT_BYTE = 25
_ITEM_BYTES = 16
_BLOCK_WORDS = 2
_SLOTS_PER_BLOCK = 8
_WORDS_PER_CURSOR = 256


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Match `docs` against the `text` of each `item_id` in `benchmark`.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. Every
    `window_words` consecutive words of an item form an n-gram; a shorter item is a single n-gram.
    Returns `doc_id`, `n_words`, `n_hit` (the number of words covered by a matching n-gram), their
    `hit_spans`, and the sorted `item_ids` of the matching items.

    Each input row produces one output row, including duplicates. Null text has no words, and an
    item without words matches nothing. Benchmark rows sharing an item id are searched separately
    and listed once; those with a null id produce hits but are omitted from `item_ids`. Other
    columns are ignored, and either table may be empty.
    """
    results_df = _search_benchmark(
        docs.select("doc_id", "text"), benchmark, window_words
    )
    return results_df.select("row.doc_id", "found.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of `docs` with no `find_contamination` hits, preserving all columns."""
    return unwrap_rows(
        _search_benchmark(docs, benchmark, window_words).filter("found.n_hit = 0")
    )


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return the wrapped rows with a `found` column of hits accumulated across all shards."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    result_schema = f"struct<n_words:long,n_hit:long,hit_spans:{SPANS_SCHEMA},item_ids:array<{id_type}>>"
    wrapped_df = wrap_rows(docs, identity=doc_join_key())
    results_df = None
    for items in _shard_benchmark(benchmark):
        if results_df is None:
            input_df = wrapped_df.withColumn("found", lit(None).cast(result_schema))
        else:
            hits_df = (
                results_df.filter("found.n_hit > 0")
                .select("identity", "found")
                .distinct()
            )
            input_df = LookupTable(hits_df, ["identity"]).join(
                wrapped_df, "left", rescan=True
            )
        search_udf = make_text_udf(
            _BenchmarkIndex(items, window_words).search, result_schema
        )
        results_df = input_df.withColumn("found", search_udf("row.text", "found"))
    return results_df


def _shard_benchmark(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield distinct items in one or more shards. Only a shard's last item may exceed its limit."""
    item_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _ITEM_BYTES
    items_df, metrics = checkpoint_with_metrics(
        benchmark.select("item_id", "text").distinct(),
        n_bytes=zeroifnull(F.sum(item_bytes)),
    )
    max_shard_bytes = (
        get_size_limit(benchmark.sparkSession, BROADCAST_BYTES_KEY)
        // _TABLE_BYTES_PER_TEXT_BYTE
        + 1
    )
    if metrics["n_bytes"] <= max_shard_bytes:
        yield items_df.toArrow()
        return
    sharded_df = with_running_aggregates(
        items_df, [], ["item_id", "text"], before=preceding_sum(item_bytes)
    )
    sharded_df = checkpoint(
        sharded_df.withColumn("shard", expr(f"before DIV {max_shard_bytes}"))
    )
    for (shard,) in sorted(sharded_df.select("shard").distinct().collect()):
        yield sharded_df.filter(col("shard") == shard).select(
            "item_id", "text"
        ).toArrow()


class _BenchmarkIndex:
    """Search index for a benchmark shard: its vocabulary and one matcher per n-gram length.

    Separate matchers prevent a one-word item from reducing the shift distance for longer patterns.
    """

    def __init__(self, items: pa.Table, window_words: int):
        words = Words(items["text"], NON_ALPHANUMERIC)
        encoded = words.spellings(lower=True).dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].combine_chunks()
        symbols = encoded.indices.to_numpy().astype(np.uint32) + 1
        ngram_lengths = np.minimum(words.counts, window_words)[words.owners]
        self._matchers = []
        for length in np.unique(ngram_lengths).tolist():
            starts = np.flatnonzero(
                (ngram_lengths == length) & words.window_starts(length)
            )
            self._matchers.append(
                WuManber(symbols, starts, length, words.owners[starts])
            )

    def search(self, texts: pa.Array, prior_results: pa.StructArray) -> pa.StructArray:
        """Search each text and merge its hits with its `prior_results` entry, which may be null."""
        words = Words(texts, NON_ALPHANUMERIC)
        vocab_indices = pc.index_in(words.spellings(lower=True), self._vocabulary)
        symbols = (vocab_indices.fill_null(-1).to_numpy() + 1).astype(np.uint32)

        spans, item_ids = (
            pc.struct_field(prior_results, name) for name in ("hit_spans", "item_ids")
        )
        word_offsets = words.bounds[pc.list_parent_indices(spans).to_numpy()]
        starts, ends = (
            word_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
        )
        hit_mask = range_coverage_mask(len(words), starts, ends)
        match_tables = [
            pa.table(
                {"text": pc.list_parent_indices(item_ids), "id": item_ids.flatten()}
            )
        ]
        for matcher in self._matchers:
            starts, pattern_ids = matcher.find(symbols)
            in_same_text = (
                words.owners[starts] == words.owners[starts + matcher.length - 1]
            )
            starts = starts[in_same_text]
            pattern_ids = pattern_ids[in_same_text]
            hit_mask |= range_coverage_mask(len(words), starts, starts + matcher.length)
            text_indices, item_indices = matcher.items_by_text(
                words.owners[starts], pattern_ids
            )
            match_tables.append(
                pa.table(
                    [text_indices, self._item_ids.take(item_indices)],
                    schema=match_tables[0].schema,
                )
            )

        grouped = (
            pa.concat_tables(match_tables)
            .drop_null()
            .group_by(["text", "id"], use_threads=False)
        )
        matches = grouped.aggregate([]).sort_by(
            [("text", "ascending"), ("id", "ascending")]
        )
        id_offsets = np.searchsorted(
            matches["text"].to_numpy(), np.arange(len(texts) + 1)
        )
        result_fields = {
            "n_words": words.counts,
            "n_hit": row_sums(hit_mask, words.bounds, np.int64),
            "hit_spans": words.spans(*words.runs(hit_mask)),
            "item_ids": to_list_array(matches["id"].combine_chunks(), id_offsets),
        }
        return pa.StructArray.from_arrays(
            list(result_fields.values()), list(result_fields)
        )


class WuManber:
    """Exact matcher for the patterns of `length` symbols that begin at `starts` in `symbols`.

    The shift table gives the distance a window can advance, based on its trailing block of symbols.
    When the shift is zero, the block's hash identifies a bucket of patterns with that suffix. The
    full window hash then selects candidates from the bucket, regardless of its size, and a
    symbol-by-symbol comparison verifies each match.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        length: int,
        item_indices: np.ndarray,
    ):
        self.length = length
        self._symbols = symbols
        self._block = min(_BLOCK_WORDS, length)
        pattern_ids, first_indices = factorize_keys(
            self._keys(symbols, starts), *self._columns(symbols, starts)
        )
        self._starts = starts[first_indices].astype(np.int32)
        self._sorted_keys = self._keys(symbols, self._starts)

        n_blocks = int(
            range_coverage_mask(len(symbols), self._starts, self._starts + length).sum()
        )
        self._slot_bits = min((_SLOTS_PER_BLOCK * n_blocks).bit_length(), 32)
        max_shift = min(length - self._block + 1, 255)
        self._shifts = np.full(1 << self._slot_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(symbols, self._starts - shift)] = shift

        _, unique_indices = factorize_keys(pattern_ids, item_indices)
        self._items = item_indices[unique_indices]
        self._item_bounds = lengths_to_offsets(
            np.bincount(pattern_ids[unique_indices])
        ).astype(np.int32)

    def _columns(
        self, symbols: np.ndarray, starts: np.ndarray, suffix_len: int = 0
    ) -> list[np.ndarray]:
        """Return one symbol array per window position, or only the last `suffix_len` if nonzero."""
        return [symbols[starts + offset] for offset in range(self.length)[-suffix_len:]]

    def _hashes(
        self, symbols: np.ndarray, starts: np.ndarray, suffix_len: int = 0
    ) -> np.ndarray:
        return hash_columns(*self._columns(symbols, starts, suffix_len))

    def _slots(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._hashes(symbols, starts, self._block) >> np.uint64(
            64 - self._slot_bits
        )

    def _keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix bucket into the high 32 bits and the window hash into the low 32 bits."""
        half_bits = np.uint64(32)
        bucket = self._hashes(symbols, starts, self._block) >> half_bits
        return bucket << half_bits | self._hashes(symbols, starts) >> half_bits

    def candidates(self, text: np.ndarray) -> np.ndarray:
        """Return start positions with a zero shift, using a vectorized scan of one cursor per chunk."""
        n_windows = len(text) - self.length + 1
        cursors = np.arange(0, n_windows, _WORDS_PER_CURSOR)
        stops = np.minimum(cursors + _WORDS_PER_CURSOR, n_windows)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(text, cursors)]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stops
            cursors = cursors[is_active]
            stops = stops[is_active]
        return np.concatenate(candidate_starts)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match."""
        starts = self.candidates(text)
        keys = self._keys(text, starts)
        low, high = (
            np.searchsorted(self._sorted_keys, keys, side) for side in ("left", "right")
        )
        starts = np.repeat(starts, high - low)
        pattern_ids = concat_ranges(low, high - low)
        pattern_symbols = self._columns(self._symbols, self._starts[pattern_ids])
        is_match = np.equal(self._columns(text, starts), pattern_symbols).all(axis=0)
        return starts[is_match], pattern_ids[is_match]

    def items_by_text(
        self, text_indices: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Pair each match's text index with the indices of the items that contain its pattern."""
        _, unique_indices = factorize_keys(text_indices, pattern_ids)
        low = self._item_bounds[pattern_ids[unique_indices]]
        high = self._item_bounds[pattern_ids[unique_indices] + 1]
        return (
            np.repeat(text_indices[unique_indices], high - low),
            self._items[concat_ranges(low, high - low)],
        )
