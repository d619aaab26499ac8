"""Substring deduplication: remove passages that occur earlier in the corpus.

A window of words can be repeated only if both its halves are, so the search starts with short
windows and doubles the length of the repeated ones at each level: 5, 10, 20. A window is pruned
when either half is unique, and a block when it has no candidates left. Doubling stops at the target
length, since every longer repeat is covered by repeated windows of that length.

Texts are hash-partitioned once into blocks of a few megabytes, and every level reuses that shuffle.
At each level a block sends its *distinct* windows as one packed request per hash bucket, and
receives one bit per window in response. This limits skew: a passage that makes up a third of the
corpus is still one entry per block. Intermediate levels only prune candidates, so they use 4-byte
keys: a hash collision adds a candidate but never hides a duplicate. The final level determines what
is removed, and compares 96 bits within a bucket.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from snapwatch.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    factorize_keys,
    range_coverage_mask,
    from_binary_array,
    concat_ranges,
    row_sums,
)
from snapwatch.llm.words import SPANS_SCHEMA, Words, window_hashes
from snapwatch.session import estimate_task_count

# Nearly every shorter window is repeated in a large corpus, so a level for it would prune nothing.
_MIN_WINDOW_WORDS = 5
_ROW_BYTES = 64
_NO_ID_SENTINEL = np.iinfo(np.int64).max

# One request per block carries `candidates`, a bitmap of the block's candidate windows, which the
# bucket returns unchanged. It goes to the bucket nearest the block's own number, to avoid skew.
_ROUTING_FIELDS = [
    ("block", pa.int32()),
    ("bucket", pa.int32()),
    ("candidates", pa.binary()),
]
_REQUEST_SCHEMA = pa.schema(
    [
        *_ROUTING_FIELDS,
        ("keys", pa.binary()),
        ("more_keys", pa.binary()),
        ("doc_ids", pa.binary()),
    ]
)
_RESPONSE_SCHEMA = pa.schema(
    [*_ROUTING_FIELDS, ("n_bits", pa.int64()), ("bits", pa.binary())]
)
_RESULT_SCHEMA = f"doc_id long, text string, n_words long, n_removed long, removed_spans {SPANS_SCHEMA}"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 20, block_bytes: int = 6 << 20
) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that also occurs earlier.

    An earlier occurrence is in a document with a smaller `doc_id`, or starts earlier in the same
    document. Words are split on ASCII whitespace and compared verbatim, and windows are matched
    against the original input. Returns `doc_id`, the remaining `text` with its whitespace
    preserved, `n_words`, `n_removed` and `removed_spans`. A task holds about `block_bytes` of text
    at a time, or one longer text.

    Null texts are treated as empty. Identical rows are deduplicated. Different texts with the same
    id each produce a row, and neither counts as earlier than the other. Null ids sort last and tie
    in the same way. Other columns are ignored, and an empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    row_hash = xxhash64("doc_id", "text")
    [(n_bytes, has_duplicates)] = texts.select(
        zeroifnull(F.sum(octet_length("text").cast("long") + _ROW_BYTES)),
        count("*") > count_distinct(row_hash),
    ).collect()
    n_tasks = estimate_task_count(docs.sparkSession, n_bytes)
    n_blocks = n_tasks * max(ceil(n_bytes / block_bytes / n_tasks), 1)

    def partition_and_group(rows: DataFrame, id_col: str) -> GroupedData:
        """Assign blocks or buckets to tasks round-robin, which is more even than hashing ids."""
        return rows.repartitionById(n_tasks, id_col).groupBy(id_col)

    def cogroup_responses(
        questions: DataFrame, handler: Callable[[pa.Table], pa.Table]
    ):
        responses = partition_and_group(questions, "bucket").applyInArrow(
            handler, from_arrow_schema(_RESPONSE_SCHEMA)
        )
        return blocks.cogroup(partition_and_group(responses, "block"))

    texts = texts.distinct() if has_duplicates else texts
    block_id = pmod(row_hash, lit(n_blocks)).cast("int")
    blocks = partition_and_group(texts.withColumn("block", block_id), "block")
    levels = [
        _Level(n, n == window_words, n_blocks) for n in window_lengths(window_words)
    ]
    schema = from_arrow_schema(_REQUEST_SCHEMA)
    requests = blocks.applyInArrow(lambda rows: levels[0].ask_about_all(rows), schema)
    for prev_level, level in pairwise(levels):
        extend_windows = partial(_Level.ask_about_survivors, level, prev_level)
        requests = cogroup_responses(requests, _flag_shared_windows).applyInArrow(
            extend_windows, schema
        )
    remove_duplicates = partial(_Level.cut_later_windows, levels[-1])
    return cogroup_responses(requests, _flag_earlier_occurrences).applyInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )


def window_lengths(window_words: int) -> list[int]:
    """Return the window length at each level. The halves of an odd length overlap by one word."""
    half = (window_words + 1) // 2
    return [*(window_lengths(half) if half >= _MIN_WINDOW_WORDS else ()), window_words]


class _Block:
    """A block's tokenized texts, sorted so that results do not depend on input row order."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = self.rows["doc_id"].fill_null(_NO_ID_SENTINEL).to_numpy()
        self.words = Words(self.rows["text"])
        self.hashes = self.words.hashes()


class _Level(NamedTuple):
    """Per-block operations for windows of one `length`. `deciding` marks the final level."""

    length: int
    deciding: bool
    n_buckets: int

    def ask_about_all(self, rows: pa.Table) -> pa.Table:
        block = _Block(rows)
        return self._ask(block, block.words.window_starts(self.length))

    def ask_about_survivors(
        self, prev_level: "_Level", rows: pa.Table, responses: pa.Table
    ) -> pa.Table:
        """Build requests for windows whose halves are both repeated, in this block or another."""
        if not len(responses):
            return _REQUEST_SCHEMA.empty_table()
        block = _Block(rows)
        starts = _requested_window_starts(responses)
        shift = self.length - prev_level.length
        window_ids, _ = factorize_keys(*prev_level._keys(block, starts))
        repeated = np.zeros(len(block.words) + shift, bool)
        repeated[starts] = (
            _unpack_response_bits(responses) | (np.bincount(window_ids) > 1)
        )[window_ids]
        both_halves_repeated = repeated[:-shift] & repeated[shift:]
        return self._ask(
            block, both_halves_repeated & block.words.window_starts(self.length)
        )

    def cut_later_windows(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        """Remove windows that occur earlier in the same text, the same block or another block."""
        block = _Block(rows)
        starts = _requested_window_starts(responses)
        window_ids, first_idx = factorize_keys(*self._keys(block, starts))
        text_idx = block.words.owners[starts]
        doc_ids = block.doc_ids[text_idx]
        _, first_in_text = factorize_keys(
            window_ids.astype(np.int64) * len(rows) + text_idx
        )
        seen_in_text = np.ones(len(starts), bool)
        seen_in_text[first_in_text] = False
        starts = starts[
            seen_in_text
            | (doc_ids > doc_ids[first_idx][window_ids])
            | _unpack_response_bits(responses)[window_ids]
        ]
        return _remove_words(
            block, range_coverage_mask(len(block.words), starts, starts + self.length)
        )

    def _keys(self, block: _Block, starts: np.ndarray) -> list[np.ndarray]:
        """Return one 64-bit hash per window, or two at the final level, where matches are removed."""
        seeds = range(2 if self.deciding else 1)
        return [
            window_hashes(block.hashes, self.length, seed)[starts] for seed in seeds
        ]

    def _ask(self, block: _Block, candidates: np.ndarray) -> pa.Table:
        """Pack the block's distinct candidate windows, in hash order, into one request per bucket."""
        starts = np.flatnonzero(candidates)
        if not len(starts):
            return _REQUEST_SCHEMA.empty_table()
        keys = self._keys(block, starts)
        _, first_idx = factorize_keys(*keys)
        primary_hashes = keys[0][first_idx]
        bucket_ids = (primary_hashes >> np.uint64(32)) * np.uint64(
            self.n_buckets
        ) >> np.uint64(32)
        offsets = np.flatnonzero(
            np.diff(bucket_ids.astype(np.int64), prepend=-1, append=-1)
        )
        n_requests = len(offsets) - 1
        bitmap = np.packbits(candidates)
        bitmap_row = np.searchsorted(bucket_ids[offsets[:-1]], block.number)
        bitmap_offsets = len(bitmap) * (
            np.arange(n_requests + 1) > bitmap_row % n_requests
        )
        requests = {
            "block": np.full(n_requests, block.number),
            "bucket": bucket_ids[offsets[:-1]],
            "candidates": to_binary_array(bitmap, bitmap_offsets),
            "keys": to_binary_array(primary_hashes.astype(np.uint32), offsets),
            "more_keys": pa.nulls(n_requests),
            "doc_ids": pa.nulls(n_requests),
        }
        if self.deciding:
            requests["more_keys"] = to_binary_array(keys[1][first_idx], offsets)
            requests["doc_ids"] = to_binary_array(
                block.doc_ids[block.words.owners[starts[first_idx]]], offsets
            )
        return pa.table(requests).cast(_REQUEST_SCHEMA)


def _flag_shared_windows(questions: pa.Table) -> pa.Table:
    """Flag each requested window that also occurs in another block."""
    keys, offsets = from_binary_array(questions["keys"], np.uint32)
    window_ids, _ = factorize_keys(keys)
    return _pack_responses(
        questions, (np.bincount(window_ids) > 1)[window_ids], offsets
    )


def _flag_earlier_occurrences(questions: pa.Table) -> pa.Table:
    """Flag each requested window that occurs in an earlier document in another block."""
    keys, offsets = from_binary_array(questions["keys"], np.uint32)
    window_ids, first_idx = factorize_keys(
        from_binary_array(questions["more_keys"], np.uint64)[0], keys
    )
    doc_ids, _ = from_binary_array(questions["doc_ids"], np.int64)
    min_doc_ids = doc_ids[first_idx]
    np.minimum.at(min_doc_ids, window_ids, doc_ids)
    return _pack_responses(questions, doc_ids > min_doc_ids[window_ids], offsets)


def _pack_responses(
    questions: pa.Table, bits: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Pack one bit per requested key, aligning each response to a byte boundary."""
    counts = np.diff(offsets)
    byte_offsets = lengths_to_offsets((counts + 7) // 8)
    padded = np.zeros(8 * byte_offsets[-1], bool)
    padded[concat_ranges(8 * byte_offsets[:-1], counts)] = bits
    routing_columns = questions.select(["block", "bucket", "candidates"]).columns
    packed = to_binary_array(np.packbits(padded), byte_offsets)
    return pa.table([*routing_columns, counts, packed], _RESPONSE_SCHEMA.names).cast(
        _RESPONSE_SCHEMA
    )


def _requested_window_starts(responses: pa.Table) -> np.ndarray:
    """Decode the window start positions from the candidate bitmap in a block's responses."""
    bitmap, _ = from_binary_array(responses["candidates"], np.uint8)
    return np.flatnonzero(np.unpackbits(bitmap))


def _unpack_response_bits(responses: pa.Table) -> np.ndarray:
    """Return a block's response bits in the order of its distinct windows."""
    responses = responses.sort_by("bucket")
    packed, byte_offsets = from_binary_array(responses["bits"], np.uint8)
    bit_indices = concat_ranges(8 * byte_offsets[:-1], responses["n_bits"].to_numpy())
    return np.unpackbits(packed).view(bool)[bit_indices]


def _remove_words(block: _Block, remove_mask: np.ndarray) -> pa.Table:
    """Return the block's texts without the masked words and their trailing whitespace."""
    words = block.words
    starts, ends = words.runs(remove_mask)
    text_ends = words.text_bounds[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(next_word_starts, text_ends[words.owners[starts]])
    keep_mask = ~range_coverage_mask(len(words.data), byte_starts, byte_ends)
    keep_mask[text_ends] = False
    run_offsets = np.searchsorted(starts, words.bounds)
    n_bytes = (
        np.diff(words.text_bounds)
        - 1
        - row_sums(byte_ends - byte_starts, run_offsets, np.int64)
    )
    texts = to_binary_array(words.data[keep_mask], lengths_to_offsets(n_bytes)).cast(
        pa.binary()
    )
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "text": texts.view(pa.string()),
            "n_words": words.counts,
            "n_removed": row_sums(ends - starts, run_offsets, np.int64),
            "removed_spans": words.spans(starts, ends),
        }
    )
