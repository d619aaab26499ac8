"""Vectorized word tokenization and hashing for batches of texts within a Spark task."""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from snapwatch.llm.ragged import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    offsets_to_row_indices,
)

WHITE_SPACE = b" \t\n\v\f\r"
# All of ASCII except letters and digits.
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Ranges of zero-based word indices within a text. `end` is exclusive.
SPANS_SCHEMA = "array<struct<start:long,end:long>>"

# Two odd constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX = 0xBF58476D1CE4E5B9


def chunk_slices(texts: pa.Array, n_bytes: int = 2 << 20) -> Iterator[slice]:
    """Return row slices of about `n_bytes` each, to limit memory use. Texts are never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // n_bytes)) + 1
    )
    return map(slice, [0, *split_points.tolist()], [*split_points.tolist(), len(texts)])


def make_text_udf(
    func: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to chunks of a text column and any extra columns.

    Spark broadcasts everything `func` captures, such as a model, so its size must be bounded.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in chunk_slices(columns[0])
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_chunks, return_type)


def concat_with_terminator(
    texts: pa.Array | pa.ChunkedArray, terminator: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all texts, each followed by `terminator`, and their offsets.

    Null is treated as empty.
    """
    empty, separator = (
        pa.scalar(value, pa.large_binary()) for value in (b"", terminator)
    )
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    return from_binary_array(
        pc.binary_join_element_wise(texts, empty, separator), np.uint8
    )


class Words:
    """A batch of texts split into words on the `separators` bytes. Null texts have no words.

    `data` holds the newline-terminated texts at offsets `text_bounds`. Word `i` is
    `data[starts[i]:ends[i]]` and belongs to text `owners[i]`. Text `t` has `counts[t]` words,
    starting at word index `bounds[t]`.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
    ):
        self.data, self.text_bounds = concat_with_terminator(texts, b"\n")
        self._separators = separators
        is_word_byte = self.data.tobytes().translate(
            bytes(b not in separators for b in range(256))
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(is_word_byte, bool), prepend=False)
        )
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(boundaries, self.text_bounds) // 2
        self.counts = np.diff(self.bounds)
        self.owners = offsets_to_row_indices(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def spellings(self, lower: bool = False) -> pa.LargeBinaryArray:
        """Return the words as a binary array. `lower` lowercases only the letters A-Z."""
        word_bytes = self.data.tobytes().translate(None, self._separators)
        word_bytes = np.frombuffer(
            word_bytes.lower() if lower else word_bytes, np.uint8
        )
        return to_binary_array(word_bytes, lengths_to_offsets(self.ends - self.starts))

    def hashes(self, lower: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_values(self.spellings(lower))

    def window_starts(self, length: int) -> np.ndarray:
        """Return a mask of the words that start a window of `length` words within their text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self)) >= length

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal runs of masked words, split at text boundaries."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Convert sorted word ranges to one `SPANS_SCHEMA` value per text."""
        offsets = np.searchsorted(starts, self.bounds)
        first_word_idx = np.repeat(self.bounds[:-1], np.diff(offsets))
        span_fields = [starts - first_word_idx, ends - first_word_idx]
        return to_list_array(
            pa.StructArray.from_arrays(span_fields, ["start", "end"]), offsets
        )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value, hashing each distinct value only once."""
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Combine unsigned integer columns into one 64-bit hash per row."""
    return reduce(_hash_pairs, columns, np.ones(len(columns[0]), np.uint64))


def window_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash every sliding window of `length` hashes. Each seed gives an independent function."""
    if length == 1:
        return hashes
    half_hashes = window_hashes(hashes, (length + 1) // 2, seed)
    return _hash_pairs(half_hashes[: -(length // 2)], half_hashes[length // 2 :], seed)


def _hash_pairs(left: np.ndarray, right: np.ndarray, seed: int = 0) -> np.ndarray:
    mixed = left * np.uint64(pow(_GOLDEN, seed + 1, 2**64))
    mixed += right
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(_MIX)
    mixed ^= mixed >> np.uint64(29)
    return mixed
