"""A byte-level BPE vocabulary, loaded from a ranks file and serialized to the tasks that use it."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from snapwatch.llm.ragged import to_binary_array, lengths_to_offsets, from_binary_array
from snapwatch.llm.words import concat_with_terminator

# The pre-tokenization pattern that the public GPT-2 vocabularies apply before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# That pattern always splits before a space that is followed by non-whitespace. This mask marks the
# UTF-8 lead bytes that can never start a whitespace character.
_NON_WHITESPACE_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# This byte never occurs in valid UTF-8.
_END_OF_TEXT = b"\xff"
_MAX_PIECE_BYTES = 1 << 15


class Vocabulary:
    """The tokens of a `.tiktoken` file, plus an end-of-text token id.

    A relative `path` is resolved against `folder`, which defaults to the `TOKENIZER_DIR`
    environment variable. Only the process that constructs this object needs access to the file.
    """

    def __init__(self, path: str, folder: str | None = None):
        lines = (
            Path(folder or os.environ.get("TOKENIZER_DIR", ""), path)
            .read_bytes()
            .splitlines()
        )
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.name = Path(path).name
        self.end_of_text = max(self.ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        """Build the tokenizer. It has no special tokens, so no text can produce `end_of_text`."""
        return tiktoken.Encoding(
            self.name,
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


class Encoder:
    """A batch tokenizer that encodes each distinct word in a batch only once.

    Texts are split into pieces only at pre-tokenization boundaries, so the token ids match those
    from encoding the whole text. The exception is a run of over 32,768 characters without such a
    boundary, which is split regardless. It still decodes losslessly.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._encoding = vocabulary.encoding()
        self._token_bytes = np.zeros(vocabulary.end_of_text, np.int64)
        self._token_bytes[list(vocabulary.ranks.values())] = list(
            map(len, vocabulary.ranks)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text.

        Each text is terminated by `end_of_text`. Null is treated as empty.
        """
        data, text_offsets = concat_with_terminator(texts, _END_OF_TEXT)
        spaces = np.flatnonzero(data == ord(" "))
        is_piece_start = np.zeros(len(data) + 1, bool)
        for positions in (
            spaces[_NON_WHITESPACE_BYTE_MASK[data[spaces + 1]]],
            text_offsets,
            text_offsets[1:] - 1,
        ):
            is_piece_start[positions] = True
        piece_offsets = np.flatnonzero(is_piece_start)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        token_ids, token_offsets = from_binary_array(encoded, self._vocabulary.dtype)
        return token_ids, token_offsets[np.searchsorted(piece_offsets, text_offsets)]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as bytes.

        Pieces that start at a pre-tokenization boundary are concatenated and encoded in one call.
        """
        data, offsets = concat_with_terminator(pieces, _END_OF_TEXT)
        starts = offsets[:-1]
        batchable = (data[starts] == ord(" ")) & _NON_WHITESPACE_BYTE_MASK[
            data[starts + 1]
        ]
        batchable &= np.diff(offsets) <= _MAX_PIECE_BYTES
        word_bytes, word_offsets = from_binary_array(pieces.filter(batchable), np.uint8)
        token_ids = self._ids(word_bytes.tobytes().decode())
        batched_ids = to_binary_array(
            token_ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[token_ids]), word_offsets
            ),
        )
        unbatched_ids = map(self._encode_alone, pieces.filter(~batchable).to_pylist())
        encoded = pa.concat_arrays(
            [batched_ids, pa.array(unbatched_ids, pa.large_binary())]
        )
        positions = np.where(
            batchable, np.cumsum(batchable), len(batched_ids) + np.cumsum(~batchable)
        )
        return encoded.take(positions - 1)

    def _encode_alone(self, piece: bytes) -> bytes:
        if piece == _END_OF_TEXT:
            return np.array(
                self._vocabulary.end_of_text, self._vocabulary.dtype
            ).tobytes()
        text = piece.decode()
        chunk_starts = range(0, len(text), _MAX_PIECE_BYTES)
        return b"".join(
            self._ids(text[start : start + _MAX_PIECE_BYTES]) for start in chunk_starts
        )

    def _ids(self, text: str) -> np.ndarray:
        token_ids = self._encoding.encode_to_numpy(text, disallowed_special=())
        return token_ids.astype(self._vocabulary.dtype)
