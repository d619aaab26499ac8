"""A quality classifier: a factorisation machine over word, structural and metadata features.

Each feature has a weight and a latent factor vector, and each pair of features interacts through
the dot product of their vectors (Rendle, "Factorization Machines", 2010). The effect of the symbol
ratio, for example, can therefore depend on the text's length or words. Pairs are never enumerated:
the sum over all pairs is half the difference between the square of the sum and the sum of squares.

The model is trained on a bounded sample and broadcast. Scoring is a single scan with no shuffle.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, pmod, xxhash64

from snapwatch.llm.learning import sample_labelled_docs, minimise_with_adam, sigmoid
from snapwatch.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from snapwatch.llm.words import Words, make_text_udf, window_hashes

_WORD_SLOTS, _METADATA_SLOTS = 1 << 15, 1 << 10
_N_SLOTS = _WORD_SLOTS + _METADATA_SLOTS
# Piecewise-linear encoding: each ratio becomes one feature per interval between adjacent knots.
_KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75, 1], np.float32)
_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _PROSE_PUNCTUATION.encode(),
    "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ).encode(),
    bytes(range(128, 256)),
    b"\n",
)
_FEATURES_SCHEMA = "struct<slots:array<int>,values:array<float>,structure:array<float>>"
_N_STEPS, _BATCH_DOCS, _RATE = 300, 128, 0.03
_WORD_DECAY = 1e-1
_FACTOR_DECAY = 1e-3
_STRUCTURE_DECAY = 1e-4


class Features(NamedTuple):
    """A batch of document features: sparse hashed features in CSR form, plus dense `structure`."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    structure: np.ndarray

    def take(self, doc_idx: np.ndarray) -> "Features":
        lengths = self.bounds[doc_idx + 1] - self.bounds[doc_idx]
        flat_idx = concat_ranges(self.bounds[doc_idx], lengths)
        return Features(
            self.slots[flat_idx],
            self.values[flat_idx],
            lengths_to_offsets(lengths),
            self.structure[doc_idx],
        )


class FactorisationMachine:
    """Logistic regression with low-rank interactions. Dense features follow the hashed slots."""

    def __init__(self, dense_mean: np.ndarray, rank: int, rng: np.random.Generator):
        self.centre = dense_mean
        self.bias = np.zeros(1, np.float32)
        self.weights = np.zeros(_N_SLOTS + len(dense_mean), np.float32)
        self.factors = rng.normal(0, 0.01, (len(self.weights), rank)).astype(np.float32)

    def _weighted_sums(
        self, x: Features, params: np.ndarray, power: int = 1
    ) -> np.ndarray:
        """Sum the rows of `params` per document, weighted by feature values raised to `power`."""
        sparse = row_sums((params[x.slots].T * x.values**power).T, x.bounds)
        dense = (x.structure - self.centre) ** power
        return sparse + np.einsum(
            "df,f...->d...", dense, params[_N_SLOTS:], dtype=np.float64
        )

    def logits(self, x: Features) -> np.ndarray:
        square_of_sum = (self._weighted_sums(x, self.factors) ** 2).sum(axis=1)
        sum_of_squares = self._weighted_sums(
            x, np.einsum("fr,fr->f", *[self.factors] * 2), 2
        )
        interactions = (square_of_sum - sum_of_squares) / 2
        return self.bias + self._weighted_sums(x, self.weights) + interactions

    def gradients(self, x: Features, logit_grads: np.ndarray) -> list[np.ndarray]:
        """Backpropagate the per-document logit gradients to the bias, weights and factors."""
        doc_idx = offsets_to_row_indices(x.bounds)
        dense = x.structure - self.centre

        def sum_per_feature(per_doc: np.ndarray, power: int = 1) -> np.ndarray:
            sparse = np.bincount(x.slots, per_doc[doc_idx] * x.values**power, _N_SLOTS)
            return np.concatenate([sparse, per_doc @ dense**power], dtype=np.float32)

        factor_sums = self._weighted_sums(x, self.factors)
        factor_grads = np.stack(
            [sum_per_feature(logit_grads * column) for column in factor_sums.T], axis=1
        )
        factor_grads -= sum_per_feature(logit_grads, 2)[:, None] * self.factors
        return [logit_grads.sum(), sum_per_feature(logit_grads), factor_grads]

    def fit(
        self,
        x: Features,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Minimise the weighted log-loss.

        Word weights and interactions are regularised most strongly. Otherwise, a low-quality
        pattern seen in only one language in a small sample would not generalise to the others.
        """
        weight_decay = np.full(len(self.weights), _STRUCTURE_DECAY, np.float32)
        weight_decay[:_N_SLOTS] = _WORD_DECAY
        factor_decay = np.maximum(weight_decay, _FACTOR_DECAY)[:, None]

        def compute_gradients() -> list[np.ndarray]:
            doc_idx = rng.integers(len(labels), size=_BATCH_DOCS)
            batch = x.take(doc_idx)
            batch_weights = sample_weights[doc_idx] / sample_weights[doc_idx].sum()
            loss_grads = self.gradients(
                batch, (sigmoid(self.logits(batch)) - labels[doc_idx]) * batch_weights
            )
            l2_grads = [0, weight_decay * self.weights, factor_decay * self.factors]
            return list(map(np.add, loss_grads, l2_grads))

        minimise_with_adam(
            [self.bias, self.weights, self.factors], compute_gradients, _N_STEPS, _RATE
        )


class QualityModel:
    """Scores rows that have a `text` column and the columns referenced by `metadata`."""

    def __init__(
        self, model: FactorisationMachine | None, metadata: Sequence[Column | str]
    ):
        self.machine = model
        self._metadata = metadata

    def score(self) -> Column:
        """Return the probability that a row's full text is high quality. Null counts as empty."""
        model = self.machine
        if model is None:
            return lit(0.5)

        def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            return pa.array(sigmoid(model.logits(features(texts, metadata))))

        return make_text_udf(score_batch, "double")(
            "text", _metadata_slots(self._metadata)
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least `threshold`, keeping all columns."""
        return docs.filter(self.score() >= threshold)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    rank: int = 8,
    max_docs: int = 10_000,
    max_bytes: int = 48 << 20,
    seed: int = 0,
) -> QualityModel:
    """Train on at most `max_docs` labelled documents, totalling at most `max_bytes` of text.

    `labels` has `doc_id` and `label`, where 1 means high quality. Each `metadata` entry is a
    categorical feature, with null as its own category. Null labels are ignored, duplicate rows
    count once, conflicting labels are averaged and other columns are not read. If there are no
    labels, every document scores 0.5.
    """
    sample = sample_labelled_docs(
        docs, labels, max_docs, max_bytes, metadata=_metadata_slots(metadata)
    )
    features_col = make_text_udf(_pack_features, _FEATURES_SCHEMA)("text", "metadata")
    examples = (
        sample.select("key", "label", "weight", features_col.alias("x"))
        .toArrow()
        .sort_by("key")
    )
    if not len(examples):
        return QualityModel(None, metadata)
    slots, values, structure = examples["x"].combine_chunks().flatten()
    x = Features(
        slots.flatten().to_numpy(),
        values.flatten().to_numpy(),
        lengths_to_offsets(slots.value_lengths().to_numpy()),
        structure.flatten().to_numpy().reshape(len(examples), -1),
    )
    rng = np.random.default_rng(seed)
    sample_weights = examples["weight"].to_numpy()
    dense_mean = np.average(x.structure, axis=0, weights=sample_weights).astype(
        np.float32
    )
    model = FactorisationMachine(dense_mean, rank, rng)
    model.fit(x, examples["label"].to_numpy(), sample_weights, rng)
    return QualityModel(model, metadata)


def features(texts: pa.Array, metadata: pa.ListArray) -> Features:
    """Extract an L2-normalised hashed bag of words, `metadata` slots and structural features."""
    words = Words(texts)
    hashes = words.hashes(lower=True)
    word_slots = (hashes % np.uint64(_WORD_SLOTS)).astype(np.int64)
    doc_idx = np.concatenate(
        [words.owners, metadata.value_parent_indices()], dtype=np.int64
    )
    slots = np.concatenate([word_slots, _WORD_SLOTS + metadata.flatten().to_numpy()])
    keys, counts = np.unique(doc_idx * _N_SLOTS + slots, return_counts=True)
    doc_idx, slots = np.divmod(keys, _N_SLOTS)
    values = np.sqrt(
        counts / np.where(slots < _WORD_SLOTS, words.counts[doc_idx], counts)
    )
    piecewise_features = (
        _structural_features(words, hashes)[:, :, None] - _KNOTS[:-1]
    ) / np.diff(_KNOTS)
    return Features(
        slots.astype(np.int32),
        values.astype(np.float32),
        np.searchsorted(doc_idx, np.arange(len(texts) + 1)),
        np.hstack(piecewise_features.clip(0, 1).swapaxes(0, 1)),
    )


def _structural_features(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Compute character-class, word-shape and repetition ratios for each text."""
    n_bytes = np.diff(words.text_bounds)
    n_words = np.maximum(words.counts, 1)
    data = words.data.tobytes()
    word_lengths = words.ends - words.starts

    def byte_ratio(byte_class: bytes) -> np.ndarray:
        mask = np.frombuffer(
            data.translate(bytes(b in byte_class for b in range(256))), np.uint8
        )
        return (
            row_sums(mask, words.text_bounds, np.int32) - (byte_class == b"\n")
        ) / n_bytes

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return row_sums(mask, words.bounds, np.int32) / n_words

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        starts = np.flatnonzero(words.window_starts(n))
        ngram_hashes = window_hashes(hashes, n)[starts] >> np.uint64(24)
        keys = np.sort(
            words.owners[starts].astype(np.int64) << 40 | ngram_hashes.view(np.int64)
        )
        return (
            np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(n_words))
            / n_words
        )

    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.ends - 1]
    ratios = [
        *map(byte_ratio, _BYTE_CLASSES),
        *map(duplicate_ngram_ratio, (1, 2, 6)),
        word_ratio((hashes == np.roll(hashes, -1)) & words.window_starts(2)),
        word_ratio(word_lengths == 1),
        word_ratio(word_lengths <= 3),
        word_ratio(word_lengths > 16),
        word_ratio((first_bytes >= ord("A")) & (first_bytes <= ord("Z"))),
        word_ratio(last_bytes == ord(".")),
        word_ratio(last_bytes == ord(",")),
        1 / np.sqrt(words.counts + 1),
    ]
    return np.stack(ratios, axis=1, dtype=np.float32)


def _metadata_slots(metadata: Sequence[Column | str]) -> Column:
    hashes = (
        xxhash64(lit(position), column) for position, column in enumerate(metadata)
    )
    return array(*(pmod(value, lit(_METADATA_SLOTS)) for value in hashes)).cast(
        "array<int>"
    )


def _pack_features(texts: pa.Array, metadata: pa.ListArray) -> pa.StructArray:
    x = features(texts, metadata)
    structure = to_list_array(
        x.structure.ravel(), np.arange(len(texts) + 1) * x.structure.shape[1]
    )
    return pa.StructArray.from_arrays(
        [
            to_list_array(x.slots, x.bounds),
            to_list_array(x.values, x.bounds),
            structure,
        ],
        ["slots", "values", "structure"],
    )
