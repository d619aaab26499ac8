"""A toxicity classifier regularised with counterfactual logit pairing.

A text's logit is a weighted sum of its unigram, prefix and bigram features, minus a learned length
penalty, since long texts are more likely to contain a suspect word by chance. Feature weights are
non-negative, so polite phrases cannot cancel an insult.

Identity terms occur more often in toxic text than in other text, so an unregularised classifier
learns the terms themselves as insults. To counter this, each labelled sentence with an identity
term is paired with copies that substitute other terms, and any difference between their logits is
penalised (Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019).

The model is fitted on a bounded sample and broadcast. Scoring is one scan without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    inline,
    make_valid_utf8,
    sqrt,
)

from snapwatch.llm.learning import sample_labelled_docs, minimise_with_adam, sigmoid
from snapwatch.llm.ragged import to_list_array, factorize_keys, from_binary_array
from snapwatch.llm.words import (
    NON_ALPHANUMERIC,
    Words,
    hash_values,
    hash_columns,
    make_text_udf,
)

TermGroups = Sequence[Sequence[str]]

# Terms for groups of people. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "straight",
        "heterosexual",
        "transgender",
        "cisgender",
    ),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "turkish",
        "russian",
        "canadian",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "residents"),
    ("woman", "man", "girl", "boy", "person"),
    ("women", "men", "girls", "boys", "people"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

# Non-ASCII quotes and punctuation, which would otherwise stay attached to adjacent words.
_TYPOGRAPHIC_MARKS = "“”„‘’«»‹›¡¿…–—\xa0"
_PREFIX_LENGTHS = range(4, 9)
_SENTENCE = re.compile(r"[^.!?\n]{1,400}\w*")
_SWAPS_PER_SENTENCE = 4
_MIN_TOXIC_DOCS, _MIN_Z_SCORE = 3, 2.5
_N_STEPS = 400
_RATE = 0.3
_DECAY = 0.001
_PRIOR_DOCS = 10
_FEATURES_SCHEMA = "struct<features:array<long>,values:array<double>,length:double>"


class _Rows(NamedTuple):
    """A sparse text-by-feature matrix in COO format, with the log-scaled length of each text."""

    texts: np.ndarray
    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, vocabulary: np.ndarray, texts: pa.Array) -> "_Rows":
        """Vectorise texts as indices into `vocabulary` with sublinear term frequencies."""
        words = Words(texts, NON_ALPHANUMERIC)
        n_features = max(len(vocabulary), 1)
        flat_indices = []
        for hashes, hash_idx in _hash_features(words):
            vocab_idx = (
                pc.index_in(hashes, pa.array(vocabulary))
                .fill_null(-1)
                .to_numpy()[hash_idx]
            )
            flat_indices.append(
                words.owners[vocab_idx >= 0].astype(np.int64) * n_features
                + vocab_idx[vocab_idx >= 0]
            )
        entries, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
        return cls(
            *np.divmod(entries, n_features),
            np.log2(1 + counts),
            np.log1p(words.counts / 100),
        )

    @classmethod
    def unpacked(cls, packed: pa.ChunkedArray) -> "_Rows":
        features, values, lengths = packed.combine_chunks().flatten()
        arrays = (
            features.value_parent_indices(),
            features.flatten(),
            values.flatten(),
            lengths,
        )
        return cls(*(array.to_numpy() for array in arrays))

    def packed(self) -> pa.StructArray:
        offsets = np.searchsorted(self.texts, np.arange(len(self.lengths) + 1))
        arrays = [
            to_list_array(self.features, offsets),
            to_list_array(self.values, offsets),
            self.lengths,
        ]
        return pa.StructArray.from_arrays(arrays, ["features", "values", "length"])

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.texts, weights[self.features] * self.values, len(self.lengths)
        )

    def gradient(self, errors: np.ndarray, n_features: int) -> np.ndarray:
        """Backpropagate `errors`, the gradient of each text's `evidence`, to the weights."""
        return np.bincount(self.features, errors[self.texts] * self.values, n_features)


class ToxicityModel(NamedTuple):
    """A logistic regression model over the hashed features that indicate toxicity.

    `bias` is the logit of a text without words. `allowance` is the length penalty coefficient, and
    lengths are capped at `longest`, the log-scaled length of the longest toxic training text.
    """

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    allowance: float
    longest: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null is treated as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            rows = _Rows.of(self.vocabulary, texts)
            length_penalty = self.allowance * np.minimum(rows.lengths, self.longest)
            return pa.array(
                sigmoid(self.bias + rows.evidence(self.weights) - length_penalty)
            )

        return make_text_udf(score_batch, "double")(make_valid_utf8(text))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: TermGroups = IDENTITY_TERMS,
    counterfactual_weight: float = 1.0,
    max_docs: int = 10_000,
    max_bytes: int = 32 << 20,
    max_features: int = 20_000,
) -> ToxicityModel:
    """Train on at most `max_docs` labelled documents totalling at most `max_bytes` of text.

    `labels` has `doc_id` and `label`, which is 1 for toxic. `counterfactual_weight` multiplies the
    mean squared change of a sentence's logit when its `identity_terms` are swapped. Null labels are
    ignored, duplicate rows count once, conflicting labels are averaged and other columns are not
    read. If there are no labels, every text scores 0.5.
    """
    sample = sample_labelled_docs(docs, labels, max_docs, max_bytes)
    sample = sample.withColumn("text", make_valid_utf8("text"))
    vocabulary, purities = _select_discriminative_features(sample, max_features)
    vectorise_udf = make_text_udf(
        lambda texts: _Rows.of(vocabulary, texts).packed(), _FEATURES_SCHEMA
    )
    examples = sample.select(
        "key", "label", "weight", vectorise_udf("text").alias("row")
    )

    def generate_pairs(texts: pa.Array) -> pa.Array:
        pairs = map(
            partial(counterfactuals, identity_terms=identity_terms), texts.to_pylist()
        )
        return pa.array(
            pairs, pa.list_(pa.struct({"said": pa.string(), "swapped": pa.string()}))
        )

    pairs_udf = make_text_udf(
        generate_pairs, "array<struct<said:string,swapped:string>>"
    )
    pairs = (
        sample.select(inline(pairs_udf("text")))
        .select(
            vectorise_udf("said").alias("said"),
            vectorise_udf("swapped").alias("swapped"),
        )
        .groupBy("said", "swapped")
        .count()
        .orderBy("said", "swapped")
    )
    params = _fit(
        purities,
        examples.toArrow().sort_by("key"),
        pairs.toArrow(),
        counterfactual_weight,
    )
    return ToxicityModel(vocabulary, *params)


def counterfactuals(text: str, identity_terms: TermGroups) -> list[tuple[str, str]]:
    """Pair each lowercased sentence containing an identity term with copies that swap the terms."""
    term_index = {
        term: (terms, idx) for terms in identity_terms for idx, term in enumerate(terms)
    }

    def swap_term(word: str, variant: int) -> str:
        terms, idx = term_index.get(word, ([word], 0))
        return terms[(idx + 1 + variant % max(len(terms) - 1, 1)) % len(terms)]

    pairs = []
    for sentence in _SENTENCE.findall(text.lower()):
        tokens = re.split(r"(\w+)", sentence)
        if not term_index.keys().isdisjoint(tokens):
            for variant in range(_SWAPS_PER_SENTENCE):
                pairs.append(
                    (sentence, "".join(swap_term(token, variant) for token in tokens))
                )
    return pairs


def _hash_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield feature hashes and each word's index into them, for unigrams, prefixes and bigrams.

    A hash of zero means that the feature is absent.
    """
    encoded = words.spellings().dictionary_encode()
    terms = pc.utf8_lower(encoded.dictionary.view(pa.large_string()))
    terms = pc.utf8_trim(terms, _TYPOGRAPHIC_MARKS)
    term_idx = encoded.indices.to_numpy()
    unigrams = hash_values(terms)
    yield unigrams.view(np.int64), term_idx

    term_bytes, offsets = from_binary_array(terms, np.uint8)
    term_bytes = np.append(term_bytes, np.zeros(8, np.uint8))
    lengths = np.diff(offsets)
    first_eight_bytes = (
        term_bytes[offsets[:-1, None] + np.arange(8)].view("<i8").ravel()
    )
    for n_bytes in _PREFIX_LENGTHS:
        yield (first_eight_bytes << 8 * (8 - n_bytes)) * (lengths > n_bytes), term_idx

    bigrams = hash_columns(
        unigrams[term_idx], np.roll(unigrams[term_idx], -1)
    ) * words.window_starts(2)
    yield bigrams.view(np.int64), np.arange(len(words))


def _distinct_features(texts: pa.Array) -> pa.ListArray:
    words = Words(texts, NON_ALPHANUMERIC)
    hashes_by_type = np.stack(
        [hashes[hash_idx] for hashes, hash_idx in _hash_features(words)]
    )
    text_idx = words.owners[np.nonzero(hashes_by_type)[1]]
    features = hashes_by_type[hashes_by_type != 0]
    truncated_hashes = (hash_columns(features.view(np.uint64)) >> np.uint64(24)).view(
        np.int64
    )
    _, first_idx = factorize_keys(text_idx.astype(np.int64) << 40 | truncated_hashes)
    return to_list_array(
        features[first_idx],
        np.searchsorted(text_idx[first_idx], np.arange(len(texts) + 1)),
    )


def _select_discriminative_features(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most overrepresented in toxic documents by z-score, and their purity.

    Purity is 0 for a feature that is equally common in non-toxic documents, and near 1 for a
    frequent feature that occurs only in toxic ones.
    """
    [(n_docs, n_toxic)] = sample.selectExpr(
        "count(*)", "coalesce(sum(label), 0)"
    ).collect()
    if not 0 < n_toxic < n_docs:
        return np.empty(0, np.int64), np.empty(0)
    base_rate = n_toxic / n_docs
    doc_freq = col("n_docs")
    excess = col("n_toxic") - doc_freq * base_rate
    doc_features = make_text_udf(_distinct_features, "array<long>")("text")
    top_features = (
        sample.select("label", explode(doc_features).alias("feature"))
        .groupBy("feature")
        .agg(count("*").alias("n_docs"), F.sum("label").alias("n_toxic"))
        .withColumn(
            "z_score",
            excess
            / sqrt(
                doc_freq * base_rate * (1 - base_rate) * (1 - doc_freq / (n_docs + 1))
            ),
        )
        .withColumn("purity", excess / ((doc_freq + _PRIOR_DOCS) * (1 - base_rate)))
        .filter((col("n_toxic") >= _MIN_TOXIC_DOCS) & (col("z_score") >= _MIN_Z_SCORE))
        .orderBy(desc("z_score"), "feature")
        .limit(max_features)
        .toArrow()
    )
    return top_features["feature"].to_numpy(), top_features["purity"].to_numpy()


def _fit(
    purities: np.ndarray,
    examples: pa.Table,
    pairs: pa.Table,
    counterfactual_weight: float,
) -> tuple[np.ndarray, float, float, float]:
    """Minimise log-loss, the counterfactual penalty and weight decay (weaker for pure features)."""
    weights = np.zeros(len(purities))
    bias = np.zeros(1)
    length_coef = np.zeros(1)
    labels, sample_weights = examples["label"].to_numpy(), examples["weight"].to_numpy()
    sample_weights, pair_counts = (
        sample_weights / max(sample_weights.sum(), 1),
        pairs["count"].to_numpy(),
    )
    pair_weights = counterfactual_weight * pair_counts / max(pair_counts.sum(), 1)
    rows, original, swapped = map(
        _Rows.unpacked, (examples["row"], pairs["said"], pairs["swapped"])
    )
    decay = _DECAY * sample_weights.min(initial=1) / purities**4

    def project_non_negative() -> None:
        for param in (weights, length_coef):
            np.maximum(param, 0, out=param)

    def compute_gradients() -> list[np.ndarray]:
        project_non_negative()
        logits = bias + rows.evidence(weights) - length_coef * rows.lengths
        errors = sample_weights * (sigmoid(logits) - labels)
        pair_errors = (
            2 * pair_weights * (original.evidence(weights) - swapped.evidence(weights))
        )
        loss_terms = ((rows, errors), (original, pair_errors), (swapped, -pair_errors))
        weight_grad = sum(
            matrix.gradient(row_errors, len(weights))
            for matrix, row_errors in loss_terms
        )
        return [weight_grad + decay * weights, errors.sum(), -errors @ rows.lengths]

    minimise_with_adam([weights, bias, length_coef], compute_gradients, _N_STEPS, _RATE)
    project_non_negative()
    return (
        weights,
        bias.item(),
        length_coef.item(),
        rows.lengths[labels >= 0.5].max(initial=0),
    )
