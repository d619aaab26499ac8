"""Tests for the factorisation machine's scoring, gradients and held-out accuracy."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from snapwatch.llm import queries
from snapwatch.llm.learning import in_fold, sample_labelled_docs
from snapwatch.llm.quality import FactorisationMachine, features, train_quality_model
from tests.llm.support import (
    DOCS_SCHEMA,
    held_out_f1,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import collect_multiset

LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture
def machine_and_input():
    texts = pa.array(["Some words, and some more.", None, "SPAM!! SPAM!! 42"])
    x = features(texts, pa.array([[1], [2], [1]]))
    rng = np.random.default_rng(0)
    model = FactorisationMachine(x.structure.mean(axis=0), 3, rng)
    model.weights = rng.normal(size=model.weights.shape)
    model.factors = rng.normal(size=model.factors.shape)
    return model, x


def test_linear_time_scoring_matches_pairwise_sum(machine_and_input):
    model, x = machine_and_input
    for doc_index, logit in enumerate(model.logits(x)):
        doc_features = x.take(np.array([doc_index]))
        dense_features = enumerate(
            doc_features.structure[0] - model.centre, -len(model.centre)
        )
        active_features = [
            *zip(doc_features.slots, doc_features.values),
            *dense_features,
        ]
        pairs = combinations(active_features, 2)
        expected = sum(
            a * b * model.factors[i] @ model.factors[j] for (i, a), (j, b) in pairs
        )
        expected += sum(value * model.weights[i] for i, value in active_features)
        assert logit == pytest.approx(expected, abs=1e-4)


def test_gradients_equal_finite_differences(machine_and_input):
    model, x = machine_and_input
    errors = np.array([1.0, -2.0, 0.5])
    rng = np.random.default_rng(1)
    _, *gradients = model.gradients(x, errors)
    for params, gradient in zip((model.weights, model.factors), gradients):
        step = rng.normal(0, 1e-6, params.shape)
        baseline = errors @ model.logits(x)
        params += step
        delta = errors @ model.logits(x) - baseline
        assert delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_scores_edge_cases_and_long_text_without_truncation(spark):
    rng = random.Random(4)
    texts = [prose(rng, 80) + "." if i % 2 else f"BUY{i}!! " * 80 for i in range(60)]
    labels = [*((i, i % 2) for i in range(60)), (1, 1), (2, None), (None, 1), (999, 0)]
    model = train_quality_model(
        with_conflicting_columns(
            table(spark, DOCS_SCHEMA, [*enumerate(texts), (None, None), (3, texts[3])])
        ),
        with_conflicting_columns(
            table(spark, LABELS_SCHEMA, labels).withColumnRenamed("label", "given")
        ).withColumn("label", col("given")),
    )
    good_row = (1, prose(rng, 80) + ".")
    docs_df = table(
        spark,
        DOCS_SCHEMA,
        [
            good_row,
            good_row,
            (None, good_row[1]),
            (2, good_row[1] + " BUY!!" * 500_000),
        ],
    )
    filtered_df = model.keep_good(with_conflicting_columns(docs_df), 0.7)
    assert collect_multiset(filtered_df) == collect_multiset(
        with_conflicting_columns(docs_df.filter("length(text) < 1000"))
    )
    blank_scores = (
        table(spark, DOCS_SCHEMA, [(1, None), (2, "")]).select(model.score()).collect()
    )
    assert blank_scores[0] == blank_scores[1] and 0 <= blank_scores[0][0] <= 1
    assert model.keep_good(docs_df.limit(0), 0.7).collect() == []


def test_score_is_one_half_without_labels(spark):
    docs_df = table(spark, DOCS_SCHEMA, [(1, "a text")])
    model = train_quality_model(docs_df, table(spark, LABELS_SCHEMA))
    assert collect_multiset(docs_df.select(model.score())) == {(0.5,): 1}


def test_sample_respects_limits_and_weights_preserve_class_proportions(spark):
    text_sql = "lpad(id, if(id < 100, 50, 5), 'x') AS text"
    docs_df = spark.range(1000).selectExpr("id AS doc_id", text_sql)
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id < 100) AS label")
    sample_df = sample_labelled_docs(docs_df, labels_df, max_docs=60, max_bytes=1000)
    assert collect_multiset(sample_df, "label", "weight") == {
        (1.0, 10.0): 10,
        (0.0, 30.0): 30,
    }


def test_held_out_f1_exceeds_threshold(spark, large_sample_dir):
    scores_df = queries.quality_scores(spark, large_sample_dir)
    assert held_out_f1(scores_df, large_sample_dir, "quality", of_class=0) > 0.97


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, samples, tmp_path, query
):
    data_dir = f"{samples}/sf0.001"
    docs_df, labels_df = (
        queries.read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    flipped_labels = {
        name: F.abs(col(name) - in_fold(2, 4).cast("int"))
        for name in labels_df.columns[1:]
    }
    labels_df.withColumns(flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df.drop("lang", "source").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_multiset(query(spark, str(tmp_path))) == collect_multiset(
        query(spark, data_dir)
    )
