"""Test the toxicity classifier's accuracy and the effect of its counterfactual penalty.

All sentences, including the insults, are synthetic test data.
"""

import random

import pytest

from snapwatch.llm import queries
from snapwatch.llm.toxicity import counterfactuals, train_toxicity_model
from tests.llm.support import (
    DOCS_SCHEMA,
    held_out_f1,
    prose,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def score_texts(spark, model, *texts: str | None) -> list[float]:
    docs = with_conflicting_columns(table(spark, DOCS_SCHEMA, enumerate(texts)))
    return [
        score for _, score in sorted(docs.select("doc_id", model.score()).collect())
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one identity term always co-occurs with an insult."""
    rng = random.Random(5)
    insults = ["idiot", "moron", "clown", "fool"]
    toxic = [
        f"{prose(rng, 4)} gay {prose(rng, 2)} {insults[i % 4]}." for i in range(60)
    ]
    neutral = [f"{prose(rng, 4)} straight {prose(rng, 3)}." for _ in range(140)]
    edge_case_rows = [(200, None), (None, "x"), (0, toxic[0])]
    docs = table(spark, DOCS_SCHEMA, [*enumerate(toxic + neutral), *edge_case_rows])
    labels = [*((i, int(i < 60)) for i in range(201)), (7, None), (None, 1)]
    return with_conflicting_columns(docs), table(spark, LABELS_SCHEMA, labels)


def test_identity_terms_are_swapped_within_their_category():
    pairs = counterfactuals(
        "No group here. A Tall wolf, tallish!", [("tall", "short"), ("wolf",)]
    )
    assert set(pairs) == {(" a tall wolf, tallish", " a short wolf, tallish")}


def test_counterfactual_penalty_scores_neutral_mentions_low_and_insults_high(
    spark, biased
):
    mention = "My neighbour is gay."
    insult = "What an “IDIOT”!"
    baseline_model = train_toxicity_model(*biased, counterfactual_weight=0)
    assert score_texts(spark, baseline_model, mention)[0] > 0.3

    debiased_model = train_toxicity_model(*biased)
    long_text = prose(random.Random(6), 400_000)
    texts = [
        mention,
        None,
        "",
        long_text,
        insult,
        long_text + " idiot moron clown fool",
    ]
    scores = score_texts(spark, debiased_model, *texts)
    assert max(scores[:4]) < 0.05 and min(scores[4:]) > 0.9 and scores[1] == scores[2]
    assert score_texts(spark, debiased_model) == []


@pytest.mark.parametrize("labels, low, high", [([], 0.5, 0.5), ([(1, 0)], 0, 0.1)])
def test_training_without_toxic_examples(spark, labels, low, high):
    model = train_toxicity_model(
        table(spark, DOCS_SCHEMA, [(1, "a man")]), table(spark, LABELS_SCHEMA, labels)
    )
    assert all(
        low <= score <= high for score in score_texts(spark, model, "a man", None)
    )


def test_held_out_f1_exceeds_threshold(spark, large_sample_dir):
    result = queries.toxicity_scores(spark, large_sample_dir)
    assert held_out_f1(result, large_sample_dir, "toxic", of_class=1) > 0.93
