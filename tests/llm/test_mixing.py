"""Test source mixing against hand-computed targets and a reference that sorts by hash."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from snapwatch.llm import queries
from snapwatch.llm.mixing import Mixer, cyclic_weights, fixed_weights
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_multiset

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"


def test_redistributes_unused_budget_of_exhausted_sources(spark):
    rows = [(1, "w " * 10, "B"), (2, "w " * 30, "a"), (3, None, "b"), (4, "", "b")]
    rows += [
        *((i, "w\tw", "é") for i in range(10, 90)),
        (None, "w", None),
        (None, "w", None),
    ]
    docs_df = with_conflicting_columns(table(spark, SOURCED_DOCS_SCHEMA, rows))
    mixer = Mixer(docs_df, cyclic_weights([5, 2, 1]))
    allocation = mixer.allocation(1.5).collect()
    # Weights are 5, 2, 1, 5, 2 and the budget is 303. Sources other than é are capped at 84 in total.
    targets = {"B": 20, "a": 60, "b": 0, "é": 219, None: 4}
    assert {row.source: row.target for row in allocation} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(
                sum(r.size * r.copies for r in allocation if r.source == source)
                - target
            )
            <= 1
        )

    copies_by_id = {row.doc_id: row.copies for row in allocation}
    expected_rows = [row for row in rows for _ in range(copies_by_id[row[0]])]
    assert collect_multiset(mixer.mixed(1.5)) == collect_multiset(
        with_conflicting_columns(table(spark, SOURCED_DOCS_SCHEMA, expected_rows))
    )


def test_refined_thresholds_match_full_sort_and_give_nested_samples(spark):
    docs_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "id AS doc_id", "'' AS text", "if(id % 9 = 0, string(id % 2), 'hot') AS source"
    )
    weights = fixed_weights({"hot": 3, "0": 1})
    mixer = Mixer(docs_df, weights, size=col("doc_id") % 17)
    sorted_docs = docs_df.orderBy(
        shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 4)
    ).collect()
    previous_copies = Counter()
    for budget in (0.1, 0.45):
        allocation = {row.doc_id: row for row in mixer.allocation(budget).collect()}
        cumulative_size = Counter()
        for row in (allocation[doc.doc_id] for doc in sorted_docs):
            full_passes, remainder = divmod(row.target, row.source_size)
            if row.size:
                assert row.copies == full_passes + (
                    cumulative_size[row.source] + row.size / 2 <= remainder
                )
            cumulative_size[row.source] += row.size
        current_copies = Counter(
            {doc_id: row.copies for doc_id, row in allocation.items()}
        )
        assert previous_copies <= current_copies
        previous_copies = current_copies
    assert {row.copies for row in allocation.values() if row.source == "1"} == {0}


def test_query_meets_targets_regardless_of_partitioning(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken <= 2 * row.size for row in source_rows)
    repartitioned_df = queries.read_corpus_table(
        spark, sample_dir, "documents"
    ).repartition(5)
    allocation_df = queries.build_source_mixer(repartitioned_df).allocation(
        queries.MIX_BUDGET
    )
    assert collect_multiset(allocation_df, "doc_id", "copies") == Counter(
        (row.doc_id, row.copies) for row in rows
    )


def test_rows_repeat_only_after_previous_pass_completes(spark):
    docs_df = spark.range(0, 400, 1, 4).selectExpr(
        "id AS doc_id", "'w' AS text", "'a' AS source"
    )
    mixer = Mixer(docs_df, cyclic_weights([1]), max_passes=50)
    ids = [row.doc_id for row in mixer.mixed(2.25).collect()]
    assert ids[:800] == 2 * list(range(400))
    assert len(ids[800:]) == len(set(ids[800:])) == 100
    assert mixer.mixed(0).collect() == []


def test_empty_input_returns_no_rows(spark):
    mixer = Mixer(table(spark, SOURCED_DOCS_SCHEMA), cyclic_weights([1]))
    assert mixer.allocation(1.0).collect() == mixer.mixed(1.0).collect() == []
