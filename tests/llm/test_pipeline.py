"""End-to-end tests that the shards reflect every stage's output and retain clean documents."""

import os
from collections import Counter

import pytest
from pyspark.sql.functions import explode

import corpus_pipeline
from snapwatch.llm.queries import read_corpus_table
from snapwatch.session import materialize_to_table
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_multiset

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file"
)


def test_each_stage_removes_only_its_injected_bad_rows(spark, sample_dir):
    documents_df, labels_df, benchmark_df = (
        read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    high_quality_df = documents_df.join(
        labels_df.filter("quality = 1"), "doc_id"
    ).filter("n_chars > 1500")
    # Reverse the words of high-quality samples to get synthetic documents that are neither
    # duplicates nor contaminated with a benchmark item.
    word_sequences = list(
        {
            tuple(row.text.split()[-99::-1]): 0
            for row in high_quality_df.orderBy("doc_id").take(8)
        }
    )
    clean_rows = [
        (i, " ".join(words), ("a", "b", None)[i % 3], None)
        for i, words in enumerate(word_sequences)
    ]
    contaminated_text = (
        " ".join(word_sequences[0][::2]) + " " + benchmark_df.first().text
    )
    bad_rows_by_stage = {
        "quality": [(100, "BUY!! NOW!! " * 200, "a", 2400)],
        "near_duplicates": [
            clean_rows[1],
            (101, clean_rows[2][1], "a", 9),
            (None, f" {clean_rows[3][1]}\n", "b", 9),
        ],
        "decontamination": [(102, contaminated_text, "b", len(contaminated_text))],
    }
    remaining = Counter(
        [
            *clean_rows,
            *(row for bad_rows in bad_rows_by_stage.values() for row in bad_rows),
        ]
    )
    schema = "doc_id long, text string, source string, n_chars long"
    docs_df = with_conflicting_columns(table(spark, schema, remaining.elements()))
    stages = dict(corpus_pipeline.STAGES)
    for name, bad_rows in bad_rows_by_stage.items():
        docs_df = materialize_to_table(stages[name](spark, docs_df, sample_dir))
        remaining = remaining - Counter(bad_rows)
        assert collect_multiset(docs_df) == collect_multiset(
            with_conflicting_columns(table(spark, schema, remaining.elements()))
        ), name

    mixed_df = materialize_to_table(stages["source_mix"](spark, docs_df, sample_dir))
    assert (
        set(collect_multiset(mixed_df)) <= set(collect_multiset(docs_df))
        and max(collect_multiset(mixed_df).values()) == 2
    )
    index_df = stages["token_shards"](spark, mixed_df, sample_dir)
    assert set(collect_multiset(index_df.select(explode("doc_ids")))) == set(
        collect_multiset(mixed_df, "doc_id")
    )


def test_empty_input_returns_empty_index(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = read_corpus_table(spark, sample_dir, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
