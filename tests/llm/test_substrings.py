"""Test substring deduplication against a brute-force search over every window."""

import random
from collections import Counter

import pytest

from snapwatch.llm import queries
from snapwatch.llm.substrings import remove_repeated_passages, window_lengths
from tests.llm.support import (
    DOCS_SCHEMA,
    prose,
    run_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_multiset


def brute_force(rows: list[tuple], length: int) -> Counter:
    docs = [
        (i, tuple(text.encode().split())) for i, text in {(i, t or "") for i, t in rows}
    ]
    rank = {doc_id: float("inf") if doc_id is None else doc_id for doc_id, _ in docs}
    first_seen_rank, expected = {}, Counter()
    for doc_id, words in sorted(docs, key=lambda doc: rank[doc[0]]):
        seen_in_doc, removed = set(), set()
        for start in range(len(words) - length + 1):
            window = words[start : start + length]
            if (
                window in seen_in_doc
                or first_seen_rank.setdefault(window, rank[doc_id]) < rank[doc_id]
            ):
                removed.update(range(start, start + length))
            seen_in_doc.add(window)
        remaining_words = tuple(
            word for position, word in enumerate(words) if position not in removed
        )
        expected[
            doc_id, len(words), len(removed), tuple(sorted(removed)), remaining_words
        ] += 1
    return expected


def test_window_lengths_double_up_to_target_length():
    assert [window_lengths(n) for n in (3, 20, 50)] == [
        [3],
        [5, 10, 20],
        [7, 13, 25, 50],
    ]


@pytest.mark.parametrize("length", [1, 20, 27])
def test_matches_brute_force_on_edge_case_rows(spark, length):
    rng = random.Random(length)
    passages = [prose(rng, rng.randint(3, 45)) for _ in range(12)]
    separators = [" ", "\n", "\t \r\x0b\x0c", " é  ", "\x1c"]

    def generate_text() -> str:
        fragments = (
            rng.choice([*passages, prose(rng, 30, 2)]) for _ in range(rng.randint(1, 6))
        )
        return "".join(fragment + rng.choice(separators) for fragment in fragments)

    rows = [(rng.choice([None, *range(-5, 60)]), generate_text()) for _ in range(90)]
    rows += [*rows[:5], (70, None), (70, ""), (71, " \n"), (72, "la " * 500)]
    rows += [(-(2**63), passages[0]), (73, prose(rng, 60_000) + " " + rows[0][1])]
    docs = with_conflicting_columns(table(spark, DOCS_SCHEMA, rows))
    actual = Counter(
        (
            *(row.doc_id, row.n_words, row.n_removed),
            tuple(position for span in row.removed_spans for position in range(*span)),
            tuple(row.text.encode().split()),
        )
        for row in remove_repeated_passages(docs, length, block_bytes=40_000).collect()
    )
    assert actual == brute_force(rows, length)


def test_keeps_first_occurrence_and_preserves_remaining_whitespace(spark):
    rows = [(2, "Title\n\na b c d\n\nThe  end."), (1, "x a b\nc d"), (3, "a b c")]
    cleaned = remove_repeated_passages(table(spark, DOCS_SCHEMA, rows), window_words=4)
    assert dict(collect_multiset(cleaned, "doc_id", "text").keys()) == {
        **dict(rows),
        2: "Title\n\nThe  end.",
    }


def test_text_shuffle_is_reused_across_levels(spark, sample_dir, capsys):
    result = queries.substring_dedup(spark, sample_dir)
    assert_same_rows(result, run_sql(sample_dir, queries.SUBSTRING_DEDUP_SQL))
    result.explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 3


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, DOCS_SCHEMA)).collect() == []
