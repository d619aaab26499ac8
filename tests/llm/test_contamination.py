"""Test decontamination against brute-force n-gram matching."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from snapwatch import session
from snapwatch.llm import queries
from snapwatch.llm.contamination import WuManber, drop_contaminated, find_contamination
from tests.llm.support import (
    DOCS_SCHEMA,
    prose,
    run_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_multiset

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(
    doc_id: int | None, text: str | None, items: list[tuple]
) -> tuple:
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        for start in range(max(len(item_words) - 9, min(len(item_words), 1))):
            item_ids_by_ngram.setdefault(item_words[start : start + 10], set()).add(
                item_id
            )
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids - {None}
    return (
        doc_id,
        len(words),
        len(hit_positions),
        tuple(sorted(hit_positions)),
        tuple(sorted(matched_ids)),
    )


@pytest.mark.parametrize(
    "budget", ["67108864", "20000"], ids=["one shard", "several shards"]
)
def test_edge_cases_match_brute_force(spark, budget):
    rng = random.Random(3)
    items = [(i, prose(rng, n, 9)) for i, n in enumerate([3, 4, 9, 10, 11, 25, 60] * 3)]
    items += [
        (30, "Lone"),
        (31, "École, naïve!"),
        (32, None),
        (33, "?!"),
        (None, "no id here"),
    ]
    items += [items[5], (40, items[5][1]), (5, "second text of five")]
    texts = [
        None,
        "",
        "LONE",
        "alone",
        "ÉCOLE--NAïVE",
        "école naïve",
        "no id",
        "here no_id here",
    ]
    texts += ["second text of five", prose(rng, 50_000, 9)]
    for _, item_text in items[:21]:
        texts += [
            f"{prose(rng, 5, 9)}.\n{item_text[rng.choice([0, 3]) :].upper()}",
            item_text[:-3],
        ]
    rows = [*enumerate(texts), (2, "LONE"), (None, "lone lone")]
    docs_df = with_conflicting_columns(table(spark, DOCS_SCHEMA, rows))

    with session.default_settings(spark, {session.BROADCAST_BYTES_KEY: budget}):
        result_df = find_contamination(docs_df, table(spark, ITEMS_SCHEMA, items))
    assert Counter(
        (
            *row[:3],
            tuple(pos for span in row.hit_spans for pos in range(*span)),
            tuple(row.item_ids),
        )
        for row in result_df.collect()
    ) == Counter(brute_force_contamination(*row, items) for row in rows)


def test_matcher_skips_most_positions_in_clean_text(monkeypatch):
    rng = np.random.default_rng(0)
    symbols, text = (rng.integers(1, 5000, n, np.uint32) for n in (2000, 100_000))
    text[777:787] = symbols[50:60]
    matcher = WuManber(symbols, np.arange(1991), 10, np.zeros(1991, np.int32))
    visited, original_slots = [], matcher._slots
    monkeypatch.setattr(
        matcher,
        "_slots",
        lambda text, positions: visited.extend(positions)
        or original_slots(text, positions),
    )
    assert matcher.find(text)[0].tolist() == [777]
    assert len(visited) < len(text) / 7


def test_drop_contaminated_preserves_clean_rows(spark):
    clean_rows = [
        (1, "nothing to see"),
        (1, "nothing to see"),
        (2, None),
        (3, "the answer"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, [*clean_rows, (3, "So: the answer is 42.")])
    )
    benchmark_df = table(
        spark, "item_id string, text string", [("q1", "The answer is 42")]
    )
    result_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_multiset(result_df) == collect_multiset(
        with_conflicting_columns(table(spark, DOCS_SCHEMA, clean_rows))
    )


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = table(spark, DOCS_SCHEMA, [(1, "a b")])
    items_df = table(spark, ITEMS_SCHEMA, [(1, "a b")])
    assert find_contamination(docs_df, items_df.limit(0)).collect() == [
        (1, 2, 0, [], [])
    ]
    assert find_contamination(docs_df.limit(0), items_df).collect() == []


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_sql(sample_dir, queries.DECONTAMINATION_SQL)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.decontamination(spark, sample_dir), expected)
