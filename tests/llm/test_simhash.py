"""Test SimHash fingerprints, the trie join and near-duplicate groups against brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from snapwatch import session
from snapwatch.llm import queries
from snapwatch.llm.hamming_trie import find_hamming_pairs
from snapwatch.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.support import DOCS_SCHEMA, prose, table, with_conflicting_columns
from tests.support import collect_multiset


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hash_counts = Counter(
        xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles
    )
    bit_counts = (
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(shingles))


def brute_force_groups(rows: list[tuple]) -> Counter:
    fingerprints = [(doc_id, plain_fingerprint(text)) for doc_id, text in rows]
    components = {value: {value} for _, value in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))

    def min_doc_id(value: int) -> int | None:
        return min(
            {i for i, other in fingerprints if other in components[value]} - {None},
            default=None,
        )

    return Counter((doc_id, value, min_doc_id(value)) for doc_id, value in fingerprints)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_fingerprint_matches_reference_on_edge_case_texts(spark):
    texts = [None, "", " \n", "One", "one  TWO", "a b c", "a\tb\x0bc\rd", "É é x y"]
    texts += [prose(random.Random(0), 200_000, 12), "a" + " " * 600_000 + "b"]
    result = table(spark, DOCS_SCHEMA, enumerate(texts)).select(
        "doc_id", fingerprint("text")
    )
    assert collect_multiset(result) == Counter(
        enumerate(map(signed, map(plain_fingerprint, texts)))
    )


@pytest.mark.parametrize(
    "max_distance, task_size", [(0, "1000"), (2, "60"), (3, "1000")]
)
def test_trie_join_finds_each_pair_within_max_distance_once(
    spark, max_distance, task_size
):
    rng = random.Random(1)
    values = {0, 1 << 63, 2**64 - 1}
    for centre in [0, *(rng.getrandbits(rng.choice([54, 64])) for _ in range(14))]:
        for _ in range(25):
            values.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
            )
    df = table(
        spark, "fingerprint long", [(None,), *((signed(v),) for v in [*values] * 2)]
    )
    with session.default_settings(spark, {session.HOT_GROUP_ROWS_KEY: task_size}):
        pairs = find_hamming_pairs(df, max_distance).collect()
    assert Counter((frozenset(pair[:2]), pair.distance) for pair in pairs) == Counter(
        (frozenset(map(signed, (a, b))), (a ^ b).bit_count())
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    )


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(2)
    words, revisions = prose(rng, 1500).split(), []
    for _ in range(30):
        words[rng.randrange(len(words))] = "edited"
        revisions.append(" ".join(words))
    rows = list(zip(rng.sample(range(100, 200), 30), revisions))
    rows += [
        (1, None),
        (2, ""),
        (3, "twice over"),
        (3, "twice over"),
        (3, "same id, other text"),
    ]
    return [*rows, (None, "twice over"), (None, "no id at all"), (None, "no id at all")]


def test_near_duplicate_groups_are_transitive(spark, odd_rows):
    groups = find_near_duplicate_groups(
        with_conflicting_columns(table(spark, DOCS_SCHEMA, odd_rows))
    ).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    )
    assert actual == brute_force_groups(odd_rows)
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 2
        for a, b in combinations(actual, 2)
    )


def test_dedup_keeps_one_full_row_per_group_with_broadcast_disabled(spark, odd_rows):
    representatives = {
        (i, value) for i, value, group in brute_force_groups(odd_rows) if i == group
    }
    expected = {
        (i, text)
        for i, text in odd_rows
        if (i, plain_fingerprint(text)) in representatives
    }
    with session.default_settings(spark, {session.BROADCAST_BYTES_KEY: "0"}):
        result = drop_near_duplicates(
            with_conflicting_columns(table(spark, DOCS_SCHEMA, odd_rows))
        )
    assert collect_multiset(result) == collect_multiset(
        with_conflicting_columns(table(spark, DOCS_SCHEMA, expected))
    )


def test_simhash_dedup_query_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    groups = brute_force_groups(docs.collect())
    expected = Counter(
        (doc_id, f"{value:016x}", group) for doc_id, value, group in groups
    )
    result = queries.simhash_dedup(spark, sample_dir)
    assert collect_multiset(result, "doc_id", "fingerprint", "component_id") == expected


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, DOCS_SCHEMA)).collect() == []
