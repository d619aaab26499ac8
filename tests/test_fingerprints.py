from collections import Counter, defaultdict
from datetime import date

import pytest

from snapwatch.operators.fingerprints import compute_fingerprints
from snapwatch.queries.diff import entity_fingerprints, normalized_rows
from tests.support import collect_dicts, make_input_table, run_reference_sql


def get_appearance_key(row: dict) -> tuple:
    return row["snapshot_date"], row["api_number"], row["upload_key"], row["n_rows"]


def test_digests_match_if_and_only_if_rows_match(spark, messy_dir):
    actual_rows = collect_dicts(entity_fingerprints(spark, messy_dir))
    reference_rows = run_reference_sql(messy_dir, "appearances")
    digests = {get_appearance_key(row): row["digest"] for row in actual_rows}
    versions = {
        get_appearance_key(row): tuple(row["version"]) for row in reference_rows
    }
    assert digests.keys() == versions.keys()
    pairs = {(digests[key], versions[key]) for key in digests}
    assert (
        len(pairs)
        == len(set(digests.values()))
        == len(set(versions.values()))
        < len(digests)
    )
    assert {len(digest) for digest in digests.values()} == {64}


def test_near_duplicates_have_distinct_digests(spark):
    a, b = {"purpose": "a"}, {"purpose": "b"}
    variants = [
        [a],
        [a, a],
        [a, a, a],
        [a, b, b],
        [a, a, b],
        [{"percent_of_job": "a"}],
        [{**a, "percent_of_job": ""}],
        [{**a, "percent_of_job": "b"}],
        [{"purpose": "ab", "percent_of_job": ""}],
        [{**a, "tvd": "1"}, {**b, "tvd": "2"}],
        [{**a, "tvd": "2"}, {**b, "tvd": "1"}],
    ]
    rows = [
        {
            "snapshot_date": date(2024, 1, day),
            "api_number": "1",
            "upload_key": "u",
            **row,
        }
        for day, variant in enumerate(variants, start=1)
        for row in variant
    ]
    digests = compute_fingerprints(
        make_input_table(spark, "snapshot_rows", rows)
    ).select("digest")
    assert digests.distinct().count() == len(variants)


@pytest.mark.parametrize("limits", [None, "tight_limits"])
def test_normalized_rows_are_numbered_in_canonical_order(
    spark, messy_dir, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    rows = collect_dicts(normalized_rows(spark, messy_dir).orderBy("position"))
    rows_by_disclosure = defaultdict(list)
    for row in rows:
        rows_by_disclosure[row["api_number"], row["upload_key"]].append(row)
    for group in rows_by_disclosure.values():
        assert [row["position"] for row in group] == list(range(len(group)))
        sort_keys = [
            (r["ingredient_key"] is None, r["ingredient_key"], r["row_text"])
            for r in group
        ]
        assert sort_keys == sorted(sort_keys)

    source_rows = [
        row for row in run_reference_sql(messy_dir, "keyed_rows") if row["age"] == 1
    ]
    expected_counts = sorted(Counter(row["whole_row"] for row in source_rows).values())
    for column in ("row_text", "row_hash"):
        assert sorted(Counter(row[column] for row in rows).values()) == expected_counts
