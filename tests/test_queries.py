"""Check each exact query against an independent reference: naive SQL or sequential Python."""

from collections.abc import Iterable

import pytest

from snapwatch.queries.catalog import all_queries, has_sql
from tests import messy_data, one_by_one
from tests.support import assert_same_rows, run_reference_sql

QUERIES = all_queries()
EXACT_MATCH_QUERIES = [
    n
    for n in QUERIES
    if has_sql(n) or n in one_by_one.REFERENCE_IMPLEMENTATIONS or n == "change_report"
]
# Together, these queries cover every helper that behaves differently on large or skewed data.
SIZE_SENSITIVE_QUERIES = [
    "change_report",
    "row_diff",
    "scan_snapshot",
    "feed_rollbacks",
    "flag_changed_disclosures",
    "restore_snapshot",
    "row_version_history",
    "similar_refilings",
    "stream_feed_state",
    "build_analysis_set",
]


def mark_sweep_queries(names: Iterable[str]) -> list:
    """Mark all but a few core queries for the long-running suite, `pytest -m sweep`."""
    core_queries = (
        "change_events",
        "cell_diff",
        "scan_snapshot",
        "update_ledger",
        "admit_snapshots",
    )
    return [
        n if n in core_queries else pytest.param(n, marks=pytest.mark.sweep)
        for n in names
    ]


def assert_query_matches_expected(spark, name: str, data_dir: str) -> list[dict]:
    result = QUERIES[name](spark, data_dir)
    if name in one_by_one.REFERENCE_IMPLEMENTATIONS:
        expected = list(one_by_one.REFERENCE_IMPLEMENTATIONS[name](data_dir))
    elif name == "change_report":
        result = result.drop("line")
        expected = run_reference_sql(data_dir, "reported_items")
    else:
        expected = run_reference_sql(data_dir, name)
    assert_same_rows(result, expected)
    return expected


@pytest.mark.parametrize("name", mark_sweep_queries(EXACT_MATCH_QUERIES))
def test_query_matches_reference_on_sample_tables(spark, sample_dir, name):
    assert_query_matches_expected(spark, name, sample_dir)


@pytest.mark.parametrize("name", mark_sweep_queries(QUERIES))
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name in EXACT_MATCH_QUERIES:
        assert_query_matches_expected(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "change_events",
        "file_count_drift",
        "row_version_history",
        "snapshot_delta_merge",
    ],
)
def test_query_handles_first_snapshot_without_baseline(spark, tmp_path, name):
    rows = messy_data.generate_tables(seed=1)["snapshot_rows"]
    first_snapshot = [
        row for row in rows if row["snapshot_date"] == messy_data.SNAPSHOT_DATES[0]
    ]
    assert_query_matches_expected(
        spark,
        name,
        messy_data.write_tables(tmp_path, {"snapshot_rows": first_snapshot}),
    )
