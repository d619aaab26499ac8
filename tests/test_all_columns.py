"""Test audits of known and unknown columns, using deliveries small enough to verify by hand."""

import re
from collections import Counter
from datetime import date

import pytest

from snapwatch.operators.cells import column_changes, differing_cells
from snapwatch.operators.comparison import Comparison
from snapwatch.operators.deliveries import SCREENED_SCHEMA
from snapwatch.operators.events import change_events, differing_ingredients
from snapwatch.operators.report import build_report_items
from snapwatch.schema import (
    ATTEMPT_SCHEMA,
    CARRIED_COLUMNS,
    OTHER_CELLS_FIELD,
    ROW_KEY,
    schema_of,
)
from snapwatch.sources.tables import literal_table
from tests.support import counted_jobs, collect_multiset

OLD, NEW = date(2024, 1, 5), date(2024, 1, 6)
KNOWN_COLUMNS = [*ROW_KEY, "purpose", *CARRIED_COLUMNS]
# Synthetic rows: date, well, ingredient key, `purpose` and the unknown column `note`.
ROWS = [
    (OLD, "1", "same", "a", None),
    (NEW, "1", "same", "a", None),
    (NEW, "1", "same", "a", None),
    (OLD, "1", "known", None, "x"),
    (NEW, "1", "known", "", "x"),
    (OLD, "1", "unknown", "a", ""),
    (NEW, "1", "unknown", "a", None),
    (OLD, "1", None, "a", "x"),
    (OLD, "1", None, "a", "x"),
    (NEW, "1", None, "a", "x"),
    (NEW, "1", None, "b", "y"),
    (OLD, "1", "gone", "a", "x"),
    (OLD, "1", "gone", "a", "y"),
    (NEW, "1", "come", None, None),
    (OLD, None, "keyless", "a", "x"),
    (NEW, None, "keyless", "b", "y"),
]


def audit_rows(spark, rows):
    """Audit the same rows in two feeds: `wide` includes the `note` column and `plain` omits it."""
    headers = {"wide": [*KNOWN_COLUMNS, "note"], "plain": KNOWN_COLUMNS}
    records = literal_table(
        spark,
        schema_of(*ATTEMPT_SCHEMA, *KNOWN_COLUMNS, "raw_filename", OTHER_CELLS_FIELD),
        (
            (feed, day, 1, well, "u", key, purpose, None, None, "f", other_cells)
            for day, well, key, purpose, note in rows
            for feed, other_cells in (("wide", [("note", note)]), ("plain", []))
        ),
    )
    metadata_columns = (
        "previous_date",
        "previous_attempt",
        "columns",
        "previous_columns",
    )
    pairs = literal_table(
        spark,
        schema_of(
            *ATTEMPT_SCHEMA, *(SCREENED_SCHEMA[name] for name in metadata_columns)
        ),
        ((feed, NEW, 1, OLD, 1, columns, columns) for feed, columns in headers.items()),
    )
    return (
        Comparison.of_deliveries(records, pairs, all_columns=True).for_report(),
        pairs,
    )


@pytest.fixture(scope="module")
def audit(spark):
    return audit_rows(spark, ROWS)


def test_nulls_blanks_and_duplicates_count_equally_in_known_and_unknown_columns(audit):
    changed = column_changes(*audit).filter("n_edited > 0")
    assert collect_multiset(
        changed, "feed", "column_name", "n_edited", "n_old_only", "n_new_only"
    ) == {
        ("plain", "purpose", 3, 2, 1): 1,
        ("wide", "purpose", 3, 2, 1): 1,
        ("wide", "note", 3, 2, 1): 1,
    }
    note_diffs = differing_cells(audit[0]).filter("field = 'note' AND side = 'both'")
    assert collect_multiset(note_diffs, "old_value", "new_value") == {
        ("", None): 1,
        ("x", "y"): 2,
    }


def test_ingredient_is_listed_once_with_known_and_unknown_column_edits(audit):
    result = (
        differing_ingredients(audit[0])
        .filter("feed = 'wide'")
        .selectExpr(
            "ingredient_key", "side", "array_join(sort_array(edited), ' ')", "n_rows"
        )
    )
    assert collect_multiset(result) == Counter(
        [
            ("known", "both", "purpose", 1),
            ("unknown", "both", "note", 1),
            (None, "both", "note purpose", 2),
            ("gone", "left_only", None, 2),
            ("come", "right_only", None, 1),
        ]
    )


def test_empty_deliveries_report_no_column_changes(spark):
    counts = collect_multiset(
        column_changes(*audit_rows(spark, [])), "compared", "n_edited", "n_disclosures"
    )
    assert counts == {(True, 0, 0): 11}


def test_only_unknown_columns_are_exploded(audit, capsys):
    differing_ingredients(audit[0]).explain("formatted")
    [explode_args] = re.findall(r"Arguments: explode\(.*", capsys.readouterr().out)
    assert "others" in explode_args and "purpose" not in explode_args


def test_events_report_and_column_counts_reuse_intermediate_results(
    spark, audit, capsys
):
    comparison, pairs = audit
    build_report_items(comparison)
    with counted_jobs(spark) as job_ids:
        change_events(comparison).explain("formatted")
        column_changes(comparison, pairs).explain("formatted")
    assert not job_ids
    assert not re.search("xxhash64|element_at", capsys.readouterr().out)
