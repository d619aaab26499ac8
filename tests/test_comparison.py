"""Tests for the audit rules, using a pair of snapshots small enough to verify by hand."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from snapwatch.operators.cells import (
    summarize_cell_diffs,
    change_profile,
    differing_cells,
)
from snapwatch.operators.comparison import Comparison
from snapwatch.operators.events import change_events, changed_fields, removal_events
from snapwatch.operators.rows import (
    find_changed_disclosures,
    find_row_count_drift,
    well_row_counts,
)
from snapwatch.schema import EDIT, REMOVAL
from tests.support import parse_text_table, collect_multiset

HEADER = "api_number,upload_key,ingredient_key,operator_name,job_end_date,cas_number,raw_filename"
OLD_CSV = f"""{HEADER}
    01,U1,i01,Acme,2020-01-01,7732-18-5,f1
    01,U1,i02,Acme,2020-01-01,NULL,f1
    02,U2,i03,NULL,2020-02-01,50-00-0,f1
    02,U2,i04,Bolt,2020-02-01,64-17-5,f1
    03,U3,i05,Core,2020-03-01,50-00-0,f2
    03,U4,i06,Core,2020-04-01,50-00-0,f2
    03,U4,i07,Core,2020-04-01,NULL,f2
    04,U5,i08,Dune,2020-05-01,50-00-0,f2
    05,U6,i09,Echo,2020-06-01,50-00-0,f3
    05,U6,i10,Echo,2020-06-01,64-17-5,f3
    06,U7,i11,Fir,2020-07-01,50-00-0,f3
    07,U8,i12,Gale,2020-08-01,50-00-0,f3
    NULL,U9,i13,Hill,2020-09-01,50-00-0,f3
"""
NEW_CSV = f"""{HEADER}
    01,U1,i02,Acme,2020-01-01,NULL,f4
    01,U1,i01,Acme,2020-01-01,7732-18-5,f4
    03,U3,i05,Core,2020-03-01,50-00-0,f2
    03,U4,i06,Core LLC,2020-04-01,50-00-0,f2
    03,U4,i07,Core LLC,2020-04-01,NULL,f2
    04,U5,i08,Dune,2020-05-01,67-56-1,f2
    05,U6,i09,Echo,2020-06-01,50-00-0,f3
    06,U7,i11,Fir,2020-07-01,50-00-0,f3
    06,U7,i11,Fir,2020-07-01,50-00-0,f3
    08,U8,i12,Gale,2020-08-01,50-00-0,f3
    09,U10,i14,Iris,2020-10-01,NULL,f4
"""
DAY = "2024-01-06"
ALL_FIELDS = "api_number; cas_number; job_end_date; operator_name; upload_key; "
EXPECTED_REMOVALS = [
    ("02", "U2", DAY, REMOVAL, "", "Bolt", "2020-02-01"),
    ("07", "U8", DAY, REMOVAL, "", "Gale", "2020-08-01"),
]
EXPECTED_EDITS = [
    ("03", "U4", DAY, EDIT, "operator_name; ", "Core", "2020-04-01"),
    ("04", "U5", DAY, EDIT, "cas_number; ", "Dune", "2020-05-01"),
    ("05", "U6", DAY, EDIT, ALL_FIELDS, "Echo", "2020-06-01"),
]


@pytest.fixture(scope="module")
def old(spark):
    return parse_text_table(spark, OLD_CSV)


@pytest.fixture(scope="module")
def new(spark):
    return parse_text_table(spark, NEW_CSV)


@pytest.fixture(scope="module")
def comparison(old, new):
    return Comparison.between(old, new, DAY)


def make_single_ingredient_df(spark, column: str, *values: str):
    lines = "\n".join(f"1,u,NULL,{value}" for value in values)
    return parse_text_table(
        spark, f"api_number,upload_key,ingredient_key,{column}\n{lines}"
    )


def test_change_events_ignore_moves_duplicates_and_additions(comparison):
    assert collect_multiset(change_events(comparison)) == Counter(
        EXPECTED_REMOVALS + EXPECTED_EDITS
    )


def test_removal_events_contain_only_removals(comparison):
    assert collect_multiset(removal_events(comparison)) == Counter(EXPECTED_REMOVALS)


def test_well_shared_row_count_includes_unchanged_disclosures(comparison):
    expected = [("03", 1, 2, 2), ("04", 0, 1, 1), ("05", 1, 1, 0)]
    assert collect_multiset(well_row_counts(comparison)) == Counter(expected)


def test_duplicate_row_marks_disclosure_as_changed(comparison):
    changed_keys = {
        row.upload_key for row in find_changed_disclosures(comparison).collect()
    }
    assert changed_keys == {"U4", "U5", "U6", "U7"}


def test_deleted_ingredient_marks_all_fields_changed_and_none_edited(comparison):
    assert ("05", ALL_FIELDS, "") in collect_multiset(changed_fields(comparison))


def test_row_count_drift_includes_removed_files_only_when_requested(comparison):
    expected_drift = [("f3", 5, 4), ("f4", None, 3)]
    assert collect_multiset(find_row_count_drift(comparison)) == Counter(expected_drift)
    with_removed_df = find_row_count_drift(comparison, include_vanished=True)
    assert collect_multiset(with_removed_df) == Counter(
        [*expected_drift, ("f1", 4, None)]
    )


def test_ignores_column_order_partitioning_and_unshared_columns(old, new):
    reshaped_df = new.select(
        *reversed(new.columns), lit("x").alias("extra")
    ).repartition(5)
    events = change_events(
        Comparison.between(old.withColumn("gone", lit("y")), reshaped_df, DAY)
    )
    assert collect_multiset(events) == Counter(EXPECTED_REMOVALS + EXPECTED_EDITS)


def test_removal_keeps_operator_when_new_snapshot_lacks_column(old, new):
    events = change_events(Comparison.between(old, new.drop("operator_name"), DAY))
    assert set(EXPECTED_REMOVALS) <= set(collect_multiset(events))
    assert "03" not in {row.api_number for row in events.collect()}


def test_identical_snapshots_produce_no_events(old):
    assert change_events(Comparison.between(old, old.repartition(3))).isEmpty()


def test_supports_special_characters_in_column_names(spark):
    name = "it's a.b `c`"
    before, after = (make_single_ingredient_df(spark, name, value) for value in "xy")
    assert (
        changed_fields(Comparison.between(before, after)).first().fields_edited
        == f"{name}; "
    )


def test_duplicate_ingredient_keys_match_many_to_many(spark):
    before = make_single_ingredient_df(spark, "purpose", "a", "a", "NULL")
    after = make_single_ingredient_df(spark, "purpose", "a", "b", "b")
    cells = differing_cells(Comparison.between(before, after))
    expected = {("a", "b"): 4, (None, "a"): 1, (None, "b"): 2}
    assert collect_multiset(cells, "old_value", "new_value") == expected


@pytest.mark.parametrize(
    "before, after, first",
    [
        (["a", "b", "c"], ["a", "NULL"], ("a", None)),
        (["a", "c", "b"], ["a"], ("b", "a")),
    ],
)
def test_header_field_reports_first_differing_pair(spark, before, after, first):
    snapshots = (
        make_single_ingredient_df(spark, "tvd", *values) for values in (before, after)
    )
    cells = summarize_cell_diffs(Comparison.between(*snapshots))
    assert collect_multiset(cells, "old_value", "new_value") == {first: 1}


def test_counts_ten_billion_row_pairs_without_materializing_them(spark):
    def make_snapshot(start: int):
        keys = ("'1' AS api_number", "'u' AS upload_key", "'i' AS ingredient_key")
        return spark.range(start, start + 100_000).selectExpr(
            *keys, "string(id) AS purpose"
        )

    comparison = Comparison.between(make_snapshot(0), make_snapshot(1))
    assert change_profile(comparison).first().purpose_cells == 100_000**2 - 99_999
    assert change_events(comparison).first().fields_changed == "purpose; "
