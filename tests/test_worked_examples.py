"""One small test case per family of analyses, with hand-computed expected rows."""

from collections import Counter
from datetime import date, datetime, timezone

import pytest

from snapwatch.queries.catalog import all_queries
from snapwatch.schema import EDIT, PLACEHOLDER_API_NUMBER, REMOVAL, ROW_KEY
from tests import messy_data
from tests.messy_data import make_zip
from tests.support import collect_multiset


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects selected columns as a multiset."""

    def run_query(query_name: str, columns: str, **tables: list[dict]) -> Counter:
        data_dir = tmp_path / query_name
        data_dir.mkdir()
        result_df = all_queries()[query_name](
            spark, messy_data.write_tables(data_dir, tables)
        )
        return collect_multiset(result_df, *columns.split())

    return run_query


def build_snapshot_rows(columns: str, *snapshots: str) -> list[dict]:
    """Parse daily snapshots, dated from 2024-01-01, of whitespace-separated rows of comma-separated values."""
    return [
        {
            "snapshot_date": date(2024, 1, day),
            **dict(zip(columns.split(), row.split(","))),
        }
        for day, snapshot in enumerate(snapshots, 1)
        for row in snapshot.replace("NOWELL", PLACEHOLDER_API_NUMBER).split()
    ]


def test_removal_reasons_ignore_matches_on_blank_or_placeholder_keys(answer):
    old_snapshot = """
        1,moves,d1,A,w  2,refiles,d2,A,w  3,twice,d3,A,w  4,,d4,A,w  ,blank,d5,A,w
        NOWELL,stranger,d6,A,w  NOWELL,again,d7,A,w  NOWELL,nameless,d8,,"""
    new_snapshot = """
        9,moves,d1,A,w  2,other,d2,A,w    3,later,d3,B,v  5,,d9,B,v  ,another,d5,B,v
        NOWELL,unrelated,d6,B,v  NOWELL,second,d7,A,w,9  NOWELL,anonymous,d8,,,9"""
    rows = build_snapshot_rows(
        "api_number upload_key job_end_date operator_name well_name tvd",
        old_snapshot,
        new_snapshot,
    )
    assert answer(
        "removal_reasons", "upload_key reason", snapshot_rows=rows
    ) == Counter(
        [
            ("moves", "moved"),
            ("refiles", "refiled"),
            ("twice", "superseded"),
            ("again", "superseded"),
            *(
                (upload_key, "unexplained")
                for upload_key in ("", "blank", "stranger", "nameless")
            ),
        ]
    )


@pytest.mark.parametrize("name", ["audit_snapshots", "stream_change_feed"])
def test_removal_labels_are_aggregated_independently_from_uncompared_columns(
    answer, name
):
    key_header = ",".join(ROW_KEY)
    csv_texts = [
        f"{key_header},operator_name,job_end_date\n1,u,i,A,2021-01-01\n1,u,i,B,2020-01-01\n",
        key_header + "\n2,v,i" * 20,
    ]
    archives = [
        {
            "feed": "f",
            "arrival_date": date(2024, 1, day),
            "landed_at": datetime(2024, 1, 2, tzinfo=timezone.utc),
            "content": make_zip({"a.csv": csv_text.encode()}, 0),
        }
        for day, csv_text in enumerate(csv_texts, 1)
    ]
    labels = answer(
        name, "type_of_diff operator_name orig_date", landed_archives=archives
    )
    assert labels == {(REMOVAL, "A", "2020-01-01"): 1}


def test_curation_gaps(answer):
    columns = "upload_key ingredient_key"
    raw_rows = build_snapshot_rows(
        columns, "same,i late,i never,i cut,i cut,i cut,j", "late,i"
    )
    curated_rows = build_snapshot_rows(columns, "same,i cut,i cut,k", "late,i ghost,i")
    output_columns = "upload_key status n_raw n_curated n_matched curated_on"
    assert answer(
        "curation_gaps",
        output_columns,
        snapshot_rows=raw_rows,
        chem_records=curated_rows,
    ) == Counter(
        [
            ("late", "delayed", 1, 0, 0, date(2024, 1, 2)),
            ("never", "missing", 1, 0, 0, None),
            ("cut", "mismatched", 3, 2, 1, None),
            ("ghost", "orphaned", 0, 1, 0, None),
        ]
    )


def test_same_change_in_three_disclosures_is_a_bulk_edit(answer):
    old_snapshot = "1,a,i,Acme,1  2,b,i,Acme,1  3,c,i,Acme,5  4,d,i,Acme,5"
    new_snapshot = "1,a,i,Bolt,2  2,b,i,Bolt,2  3,c,i,Bolt,5  4,d,i,Acme,5"
    rows = build_snapshot_rows(
        "api_number upload_key ingredient_key operator_name tvd",
        old_snapshot,
        new_snapshot,
    )
    actual = answer(
        "bulk_edits", "field old_value new_value n_disclosures", snapshot_rows=rows
    )
    assert actual == {("operator_name", "Acme", "Bolt", 3): 1}


def test_field_change_frequency_deduplicates_rerun_events(answer):
    edit = {"new_date": "2023-05-06", "type_of_diff": EDIT}
    history = [{**edit, "api_number": "1", "fields_changed": "tvd; purpose; "}] * 2
    history.append({**edit, "api_number": "2", "fields_changed": "tvd; "})
    actual = answer(
        "field_change_frequency", "month field n_events share", change_history=history
    )
    assert actual == Counter(
        [("2023-05", "tvd", 2, 1.0), ("2023-05", "purpose", 1, 0.5)]
    )


def test_weekly_additions_end_weeks_on_saturday_and_deduplicate_uploads(answer):
    entries = [("a", "2024-01-06", 2), ("b", "2024-01-07", 3), ("a", "2024-01-08", 9)]
    entries += [("c", "2024-01-13", None), ("d", "1/9/2024", 1)]
    ledger = [
        dict(zip(("upload_key", "date_added", "num_records"), entry))
        for entry in entries
    ]
    output_columns = "week_ending n_uploads n_records total_uploads"
    assert answer("weekly_additions", output_columns, upload_ledger=ledger) == Counter(
        [(date(2024, 1, 6), 1, 2, 1), (date(2024, 1, 13), 2, 3, 3)]
    )
