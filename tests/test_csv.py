"""Tests for loose and zipped CSV files. The malformed strings and corrupt files are synthetic."""

import csv
import io
from collections import Counter
from itertools import product
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapwatch.schema import PUBLISHED_NAMES, ROW_KEY
from snapwatch.sources import csv_decoding
from snapwatch.sources.archives import (
    load_archive_file,
    read_archive,
    filter_valid_records,
    unpack_archives,
)
from snapwatch.sources.csv_tables import (
    read_history_csv,
    read_ledger_csv,
    write_history_csv,
    write_ledger_csv,
)
from snapwatch.sources.loose_csv import read_loose_csv, write_loose_csv
from tests.messy_data import make_zip
from tests.support import make_input_table, collect_multiset

SPECIAL_CHARACTERS = 'a"$,\r\n \\#\0\x01\ufeff\uffff'
EDGE_CASE_STRINGS = [
    "".join(text) for n in (1, 2, 3) for text in product(SPECIAL_CHARACTERS, repeat=n)
]
KEY_HEADER = b"api_number,upload_key,ingredient_key"
MEMBERS = {
    "one.csv": KEY_HEADER
    + b',purpose\n001,NA,," a,""b""\r\nc\\"\n\nshort\n1,2,3,4,5\n',
    "two [b].csv": b'\xef\xbb\xbfingredient_key,form,upload_key,api_number\r\ni,2,"u\r\nv",02\r\n',
    "header only.csv": KEY_HEADER + b"\n",
    "notes.txt": b"\xff not a table",
}
EXPECTED_RECORDS = [
    ("one.csv", "001", "NA", "", ' a,"b"\r\nc\\'),
    ("two [b].csv", "02", "u\r\nv", "i", None),
]


def archive(tmp_path, members: dict[str, bytes]) -> str:
    path = tmp_path / "a delivery%.zip"
    path.write_bytes(make_zip(members))
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ledger_csv_round_trips_special_characters(spark, tmp_path, line_end):
    rows = [
        {"date_added": t, "num_records": 2**62 + 1, "weekly_report": t}
        for t in EDGE_CASE_STRINGS
    ]
    ledger = make_input_table(spark, "upload_ledger", [*rows, {}, {}])
    write_ledger_csv(ledger, f"{tmp_path}/ledger", line_end)
    assert collect_multiset(
        read_ledger_csv(spark, f"{tmp_path}/ledger")
    ) == collect_multiset(ledger)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_history_csv_round_trips_special_characters(spark, tmp_path, line_end):
    rows = [
        {"api_number": t, "fields_changed": "", "upload_key": t}
        for t in EDGE_CASE_STRINGS
    ]
    history = make_input_table(spark, "change_history", rows)
    write_history_csv(history, f"{tmp_path}/history", line_end)
    assert collect_multiset(
        read_history_csv(spark, f"{tmp_path}/history")
    ) == collect_multiset(history)


def test_history_csv_uses_dollar_sign_as_quote_character(spark, tmp_path):
    event = {
        "api_number": "007",
        "new_date": 'a"b',
        "operator_name": "US$ 5",
        "orig_date": "A, B",
    }
    write_history_csv(
        make_input_table(spark, "change_history", [event]), f"{tmp_path}/history"
    )
    [file] = (tmp_path / "history").glob("*.csv")
    assert file.read_text().splitlines() == [
        "api_number,fields_changed,new_date,operator_name,orig_date,type_of_diff,upload_key",
        '007,,a"b,$US$$ 5$,$A, B$,,',
    ]


def test_manually_edited_ledger_is_read_by_column_name(spark, tmp_path):
    content = b"weekly_report,note,num_records,UploadKey,date_added\r\n,ok,12.0,007,3/7/2021\r\n"
    (tmp_path / "ledger.csv").write_bytes(content)
    ledger = read_ledger_csv(spark, f"{tmp_path}/ledger.csv")
    assert collect_multiset(ledger) == {("007", "3/7/2021", 12, None, "ok"): 1}


def test_zip_members_are_unioned_by_column_name_with_values_unchanged(spark, tmp_path):
    df = read_archive(spark, archive(tmp_path, MEMBERS))
    assert df.columns == ["raw_filename", *ROW_KEY, "purpose"]
    assert collect_multiset(df) == Counter(EXPECTED_RECORDS)


def test_loose_files_yield_same_records_as_zipped_files(spark, tmp_path):
    for name, content in MEMBERS.items():
        (tmp_path / name).write_bytes(content)
    valid_df = filter_valid_records(read_loose_csv(spark, str(tmp_path)))
    assert collect_multiset(valid_df, "raw_filename", *ROW_KEY, "purpose") == Counter(
        EXPECTED_RECORDS
    )
    assert collect_multiset(valid_df, "api_number") == {("001",): 1, ("02",): 1}
    assert valid_df.count() == len(EXPECTED_RECORDS)


def test_loose_and_zipped_readers_agree_on_mixed_line_endings_and_malformed_records(
    spark, tmp_path
):
    members = {
        "_crlf header.csv": KEY_HEADER + b"\r\n1,u,i\n2,u,i\n3,u,i\n",
        "lf header.csv": KEY_HEADER + b'\n4,u,i\r\n"too\r\nshort"\r\n5,u,i',
    }
    (tmp_path / "loose").mkdir()
    for name, content in members.items():
        (tmp_path / "loose" / name).write_bytes(content)
    expected = Counter(
        [
            *(("_crlf header.csv", well, "i", None) for well in "123"),
            *(("lf header.csv", well, "i", None) for well in "45"),
            ("lf header.csv", None, None, "too\r\nshort"),
        ]
    )
    loose_df = read_loose_csv(spark, f"{tmp_path}/loose")
    unzipped_df = unpack_archives(
        load_archive_file(spark, archive(tmp_path, members)), ["archive"]
    )
    for df in (loose_df, unzipped_df):
        actual_df = df.selectExpr(
            "raw_filename", "api_number", "ingredient_key", "malformed[0]"
        )
        assert collect_multiset(actual_df) == expected


def test_loose_csv_round_trips_special_characters_and_file_names(spark, tmp_path):
    names = ["x" * 264, "a.csv._COPYING_", "_hidden", ".", "a/b\n", "007"]
    rows = [
        {"raw_filename": names[i % 6], "purpose": text}
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    snapshot = make_input_table(spark, "snapshot_rows", rows)
    write_loose_csv(snapshot, f"{tmp_path}/loose")
    actual_df = read_loose_csv(spark, f"{tmp_path}/loose")
    assert collect_multiset(actual_df, "raw_filename", "purpose") == collect_multiset(
        snapshot, "raw_filename", "purpose"
    )


def test_ledger_with_malformed_record_raises(spark, tmp_path):
    text = "upload_key,date_added,num_records,weekly_report\nu,2024-01-06,1\n"
    (tmp_path / "ledger.csv").write_text(text)
    with pytest.raises(Exception, match="does not fit its header"):
        read_ledger_csv(spark, f"{tmp_path}/ledger.csv").collect()


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.text('ab,,""\n\n\r\x01é\ufeff', max_size=120), st.sampled_from([16, 64, 4096])
)
def test_decoding_matches_stdlib_csv_for_any_block_size(prefix, block_bytes):
    # Add a suffix because a trailing line break inside an unclosed quote is ambiguous to parse.
    body = f"{prefix}end"
    masked_body = body.replace("\r\n", "\0").replace("\r", "R").replace("\0", "\r\n")
    records = filter(None, csv.reader(io.StringIO(masked_body, newline="")))
    expected = Counter(
        tuple(cell.replace("R", "\r") for cell in record) for record in records
    )
    actual = Counter()
    with mock.patch.object(csv_decoding, "_BLOCK_BYTES", block_bytes):
        for block in csv_decoding.CsvFile(
            lambda: io.BytesIO(f"x,y\n{body}".encode())
        ).records():
            is_malformed = isinstance(block, list)
            actual.update(
                map(tuple, block) if is_malformed else zip(*block.to_pydict().values())
            )
    assert actual == expected


def test_preserves_bare_carriage_returns_and_large_cells(spark, tmp_path):
    large_value = "x" * 3_000_000
    member = KEY_HEADER + f"\na\rb,{large_value},c\r\r\n".encode()
    df = read_archive(spark, archive(tmp_path, {"a.csv": member}))
    assert collect_multiset(df, *ROW_KEY) == {("a\rb", large_value, "c\r"): 1}


def test_applies_header_aliases_and_keeps_unknown_columns_when_requested(
    spark, tmp_path
):
    path = archive(
        tmp_path, {"a.csv": b"APINumber,UploadKey,IngredientKey,Source\n1,u,i,web\n"}
    )
    row = read_archive(spark, path, all_columns=True, aliases=PUBLISHED_NAMES).first()
    assert (row.api_number, row.Source) == ("1", "web")


@pytest.mark.parametrize(
    "content, reason",
    [
        (b"", "broken"),
        (
            make_zip({"a.csv": b"\xe9" + b"x" * 99_999 + b"end"}, 0).replace(
                b"end", b"END"
            ),
            "broken",
        ),
        (make_zip({"a.CSV": KEY_HEADER}), "no_csv"),
        (
            make_zip({"a.csv": b"no keys", "b.csv": KEY_HEADER + b"\n\xe9"}),
            "bad_encoding",
        ),
        (make_zip({"a.csv": KEY_HEADER, "b.csv": b" " + KEY_HEADER}), "missing_key"),
    ],
    ids=[
        "empty",
        "checksum before encoding",
        "no table",
        "encoding before keys",
        "padded key",
    ],
)
def test_unreadable_archive_raises_with_highest_priority_reason(
    spark, tmp_path, content, reason
):
    (tmp_path / "a.zip").write_bytes(content)
    with pytest.raises(ValueError, match=f"{reason}$"):
        read_archive(spark, f"{tmp_path}/a.zip")
