"""Tests for reusing existing stores: from another job, with late-arriving data, or after cleanup.

The small archives, including the truncated one, are synthetic test data.
"""

import shutil
from collections import Counter
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from snapwatch.cli import main
from snapwatch.operators.series import SnapshotSeries
from snapwatch.plans.csv_state import update_ledger_and_history
from snapwatch.plans.cycle import RegistryStore, run_cycle
from snapwatch.plans.daily import FeedStore, daily_cycle
from snapwatch.plans.intake import Landing
from snapwatch.plans.ledger import close_weekly_report
from snapwatch.plans.release import read_released_table
from snapwatch.plans.restatement import RestatedHistory
from snapwatch.queries.inputs import compare_latest_pair
from snapwatch.schema import EDIT, REMOVAL, ROW_KEY, schema_of
from snapwatch.sources.files import Folder
from snapwatch.sources.store import EditionLog, StoredTable
from tests.messy_data import make_csv_bytes, make_zip
from tests.support import (
    Stopped,
    get_file_mtimes,
    make_input_table,
    stopping_at,
    parse_text_table,
    collect_multiset,
)


def build_archive_bytes(upload_keys: str, **column_values: str) -> bytes:
    """Build an uncompressed zip with one row per character of `upload_keys`, so size grows with key count."""
    rows = [{**dict.fromkeys(ROW_KEY, key), **column_values} for key in upload_keys]
    return make_zip({"a.csv": make_csv_bytes(rows, [*ROW_KEY, *column_values])}, 0)


def create_landed_archives_df(spark, *archives: tuple[str, int, bytes]):
    rows = (
        {"feed": f, "arrival_date": date(2024, 1, d), "content": c}
        for f, d, c in archives
    )
    return make_input_table(spark, "landed_archives", rows)


def land(base_dir: Path, day: int, content: bytes) -> None:
    (base_dir / "download.zip").write_bytes(content)
    options = ["--feed", "main", "--date", f"2024-01-{day:02d}"]
    main(["land", f"{base_dir}/download.zip", f"{base_dir}/landing", *options])


def test_weekly_report_and_download_retry_between_daily_runs(spark, tmp_path):
    daily_args = ["daily", f"{tmp_path}/landing", f"{tmp_path}/store", "--all-columns"]
    full_archive = build_archive_bytes("abcd", form="2", Extra="x")
    land(tmp_path, 4, build_archive_bytes("abc", form="1"))
    land(tmp_path, 8, full_archive[:20])
    main([*daily_args, "--skip-audit"])
    main(["weekly", f"{tmp_path}/store", "--date", "2024-01-06"])
    for _ in range(2):
        land(tmp_path, 8, full_archive)
    main(daily_args)

    landing = Landing(spark, f"{tmp_path}/landing")
    store = FeedStore(spark, f"{tmp_path}/store")
    assert landing.manifest.read().count() == 3
    assert (date(2024, 1, 8), len(full_archive)) in collect_multiset(
        landing.days(), "arrival_date", "n_bytes"
    )
    assert collect_multiset(
        store.outcomes.read(), "attempt", "status", "n_added", "n_edited"
    ) == Counter(
        [(1, "accepted", 3, None), (1, "rejected", None, None), (2, "accepted", 1, 3)]
    )
    assert collect_multiset(
        store.ledger.read(), "feed", "upload_key", "weekly_report"
    ) == Counter([*(("main", key, "2024-01-06") for key in "abc"), ("main", "d", None)])
    assert collect_multiset(
        store.backlogs(), "n_ledger", "last_report", "n_unreported"
    ) == Counter([(3, None, 3), (4, "2024-01-06", 1)])
    assert collect_multiset(store.history.read(), "type_of_diff", "fields_changed") == {
        (EDIT, "form; "): 3
    }
    report_parts = Path(store.audits.latest().path).glob("report/*/part-*")
    assert "Columns not compared: Extra\n" in "".join(
        part.read_text() for part in report_parts
    )


def test_external_records_are_counted_and_released_with_lookups(
    spark, empty_dir, tmp_path
):
    store_path = f"{tmp_path}/store"
    records_path = f"{tmp_path}/records"
    curated_df = parse_text_table(
        spark, "feed,upload_key,bg_cas\nmain,a,x\nmain,a,NULL\nother,b,x"
    )
    curated_df.selectExpr("*", "DATE '2024-01-06' AS arrival_date").write.parquet(
        records_path
    )
    land(tmp_path, 6, build_archive_bytes("ab"))
    options = [
        "--records",
        records_path,
        "--lookups",
        empty_dir,
        "--weekly-reports",
        "--skip-audit",
    ]
    main(["daily", f"{tmp_path}/landing", store_path, *options])
    main(["compact", store_path])
    main(["backlog", store_path, "--out", f"{tmp_path}/backlog"])

    backlog_df = spark.read.parquet(f"{tmp_path}/backlog")
    assert collect_multiset(backlog_df, "n_added", "n_records", "n_unreported") == {
        (1, 1, 1): 1
    }
    store = FeedStore(spark, store_path)
    assert collect_multiset(store.ledger.read(), "upload_key", "weekly_report") == {
        ("a", "2024-01-06"): 1
    }
    assert read_released_table(store.releases, "base", "chem_records").count() == 2
    assert read_released_table(store.releases, "lookup", "company_lookup").isEmpty()


def test_releases_include_all_feeds_and_runs_resume_after_compaction(spark, tmp_path):
    store = FeedStore(spark, str(tmp_path))
    lookups = {
        "cas_lookup": make_input_table(spark, "cas_lookup", [{"cas_number": "50-00-0"}])
    }
    archives = [
        ("a", 1, build_archive_bytes("p")),
        ("b", 1, build_archive_bytes("q")),
        ("b", 2, build_archive_bytes("qr")),
    ]
    for n_landed in (2, 3):
        landed_df = create_landed_archives_df(spark, *archives[:n_landed])
        outcomes = collect_multiset(
            daily_cycle(landed_df, store, audit=False, lookups=lookups)
        )

    def collect_released_keys() -> Counter:
        return collect_multiset(
            read_released_table(store.releases, "base", "rows"), "feed", "upload_key"
        )

    expected_keys = Counter([("a", "p"), ("b", "q"), ("b", "r")])
    assert collect_released_keys() == expected_keys
    for obsolete_dir in store.compact():
        shutil.rmtree(obsolete_dir)
    assert (
        collect_released_keys()
        == collect_multiset(store.records.rows(), "feed", "upload_key")
        == expected_keys
    )
    assert read_released_table(store.releases, "lookup", "cas_lookup").count() == 1
    assert len(list(tmp_path.glob("re[cl]*/edition=*"))) == 2
    assert (
        collect_multiset(
            daily_cycle(create_landed_archives_df(spark, *archives), store)
        )
        == outcomes
    )
    daily_cycle(
        create_landed_archives_df(spark, ("a", 3, build_archive_bytes("st"))), store
    )
    assert collect_multiset(store.history.read(), "upload_key", "type_of_diff") == {
        ("p", REMOVAL): 1
    }


def test_late_arriving_records_are_registered_and_published(spark, tmp_path):
    def build_series(table_name: str, *upload_keys_by_day: str) -> SnapshotSeries:
        rows = [
            {"snapshot_date": date(2024, 1, day), **dict.fromkeys(ROW_KEY, key)}
            for day, upload_keys in enumerate(upload_keys_by_day, 1)
            for key in upload_keys
        ]
        return SnapshotSeries.of(make_input_table(spark, table_name, rows))

    def run_and_collect_summary(*curated_keys_by_day: str) -> Counter:
        summary_df = run_cycle(
            store,
            snapshots,
            build_series("chem_records", *curated_keys_by_day),
            {},
            audit=False,
        )
        return collect_multiset(summary_df, "n_added", "published", "n_unreported")

    store = RegistryStore(spark, str(tmp_path))
    snapshots = build_series("snapshot_rows", "a", "ab")
    assert run_and_collect_summary("a") == {(1, True, 1): 1}
    assert run_and_collect_summary("a", "ab") == {(1, True, 2): 1}
    released_df = read_released_table(store.releases, "base", "chem_records")
    assert collect_multiset(released_df, "upload_key") == {("a",): 1, ("b",): 1}

    close_weekly_report(store.ledger, store.weekly_reports, date(2024, 1, 6))
    for obsolete_dir in store.ledger.reclaimable() + store.releases.reclaimable():
        shutil.rmtree(obsolete_dir)
    mtimes_before = get_file_mtimes(tmp_path)
    assert run_and_collect_summary("a", "ab") == {(1, True, 2): 1}
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_late_archive_restates_event_date_exactly_once(spark, tmp_path):
    job = RestatedHistory(spark, str(tmp_path))
    archives = [
        ("f", 1, build_archive_bytes("ab")),
        ("f", 3, build_archive_bytes("a")),
        ("f", 2, build_archive_bytes("a")),
    ]
    job.work_in(create_landed_archives_df(spark, *archives[:2]))
    with stopping_at("/history/"), pytest.raises(Stopped):
        job.work_in(create_landed_archives_df(spark, *archives))
    restated_df = job.work_in(create_landed_archives_df(spark, *archives))
    assert collect_multiset(restated_df, "upload_key", "new_date", "action") == Counter(
        [("b", "2024-01-03", "withdrawn"), ("b", "2024-01-02", "added")]
    )
    assert job.work_in(create_landed_archives_df(spark, *archives)).isEmpty()
    assert collect_multiset(job.history.read(), "upload_key", "new_date") == {
        ("b", "2024-01-02"): 1
    }


def test_manually_maintained_csvs_are_imported_updated_and_exported(
    spark, empty_dir, tmp_path
):
    ledger_csv = b"UploadKey,date_added,my note,num_records,weekly_report\r\nu,2024-01-01,ok,2,\r\n"
    history_csv = (
        b"APINumber,OperatorName,UploadKey,fields_changed,new_date,orig_date,type_of_diff\r\n"
        b"007,$two\nlines$,u,TVD;  CASNumber ; Other; ,2024-01-02,,changes within disclosure\r\n"
    )
    (tmp_path / "ledger.csv").write_bytes(ledger_csv)
    (tmp_path / "history.csv").write_bytes(history_csv)
    main(
        [
            "adopt",
            f"{tmp_path}/ledger.csv",
            f"{tmp_path}/history.csv",
            f"{tmp_path}/store",
        ]
    )
    store = RegistryStore(spark, f"{tmp_path}/store")
    assert store.history.read().first().fields_changed == "tvd;  cas_number ; Other; "

    record = {"snapshot_date": date(2024, 1, 3), "upload_key": "v"}
    update_ledger_and_history(
        store,
        make_input_table(spark, "chem_records", [record]),
        compare_latest_pair(spark, empty_dir),
    )
    main(
        [
            "export",
            f"{tmp_path}/store",
            f"{tmp_path}/out",
            "--crlf",
            "--published-names",
        ]
    )

    def read_exported_lines(table_name: str) -> set[bytes]:
        parts = tmp_path.glob(f"out/{table_name}/*.csv")
        return {line for part in parts for line in part.read_bytes().split(b"\r\n")}

    assert read_exported_lines("ledger") == {
        *ledger_csv.split(b"\r\n"),
        b"v,2024-01-03,,0,",
    }
    assert read_exported_lines("history") == set(history_csv.split(b"\r\n"))


def test_rejects_write_that_drops_a_column(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), schema_of("name"))
    table.start_from(parse_text_table(spark, "note,name\nkept,a"))
    with pytest.raises(ValueError, match="would lose note"):
        table.replace(parse_text_table(spark, "name\nb"))
    assert collect_multiset(table.read()) == {("a", "kept"): 1}


def test_legacy_store_layout_raises_instead_of_reading_as_empty(spark, tmp_path):
    (tmp_path / "edition=00000001.whole.imported").mkdir()
    (tmp_path / "edition=00000001.whole.imported" / "_FINISHED").touch()
    with pytest.raises(RuntimeError, match="older layout"):
        EditionLog(spark, str(tmp_path)).reclaimable()


def test_read_lists_only_commit_markers_since_last_overwrite(spark, tmp_path):
    for edition_number in range(1, 1001):
        marker_dir = tmp_path / "_finished" / f"{edition_number // 100:06d}"
        marker_dir.mkdir(parents=True, exist_ok=True)
        (
            marker_dir
            / f"edition={edition_number:08d}.{'whole' if edition_number == 998 else 'added'}.b{edition_number}"
        ).touch()
    with mock.patch.object(
        Folder, "names", autospec=True, side_effect=Folder.names
    ) as mock_names:
        current_editions = EditionLog(spark, str(tmp_path)).current()
    assert [edition.label for edition in current_editions] == ["b998", "b999", "b1000"]
    assert mock_names.call_count == 3
