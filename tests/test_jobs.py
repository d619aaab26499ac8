"""End-to-end tests of job output and of recovery from any failed write without loss or duplicates."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from snapwatch.cli import main
from snapwatch.operators.arrivals import classify_arrivals
from snapwatch.plans.audit import audit_archives, audit_feeds
from snapwatch.plans.cycle import RegistryStore
from snapwatch.plans.daily import FeedStore, daily_cycle
from snapwatch.plans.history import backfill_history
from snapwatch.plans.intake import (
    Landing,
    RecordTable,
    rotate_archives,
    unpack_deliveries,
)
from snapwatch.plans.release import publish, publish_if_new, read_released_table
from snapwatch.queries.inputs import read_snapshots
from snapwatch.queries.jobs import run_cycle
from snapwatch.schema import EDIT, EVENT_COLUMNS, REMOVAL
from snapwatch.sources.csv_tables import read_history_csv
from snapwatch.sources.landing import describe_archives, list_archives
from snapwatch.sources.store import EditionLog
from snapwatch.sources.tables import read_table
from tests import one_by_one
from tests.messy_data import make_csv_bytes, make_zip
from tests.support import (
    Stopped,
    assert_same_rows,
    get_file_mtimes,
    make_input_table,
    run_reference_sql,
    stopping_at,
    parse_text_table,
    collect_multiset,
)

RETAINED_ROW = {
    "api_number": "01",
    "upload_key": "a",
    "ingredient_key": "i",
    "operator_name": "US$, Inc.",
}
REMOVED_ROW = {"api_number": "02", "upload_key": "b", "ingredient_key": "j"}
ADDED_ROW = {
    "api_number": "03",
    "upload_key": "c",
    "ingredient_key": "k",
    "purpose": "Carrier fluid",
}
OLD_ZIP = make_zip(
    {
        "one.csv": make_csv_bytes(
            [{**RETAINED_ROW, "tvd": "1", "purpose": "p"}, REMOVED_ROW]
        )
    },
    0,
)
NEW_ZIP = make_zip(
    {
        "two.csv": make_csv_bytes(
            [{**RETAINED_ROW, "tvd": "2", "purpose": "q"}, ADDED_ROW]
        )
    },
    0,
)


@pytest.fixture
def archives(spark, messy_dir):
    return read_table(spark, messy_dir, "landed_archives")


@pytest.fixture
def two_zips(tmp_path):
    for name, content in (("old.zip", OLD_ZIP), ("new.zip", NEW_ZIP)):
        (tmp_path / name).write_bytes(content)
    return f"{tmp_path}/old.zip", f"{tmp_path}/new.zip"


def read_output_text(editions: EditionLog, subdir: str) -> str:
    files = sorted(Path(editions.finished()[-1].path).glob(f"{subdir}/part-*"))
    return "".join(file.read_text() for file in files)


def test_audit_writes_events_report_and_history(spark, two_zips, tmp_path):
    for _ in range(2):
        events = audit_archives(spark, *two_zips, str(tmp_path), "2024-01-06_redo")
    assert collect_multiset(
        events, "upload_key", "type_of_diff", "fields_changed"
    ) == Counter([("a", EDIT, "purpose; tvd; "), ("b", REMOVAL, "")])
    [history_edition] = EditionLog(spark, f"{tmp_path}/history").finished()
    history_df = read_history_csv(spark, history_edition.path)
    assert collect_multiset(history_df, "operator_name") == {
        ("US$, Inc.",): 1,
        (None,): 1,
    }

    audits = EditionLog(spark, f"{tmp_path}/audits")
    assert '"US$, Inc."' in read_output_text(audits, "events/date=2024-01-06_redo")
    report = read_output_text(audits, "report/date=2024-01-06_redo")
    expected_order = [
        "created 20",
        "old.zip",
        "new.zip",
        "two.csv",
        "## New",
        "## Dropped",
        "## Changed",
    ]
    expected_order += [
        "Well 01",
        "old_only rows: 1",
        "Disclosure a",
        'tvd: "1" -> "2"',
        '"p" -> "q"',
    ]
    assert sorted(expected_order, key=report.index) == expected_order


def test_audit_without_findings_writes_header_only_events_file(
    spark, two_zips, tmp_path
):
    old_path, _ = two_zips
    assert audit_archives(
        spark, old_path, old_path, str(tmp_path), "1/6", removals_only=True
    ).isEmpty()
    audits = EditionLog(spark, f"{tmp_path}/audits")
    assert (
        read_output_text(audits, "events/date=1%2F6") == ",".join(EVENT_COLUMNS) + "\n"
    )
    assert not (tmp_path / "history").exists()


def test_audit_writes_one_report_per_feed_in_order(spark, tight_limits, tmp_path):
    rows = [
        {"feed": feed, "arrival_date": date(2024, 1, day), "content": content}
        for feed in "cab"
        for day, content in enumerate((NEW_ZIP, OLD_ZIP, b"", NEW_ZIP), start=1)
    ]
    events = audit_feeds(
        make_input_table(spark, "landed_archives", rows), str(tmp_path)
    )
    assert collect_multiset(events, "feed", "new_date") == {
        (feed, "2024-01-04"): 2 for feed in "abc"
    }
    report = read_output_text(
        EditionLog(spark, f"{tmp_path}/audits"), "report/date=2024-01-04"
    )
    first_report, *other_reports = report.split("Audit report")[1:]
    assert "Old input: a of 2024-01-02" in first_report and first_report.endswith(
        '"p" -> "q"\n'
    )
    assert other_reports == [
        first_report.replace(": a of", f": {feed} of") for feed in "bc"
    ]


def test_run_cycle_recovers_from_failure_at_each_write(spark, messy_dir, tmp_path):
    for step in ("/releases/", "/findings/", "/history/", "/audits/"):
        with stopping_at(step), pytest.raises(Stopped):
            run_cycle(spark, messy_dir, str(tmp_path))
    expected = run_reference_sql(messy_dir, "run_cycle")
    assert_same_rows(run_cycle(spark, messy_dir, str(tmp_path)), expected)
    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(run_cycle(spark, messy_dir, str(tmp_path)), expected)
    assert get_file_mtimes(tmp_path) == mtimes_before

    store = RegistryStore(spark, str(tmp_path))
    assert_same_rows(
        store.history.read(), run_reference_sql(messy_dir, "append_history")
    )
    released_ledger = read_released_table(store.releases, "lookup", "upload_ledger")
    assert_same_rows(released_ledger, run_reference_sql(messy_dir, "update_ledger"))
    released_history = read_released_table(store.releases, "lookup", "change_history")
    assert collect_multiset(released_history) == collect_multiset(
        read_table(spark, messy_dir, "change_history")
    )


def test_run_cycle_can_skip_audit(spark, messy_dir, tmp_path):
    summary = run_cycle(spark, messy_dir, str(tmp_path), audit=False).first()
    assert summary.published and summary.n_events == 0
    assert not (tmp_path / "audits").exists()


def test_publish_replaces_previous_release_and_ignores_partial_writes_and_derived_tables(
    spark, tmp_path
):
    releases = EditionLog(spark, str(tmp_path))
    df = parse_text_table(spark, "x\n1\n1")
    publish(releases, {"earlier": df}, {}, "2024-01-05")
    with stopping_at(str(tmp_path)), pytest.raises(Stopped):
        publish(releases, {"leftover": df}, {}, "2024-01-06")
    base_tables = {"records": df, "full_df": df}
    manifest = publish(releases, base_tables, {"a_df": df}, "2024-01-06")
    assert collect_multiset(manifest) == {
        ("records", "base", 2): 1,
        ("a_df", "lookup", 2): 1,
    }
    [release_dir] = (Path(edition.path) for edition in releases.current())
    assert [folder.name for folder in (release_dir / "base").iterdir()] == ["records"]
    assert "Provisional release of 2024-01-06" in (release_dir / "NOTE.txt").read_text()


def test_publish_is_skipped_without_new_uploads(spark, tmp_path):
    records = make_input_table(spark, "chem_records", [{"upload_key": "u"}, {}])
    ledger = make_input_table(spark, "upload_ledger", [{"upload_key": "u"}])
    releases = EditionLog(spark, str(tmp_path))
    manifest = publish_if_new(
        releases, {"chem_records": records}, {"upload_ledger": ledger}, "x"
    )
    assert manifest.isEmpty()
    assert not get_file_mtimes(tmp_path)


def test_backfill_processes_only_unfinished_dates(spark, messy_dir, tmp_path):
    series = read_snapshots(spark, messy_dir)
    backfill_history(series.only(series.dates[:4]), str(tmp_path))
    with stopping_at("/finished/"), pytest.raises(Stopped):
        backfill_history(series, str(tmp_path), dates_per_batch=2)
    history = backfill_history(series, str(tmp_path))
    assert_same_rows(history, run_reference_sql(messy_dir, "backfill_history"))
    last_run_dir = Path(EditionLog(spark, f"{tmp_path}/audits").finished()[-1].path)
    audited_partitions = sorted(
        folder.name for folder in last_run_dir.glob("events/date=*")
    )
    assert audited_partitions == [f"date={day}" for day in series.dates[4:]]

    summary = run_cycle(spark, messy_dir, str(tmp_path)).first()
    assert summary.n_events > 0 and summary.n_history == history.count()


def test_daily_cycle_resumes_from_landed_files(spark, archives, messy_dir, tmp_path):
    Landing(spark, f"{tmp_path}/landing").land(archives)
    files = list_archives(spark, f"{tmp_path}/landing")
    store = FeedStore(spark, f"{tmp_path}/store")
    first_week = files.filter(col("arrival_date") < date(2024, 1, 8))
    for step in ("/records/", "/history/", "/outcomes/"):
        with stopping_at(step), pytest.raises(Stopped):
            daily_cycle(first_week, store)
    outcomes = daily_cycle(files, store)
    assert_same_rows(outcomes, one_by_one.daily_cycle(messy_dir))
    mtimes_before = get_file_mtimes(tmp_path)
    daily_cycle(files, store)
    assert get_file_mtimes(tmp_path) == mtimes_before

    expected_events = [
        event
        for feed in one_by_one.load_feeds(messy_dir)
        for archive, status, previous in one_by_one.screen_archives(feed)
        if status == "accepted" and previous
        for event in one_by_one.compute_events(previous, archive)
    ]
    assert_same_rows(store.history.read().drop("attempt"), expected_events)
    key_columns = ("feed", "arrival_date")
    quarantined = collect_multiset(
        list_archives(spark, store.quarantine.files), *key_columns
    )
    assert quarantined and quarantined == collect_multiset(
        outcomes.filter("status = 'quarantined'"), *key_columns
    )
    retained = collect_multiset(list_archives(spark, store.shelf.files), *key_columns)
    assert retained == collect_multiset(
        store.shelf.roles.read().select(*key_columns).distinct()
    ) + collect_multiset(store.shelf.reclaimable(), *key_columns)


def test_restart_raises_when_archive_to_audit_is_missing(spark, tmp_path):
    store = FeedStore(spark, str(tmp_path))
    delivery = {"feed": "f", "arrival_date": date(2024, 1, 5), "content": OLD_ZIP}
    store.screen(
        make_input_table(spark, "landed_archives", [delivery]),
        "run-1",
        ["arrival_date"],
    )
    with pytest.raises(ValueError, match="f dated 2024-01-05 is missing"):
        daily_cycle(make_input_table(spark, "landed_archives", []), store)
    assert not store.outcomes.finished() and not store.shelf.roles.finished()


def test_cli_runs_cycle_and_weekly_report(spark, messy_dir, tmp_path):
    main(["cycle", messy_dir, f"{tmp_path}/store", "--skip-audit"])
    main(
        [
            "weekly",
            f"{tmp_path}/store",
            "--date",
            "2024-02-03",
            "--out",
            f"{tmp_path}/listed",
        ]
    )
    main(["query", "new_entities", messy_dir, "--out", f"{tmp_path}/new"])
    weekly_df, new_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("listed", "new")
    )
    assert collect_multiset(
        weekly_df.filter("date_added = '2024-01-29'"), *new_df.columns
    ) == collect_multiset(new_df)


def test_cli_lands_and_processes_downloads(spark, two_zips, tmp_path):
    old_path, new_path = two_zips
    landing_dir = f"{tmp_path}/landing"
    store_dir = f"{tmp_path}/store"
    main(["land", old_path, landing_dir, "--feed", "main", "--date", "2024-01-04"])
    main(["land", new_path, landing_dir, "--feed", "main", "--date", "2024-01-06"])
    main(["daily", landing_dir, store_dir])
    main(["land", new_path, landing_dir, "--feed", "main", "--date", "2024-01-05"])
    main(["daily", landing_dir, store_dir, "--out", f"{tmp_path}/outcomes"])
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/outcomes")) == {
        ("main", date(2024, 1, 4), "accepted", False, 2, 0, 0): 1,
        ("main", date(2024, 1, 5), "late", False, None, None, None): 1,
        ("main", date(2024, 1, 6), "accepted", True, 1, 1, 1): 1,
    }
    releases = FeedStore(spark, store_dir).releases
    assert collect_multiset(
        read_released_table(releases, "base", "rows"), "upload_key"
    ) == {("a",): 1, ("c",): 1}
    assert read_released_table(releases, "lookup", "upload_ledger").count() == 3
    assert read_released_table(releases, "lookup", "change_history").isEmpty()


def test_ingestion_jobs_are_incremental_and_idempotent(
    spark, archives, messy_dir, tmp_path
):
    jobs = {
        "archive_manifest": Landing(spark, f"{tmp_path}/landing").land,
        "archive_rotation": lambda df: rotate_archives(df, f"{tmp_path}/shelf"),
        "scan_snapshot": lambda df: unpack_deliveries(df, f"{tmp_path}/unpacked"),
    }
    for name, job in jobs.items():
        job(archives.filter(col("arrival_date") < date(2024, 1, 8)))
        assert_same_rows(
            job(archives), one_by_one.REFERENCE_IMPLEMENTATIONS[name](messy_dir)
        )
        mtimes_before = get_file_mtimes(tmp_path)
        job(archives)
        assert get_file_mtimes(tmp_path) == mtimes_before

    retained_df = describe_archives(
        list_archives(spark, f"{tmp_path}/shelf/files")
    ).drop("attempt")
    assert set(
        collect_multiset(jobs["archive_rotation"](archives), *retained_df.columns)
    ) <= set(collect_multiset(retained_df))
    n_malformed = sum(
        row["n_malformed"] or 0 for row in one_by_one.archive_validation(messy_dir)
    )
    assert (
        RecordTable(spark, f"{tmp_path}/unpacked/records").malformed().count()
        == n_malformed
        > 0
    )


@pytest.mark.parametrize(
    "retention, retained",
    [
        ({}, {6, 20}),
        ({"weekdays": [4, 6]}, {5, 7}),
        ({"force": True}, {5, 6, 7, 15, 20}),
    ],
)
def test_rejected_downloads_are_never_retained(spark, retention, retained):
    attempts = [
        (5, 100, "a", "accepted"),
        (6, 100, "a", "unchanged"),
        (7, 100, "b", "accepted"),
        (13, 90, "c", "rejected"),
        (14, 95, "d", "rejected"),
        (15, 100, "b", "unchanged"),
        (20, 100, "a", "accepted"),
        (27, 200, None, "failed"),
    ]
    rows = [
        {
            "arrival_id": day,
            "feed": "f",
            "arrival_date": date(2024, 1, day),
            "n_bytes": size,
            "digest": digest,
        }
        for day, size, digest, _ in attempts
    ]
    classified_df = classify_arrivals(
        make_input_table(spark, "arrival_log", rows), **retention
    )
    expected = Counter((day, status, day in retained) for day, _, _, status in attempts)
    assert collect_multiset(classified_df, "arrival_id", "status", "retain") == expected
