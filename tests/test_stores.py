"""Tests that writes to persisted state are atomic and idempotent."""

from datetime import date

import pytest
from pyspark.sql.functions import upper

from snapwatch.operators.series import filter_keyed_rows
from snapwatch.plans.compact_stores import SnapshotDeltaStore, RowVersionTable
from snapwatch.plans.history import append_events, compact_history
from snapwatch.plans.ledger import close_weekly_report, register_uploads
from snapwatch.plans.mirror import Mirror
from snapwatch.plans.snapshots import RemovedRowsVault, check_keys, expire_snapshots
from snapwatch.queries.inputs import (
    read_latest_records,
    read_snapshots,
    import_to_store,
)
from snapwatch.schema import (
    CHANGE_HISTORY_SCHEMA,
    DATA_COLUMNS,
    UPLOAD_LEDGER_SCHEMA,
    schema_of,
)
from snapwatch.sources.snapshot_store import SnapshotStore
from snapwatch.sources.store import StoredTable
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


@pytest.fixture(scope="module")
def series(spark, messy_dir):
    return read_snapshots(spark, messy_dir)


def test_read_returns_last_overwrite_plus_later_appends(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/a table [1]", schema_of("name"))
    assert table.read().isEmpty()
    table.append(parse_text_table(spark, "name\na"), "first")
    table.replace(table.read().select(upper("name").alias("name")), "second: 2/3")
    table.append(parse_text_table(spark, "name\nb"), "third")
    table.append(parse_text_table(spark, "name\nrepeat"), "third")
    assert collect_multiset(table.read()) == {("A",): 1, ("b",): 1}
    assert collect_multiset(table.read(before="second: 2/3")) == {("a",): 1}
    assert collect_multiset(table.read_label("third")) == {("b",): 1}
    assert [path.rsplit(".")[-1] for path in table.reclaimable()] == ["first"]


def test_interrupted_compaction_leaves_history_unchanged(spark, messy_dir):
    history = import_to_store(spark, messy_dir, "change_history")
    rows_before = collect_multiset(history.read())
    with stopping_at("change_history"), pytest.raises(Stopped):
        compact_history(history)
    assert collect_multiset(history.read()) == rows_before
    for _ in range(2):
        compact_history(history)
        assert_same_rows(
            history.read(), run_reference_sql(messy_dir, "compact_history")
        )


def test_append_events_is_idempotent_and_distinguishes_null_from_empty_string(
    spark, tmp_path
):
    history = StoredTable(spark, str(tmp_path), CHANGE_HISTORY_SCHEMA)
    event = {"api_number": "1", "new_date": "2024-01-06", "type_of_diff": "x"}
    append_events(history, make_input_table(spark, "change_history", []))
    assert not get_file_mtimes(tmp_path)
    events_df = make_input_table(
        spark, "change_history", [event, {**event, "fields_changed": ""}]
    )
    append_events(history, events_df.limit(1))
    append_events(history, events_df)
    mtimes_before = get_file_mtimes(tmp_path)
    append_events(history, events_df)
    assert collect_multiset(history.read()) == collect_multiset(events_df)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_register_uploads_skips_existing_uploads(spark, messy_dir):
    ledger = import_to_store(spark, messy_dir, "upload_ledger")
    for _ in range(2):
        register_uploads(ledger, read_latest_records(spark, messy_dir))
    assert_same_rows(ledger.read(), run_reference_sql(messy_dir, "update_ledger"))


def test_close_weekly_report_returns_same_uploads_on_rerun(spark, messy_dir, tmp_path):
    ledger = import_to_store(spark, messy_dir, "upload_ledger")
    reports = StoredTable(spark, str(tmp_path), UPLOAD_LEDGER_SCHEMA)
    with stopping_at("upload_ledger"), pytest.raises(Stopped):
        close_weekly_report(ledger, reports, date(2023, 12, 30))
    for _ in range(2):
        report_rows = collect_multiset(
            close_weekly_report(ledger, reports, date(2023, 12, 30))
        )
        assert report_rows and report_rows == collect_multiset(
            ledger.read().filter("weekly_report = '2023-12-30'")
        )
    assert_same_rows(ledger.read(), run_reference_sql(messy_dir, "close_weekly_report"))


def test_put_overwrites_only_the_given_date(spark, series, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    first, second = series.dates[:2]
    store.put(series.rows, [second])
    store.put(series.rows, [first])
    store.put(filter_keyed_rows(series.rows), [second])
    assert store.dates() == [first, second]
    assert collect_multiset(store.read().rows) == collect_multiset(
        series.on(first).union(filter_keyed_rows(series.on(second)))
    )


def test_expire_snapshots_retains_saturdays_and_latest_two(spark, series, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.put(series.rows, series.dates)
    expire_snapshots(store)
    retained_dates = [date(2024, 1, day) for day in (6, 13, 23, 29)]
    assert collect_multiset(store.read().rows) == collect_multiset(
        series.only(retained_dates).rows
    )
    assert len(store.reclaimable()) == len(series.dates) - len(retained_dates)
    mtimes_before = get_file_mtimes(tmp_path)
    assert collect_multiset(expire_snapshots(store), "kept", "n_rows_lost") == {
        (True, 0): len(retained_dates)
    }
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_rows_with_missing_keys_are_quarantined(spark, series, tmp_path):
    quarantine = SnapshotStore(spark, str(tmp_path))
    check_keys(series, quarantine)
    assert collect_multiset(quarantine.read().rows) == collect_multiset(
        series.rows
    ) - collect_multiset(filter_keyed_rows(series.rows))


def test_row_versions_are_independent_of_merge_batching(
    spark, series, messy_dir, tmp_path
):
    versions = RowVersionTable(spark, str(tmp_path))
    for dates in (series.dates[:1], series.dates[1:2], series.dates, series.dates[-1:]):
        versions.merge(series.only(dates))
    assert_same_rows(
        versions.read(), run_reference_sql(messy_dir, "row_version_history")
    )


def test_every_snapshot_can_be_restored_from_deltas(spark, series, tmp_path):
    store = SnapshotDeltaStore(spark, str(tmp_path))
    for dates in (series.dates[:3], series.dates[3:], series.dates):
        store.extend(series.only(dates))
    assert store.restore(date(2023, 1, 1)).isEmpty()
    for day in series.dates:
        assert collect_multiset(store.restore(day)) == collect_multiset(
            series.on(day).drop("raw_filename")
        )


def test_mirror_syncs_snapshots_incrementally(spark, series, tmp_path):
    mirror = Mirror(spark, str(tmp_path))
    first, second, third, fourth = series.dates[:4]
    mirror.load(series.on(first), first)
    for day in (second, third, third):
        mirror.update(series.on(day), day)
    assert collect_multiset(mirror.read(), *DATA_COLUMNS) == collect_multiset(
        filter_keyed_rows(series.on(third)), *DATA_COLUMNS
    )
    changes_df = mirror.change_set(third)
    assert set(collect_multiset(changes_df, "action")) == {
        ("insert",),
        ("replace",),
        ("delete",),
    }
    assert changes_df.filter("action <> 'delete'").count() < mirror.read().count()
    mirror.compact()
    mirror.update(series.on(fourth), fourth)
    assert collect_multiset(mirror.read(), *DATA_COLUMNS) == collect_multiset(
        filter_keyed_rows(series.on(fourth)), *DATA_COLUMNS
    )


def test_vault_retains_rows_from_expired_snapshots_and_excludes_reinstated_rows(
    spark, series, messy_dir, tmp_path
):
    vault = RemovedRowsVault(spark, str(tmp_path))
    vault.preserve(series.only(series.dates[:5]))
    recent_series = series.only(series.dates[4:])
    assert_same_rows(
        vault.preserve(recent_series),
        run_reference_sql(messy_dir, "removed_rows_vault"),
    )
    mtimes_before = get_file_mtimes(tmp_path)
    vault.preserve(recent_series)
    assert get_file_mtimes(tmp_path) == mtimes_before
