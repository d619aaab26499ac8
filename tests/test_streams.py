"""Tests that streaming results are independent of micro-batch boundaries and mid-batch failures."""

from datetime import date
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, lit, unix_date, unix_micros

from snapwatch.plans.daily import FeedStore
from snapwatch.queries.inputs import read_snapshots
from snapwatch.sources.tables import read_table
from snapwatch.streaming.change_feed import watch_archives
from snapwatch.streaming.disclosure_feed import DisclosureChangeFeed
from snapwatch.streaming.feed_state import FeedStatus, update_status
from snapwatch.streaming.first_seen import FirstSeenTracker
from snapwatch.streaming.inbox import replay
from snapwatch.streaming.weekly_counts import WeeklyCounts
from tests import messy_data, one_by_one
from tests.support import (
    assert_same_rows,
    counted_jobs,
    make_input_table,
    run_reference_sql,
    stopping_at,
    collect_multiset,
)


def replay_with_write_failure(df, order_col, start_query, fail_at: str) -> None:
    """Replay `df` in three batches, injecting a write failure into the second and then retrying it."""
    batch_numbers = count(1)

    def start_query_with_failure(inbox: str):
        if next(batch_numbers) == 2:
            with stopping_at(fail_at), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                start_query(inbox).awaitTermination()
        return start_query(inbox)

    replay(df, order_col, start_query_with_failure, n_waves=3)


def test_change_feed(spark, messy_dir, tmp_path):
    store = FeedStore(spark, str(tmp_path))
    archives_df = read_table(spark, messy_dir, "landed_archives")
    start_query = partial(watch_archives, store=store)
    replay_with_write_failure(
        archives_df, unix_micros("landed_at"), start_query, "/history/"
    )
    assert_same_rows(
        store.history.read().drop("attempt"), one_by_one.stream_change_feed(messy_dir)
    )
    manifest_df = store.manifest.read()
    assert collect_multiset(manifest_df, "feed", "arrival_date") == collect_multiset(
        archives_df, "feed", "arrival_date"
    )
    assert {("late",), ("quarantined",)} <= set(collect_multiset(manifest_df, "status"))


def test_first_seen(spark, messy_dir, tmp_path):
    job = FirstSeenTracker(spark, str(tmp_path))
    job.ledger.start_from(read_table(spark, messy_dir, "upload_ledger"))
    records_df = read_table(spark, messy_dir, "chem_records")
    replay_with_write_failure(
        records_df, unix_date("snapshot_date"), job.watch, "/ledger/"
    )
    assert_same_rows(job.sightings(), run_reference_sql(messy_dir, "stream_first_seen"))


def test_feed_state(spark, messy_dir, tmp_path):
    job = FeedStatus(spark, str(tmp_path))
    arrival_log_df = read_table(spark, messy_dir, "arrival_log")
    replay_with_write_failure(arrival_log_df, col("arrival_id"), job.watch, "/status/")
    assert_same_rows(job.read(), one_by_one.stream_feed_state(messy_dir))


def test_feed_state_job_count_is_independent_of_log_length_with_inconsistent_sizes(
    spark, tmp_path
):
    def count_spark_jobs(n_rows: int) -> int:
        sizes = (9000 - i // 2 if i % 2 else 100 + i // 2 for i in range(n_rows))
        log_rows = [
            {"arrival_id": i, "feed": "f", "n_bytes": size, "digest": f"d{i // 2}"}
            for i, size in enumerate(sizes)
        ]
        log_rows.append({"arrival_id": -1, "feed": "calm", "n_bytes": 1, "digest": "d"})
        run_dir = tmp_path / str(n_rows)
        run_dir.mkdir()
        dated_rows = [{**row, "arrival_date": date(2024, 1, 1)} for row in log_rows]
        data_dir = messy_data.write_tables(run_dir, {"arrival_log": dated_rows})
        empty_status_df = (
            FeedStatus(spark, data_dir)
            .read()
            .selectExpr("*", "date(NULL) AS latest_date")
        )
        with counted_jobs(spark) as jobs:
            status_df = update_status(
                empty_status_df, read_table(spark, data_dir, "arrival_log")
            )
            assert_same_rows(
                status_df.drop("latest_date"), one_by_one.stream_feed_state(data_dir)
            )
        return len(jobs)

    assert count_spark_jobs(2000) == count_spark_jobs(8)


def test_disclosure_feed(spark, messy_dir, tmp_path):
    job = DisclosureChangeFeed(spark, str(tmp_path))
    snapshots_df = read_table(spark, messy_dir, "snapshot_rows")
    replay_with_write_failure(
        snapshots_df, unix_date("snapshot_date"), job.watch, "/changes/"
    )
    assert_same_rows(
        job.changes.read(), run_reference_sql(messy_dir, "stream_disclosure_changes")
    )


def test_weekly_counts(spark, messy_dir, tmp_path):
    job = WeeklyCounts(spark, str(tmp_path))
    history_df = read_table(spark, messy_dir, "change_history")
    redelivered_events_df = history_df.withColumn("wave", explode(lit([0, 1, 2])))
    replay_with_write_failure(redelivered_events_df, col("wave"), job.watch, "/counts/")
    assert_same_rows(
        job.counts.read(), run_reference_sql(messy_dir, "stream_weekly_changes")
    )


def test_disclosure_feed_fails_on_late_rows_for_processed_date(
    spark, messy_dir, tmp_path
):
    job = DisclosureChangeFeed(spark, f"{tmp_path}/store")
    inbox = f"{tmp_path}/inbox"
    snapshot_df = read_snapshots(spark, messy_dir).current()
    snapshot_df.write.parquet(f"{inbox}/whole")
    job.watch(inbox).awaitTermination()
    snapshot_df.limit(1).write.parquet(f"{inbox}/straggler")
    with pytest.raises(StreamingQueryException, match="came after the snapshot"):
        job.watch(inbox).awaitTermination()


def test_running_stream_processes_snapshots_moved_into_inbox(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = FirstSeenTracker(spark, f"{tmp_path}/store")
    query = job.watch(str(inbox), every="100 milliseconds")
    try:
        for day, upload_keys in ((1, "ab"), (2, "bc")):
            rows = [
                {"snapshot_date": date(2024, 1, day), "upload_key": key}
                for key in upload_keys
            ]
            make_input_table(spark, "chem_records", rows).write.parquet(
                f"{tmp_path}/day{day}"
            )
            (tmp_path / f"day{day}").rename(inbox / f"day{day}")
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    expected = {("a", "2024-01-01"): 1, ("b", "2024-01-01"): 1, ("c", "2024-01-02"): 1}
    assert collect_multiset(job.sightings(), "upload_key", "date_added") == expected
