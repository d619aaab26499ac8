"""Tests for the disclosure change feed, using snapshots small enough to verify by hand."""

from collections import Counter
from datetime import date

from pyspark.sql.functions import unix_date

from snapwatch.streaming.disclosure_feed import DisclosureChangeFeed
from snapwatch.streaming.inbox import replay
from tests.support import make_input_table, collect_multiset

DAYS = [date(2024, 1, day) for day in (1, 2, 3, 4)]
# Synthetic data. Every row in the second snapshot has a null key column.
ROWS = [
    (DAYS[0], "1", "u", None),
    (DAYS[0], "1", "u", None),
    (DAYS[0], None, "u", "a"),
    (DAYS[1], "1", None, "a"),
    (DAYS[1], None, None, None),
    (DAYS[2], "1", "u", None),
    (DAYS[3], "1", "u", ""),
]


def snapshot_rows(spark, rows):
    columns = ("snapshot_date", "api_number", "upload_key", "purpose")
    return make_input_table(
        spark, "snapshot_rows", (dict(zip(columns, row)) for row in rows)
    )


def test_snapshot_with_only_null_keys_removes_all_disclosures(spark, tmp_path):
    job = DisclosureChangeFeed(spark, str(tmp_path))
    replay(snapshot_rows(spark, ROWS), unix_date("snapshot_date"), job.watch)
    job._process(snapshot_rows(spark, []), "empty")
    assert collect_multiset(job.changes.read()) == Counter(
        [
            (DAYS[0], "1", "u", "added", 0, 2),
            (DAYS[1], "1", "u", "removed", 2, 0),
            (DAYS[2], "1", "u", "returned", 0, 1),
            (DAYS[3], "1", "u", "edited", 1, 1),
        ]
    )


def test_micro_batch_is_scanned_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    batch_df = snapshot_rows(spark, ROWS).coalesce(1)
    DisclosureChangeFeed(spark, str(tmp_path))._process(
        batch_df.mapInArrow(count_rows, batch_df.schema), "first"
    )
    assert rows_read.value == len(ROWS)
