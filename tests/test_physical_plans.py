"""Tests for the scans and shuffles in physical plans, which determine performance at scale."""

import re
from itertools import groupby

import pytest

from snapwatch.operators.curation import analysis_set
from snapwatch.operators.periods import differences, extend_periods, initialize_periods
from snapwatch.operators.skew import tiled_join
from snapwatch.queries.catalog import all_queries
from snapwatch.queries.inputs import read_latest_records, read_snapshots
from snapwatch.schema import DISCLOSURE_KEY
from snapwatch.session import BROADCAST_BYTES_KEY, checkpoint, default_settings
from snapwatch.sources.snapshot_store import SnapshotStore
from snapwatch.sources.tables import read_table
from tests.support import counted_jobs, make_input_table


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_query(name: str) -> str:
        all_queries()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def get_shuffled_columns(plan: str) -> list[set[str]]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_removals_prune_columns_and_push_down_date_filter(plan_of):
    plan = plan_of("removed_entities")
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(schema.split(",")) == 6
    assert "In(snapshot_date" in plan
    assert "xxhash64" not in plan


def test_partition_dates_are_discovered_without_spark_job(spark, messy_dir, tmp_path):
    series = read_snapshots(spark, messy_dir)
    series.rows.write.partitionBy("snapshot_date").parquet(
        f"{tmp_path}/snapshot_rows.parquet"
    )
    with counted_jobs(spark) as jobs:
        assert read_snapshots(spark, str(tmp_path)).dates == series.dates
    assert not jobs


def test_snapshot_store_clusters_rows_by_disclosure(spark, messy_dir, tmp_path):
    series = read_snapshots(spark, messy_dir)
    store = SnapshotStore(spark, str(tmp_path))
    store.put(series.rows.repartition(7), series.dates)
    keys = store.read().rows.select("snapshot_date", *DISCLOSURE_KEY).collect()
    assert len(keys) == series.rows.count()
    assert len(list(groupby(keys))) == len(set(keys))


def test_tiled_join_counts_keys_only_when_row_bound_allows_skew(spark):
    df = spark.range(10)
    with counted_jobs(spark) as low_bound_jobs:
        tiled_join(df, df, ["id"], max_key_rows=10)
    with counted_jobs(spark) as high_bound_jobs:
        tiled_join(df, df, ["id"], max_key_rows=1000)
    assert high_bound_jobs and not low_bound_jobs


def test_archive_content_is_not_shuffled_for_large_tables(plan_of, tight_limits):
    shuffles = get_shuffled_columns(plan_of("schema_drift"))
    assert any("path" in columns for columns in shuffles)
    assert not any("content" in columns for columns in shuffles)


@pytest.mark.parametrize("name", ["changed_entities", "entity_fingerprints"])
def test_disclosure_comparison_uses_one_scan_and_one_shuffle_of_narrow_rows(
    plan_of, name
):
    plan = plan_of(name)
    [columns] = get_shuffled_columns(plan)
    assert plan.count("ReadSchema") == 1
    assert not columns & {"ingredient_key", "ingredient_comment", "row_hash"}


@pytest.mark.parametrize(
    "name",
    [
        "row_diff_summary",
        "snapshot_churn",
        "disclosure_lifecycle",
        "duplicate_disclosures",
    ],
)
def test_shuffles_hashes_instead_of_wide_rows(plan_of, name):
    plan = plan_of(name)
    shuffles = get_shuffled_columns(plan)
    assert shuffles and not any("ingredient_comment" in columns for columns in shuffles)
    assert not re.search("Python|MapInArrow|CartesianProduct|NestedLoop", plan)


def assert_scans_buffer_no_wide_rows(plan: str) -> None:
    """Assert wide rows are shuffled without partial aggregates, which imply map-side buffering."""
    wide_shuffles = [
        columns
        for columns in get_shuffled_columns(plan)
        if "ingredient_comment" in columns
    ]
    assert wide_shuffles and not any(
        columns & {"count", "sum"} for columns in wide_shuffles
    )


def test_periods_are_aggregated_only_after_shuffle(spark, messy_dir, capsys):
    series = read_snapshots(spark, messy_dir)
    initial_df = initialize_periods(series.on(series.dates[0]))
    later_series = series.only(series.dates[1:])
    checkpointed_df = checkpoint(initial_df)
    for df in (
        initial_df,
        extend_periods(checkpointed_df, later_series),
        differences(checkpointed_df, later_series),
    ):
        df.explain("formatted")
        assert_scans_buffer_no_wide_rows(capsys.readouterr().out)


def test_row_diff_matches_rows_only_after_shuffle(spark, messy_dir, capsys):
    all_queries()["row_diff"](spark, messy_dir).explain("formatted")
    assert_scans_buffer_no_wide_rows(capsys.readouterr().out)


def test_analysis_set_shuffles_scanned_rows_once(spark, messy_dir, capsys):
    with default_settings(spark, {BROADCAST_BYTES_KEY: "0"}):
        analysis_set(
            read_snapshots(spark, messy_dir).current(),
            read_latest_records(spark, messy_dir),
            make_input_table(spark, "cas_lookup", []),
            make_input_table(spark, "company_lookup", []),
            read_table(spark, messy_dir, "upload_ledger"),
        ).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search("ReadSchema: .*job_start_date", plan)
    assert (
        sum("ingredient_comment" in columns for columns in get_shuffled_columns(plan))
        == 1
    )
    assert not re.search(r"hashpartitioning\([^)]*ingredient_key", plan)
