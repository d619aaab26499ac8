"""Check sketches against exact counts, and models against held-out data or injected patterns."""

from datetime import date
from math import log2

import pandas as pd
import pytest
from pyspark.sql.functions import lit
from snapwatch.models.risk import predict_change_risks
from snapwatch.models.surprise import rank_latest_edits
from snapwatch.operators.series import SnapshotSeries
from snapwatch.operators.similarity import similar_refilings
from snapwatch.operators.sketches import estimate_snapshot_overlap
from snapwatch.queries.inputs import read_snapshots
from snapwatch.schema import EDIT
from tests.support import make_input_table, run_sql, collect_multiset


@pytest.fixture(params=["messy_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def distinct_by_date(data_dir: str, expression: str) -> dict[date, set]:
    sql = f"SELECT snapshot_date, list(DISTINCT {expression}) AS seen FROM snapshot_rows GROUP BY 1"
    return {
        row["snapshot_date"]: set(row["seen"]) - {None}
        for row in run_sql(data_dir, sql)
    }


def test_identical_snapshots_fully_overlap_regardless_of_partitioning(spark):
    def make_snapshot(day: str, n_partitions: int):
        df = spark.range(0, 200_000, 1, n_partitions)
        return df.selectExpr(f"DATE '{day}' AS snapshot_date", "string(id) AS purpose")

    snapshots_df = make_snapshot("2024-01-01", 1).union(make_snapshot("2024-01-02", 7))
    assert estimate_snapshot_overlap(snapshots_df).first().overlap == 1


@pytest.mark.parametrize("threshold", [0.35, 0.6])
def test_finds_similar_ingredient_sets_of_all_sizes(spark, threshold):
    sizes = (1, 2, 3, 5, 8, 23, 38, 39, 40, 63, 64, 65, 66, 106, 107, 200)
    old = {f"old{n}": set(range(n)) for n in sizes}
    new = {
        f"new{n}+{shift}": set(range(shift, n + shift))
        for n in sizes
        for shift in (0, 1, 16)
    }
    rows = [
        {
            "snapshot_date": date(2024, 1, day),
            "api_number": "1",
            "upload_key": upload_key,
            "cas_number": str(ingredient),
            "percent_of_job": "1",
        }
        for day, ingredient_sets in enumerate((old, new), start=1)
        for upload_key, ingredients in ingredient_sets.items()
        for ingredient in ingredients
    ]
    series = SnapshotSeries.of(make_input_table(spark, "snapshot_rows", rows))
    matches = similar_refilings(series, threshold)
    actual = collect_multiset(matches, "upload_key", "new_upload_key", "similarity")
    all_pairs = (
        (a, b, len(x & y) / len(x | y)) for a, x in old.items() for b, y in new.items()
    )
    assert actual == {pair: 1 for pair in all_pairs if pair[2] >= threshold}


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels].mean() - (n_positive + 1) / 2) / (
        len(labels) - n_positive
    )


def test_latest_snapshot_does_not_leak_into_risk_predictions(
    spark, messy_dir, tmp_path
):
    series = read_snapshots(spark, messy_dir)
    altered_df = series.current().limit(20).withColumn("operator_name", lit("Other"))
    altered_series = SnapshotSeries(
        series.only(series.dates[:-1]).rows.union(altered_df), series.dates
    )
    original_risks, altered_risks = (
        {
            row[:2]: row.risk
            for row in predict_change_risks(source, f"{tmp_path}/{name}").collect()
        }
        for name, source in (("first", series), ("second", altered_series))
    )
    assert original_risks and original_risks == pytest.approx(altered_risks, abs=1e-9)


def test_risk_defaults_to_one_half_without_training_data(spark, messy_dir, tmp_path):
    series = read_snapshots(spark, messy_dir)
    risks = predict_change_risks(series.only(series.dates[:2]), f"{tmp_path}/model")
    assert set(collect_multiset(risks, "risk")) == {(0.5,)}


def test_anomalous_edits_rank_above_routine_corrections(spark):
    def make_row(day: int, upload_id: int) -> dict:
        return {
            "snapshot_date": date(2024, 1, day),
            "api_number": "1",
            "upload_key": f"u{upload_id}",
            "ingredient_key": "i",
            "job_end_date": "2023-12-10",
            "tvd": str(1000 + day),
            "cas_number": "50-00-0",
        }

    rows = [make_row(day, upload_id) for day in (1, 2, 3) for upload_id in range(30)]
    rows[-1]["cas_number"] = None
    rows[-2]["tvd"] = "10"
    series = SnapshotSeries.of(make_input_table(spark, "snapshot_rows", rows))
    routine_edit = {
        "new_date": "2023-02-01",
        "type_of_diff": EDIT,
        "fields_changed": "tvd; ",
    }
    history = make_input_table(
        spark, "change_history", [{**routine_edit, "upload_key": u} for u in "abc"]
    )
    ranked = rank_latest_edits(series, history).orderBy("position").collect()
    assert [edit.position for edit in ranked] == list(range(1, 31))
    assert [(edit.upload_key, edit.reason) for edit in ranked[:2]] == [
        ("u29", "changed together: cas_number, tvd"),
        ("u28", "tvd: cut to a tenth or less"),
    ]
    # With 30 routine edits plus smoothing, a small adjustment is 31 times as likely as a large drop.
    assert ranked[1].score - ranked[2].score == pytest.approx(log2(31))
