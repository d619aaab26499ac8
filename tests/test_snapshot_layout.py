"""Tests that the store preserves all rows and clusters them by disclosure, regardless of input order."""

from datetime import date
from itertools import groupby, product

import pytest

from snapwatch.queries.inputs import read_snapshots
from snapwatch.queries.storage import _build_snapshot_store
from snapwatch.schema import DISCLOSURE_KEY
from tests import messy_data
from tests.support import collect_multiset

# Synthetic data covering null keys, null and empty strings, and duplicate rows.
DISCLOSURE_KEY_VALUES = [("2", "u"), (None, "u"), ("1", "u"), ("1", None), (None, None)]
PURPOSE_VALUES = [None, "", "a", "a"]


def build_grouped_rows(n_days: int) -> list[dict]:
    return [
        {
            "snapshot_date": date(2024, 1, day),
            **dict(zip(DISCLOSURE_KEY, key)),
            "purpose": purpose,
        }
        for day, key, purpose in product(
            range(1, n_days + 1), DISCLOSURE_KEY_VALUES, PURPOSE_VALUES
        )
    ]


@pytest.mark.parametrize(
    "rows",
    [
        build_grouped_rows(2),
        sorted(build_grouped_rows(2), key=lambda row: str(row["purpose"])),
        build_grouped_rows(10),
        [],
    ],
    ids=["grouped", "interleaved", "many dates", "empty"],
)
def test_all_rows_are_stored_clustered_by_disclosure(spark, tmp_path, rows):
    data_dir = messy_data.write_tables(tmp_path, {"snapshot_rows": rows})
    stored_df = _build_snapshot_store(spark, data_dir).read().rows
    assert collect_multiset(stored_df) == collect_multiset(
        read_snapshots(spark, data_dir).rows
    )
    keys = stored_df.select("snapshot_date", *DISCLOSURE_KEY).collect()
    assert len(list(groupby(keys))) == len(set(keys))
