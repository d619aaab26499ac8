"""Helpers for building small inputs and comparing results."""

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from snapwatch.queries.catalog import load_sql
from snapwatch.schema import TABLE_SCHEMAS, schema_of
from snapwatch.sources.store import EditionLog
from snapwatch.sources.tables import literal_table


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, load_sql(name))


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only `columns`."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())


def assert_same_rows(df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that rows match as multisets, checking column order and allowing float tolerance."""
    expected = list(expected)
    if expected:
        assert df.columns == list(expected[0])

    def split_floats(rows: list[dict]) -> list[tuple[str, list[float]]]:
        return sorted(
            (
                repr([value for value in row.values() if not isinstance(value, float)]),
                [value for value in row.values() if isinstance(value, float)],
            )
            for row in rows
        )

    actual_rows = split_floats(collect_dicts(df))
    expected_rows = split_floats(expected)
    actual_exact, expected_exact = (
        Counter(exact for exact, _ in rows) for rows in (actual_rows, expected_rows)
    )
    surplus = actual_exact - expected_exact
    missing = expected_exact - actual_exact
    assert (
        not surplus and not missing
    ), f"surplus {list(surplus)[:3]}, missing {list(missing)[:3]}"
    for (_, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        assert actual_floats == pytest.approx(expected_floats, rel=1e-9, abs=1e-9)


def parse_text_table(spark: SparkSession, text: str) -> DataFrame:
    """Parse comma-separated text with a header into string columns, reading `NULL` as null."""
    header, *lines = (line.strip().split(",") for line in text.strip().splitlines())
    rows = ([None if cell == "NULL" else cell for cell in line] for line in lines)
    return literal_table(spark, schema_of(*header), rows)


def make_input_table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema, filling missing columns with null."""
    schema = TABLE_SCHEMAS[name]
    return literal_table(
        spark, schema, ([row.get(n) for n in schema.names] for row in rows)
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return each file's modification time, for checking that a rerun modified nothing."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


class Stopped(Exception):
    """Raised to simulate a crash of the process running a job."""


@contextmanager
def stopping_at(path_part: str) -> Iterator[None]:
    """Simulate a crash after a matching edition's files are written but before it is committed."""
    original_begin = EditionLog.begin

    @contextmanager
    def begin_and_crash(edition_log: EditionLog, *args, **kwargs):
        with original_begin(edition_log, *args, **kwargs) as folder:
            yield folder
            if path_part in folder.path:
                raise Stopped(folder.path)

    with mock.patch.object(EditionLog, "begin", begin_and_crash):
        yield
