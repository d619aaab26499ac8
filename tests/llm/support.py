"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from snapwatch.sources.tables import literal_table

DOCS_SCHEMA = "doc_id long, text string"
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row identity found block bucket hash group size copies key label weight score fingerprint "
    "root node stays threshold passes partition position segment task slot start tokens n_words"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple] = ()) -> DataFrame:
    return literal_table(spark, StructType.fromDDL(schema), rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that expose name collisions, each with its own name as its value."""
    return df.withColumns({name: lit(name) for name in [*CONFLICTING_COLUMNS, "a.b c"]})


def prose(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def held_out_f1(
    scores_df: DataFrame, data_dir: str, label_col: str, of_class: int
) -> float:
    """Return the F1 score of `predicted` for one class on the held-out rows."""
    labels_df = scores_df.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    eval_rows = (
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .select("predicted", label_col)
        .collect()
    )
    y_pred, y_true = (
        [value == of_class for value in column] for column in zip(*eval_rows)
    )
    return 2 * sum(map(min, y_pred, y_true)) / (sum(y_pred) + sum(y_true))
