"""CSV readers and writers for the upload ledger and the change history.

Readers accept both LF and CRLF line endings, and both published and internal column names.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    nullif,
    to_json,
)
from pyspark.sql.types import StructType

from snapwatch.functions.text import quoted
from snapwatch.schema import (
    CHANGE_HISTORY_SCHEMA,
    PUBLISHED_NAMES,
    UPLOAD_LEDGER_SCHEMA,
)
from snapwatch.sources.csv_files import CsvFiles, write_csv
from snapwatch.sources.store import StoredTable

# The history uses `$` as its quote character, so `US$ 5` is written as `$US$$ 5$`.
HISTORY_QUOTE = "$"


def write_ledger_csv(ledger: DataFrame, path: str, line_end: str = "\n") -> None:
    """Write the ledger as CSV with a header and columns sorted by name."""
    write_csv(_sort_columns(ledger), path, line_end=line_end)


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger CSV, matching columns by name. Extra columns are preserved as strings."""
    raw_df = _read_by_name(
        CsvFiles(spark, [path], aliases=PUBLISHED_NAMES), UPLOAD_LEDGER_SCHEMA
    )
    # Spreadsheets and pandas write a count such as 12 as `12.0` if the column contains nulls.
    return raw_df.withColumn(
        "num_records", col("num_records").cast("decimal(19,0)").cast("long")
    )


def write_history_csv(history: DataFrame, path: str, line_end: str = "\n") -> None:
    """Write change events as `$`-quoted CSV with a header and columns sorted by name."""
    write_csv(_sort_columns(history), path, HISTORY_QUOTE, line_end)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read change events by column name, as strings to preserve leading zeros in well numbers."""
    csv_files = CsvFiles(spark, [path], HISTORY_QUOTE, PUBLISHED_NAMES)
    events = _read_by_name(csv_files, CHANGE_HISTORY_SCHEMA)
    return events.withColumn("fields_changed", coalesce("fields_changed", lit("")))


class CsvHistory(StoredTable):
    """A change history table whose editions are stored as `$`-quoted CSV.

    CSV cannot distinguish null from `''`, so every empty field is read back as `''`. Fill nulls in
    events the same way so that they are detected as duplicates when appended again.
    """

    def _save(self, rows: DataFrame, path: str) -> None:
        write_history_csv(rows, path)

    def _load(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return _require_valid_records(
            CsvFiles(self.spark, paths, HISTORY_QUOTE).records(schema.names)
        )


def _sort_columns(df: DataFrame) -> DataFrame:
    return df.select(*map(quoted, sorted(df.columns)))


def _read_by_name(csv_files: CsvFiles, schema: StructType) -> DataFrame:
    """Read the declared columns followed by any extra ones, converting empty fields to null.

    Unnamed columns are treated as row indexes and dropped.
    """
    header = csv_files.column_names()
    if missing := [name for name in schema.names if name not in header]:
        raise ValueError(f"the CSV has no column {', '.join(missing)}")
    names = [
        *schema.names,
        *(name for name in header if name and name not in schema.names),
    ]
    columns = (nullif(col(quoted(name)), lit("")).alias(name) for name in names)
    return _require_valid_records(csv_files.records(names)).select(*columns)


def _require_valid_records(records: DataFrame) -> DataFrame:
    """State must not lose rows, so a record that does not fit its header fails the job."""
    error_message = concat(
        lit("a record does not fit its header: "), to_json("malformed")
    )
    is_valid = isnull(assert_true(isnull("malformed"), error_message))
    return records.where(is_valid).drop("malformed")
