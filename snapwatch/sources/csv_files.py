"""Read and write directories of CSV files, matching columns by name and keeping raw strings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    replace,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StringType

from snapwatch.functions.aggregates import sum_or_zero
from snapwatch.functions.text import quoted
from snapwatch.schema import MALFORMED_FIELD, schema_of
from snapwatch.session import checkpoint_with_metrics, estimate_task_count
from snapwatch.sources import delivery_tasks
from snapwatch.sources.archives import run_task
from snapwatch.sources.files import Folder
from snapwatch.sources.tables import literal_table

_FILES_SCHEMA = schema_of("path", ("n_bytes", LongType()), "folder", "raw_filename")


class CsvFiles:
    """Reader for the CSV files at or under `paths`, which are listed on the executors.

    Values may contain line breaks, so files are not splittable and each is read by a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        quote: str = '"',
        aliases: Mapping[str, str] | None = None,
    ):
        uris = [(Folder(spark, path).uri().rstrip("/"),) for path in paths]
        roots = literal_table(spark, schema_of("root"), uris)
        files, metrics = checkpoint_with_metrics(
            run_task(roots, delivery_tasks.list_csv_files, _FILES_SCHEMA),
            n_bytes=sum_or_zero("n_bytes"),
        )
        self._files = files.repartition(
            estimate_task_count(spark, metrics["n_bytes"]), "path"
        )
        self._dialect = {"quote": quote, "aliases": aliases or {}}

    def column_names(self) -> list[str]:
        """Return the sorted, distinct column names across all file headers."""
        schema = schema_of(("header", ArrayType(StringType())))
        headers = run_task(
            self._files, delivery_tasks.read_headers, schema, **self._dialect
        )
        return sorted(
            name for (name,) in headers.select(explode("header")).distinct().collect()
        )

    def records(
        self, columns: Sequence[str], provenance_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read `columns` as strings: `''` if blank, null if a file lacks the column.

        A record that does not match its header has its fields in the `malformed` array.
        `provenance_columns` may include `raw_filename` and `folder`, the names of each record's
        source file and its parent directory.
        """
        schema = schema_of(*provenance_columns, *columns, MALFORMED_FIELD)
        files = self._files.select("path", *provenance_columns)
        return run_task(files, delivery_tasks.read_records, schema, **self._dialect)


def csv_write_options(quote: str = '"') -> dict:
    """Return writer options that keep values verbatim and write null and `''` as empty fields."""
    return {
        "header": True,
        "quote": quote,
        "escape": quote,
        "lineSep": "\n",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def write_csv(df: DataFrame, path: str, quote: str = '"', line_end: str = "\n") -> None:
    """Write `df` as CSV part files with headers to `path`, which must not already exist."""
    if line_end == "\n":
        df.write.options(**csv_write_options(quote)).csv(path)
        return
    # Spark's writer would apply any other line ending to line breaks inside values too.
    folder = Folder(df.sparkSession, path)
    if folder.has(""):
        raise FileExistsError(path)

    def format_field(name: str) -> Column:
        text = coalesce(col(quoted(name)).cast("string"), lit(""))
        quote_lit = lit(quote)
        quoted_text = concat(
            quote_lit, replace(text, quote_lit, lit(2 * quote)), quote_lit
        )
        return when(
            text.contains(quote) | text.rlike(r"[,\r\n]"), quoted_text
        ).otherwise(text)

    def format_column_name(name: str) -> str:
        is_safe_unquoted = set(name).isdisjoint(f",\r\n{quote}")
        return (
            name if is_safe_unquoted else quote + name.replace(quote, 2 * quote) + quote
        )

    header = ",".join(map(format_column_name, df.columns)) + line_end
    line = concat(concat_ws(",", *map(format_field, df.columns)), lit(line_end))
    lines = df.select(line.cast("binary").alias("line"))
    task_kwargs = {"root": folder.uri(), "header": header}
    run_task(
        lines, delivery_tasks.write_lines, schema_of("nothing"), **task_kwargs
    ).collect()
    if not folder.names("*.csv"):
        folder.write_text("part-00000.csv", header)
    folder.write_text("_SUCCESS")
