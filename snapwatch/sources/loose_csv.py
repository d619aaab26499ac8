"""Read and write unpacked deliveries as directories of CSV files.

A source file too large for one task is stored as part files in a `source=<hash>` partition. A
lookup table next to the partitions maps each hash to its file name, so names can contain any
characters and be of any length.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, sha2

from snapwatch.operators.skew import lookup
from snapwatch.schema import DATA_COLUMNS, schema_of
from snapwatch.sources.csv_files import CsvFiles, csv_write_options
from snapwatch.sources.files import Folder, escape_glob

# Multiline CSV files are not splittable, so this limits the size of each read task.
_ROWS_PER_FILE = 500_000
_SOURCE_NAMES_FILE = "source_names.parquet"


def write_loose_csv(snapshot: DataFrame, path: str) -> None:
    """Write a snapshot as CSV files partitioned by `raw_filename`, dropping rows without one."""
    records = snapshot.filter(col("raw_filename") != "")
    records = records.withColumn("source", sha2("raw_filename", 256))
    (
        records.select("source", *DATA_COLUMNS)
        .hint("rebalance", "source")
        .write.partitionBy("source")
        .options(maxRecordsPerFile=_ROWS_PER_FILE, **csv_write_options())
        .csv(path)
    )
    source_names = records.selectExpr(
        "'source=' || source AS folder", "raw_filename AS source_name"
    )
    source_names.distinct().write.parquet(f"{path}/{_SOURCE_NAMES_FILE}")


def read_loose_csv(
    spark: SparkSession,
    path: str,
    *,
    columns: Sequence[str] = DATA_COLUMNS,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all records under `path` with their `raw_filename`, in the format of `unpack_archives`.

    Values are raw strings, with `''` for empty fields and null for columns missing from a file. If
    a record does not match its header, its fields are returned in the `malformed` array.
    """
    records = CsvFiles(spark, [path], aliases=aliases).records(
        columns, ["folder", "raw_filename"]
    )
    if Folder(spark, path).has(_SOURCE_NAMES_FILE):
        reader = spark.read.schema(schema_of("folder", "source_name"))
        source_names = reader.parquet(escape_glob(f"{path}/{_SOURCE_NAMES_FILE}"))
        records = lookup(records, source_names, ["folder"], "left")
        records = records.withColumn(
            "raw_filename", coalesce("source_name", "raw_filename")
        )
    return records.drop("folder", "source_name")
