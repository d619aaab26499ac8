"""Provisional releases: the latest tables, published before curation."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import LongType

from snapwatch.operators.ledger import find_new_uploads
from snapwatch.operators.skew import lookup
from snapwatch.schema import schema_of
from snapwatch.session import run_concurrently
from snapwatch.sources.files import Folder, escape_glob
from snapwatch.sources.store import Edition, EditionLog
from snapwatch.sources.tables import literal_table

# Base tables with this suffix are analysis sets. They are not published, as users can derive them.
DERIVED_SUFFIX = "_df"

_CONTENTS_SCHEMA = schema_of("table_name", "kind", ("n_rows", LongType()))
_RELEASE_NOTE_TEMPLATE = """\
Provisional release of {label}

These tables include uploads that have not been curated yet. Names and chemical ids may be
untranslated, and any row may still change. Use a full release for published work.
"""


def publish(
    releases: EditionLog,
    base_tables: Mapping[str, DataFrame],
    lookups: Mapping[str, DataFrame],
    label: str,
    replaces: bool = True,
) -> DataFrame:
    """Write a release and return each table's row count, read back from the written files.

    Tables are written to `base/<name>` and `lookup/<name>` in a new edition, so partial output from
    an interrupted run cannot end up in the release.
    """
    spark = releases.spark
    tables = [
        *(
            ("base", name, df)
            for name, df in base_tables.items()
            if not name.endswith(DERIVED_SUFFIX)
        ),
        *(("lookup", name, df) for name, df in lookups.items()),
    ]
    with releases.begin(label, whole=replaces) as folder:
        writes = (
            partial(df.write.parquet, f"{folder.path}/{kind}/{name}")
            for kind, name, df in tables
        )
        run_concurrently(spark, *writes)
        folder.write_text("NOTE.txt", _RELEASE_NOTE_TEMPLATE.format(label=label))

    row_counts = (
        spark.read.schema(df.schema)
        .parquet(f"{folder.path}/{kind}/{name}")
        .agg(lit(name), lit(kind), count("*"))
        for kind, name, df in tables
    )
    return reduce(DataFrame.union, row_counts, literal_table(spark, _CONTENTS_SCHEMA))


def publish_if_new(
    releases: EditionLog,
    base_tables: Mapping[str, DataFrame],
    lookups: Mapping[str, DataFrame],
    label: str,
) -> DataFrame:
    """Publish a release only if `chem_records` has an upload that is not in `upload_ledger`."""
    if find_new_uploads(
        base_tables["chem_records"], lookups["upload_ledger"]
    ).isEmpty():
        return literal_table(releases.spark, _CONTENTS_SCHEMA)
    return publish(releases, base_tables, lookups, label)


def read_released_table(releases: EditionLog, kind: str, name: str) -> DataFrame:
    """Read the latest released version of a table.

    A multi-feed release covers only the feeds in its `feeds` table. For a table with a `feed`
    column, each feed's rows therefore come from the latest release that includes that feed.
    """
    spark, table = releases.spark, f"{kind}/{name}"
    active_editions = releases.current()
    table_editions = [
        edition for edition in active_editions if Folder(spark, edition.path).has(table)
    ]
    if not table_editions:
        raise FileNotFoundError(f"no release in {releases.folder.path} has {table}")

    def union_editions(editions: Sequence[Edition], table: str) -> DataFrame:
        dfs = (
            spark.read.parquet(escape_glob(f"{path}/{table}")).withColumn(
                "edition", lit(number)
            )
            for path, _, _, number in editions
        )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    latest = union_editions(table_editions[-1:], table).drop("edition")
    if len(active_editions) == 1 or "feed" not in latest.columns:
        return latest
    feeds = (
        union_editions(active_editions, "lookup/feeds")
        .groupBy("feed")
        .agg(F.max("edition").alias("edition"))
    )
    rows = lookup(
        union_editions(table_editions, table),
        feeds,
        ["feed", "edition"],
        "left_semi",
        rescan=True,
    )
    return rows.drop("edition")


def merge_releases(releases: EditionLog) -> None:
    """Compact the partial releases into a single release with the latest tables of all feeds."""
    active_editions = releases.current()
    if len(active_editions) > 1:
        tables: dict[str, dict[str, DataFrame]] = {"base": {}, "lookup": {}}
        folders = (Folder(releases.spark, edition.path) for edition in active_editions)
        for table in {table for folder in folders for table in folder.names("*/*")}:
            kind, name = table.split("/")
            tables[kind][name] = read_released_table(releases, kind, name)
        publish(releases, tables["base"], tables["lookup"], active_editions[-1].label)
