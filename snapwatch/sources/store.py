"""Versioned, immutable storage for pipeline state.

Every write is a regular Spark write to a new, numbered subdirectory (an *edition*), followed by a
commit marker. Readers see only committed editions, so a failed job leaves the previous state
readable and a job can replace a table that it is reading. Each edition records the label of the run
that wrote it, which lets a restarted run skip completed writes. Concurrent writers to a store are
not supported.

Commit markers are stored separately from the data, so the commit history survives the deletion of
old editions. Markers are grouped into pages, and readers list only the pages since the table was
last replaced.
"""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from snapwatch.functions.text import quoted
from snapwatch.sources.files import Folder, escape_glob
from snapwatch.sources.tables import literal_table

UNLABELLED = "unlabelled"

_COMMIT_MARKERS_DIR = "_finished"
_MARKERS_PER_PAGE = 100
_SCHEMA_FILE = "_schema.json"
_EDITION_NAME_PATTERN = re.compile(
    r"edition=(?P<number>\d+)\.(?P<kind>whole|added)\.(?P<label>[^/]*)"
)


class Edition(NamedTuple):
    """A committed write. A `whole` edition supersedes all earlier ones; the others are appends."""

    path: str
    label: str
    whole: bool
    number: int


class EditionLog:
    """The commit log for the editions in one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._full_pages: dict[str, list[Edition]] = {}

    def _newest_first(self) -> Iterator[Edition]:
        pages = self.folder.names(f"{_COMMIT_MARKERS_DIR}/*")
        if not pages and self.folder.names("edition=*/_FINISHED"):
            raise RuntimeError(
                f"{self.folder.path} has an older layout; start a new store from it"
            )
        for page in reversed(pages):
            editions = self._full_pages.get(page) or self._list_page(page)
            if page != pages[-1]:
                self._full_pages[page] = editions
            yield from reversed(editions)

    def _list_page(self, page: str) -> list[Edition]:
        return [
            Edition(
                path=f"{self.folder.path}/{match[0]}",
                label=unquote(match["label"]),
                whole=match["kind"] == "whole",
                number=int(match["number"]),
            )
            for match in map(
                _EDITION_NAME_PATTERN.search, self.folder.names(f"{page}/edition=*")
            )
        ]

    def latest(self) -> Edition | None:
        """Return the latest committed edition, or None if there is none."""
        return next(self._newest_first(), None)

    def finished(self) -> list[Edition]:
        """Return all committed editions, oldest first. Superseded ones may have been deleted."""
        return list(self._newest_first())[::-1]

    def labels(self) -> list[str]:
        return [edition.label for edition in self.finished()]

    def current(self, before: str | None = None) -> list[Edition]:
        """Return the active editions, optionally as of just before the write labelled `before`."""
        editions = self._newest_first()
        if before is not None and not any(
            edition.label == before for edition in editions
        ):
            editions = self._newest_first()
        active_editions = []
        for edition in editions:
            active_editions.append(edition)
            if edition.whole:
                break
        return active_editions[::-1]

    def reclaimable(self) -> list[str]:
        """Return superseded and uncommitted edition paths, safe to delete once a run completes."""
        active_paths = {edition.path for edition in self.current()}
        paths = (
            f"{self.folder.path}/{name}" for name in self.folder.names("edition=*")
        )
        return [path for path in paths if path not in active_paths]

    @contextmanager
    def begin(self, label: str, whole: bool = False) -> Iterator[Folder]:
        """Yield the directory for a new edition, and commit it if the block succeeds."""
        latest = self.latest()
        for number in count(latest.number + 1 if latest else 1):
            name = f"edition={number:08d}.{'whole' if whole else 'added'}.{quote(label, safe='')}"
            if not self.folder.has(name):
                break
        yield Folder(self.spark, f"{self.folder.path}/{name}")
        self.folder.write_text(
            f"{_COMMIT_MARKERS_DIR}/{number // _MARKERS_PER_PAGE:06d}/{name}"
        )


class StoredTable(EditionLog):
    """A versioned Parquet table stored as editions. A table with no writes reads as empty.

    `schema` declares the columns required in every write. The table also preserves extra columns
    from the initial import or from another job's declared schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.partition_by = tuple(partition_by)

    def stored_schema(self) -> StructType:
        """Return the declared schema followed by any extra columns stored in the table."""
        if not (latest := self.latest()):
            return self.schema
        schema_json = Folder(self.spark, latest.path).read_text(_SCHEMA_FILE)
        return _merge_schemas(self.schema, StructType.fromJson(json.loads(schema_json)))

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state just before the write labelled `before`."""
        return self.read_editions(self.current(before))

    def read_label(self, label: str) -> DataFrame:
        """Read only the rows written with the given label."""
        return self.read_editions([e for e in self.finished() if e.label == label])

    def read_editions(self, editions: Sequence[Edition]) -> DataFrame:
        schema = self.stored_schema()
        if not editions:
            return literal_table(self.spark, schema)
        df = self._load([edition.path for edition in editions], schema)
        return df.selectExpr(*map(quoted, schema.names))

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows, matching columns by name. Does nothing if `label` is already committed.

        Undeclared table columns that are missing from `rows` are filled with null.
        """
        schema = self.stored_schema()
        missing_fields = (
            field
            for field in schema[len(self.schema) :]
            if field.name not in rows.columns
        )
        if null_cols := {
            field.name: lit(None).cast(field.dataType) for field in missing_fields
        }:
            rows = rows.withColumns(null_cols)
        self._write(rows, schema, label, whole=False)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with `rows`. Does nothing if `label` is already committed.

        Raises ValueError if `rows` is missing any of the table's columns.
        """
        schema = self.stored_schema()
        if missing_cols := [name for name in schema.names if name not in rows.columns]:
            raise ValueError(f"{self.folder.path} would lose {', '.join(missing_cols)}")
        self._write(rows, schema, label, whole=True)

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table from `rows`, keeping all columns, unless it already has a commit."""
        if not self.latest():
            self._write(
                rows, _merge_schemas(self.schema, rows.schema), "imported", whole=True
            )

    def compact(self) -> None:
        """Compact the active editions into one, making the originals `reclaimable`."""
        if len(self.current()) > 1:
            self.replace(self.read())

    def _write(
        self, rows: DataFrame, schema: StructType, label: str | None, whole: bool
    ) -> None:
        if label is None or label not in self.labels():
            with self.begin(label or UNLABELLED, whole) as edition:
                self._save(rows.selectExpr(*map(quoted, schema.names)), edition.path)
                edition.write_text(_SCHEMA_FILE, schema.json())

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.partitionBy(*self.partition_by).parquet(path)

    def _load(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*map(escape_glob, paths))


def _merge_schemas(declared: StructType, actual: StructType) -> StructType:
    extra_fields = (
        field for field in actual.toNullable() if field.name not in declared.names
    )
    return StructType([*declared, *extra_fields])
