"""Executor-side tasks that Spark has no operator for: unzipping, saving and hashing delivery files.

Each public function is the body of a `mapInArrow` task. Files are streamed, so memory usage does
not depend on file size. An input row references its file by `path` or holds its bytes in `content`.

This module and the two snapwatch modules it imports are pickled by value, so the library does not
need to be installed on the executors.
"""

import codecs
import hashlib
import io
import lzma
import re
import shutil
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from datetime import date
from functools import partial
from itertools import pairwise
from typing import BinaryIO
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle

from snapwatch.sources.csv_decoding import CsvFile
from snapwatch.sources.task_files import CHUNK_BYTES, resolve_uri, open_file, whole_file

Batches = Iterator[pa.RecordBatch]

FEED_PREFIX = "feed="

_BATCH_BYTES = 4 << 20
_ARCHIVE_NAME_PATTERN = re.compile(
    r"(?P<day>\d{4}-\d\d-\d\d)(\.attempt(?P<attempt>\d+))?\.zip$"
)
_TASK_INPUT_COLUMNS = {
    "content",
    "path",
    "n_bytes",
    "first_member",
    "stop_member",
    "with_digest",
}
_METADATA_COLUMNS = {"raw_filename", "malformed", "other_cells"}
# Exceptions the standard library raises for corrupt or unsupported zip files.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _open(row: dict) -> BinaryIO:
    return io.BytesIO(row["content"]) if "content" in row else open_file(row["path"])


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    return iter(partial(stream.read, CHUNK_BYTES), b"")


def _get_split_members(archive: zipfile.ZipFile, row: dict) -> list[zipfile.ZipInfo]:
    """Return the CSV members in the row's split, or all of them if the row specifies no split."""
    members = [
        member for member in archive.infolist() if member.filename.endswith(".csv")
    ]
    return members[row.get("first_member") : row.get("stop_member")]


def _compute_digest(row: dict) -> str:
    digest = hashlib.sha256()
    with _open(row) as stream:
        for chunk in _iter_chunks(stream):
            digest.update(chunk)
    return digest.hexdigest()


def _save(row: dict, filesystem: fs.FileSystem, target_path: str) -> bool:
    """Copy the row's file to `target_path` unless it exists. Return whether a copy was written."""
    if filesystem.get_file_info(target_path).type != fs.FileType.NotFound:
        return False
    with _open(row) as source, whole_file(filesystem, target_path) as target:
        shutil.copyfileobj(source, target, CHUNK_BYTES)
    return True


def share_out(
    batches: Batches, schema: pa.Schema, share_bytes: int, spill_root: str
) -> Batches:
    """Split each large archive into member ranges of about `share_bytes`, plus one hashing task.

    An archive held in `content` is first spilled to `spill_root`, so splits carry only its path.
    """
    for batch in batches:
        splits = []
        for row in batch.to_pylist():
            if "content" in row:
                row["path"] = f"{spill_root}/{_compute_digest(row)}.zip"
                _save(row, *resolve_uri(row["path"]))
            if row["n_bytes"] <= share_bytes:
                splits.append({**row, "with_digest": True})
                continue
            splits.append({**row, "stop_member": 0, "with_digest": True})
            for start, stop in pairwise(_compute_split_boundaries(row, share_bytes)):
                splits.append({**row, "first_member": start, "stop_member": stop})
        yield pa.RecordBatch.from_pylist(splits, schema)


def _compute_split_boundaries(row: dict, share_bytes: int) -> list[int]:
    with _open(row) as stream:
        try:
            members = _get_split_members(zipfile.ZipFile(stream), row)
        except _CORRUPT_ARCHIVE_ERRORS:
            return []
    boundaries, n_bytes = [0], 0
    for stop, member in enumerate(members, 1):
        n_bytes += member.compress_size
        if n_bytes >= share_bytes or stop == len(members):
            boundaries.append(stop)
            n_bytes = 0
    return boundaries


def _check_member(open_member, aliases: Mapping[str, str], count: bool) -> dict:
    """Read a member in full to verify its checksum, and return its validation result."""
    with open_member() as stream:
        try:
            for _ in codecs.iterdecode(_iter_chunks(stream), "utf-8"):
                pass
        except UnicodeDecodeError:
            for _ in _iter_chunks(stream):
                pass
            return {"undecodable": True}
    csv_file = CsvFile(open_member)
    result = {
        "header": _resolve_column_names(csv_file, aliases),
        "n_rows": 0,
        "n_malformed": 0,
    }
    for records in csv_file.records() if count else ():
        result["n_malformed" if isinstance(records, list) else "n_rows"] += len(records)
    return result


def check_archives(
    batches: Batches, schema: pa.Schema, aliases: Mapping[str, str], count: bool
) -> Batches:
    """Validate archives, emitting one row with the size and digest and one row per CSV member."""
    for batch in batches:
        results = []
        for row in batch.to_pylist():
            if row.get("with_digest", True):
                results.append({**row, "digest": _compute_digest(row)})
            with _open(row) as stream:
                try:
                    archive = zipfile.ZipFile(stream)
                    for member in _get_split_members(archive, row):
                        result = _check_member(
                            partial(archive.open, member), aliases, count
                        )
                        results.append({**row, **result})
                except _CORRUPT_ARCHIVE_ERRORS:
                    results.append({**row, "damaged": True})
        yield pa.RecordBatch.from_pylist(results, schema)


def _resolve_column_names(csv_file: CsvFile, aliases: Mapping[str, str]) -> list[str]:
    return [aliases.get(name, name) for name in csv_file.header]


def _records(
    csv_file: CsvFile, row: dict, schema: pa.Schema, aliases: Mapping[str, str]
) -> Batches:
    """Yield a file's records as batches that conform to `schema`.

    Each column comes from the input row if present, then from the CSV column of the same name, and
    is null otherwise. Duplicate header names resolve to their first occurrence. Unmapped CSV
    columns go to the `other_cells` map if the schema has one, and the fields of a record that does
    not match the header go to `malformed`.
    """
    metadata = {name: row[name] for name in row.keys() - _TASK_INPUT_COLUMNS}
    indices = {
        name: i
        for i, name in reversed(
            list(enumerate(_resolve_column_names(csv_file, aliases)))
        )
    }
    mapped = indices.keys() & set(schema.names) - metadata.keys() - _METADATA_COLUMNS
    unmapped = sorted(indices.keys() - mapped - {"raw_filename"})
    for records in csv_file.records():
        if isinstance(records, list):
            columns = {"malformed": pa.array(records, schema.field("malformed").type)}
        else:
            columns = {name: records.column(indices[name]) for name in mapped}
            if unmapped and "other_cells" in schema.names:
                columns["other_cells"] = _to_map_array(
                    {n: records.column(indices[n]) for n in unmapped}
                )
        for field in (field for field in schema if field.name not in columns):
            value = pa.scalar(metadata.get(field.name), field.type)
            columns[field.name] = pa.repeat(value, len(records))
        yield pa.RecordBatch.from_pydict(columns, schema)


def _to_map_array(columns: dict[str, pa.Array]) -> pa.MapArray:
    values = pa.concat_arrays(list(columns.values()))
    n_rows = len(values) // len(columns)
    row_idx, col_idx = np.divmod(np.arange(len(values)), len(columns))
    offsets = np.arange(n_rows + 1, dtype=np.int32) * len(columns)
    keys = pa.array(list(columns)).take(col_idx)
    return pa.MapArray.from_arrays(
        offsets, keys, values.take(col_idx * n_rows + row_idx)
    )


def _coalesce_batches(batches: Batches) -> Batches:
    """Coalesce batches from small files, since a small batch costs Spark as much as a full one."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.get_total_buffer_size()
        if n_bytes >= _BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def unzip_records(
    batches: Batches, schema: pa.Schema, aliases: Mapping[str, str]
) -> Batches:
    """Extract records from readable archives, setting `raw_filename` to the member name."""

    def extract_batches() -> Batches:
        for row in _iter_rows(batches):
            with _open(row) as stream, zipfile.ZipFile(stream) as archive:
                for member in _get_split_members(archive, row):
                    csv_file = CsvFile(partial(archive.open, member))
                    member_row = {**row, "raw_filename": member.filename}
                    yield from _records(csv_file, member_row, schema, aliases)

    return _coalesce_batches(extract_batches())


def read_records(
    batches: Batches, schema: pa.Schema, aliases: Mapping[str, str], quote: str
) -> Batches:
    """Read records from standalone CSV files."""
    sources = (
        (CsvFile(partial(_open, row), quote), row) for row in _iter_rows(batches)
    )
    return _coalesce_batches(
        batch for source in sources for batch in _records(*source, schema, aliases)
    )


def read_headers(
    batches: Batches, schema: pa.Schema, aliases: Mapping[str, str], quote: str
) -> Batches:
    """Read the header of each standalone CSV file."""
    for batch in batches:
        csv_files = (CsvFile(partial(_open, row), quote) for row in batch.to_pylist())
        yield pa.record_batch(
            [[_resolve_column_names(file, aliases) for file in csv_files]], schema
        )


def write_lines(batches: Batches, schema: pa.Schema, root: str, header: str) -> Batches:
    """Write the header and the partition's preformatted lines to one part file under `root`."""
    filesystem, base_path = resolve_uri(root)
    with whole_file(
        filesystem, f"{base_path}/part-{TaskContext.get().partitionId():05d}.csv"
    ) as part_file:
        part_file.write(header.encode())
        for batch in batches:
            part_file.write(b"".join(batch["line"].to_numpy(zero_copy_only=False)))
    yield pa.RecordBatch.from_pylist([], schema)


def list_csv_files(batches: Batches, schema: pa.Schema) -> Batches:
    """List the file at each `root`, or recursively list its CSV files, including hidden ones."""
    for row in _iter_rows(batches):
        filesystem, base_path = resolve_uri(row["root"])
        base_path, entries = base_path.rstrip("/"), [
            filesystem.get_file_info(base_path)
        ]
        if not entries[0].is_file:
            entries = filesystem.get_file_info(
                fs.FileSelector(base_path, recursive=True)
            )
            entries = [
                entry
                for entry in entries
                if entry.is_file and entry.path.endswith(".csv")
            ]
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "path": row["root"]
                    + quote(entry.path.removeprefix(base_path), safe="/="),
                    "n_bytes": entry.size,
                    "folder": entry.path.split("/")[-2],
                    "raw_filename": entry.base_name,
                }
                for entry in entries
                if "/_temporary/" not in entry.path.removeprefix(base_path)
            ],
            schema,
        )


def save_archives(batches: Batches, schema: pa.Schema, root: str) -> Batches:
    """Save each archive as `<root>/feed=<feed>/<arrival_date>.zip`, skipping existing files.

    Retries on the same day are named like `<arrival_date>.attempt2.zip`.
    """
    filesystem, base_path = resolve_uri(root)
    n_saved = 0
    for row in _iter_rows(batches):
        feed_dir = f"{base_path}/{FEED_PREFIX}{quote(row['feed'], safe='')}"
        attempt_suffix = f".attempt{row['attempt']}" if row["attempt"] > 1 else ""
        n_saved += _save(
            row, filesystem, f"{feed_dir}/{row['arrival_date']}{attempt_suffix}.zip"
        )
    yield pa.RecordBatch.from_pylist([{"n_saved": n_saved}], schema)


def list_archives(batches: Batches, schema: pa.Schema, root: str) -> Batches:
    """List the dated archives in each feed directory, including empty files that Spark skips."""
    filesystem, base_path = resolve_uri(root)
    for row in _iter_rows(batches):
        archives = []
        for entry in filesystem.get_file_info(
            fs.FileSelector(f"{base_path}/{row['folder']}")
        ):
            if entry.is_file and entry.base_name.endswith(".zip"):
                if not (match := _ARCHIVE_NAME_PATTERN.search(entry.base_name)):
                    raise ValueError(f"{entry.path} is not named for a date")
                archives.append(
                    {
                        "feed": unquote(row["folder"].removeprefix(FEED_PREFIX)),
                        "arrival_date": date.fromisoformat(match["day"]),
                        "attempt": int(match["attempt"] or 1),
                        "n_bytes": entry.size,
                        "path": f"{root}/{quote(row['folder'], safe='=')}/{quote(entry.base_name)}",
                    }
                )
        yield pa.RecordBatch.from_pylist(archives, schema)


def hash_files(batches: Batches, schema: pa.Schema) -> Batches:
    """Add the SHA-256 digest of each file."""
    for batch in batches:
        rows = [{**row, "digest": _compute_digest(row)} for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
