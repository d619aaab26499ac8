"""Executor-side file I/O for shared mounts, HDFS and object stores.

This module is pickled by value, so the library does not need to be installed on the executors.
"""

import io
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

CHUNK_BYTES = 1 << 20


class StorageFailure(Exception):
    """A storage I/O error. Unlike a corrupt file, it must fail the task to trigger a retry."""


class _StoredFile(io.RawIOBase):
    """A seekable file that raises `StorageFailure` to distinguish read errors from corruption."""

    def __init__(self, uri: str):
        filesystem, path = resolve_uri(uri)
        self._file = filesystem.open_input_file(path)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageFailure(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a file system and a path within it."""
    scheme, _, location = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@%=')}"
    )


def open_file(uri: str) -> BinaryIO:
    """Open a file as a buffered, seekable binary stream."""
    return io.BufferedReader(_StoredFile(uri), CHUNK_BYTES)


@contextmanager
def whole_file(files: fs.FileSystem, path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temp file, then move it, so a failed task never leaves `path` partial."""
    parent_dir = path.rpartition("/")[0]
    files.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    with files.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        yield stream
    files.move(temp_path, path)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
