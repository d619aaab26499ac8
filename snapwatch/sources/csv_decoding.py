"""Shared CSV parser that reads zip members, plain files, ledgers and histories as Arrow batches.

Every value is read as a raw string. Each record may end in LF or CRLF, and a lone CR is part of a
value. A leading byte-order mark and empty lines are dropped. Spark's CSV reader cannot do this: it
requires one line ending per file and always treats some character as an escape.

This module is pickled by value, so executors do not need the library installed.
"""

import codecs
import csv
import io
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark import cloudpickle

_BLOCK_BYTES = 2 << 20
# Arrow treats a lone CR as a record terminator, so lone CRs are escaped before parsing.
_ESCAPE = "\x01"
_LONE_CR = re.compile(rb"\r(?!\n)")
_ESCAPE_PATTERN = re.compile(f"{_ESCAPE}(.?)")
# A lone surrogate, which cannot occur in decoded UTF-8.
_CR_PLACEHOLDER = "\ud800"

# Either a batch of records that match the header, or malformed records as lists of fields.
Records = pa.RecordBatch | list[list[str]]


class CsvFile:
    """Reader for the `header` and records of the UTF-8 CSV file opened by `open_stream`."""

    def __init__(self, open_stream: Callable[[], BinaryIO], quote: str = '"'):
        self._open, self._quote = open_stream, quote
        with open_stream() as stream:
            self.header = self._read_header(stream)

    def records(self) -> Iterator[Records]:
        """Yield all records, one block at a time.

        If a record exceeds the block size, retry with larger blocks and skip those already yielded.
        """
        block_bytes = _BLOCK_BYTES
        n_yielded = {pa.RecordBatch: 0, list: 0}
        while self.header:
            n_read = dict.fromkeys(n_yielded, 0)
            try:
                for batch in self._parse(block_bytes):
                    batch_type = type(batch)
                    new_records = batch[n_yielded[batch_type] - n_read[batch_type] :]
                    n_read[batch_type] += len(batch)
                    n_yielded[batch_type] += len(new_records)
                    if len(new_records):
                        yield new_records
                return
            except pa.ArrowInvalid as error:
                if "straddl" not in str(error):
                    raise
                block_bytes *= 8

    def _parse(self, block_bytes: int) -> Iterator[Records]:
        malformed_buffer: list[str] = []

        def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
            malformed_buffer.append(row.text)
            return "skip"

        names = list(map(str, range(len(self.header))))
        options = (
            arrow_csv.ReadOptions(
                column_names=names, block_size=block_bytes, use_threads=False
            ),
            arrow_csv.ParseOptions(
                quote_char=self._quote,
                escape_char=_ESCAPE,
                newlines_in_values=True,
                invalid_row_handler=handle_invalid_row,
            ),
            arrow_csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string())),
        )
        with self._open() as stream:
            self._read_header(stream)
            batches = arrow_csv.open_csv(_EscapedStream(stream), *options)
            for batch in chain(batches, [[]]):
                malformed_rows = malformed_buffer[:]
                del malformed_buffer[: len(malformed_rows)]
                yield batch
                yield [self._fields([text]) for text in malformed_rows]

    def _read_header(self, stream: BinaryIO) -> list[str]:
        lines = chain(
            [stream.readline().removeprefix(codecs.BOM_UTF8)],
            iter(stream.readline, b""),
        )
        return self._fields(_escape_bytes(line).decode() for line in lines)

    def _fields(self, escaped_lines: Iterable[str]) -> list[str]:
        """Parse the first record into fields, consuming only the lines it needs."""
        csv.field_size_limit(sys.maxsize)
        lines = (_ESCAPE_PATTERN.sub(_unescape_match, line) for line in escaped_lines)
        fields = next(filter(None, csv.reader(lines, quotechar=self._quote)), [])
        return [field.replace(_CR_PLACEHOLDER, "\r") for field in fields]


class _EscapedStream(io.RawIOBase):
    """Wrapper that escapes the rest of a stream for Arrow and never splits a CRLF across blocks."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        # Prepend an empty line, or Arrow would strip a byte-order mark that starts the first value.
        self._opening = b"\n"

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        chunks = [self._opening, self._stream.read(size // 2 - 1)]
        while chunks[-1].endswith(b"\r"):
            chunks.append(self._stream.read(1))
        self._opening = b""
        return _escape_bytes(b"".join(chunks))


def _escape_bytes(data: bytes) -> bytes:
    escape = _ESCAPE.encode()
    data = data.replace(escape, 2 * escape)
    return _LONE_CR.sub(escape + b"\r", data) if b"\r" in data else data


def _unescape_match(match: re.Match) -> str:
    return _ESCAPE if match[1] == _ESCAPE else _CR_PLACEHOLDER


cloudpickle.register_pickle_by_value(sys.modules[__name__])
