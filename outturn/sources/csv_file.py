"""Executor-side reader that parses one CSV file using its own header, in full or by byte range.

Spark's CSV source matches columns by position and handles malformed rows individually. These files
each have their own header and must be rejected entirely on invalid UTF-8, an unclosed quote or a
row with more fields than the header. Records end at LF or CRLF. A bare CR is literal text, as is
any text after a closing quote. Files named `*.gz` are decompressed on read.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import pairwise, zip_longest

import pyarrow as pa
from pyarrow import csv

from outturn.sources.locations import resolve_arrow_filesystem


class MalformedCsvError(ValueError):
    """Raised on an unclosed quote or a row with more fields than the header."""


# Exceptions that indicate a corrupt file. Storage errors are excluded so that they fail the task.
DAMAGE = (MalformedCsvError, UnicodeDecodeError, gzip.BadGzipFile, zlib.error, EOFError)

PACKED_ENDING = ".gz"

# Approximate number of decompressed bytes held in memory at a time.
_BLOCK_BYTES = 8 * 1024 * 1024

# Matches the longest prefix with no unclosed quoted field. A quote opens a field only at
# the start of that field; anywhere else it is a literal character.
_OUTSIDE_QUOTES = re.compile(rb'(?:[^"]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+')
_FIELD = re.compile(rb'(?:"((?:[^"]++|"")*+)"|(?!"))([^,\n]*+)(,|\n|\Z)')
_EMPTY_LINES = re.compile(rb"(?:\r?\n|\r\Z)*+")
_LONE_RETURN = re.compile(rb"\r(?!\n)")
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def plan_slices(uri: str, size: int, slice_bytes: int) -> list[tuple[int, int]]:
    """Split a file into record-aligned byte ranges of about `slice_bytes`, checking only quoting.

    Gzip files are not splittable, so they produce a single range.
    """
    if uri.endswith(PACKED_ENDING):
        return [(0, size)]
    offsets = [0]
    with _open(uri) as file:
        _read_header(file)
        while _skip_records(file, slice_bytes) and file.tell() < size:
            offsets.append(file.tell())
    return list(pairwise([*offsets, size]))


def read_slice(uri: str, bounds: tuple[int, int] | None) -> Iterator[pa.RecordBatch]:
    """Read rows within `bounds` as string columns named by the header; empty fields are null."""
    if uri.endswith(PACKED_ENDING):
        yield from _read_gzip(uri)
        return
    start, end = bounds or (0, None)
    with _open(uri) as file:
        header = _read_header(file)
        if start:
            file.seek(start)
        content = file.read() if end is None else file.read(end - file.tell())
    yield _parse_record_batch(content, header)


def _read_gzip(uri: str) -> Iterator[pa.RecordBatch]:
    with _open(uri) as compressed, gzip.open(compressed) as file:
        header = _read_header(file)
        while True:
            yield _parse_record_batch(
                b"".join(_read_record_blocks(file, _BLOCK_BYTES)), header
            )
            if not file.peek(1):
                return


def _parse_record_batch(content: bytes, header: list[str]) -> pa.RecordBatch:
    columns = _try_parse_with_arrow(content, len(header)) or _irregular_columns(
        content, len(header)
    )
    return pa.record_batch(columns, names=header)


def _open(uri: str) -> io.BufferedReader:
    fs, path = resolve_arrow_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path))


def _read_header(file: io.BufferedIOBase) -> list[str]:
    if file.read(len(_BYTE_ORDER_MARK)) != _BYTE_ORDER_MARK:
        file.seek(0)
    start = file.tell()
    while _skip_records(file, 0):
        end = file.tell()
        file.seek(start)
        if header := next(_parse_records(file.read(end - start)), None):
            return [name or "" for name in header]
        start = end
    return []


def _skip_records(file: io.BufferedIOBase, size: int) -> bool:
    """Advance `size` bytes, then to the next record boundary. Return False if already at EOF."""
    return sum(map(len, _read_record_blocks(file, size))) > 0


def _read_record_blocks(file: io.BufferedIOBase, size: int) -> Iterator[bytes]:
    """Yield blocks covering the next `size` bytes, extended to the next record boundary."""
    pending = file.read(size) + file.readline()
    yield pending
    while _ends_in_quotes(pending):
        if not (line := file.readline()):
            raise MalformedCsvError("a quote is never closed")
        yield line
        pending = b'"' + line


def _ends_in_quotes(block: bytes) -> bool:
    return b'"' in block and _OUTSIDE_QUOTES.match(block).end() < len(block)


def _try_parse_with_arrow(content: bytes, num_columns: int) -> list[pa.Array] | None:
    """Parse well-formed rows with Arrow, or return None if its rules could differ from ours."""
    if content.startswith(_BYTE_ORDER_MARK) or _LONE_RETURN.search(content):
        return None
    if _ends_in_quotes(content):
        raise MalformedCsvError("a quote is never closed")
    names = [str(position) for position in range(num_columns)]
    types = dict.fromkeys(names, pa.string())
    try:
        table = csv.read_csv(
            pa.py_buffer(content),
            csv.ReadOptions(column_names=names, use_threads=False),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(
                column_types=types, null_values=[""], strings_can_be_null=True
            ),
        )
    except pa.ArrowInvalid:
        return None
    return [column.combine_chunks() for column in table.columns]


def _irregular_columns(content: bytes, num_columns: int) -> list[pa.Array]:
    columns = list(zip_longest([None] * num_columns, *_parse_records(content)))
    if len(columns) > num_columns:
        raise MalformedCsvError(
            f"a row has {len(columns)} fields but the header has {num_columns}"
        )
    return [pa.array(column[1:], pa.string()) for column in columns]


def _parse_records(content: bytes) -> Iterator[list[str | None]]:
    position = 0
    while (position := _EMPTY_LINES.match(content, position).end()) < len(content):
        record, separator = [], b","
        while separator == b",":
            field = _FIELD.match(content, position)
            if field is None:
                raise MalformedCsvError("a quote is never closed")
            (quoted, unquoted, separator), position = field.groups(b""), field.end()
            unquoted = unquoted if separator == b"," else unquoted.removesuffix(b"\r")
            record.append(
                quoted.decode().replace('""', '"') + unquoted.decode() or None
            )
        yield record
