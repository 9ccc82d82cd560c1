"""Executor-side reader for the `expenses` table of a SQLite ledger, in full or by key range.

A closed ledger on a mounted file system is opened in place as immutable, so no lock or journal is
touched and any number of tasks can read it concurrently. A ledger with a write-ahead log (WAL) is
also opened in place: read-only, without locks, with the WAL index in task memory and with no
checkpoint on close. A ledger in remote storage, or one whose files SQLite would modify or delete,
is streamed to a task-local temporary copy that is removed after the read.
"""

import math
import os
import shutil
import sqlite3
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from itertools import pairwise
from urllib.parse import quote

import pyarrow as pa

from outturn.sources.locations import resolve_arrow_filesystem, mounted_path

SIDE_FILE_ENDING = "-wal"

# Exceptions raised for a corrupt file. Storage failures become OSError and fail the task.
DAMAGE = (sqlite3.DatabaseError, UnicodeDecodeError)

_STORAGE_FAILURES = ("SQLITE_IOERR", "SQLITE_CANTOPEN", "SQLITE_FULL")

# Estimated row size for converting slice bytes to a row count; ledger rows are rarely smaller.
_ROW_BYTES = 64

_ROWS_PER_BATCH = 16_384
_COPY_BYTES = 4 * 1024 * 1024
_ARROW_TYPES = {int: pa.int64(), float: pa.float64(), str: pa.string()}

# A slice's inclusive lower and exclusive upper key; None means unbounded.
Bounds = tuple[tuple | None, tuple | None]


def plan_slices(uri: str, size: int, slice_bytes: int) -> list[Bounds]:
    """Split the table into contiguous key ranges of roughly `slice_bytes` each.

    If every slice has to copy the ledger or index its WAL file, fewer and larger slices are
    cheaper, so slice size and count both scale with the square root of the ledger size.
    """
    if mounted_path(uri) is None or SIDE_FILE_ENDING in get_file_suffixes(uri):
        slice_bytes = math.isqrt(size * slice_bytes)
    rows_per_slice = max(slice_bytes // _ROW_BYTES, 1)
    with _open_connection(uri) as conn:
        key = _get_storage_key(conn)
        split_points = (
            _split_points_by_rowid(conn, size, rows_per_slice)
            if key == "_rowid_"
            else None
        )
        if split_points is None:
            split_points = list(_split_points_by_offset(conn, key, rows_per_slice))
    return list(pairwise([None, *split_points, None]))


def read_slice(uri: str, bounds: Bounds | None) -> Iterator[pa.RecordBatch]:
    """Yield the rows within `bounds` in size-limited batches. Always yields at least one batch."""
    with _open_connection(uri) as conn:
        predicate, params = (
            _build_range_predicate(_get_storage_key(conn), *bounds)
            if bounds
            else ("1", [])
        )
        cursor = conn.execute(f"SELECT * FROM expenses WHERE {predicate}", params)
        column_names = [column[0] for column in cursor.description]
        while True:
            rows = cursor.fetchmany(_ROWS_PER_BATCH)
            columns = zip(*rows) if rows else [()] * len(column_names)
            yield pa.record_batch(
                [_to_arrow_array(cells) for cells in columns], names=column_names
            )
            if len(rows) < _ROWS_PER_BATCH:
                return


def get_file_suffixes(uri: str) -> tuple[str, ...]:
    """Return the suffix to append to `uri` for each ledger file, ignoring an empty WAL file."""
    fs, path = resolve_arrow_filesystem(uri)
    return (
        ("", SIDE_FILE_ENDING)
        if fs.get_file_info(path + SIDE_FILE_ENDING).size
        else ("",)
    )


def cell_text(cell: int | float | str | bytes | None) -> str | None:
    """Convert a cell to a string, or None for NULLs and BLOBs. Numbers round-trip exactly."""
    return None if cell is None or isinstance(cell, bytes) else str(cell)


def _to_arrow_array(cells: Sequence) -> pa.Array:
    """Build an Arrow array of the cells' common type, using string for mixed types or BLOBs."""
    types = set(map(type, cells)) - {type(None)}
    if len(types) > 1 or bytes in types:
        return pa.array([cell_text(cell) for cell in cells], pa.string())
    return pa.array(cells, _ARROW_TYPES[next(iter(types), str)])


@contextmanager
def _open_connection(uri: str) -> Iterator[sqlite3.Connection]:
    with ExitStack() as stack:
        if (sqlite_uri := _get_in_place_uri(uri)) is None:
            temp_dir = stack.enter_context(
                tempfile.TemporaryDirectory(prefix="outturn-ledger-")
            )
            sqlite_uri = f"file:{quote(_copy(uri, temp_dir))}"
        try:
            conn = stack.enter_context(closing(sqlite3.connect(sqlite_uri, uri=True)))
            conn.setconfig(sqlite3.SQLITE_DBCONFIG_NO_CKPT_ON_CLOSE)
            conn.execute("PRAGMA locking_mode = EXCLUSIVE")
            yield conn
        except sqlite3.OperationalError as error:
            if getattr(error, "sqlite_errorname", "").startswith(_STORAGE_FAILURES):
                raise OSError(f"cannot read {uri}: {error}") from error
            raise


def _get_in_place_uri(uri: str) -> str | None:
    """Return a SQLite URI that opens the ledger in place without modifying its files, or None."""
    if (path := mounted_path(uri)) is None:
        return None
    if SIDE_FILE_ENDING not in get_file_suffixes(uri):
        return f"file:{quote(path)}?mode=ro&immutable=1"
    with open(path, "rb", buffering=0) as file:
        is_wal_mode = file.read(20)[18:] == b"\x02\x02"
    # SQLite deletes the WAL file of an empty database, tries to roll back an existing journal, and
    # looks for a symlink's WAL file next to the link target.
    if not is_wal_mode or os.path.exists(f"{path}-journal") or os.path.islink(path):
        return None
    return f"file:{quote(path)}?mode=ro&vfs=unix-none"


def _copy(uri: str, folder: str) -> str:
    fs, path = resolve_arrow_filesystem(uri)
    for suffix in get_file_suffixes(uri):
        with fs.open_input_file(path + suffix) as source:
            with open(f"{folder}/ledger.db{suffix}", "wb") as target:
                shutil.copyfileobj(source, target, _COPY_BYTES)
    return f"{folder}/ledger.db"


def _get_storage_key(conn: sqlite3.Connection) -> str:
    """Return the table's clustering key: the rowid, or the primary key if it has no rowid."""
    try:
        conn.execute("SELECT _rowid_ FROM expenses LIMIT 0")
    except sqlite3.OperationalError:
        pk_columns = conn.execute(
            "SELECT name FROM pragma_table_info('expenses') WHERE pk ORDER BY pk"
        )
        return ", ".join('"' + name.replace('"', '""') + '"' for (name,) in pk_columns)
    return "_rowid_"


def _split_points_by_rowid(
    conn: sqlite3.Connection, size: int, step: int
) -> list[tuple] | None:
    """Return every `step`-th rowid using two seeks; None if the table is empty or too sparse."""
    (min_rowid,) = conn.execute("SELECT min(_rowid_) FROM expenses").fetchone()
    (max_rowid,) = conn.execute("SELECT max(_rowid_) FROM expenses").fetchone()
    if min_rowid is None or max_rowid - min_rowid > size:
        return None
    return [(rowid,) for rowid in range(min_rowid + step, max_rowid + 1, step)]


def _split_points_by_offset(
    conn: sqlite3.Connection, key: str, step: int
) -> Iterator[tuple]:
    """Yield every `step`-th key, using OFFSET to skip rows without decoding them."""
    split_point = None
    while True:
        predicate, params = _build_range_predicate(key, split_point, None)
        query = f"SELECT {key} FROM expenses WHERE {predicate} ORDER BY {key} LIMIT 1 OFFSET {step}"
        split_point = conn.execute(query, params).fetchone()
        if split_point is None:
            return
        yield split_point


def _build_range_predicate(
    key: str, lower: tuple | None, upper: tuple | None
) -> tuple[str, list]:
    conditions, params = ["1"], []
    for operator, bound in ((">=", lower), ("<", upper)):
        if bound is not None:
            conditions.append(f"({key}) {operator} ({', '.join('?' * len(bound))})")
            params.extend(bound)
    return " AND ".join(conditions), params
