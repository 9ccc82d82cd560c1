"""List a delivery folder as a DataFrame and read its files on the executors."""

import hashlib
import os
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from outturn.session import register_pickle_by_value
from outturn.sources import csv_file, ledger_db
from outturn.sources.locations import resolve_arrow_filesystem, mounted_path
from outturn.storage.files import SharedPath
from outturn.storage.scratch import materialize

# Maps each file `kind` to its declared columns.
DeclaredColumns = Mapping[str, Sequence[str]]

# Numeric ledger values are returned in a separate `<name>_number` field, not cast to strings.
_NUMBERS = {"id": pa.int64(), "amount_local": pa.float64(), "amount_eur": pa.float64()}
_NUMBER_CELLS = "id_number bigint, amount_local_number double, amount_eur_number double"

# Larger files are split into slices of about this size, which are read in parallel.
SLICE_BYTES = 8 * 1024 * 1024

# Target input size per task, and the estimated cost in bytes of opening a file.
_TASK_BYTES = 128 * 1024 * 1024
_OPENING_BYTES = 32 * 1024

# Assumed compression ratio for estimating the uncompressed size of gzip files.
_PACKING_RATIO = 5

_ROWS_PER_CHUNK = 128
_CHUNKS_PER_BATCH = 256
_FILES_PER_BATCH = 10_000
_LISTING = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified_ns": pa.int64()}
)


class InputStats(NamedTuple):
    """File statistics used to partition a delivery across tasks."""

    file_count: int
    total_bytes: int
    largest_bytes: int


def require_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of `folder`, or raise if there is no such folder."""
    uri = SharedPath(spark, folder).uri
    fs, path = resolve_arrow_filesystem(uri)
    if fs.get_file_info(path).type != FileType.Directory:
        raise FileNotFoundError(f"no delivery folder at {folder}")
    return uri


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Snapshot `path`, `size` and `modified_ns` for a file or a folder's files (non-recursive).

    Spark's file sources skip zero-byte files, which the audit must report. The driver holds at most
    two batches of paths; larger or remote listings are materialized by a task. Fails fast if
    `location` does not exist.
    """
    source = SharedPath(spark, location)
    if not source.exists():
        raise FileNotFoundError(f"no file or folder at {location}")
    if mounted_path(source.uri) is not None:
        first_batches = list(islice(_list_file_batches((), source.uri), 2))
        if len(first_batches) < 2:
            return spark.createDataFrame(pa.Table.from_batches(first_batches, _LISTING))
    register_pickle_by_value()
    seed_df = spark.range(1, numPartitions=1)
    listing = seed_df.mapInArrow(
        partial(_list_file_batches, uri=source.uri), from_arrow_schema(_LISTING)
    )
    return materialize(listing, "listing")


def filter_delivery_files(files: DataFrame) -> DataFrame:
    """Keep `<project>_budget.csv` and `<project>.db`; add `file_name`, `kind` and `project_id`."""
    classified = files.selectExpr(
        "*",
        "substring_index(path, '/', -1) AS file_name",
        """CASE WHEN endswith(path, '_budget.csv') THEN 'budget'
                WHEN endswith(path, '.db') THEN 'expenses' END AS kind""",
    )
    project_id = """
        CASE kind WHEN 'budget' THEN replace(left(file_name, length(file_name) - 4), '_budget', '')
                  ELSE left(file_name, length(file_name) - 3) END
    """
    return classified.where("kind IS NOT NULL").withColumn(
        "project_id", expr(project_id)
    )


def compute_input_stats(files: DataFrame) -> InputStats:
    """Compute a listing's file count, estimated total uncompressed size and largest file size."""
    uncompressed_size = (
        f"size * if(endswith(path, '{csv_file.PACKED_ENDING}'), {_PACKING_RATIO}, 1)"
    )
    totals = files.selectExpr(
        "count(*)", f"coalesce(sum({uncompressed_size}), 0)", "coalesce(max(size), 0)"
    )
    return InputStats(*totals.first())


def build_chunk_fields_ddl(declared: DeclaredColumns) -> str:
    """Build the DDL for the columns that `read_chunks` adds to the file metadata."""
    names = dict.fromkeys(name for columns in declared.values() for name in columns)
    row_fields = ", ".join([*(f"{name} string" for name in names), _NUMBER_CELLS])
    return f"""header array<string>, extra_names array<string>, row_count bigint,
               filled array<bigint>, error string,
               rows array<struct<{row_fields}, extras array<string>>>"""


def read_chunks(
    files: DataFrame,
    declared: DeclaredColumns,
    volume: InputStats,
    skip: Column,
    slice_bytes: int = SLICE_BYTES,
    counts_only: bool = False,
) -> DataFrame:
    """Read files into chunks of rows: as ledgers if `kind` is 'expenses', otherwise as CSV.

    Data chunks, omitted if `counts_only`, hold `rows` with the declared columns as named fields and
    the `extra_names` values as a list. Summary chunks describe a batch of rows: the file `header`,
    the `row_count`, and the non-null counts (`filled`) of the declared and then the extra columns.

    Every file yields at least one chunk, including files matching `skip`, which are not opened.
    A corrupt file yields a chunk with an `error` and no rows; earlier chunks and other slices of
    that file may already have produced rows.
    """
    register_pickle_by_value()
    num_tasks = _estimate_task_count(files.sparkSession, volume)
    slices = files.withColumn("skip", skip)
    slices = slices.selectExpr("*", "binary(NULL) AS bounds", "string(NULL) AS error")
    if volume.largest_bytes > slice_bytes:
        is_large = expr(f"size > {slice_bytes} AND NOT skip")
        plan_fn = partial(_plan_slices, slice_bytes=slice_bytes)
        splits = (
            slices.where(is_large)
            .repartition(num_tasks, "path")
            .mapInArrow(plan_fn, slices.schema)
        )
        slices = slices.where(~is_large).unionByName(splits)
    schema = StructType(
        [*files.schema, *StructType.fromDDL(build_chunk_fields_ddl(declared))]
    )
    options = {
        "declared": declared,
        "layout": to_arrow_schema(schema),
        "counts_only": counts_only,
    }
    read_fn = partial(_read_slices, **options)
    return slices.repartition(num_tasks, "path", "bounds").mapInArrow(read_fn, schema)


def with_digest(files: DataFrame) -> DataFrame:
    """Add `digest`, a content hash of each file and its write-ahead log, if any."""
    register_pickle_by_value()
    partitioned = files.repartition(
        _estimate_task_count(files.sparkSession, compute_input_stats(files)), "path"
    )
    return partitioned.withColumn(
        "digest", arrow_udf(_compute_digests, "string")("path")
    )


def _estimate_task_count(spark: SparkSession, volume: InputStats) -> int:
    cost_bytes = volume.total_bytes + volume.file_count * _OPENING_BYTES
    return max(spark.sparkContext.defaultParallelism, cost_bytes // _TASK_BYTES)


def _compute_digests(uris: pa.Array) -> pa.Array:
    def iter_file_digests(uri: str) -> Iterator[str]:
        fs, path = resolve_arrow_filesystem(uri)
        for suffix in (
            ledger_db.get_file_suffixes(uri) if uri.endswith(".db") else ("",)
        ):
            with fs.open_input_file(path + suffix) as file:
                yield hashlib.file_digest(file, "sha256").hexdigest()

    return pa.array(
        ["".join(iter_file_digests(uri)) for uri in uris.to_pylist()], pa.string()
    )


def _list_file_batches(
    _: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for files in batched(_iter_file_metadata(uri), _FILES_PER_BATCH):
        yield pa.record_batch(list(zip(*files)), schema=_LISTING)


def _iter_file_metadata(uri: str) -> Iterator[tuple[str, int, int]]:
    fs, path = resolve_arrow_filesystem(uri)
    if (info := fs.get_file_info(path)).is_file:
        yield uri, info.size, info.mtime_ns or 0
    elif mounted_path(uri) is None:
        for entry in fs.get_file_info(FileSelector(path)):
            if entry.is_file:
                yield f"{uri}/{entry.base_name}", entry.size, entry.mtime_ns or 0
    else:
        with os.scandir(path) as entries:
            for entry in filter(os.DirEntry.is_file, entries):
                yield f"{uri}/{entry.name}", entry.stat().st_size, entry.stat().st_mtime_ns


def _get_reader(file: dict):
    return ledger_db if file["kind"] == "expenses" else csv_file


def _plan_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            reader = _get_reader(file)
            try:
                slice_bounds = reader.plan_slices(
                    file["path"], file["size"], slice_bytes
                )
                slices = [
                    {**file, "bounds": pickle.dumps(bounds)} for bounds in slice_bounds
                ]
            except reader.DAMAGE as error:
                slices = [{**file, "skip": True, "error": _format_error(error)}]
            yield pa.RecordBatch.from_pylist(slices, batch.schema)


def _read_slices(
    batches: Iterable[pa.RecordBatch],
    declared: DeclaredColumns,
    layout: pa.Schema,
    counts_only: bool,
) -> Iterator[pa.RecordBatch]:
    *metadata_fields, rows_field = layout
    empty_rows = pa.array([], rows_field.type.value_type)
    row_type = None if counts_only else empty_rows.type
    chunks = (
        {**file_slice, "rows": empty_rows, **chunk}
        for batch in batches
        for file_slice in batch.to_pylist()
        for chunk in _read_slice_chunks(
            file_slice, declared[file_slice["kind"]], row_type
        )
    )
    for group in batched(chunks, _CHUNKS_PER_BATCH):
        arrays = [chunk["rows"] for chunk in group]
        rows = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, arrays)]), pa.concat_arrays(arrays)
        )
        metadata_batch = pa.RecordBatch.from_pylist(
            list(group), pa.schema(metadata_fields)
        )
        yield metadata_batch.append_column(rows_field.name, rows)


def _read_slice_chunks(
    piece: dict, declared: Sequence[str], row_type: pa.StructType | None
) -> Iterator[dict]:
    if piece["skip"]:
        yield {}
        return
    reader = _get_reader(piece)
    bounds = pickle.loads(piece["bounds"]) if piece["bounds"] else None
    try:
        for batch in reader.read_slice(piece["path"], bounds):
            header = batch.schema.names
            # For duplicate header names, keep the first column.
            columns = {name: batch.column(header.index(name)) for name in header}
            extra_names = [name for name in columns if name not in declared]
            counts = {
                name: len(batch) - column.null_count for name, column in columns.items()
            }
            non_null_counts = [
                counts.get(name, 0) for name in [*declared, *extra_names]
            ]
            metadata = {"extra_names": extra_names}
            yield {
                **metadata,
                "header": header,
                "row_count": len(batch),
                "filled": non_null_counts,
            }
            if row_type is not None and len(batch):
                rows = _to_struct_array(columns, extra_names, len(batch), row_type)
                for start in range(0, len(rows), _ROWS_PER_CHUNK):
                    yield {**metadata, "rows": rows.slice(start, _ROWS_PER_CHUNK)}
    except reader.DAMAGE as error:
        yield {"error": _format_error(error)}


def _to_struct_array(
    columns: Mapping[str, pa.Array],
    extra_names: list[str],
    count: int,
    row_type: pa.StructType,
) -> pa.StructArray:
    arrays = {}
    for name in columns.keys() - extra_names:
        if name in _NUMBERS and columns[name].type == _NUMBERS[name]:
            arrays[f"{name}_number"] = columns[name]
        else:
            arrays[name] = _cast_to_string(columns[name])
    if extra_names:
        column_major = pa.concat_arrays(
            [_cast_to_string(columns[name]) for name in extra_names]
        )
        row_major = column_major.take(
            np.arange(len(column_major)).reshape(-1, count).T.ravel()
        )
        arrays["extras"] = pa.ListArray.from_arrays(
            np.arange(count + 1) * len(extra_names), row_major
        )
    field_arrays = [
        arrays[f.name] if f.name in arrays else pa.nulls(count, f.type)
        for f in row_type
    ]
    return pa.StructArray.from_arrays(field_arrays, fields=list(row_type))


def _cast_to_string(column: pa.Array) -> pa.Array:
    if column.type == pa.float64():
        return pa.array(
            [ledger_db.cell_text(value) for value in column.to_pylist()], pa.string()
        )
    return column if column.type == pa.string() else column.cast(pa.string())


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"
