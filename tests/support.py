"""Helpers for building small test tables and comparing actual and expected results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outturn import schemas
from outturn.catalog import build_statement
from outturn.storage.stored_table import StoredTable

INPUT_TABLES = {
    "budget_rows": schemas.BUDGET_ROWS,
    "expense_rows": schemas.EXPENSE_ROWS,
    "landing_files": schemas.LANDING_FILES,
    "pinned_rates": schemas.PINNED_RATES,
    "project_aliases": schemas.PROJECT_ALIASES,
    "project_registry": schemas.PROJECT_REGISTRY,
    "rate_responses": schemas.RATE_RESPONSES,
}


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with known size statistics from tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(
    folder: Path, on_top_of: Path | None = None, **rows: Iterable[tuple]
) -> Path:
    """Write all input tables to `folder`, appending `rows` to any base data from `on_top_of`."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        arrow_tables = [make_arrow_table(schema, rows.get(name, ()))]
        if on_top_of is not None:
            arrow_tables.insert(
                0,
                pq.read_table(on_top_of / f"{name}.parquet").cast(
                    arrow_tables[0].schema
                ),
            )
        pq.write_table(pa.concat_tables(arrow_tables), folder / f"{name}.parquet")
    return folder


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    """Write `files` to `folder` and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def inject_task_failure(rows: DataFrame) -> DataFrame:
    """Add a filter that fails the job by raising an error on about half of the rows."""
    return rows.where("pmod(hash(*), 2) = 0 OR raise_error('stopped midway') IS NULL")


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples. Timestamps are timezone-aware regardless of the session time zone."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def run_sql(folder: Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the input tables in `folder`."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def run_reference_sql(
    folder: Path, name: str, select_sql: str = "SELECT * FROM stated"
) -> pa.Table:
    """Run `select_sql` over the library's SQL file `name`, exposed as the CTE `stated`."""
    return run_sql(folder, f"WITH stated AS ({build_statement(name)}) {select_sql}")


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: pa.Table | Iterable
) -> None:
    """Assert that rows match in any order, tolerating float error from summation order."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_tuples(actual), key=_sort_key
    )
    expected = (
        collect_tuples(expected)
        if isinstance(expected, (pa.Table, DataFrame))
        else expected
    )
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same rows and the same column names, order and types."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, queries: Mapping, spark: SparkSession, folder: Path
) -> Iterator[dict[str, Future]]:
    """Submit the queries that the selected tests need for the current fixture parameter.

    Yields futures keyed by each test's `name` parameter. Planning dominates the runtime of small
    queries, so running several concurrently takes little longer than running one. Streaming
    queries run sequentially because they modify the session config.
    """
    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    query_names = [
        params["name"]
        for params in test_params
        if params.get(request.fixturename) == request.param
    ]
    batch_pool = ThreadPoolExecutor(6)
    stream_pool = ThreadPoolExecutor(1)

    def submit_query(name: str) -> Future:
        pool = stream_pool if name.startswith("stream_") else batch_pool
        return pool.submit(lambda: queries[name](spark, str(folder)).toArrow())

    try:
        yield {name: submit_query(name) for name in dict.fromkeys(query_names)}
    finally:
        batch_pool.shutdown(cancel_futures=True)
        stream_pool.shutdown(cancel_futures=True)


@contextmanager
def parts_used(stored: StoredTable) -> Iterator[tuple[set[str], set[str]]]:
    """Track the table partitions read and written in the block. Writes are recorded on exit."""
    read_partitions, written_partitions = set(), set()
    initial_partitions = stored._latest().parts
    original_read = StoredTable.read

    def tracked_read(
        self: StoredTable, parts: Iterable[str] | None = None
    ) -> DataFrame:
        parts = set(self.parts()).intersection(self.parts() if parts is None else parts)
        read_partitions.update(parts if self.path == stored.path else ())
        return original_read(self, parts)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "read", tracked_read)
        yield read_partitions, written_partitions
    written_partitions.update(
        part for part, _ in stored._latest().parts.items() - initial_partitions.items()
    )


@dataclass
class JobMetrics:
    """Task metrics summed across a set of Spark jobs."""

    rows_shuffled: int = 0
    rows_written: int = 0
    writers_memory: int = 0


@contextmanager
def work_done(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics, populated on exit, for the jobs and streaming queries started in the block."""
    metrics = JobMetrics()
    tag = uuid.uuid4().hex
    jvm_context = spark.sparkContext._jsc.sc()
    spark.sparkContext.addJobTag(tag)
    try:
        yield metrics
    finally:
        spark.sparkContext.removeJobTag(tag)
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in jvm_context.statusTracker().getJobIdsForTag(tag)
    ]
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.rows_written += stage.outputRecords()
        metrics.writers_memory += (
            stage.peakExecutionMemory() if stage.outputRecords() else 0
        )


def within_one_edit(a: str, b: str) -> bool:
    """Return whether the Levenshtein distance between two strings is at most 1."""
    first_mismatch = next(
        (i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), None
    )
    if first_mismatch is None:
        return abs(len(a) - len(b)) <= 1
    a, b = a[first_mismatch:], b[first_mismatch:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def get_compression_codecs(rows: DataFrame) -> set[str]:
    """Return the compression codecs of the DataFrame's input Parquet files."""
    footers = [
        pq.read_metadata(file.removeprefix("file://")) for file in rows.inputFiles()
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def _get_column_types(result: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in result.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else str(value) for value in row]
    return non_float_key, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-7)
    return got == wanted
