"""Scratch tables in the cluster's shared checkpoint directory.

DataFrames that are reused, or would otherwise build up a long lineage, are materialized here.
Unlike cached blocks, these files survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outturn.storage.files import OwnPath, SharedPath, create_unique_folder

# Codec for large tables. Broadcast candidates keep Spark's default codec, because file size
# determines whether they are broadcast.
HIGH_COMPRESSION_CODEC = "zstd"

_application_folders: dict[str, OwnPath] = {}
_scoped_folder: ContextVar[OwnPath | None] = ContextVar("block_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str, lasting: bool = False) -> str:
    """Return a unique scratch path that every executor can access.

    It is deleted when the enclosing `short_lived` block exits. If `lasting` is set or there is no
    such block, it is deleted when the application exits.
    """
    scratch_dir = (not lasting and _scoped_folder.get()) or _get_application_folder(
        spark
    )
    return f"{scratch_dir.uri}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch tables on exit, as a streaming job must after each batch."""
    scoped_dir = create_unique_folder(_get_application_folder(spark), "block")
    token = _scoped_folder.set(scoped_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        scoped_dir.remove()


def materialize(
    rows: DataFrame,
    prefix: str,
    lasting: bool = False,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and giving Spark their size."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix, lasting)
    write_new_folder(rows, path, partition_by, codec)
    return spark.read.schema(rows.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune, so it launches no tasks."""
    return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)


def write_new_folder(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> None:
    """Write Parquet to a directory that must not exist yet and is private to the caller."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, "errorifexists", list(partition_by) or None, compression=codec)


def _get_application_folder(spark: SparkSession) -> OwnPath:
    shared_dir = _get_shared_folder(spark)
    if shared_dir not in _application_folders:
        app_dir = create_unique_folder(SharedPath(spark, shared_dir), "outturn")
        app_dir.remove_at_exit()
        _application_folders[shared_dir] = app_dir
    return _application_folders[shared_dir]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_folder()


@cache
def _get_local_folder() -> str:
    return tempfile.mkdtemp(prefix="outturn-")
