"""Restore a delivery folder from an archive table with one row of binary content per file."""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from outturn.operators.sizing import repartition_if_small
from outturn.session import register_pickle_by_value
from outturn.sources.locations import resolve_arrow_filesystem
from outturn.storage.files import SharedPath


def restore_folder(archive: DataFrame, folder: str) -> None:
    """Write each archived file to `folder`/`file_path` from the executors.

    Each file is written to a temporary path and renamed once complete, so a stream can safely
    watch the folder and task retries are idempotent.
    """
    register_pickle_by_value()
    target = SharedPath(archive.sparkSession, folder)
    target.make_folder()
    files = repartition_if_small(archive.select("file_path", "content"), "file_path")
    written = files.mapInArrow(
        partial(_write_files, folder=target.uri), "file_path string"
    )
    written.write.format("noop").mode("append").save()


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_arrow_filesystem(folder)
    for batch in batches:
        for file_path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            if file_path.startswith("/") or ".." in file_path.split("/"):
                raise ValueError(
                    f"archived path leads out of the folder: {file_path!r}"
                )
            if "/" in file_path:
                fs.create_dir(f"{root}/{posixpath.dirname(file_path)}")
            temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
            with fs.open_output_stream(temp_path, compression=None) as file:
                file.write(content.as_buffer())
            fs.move(temp_path, f"{root}/{file_path}")
        yield batch.select(["file_path"])
