"""Staged writes to fixed paths, so that other tools never see a partially written table.

Spark's overwrite mode deletes the old files first, so an interrupted run leaves no table and a job
cannot overwrite the table it reads. This module writes to a hidden staging directory instead::

    published/
        silver_budget/part-00000.parquet
        _publishing/silver_budget/draft-3f9c.../

One rename commits the staging directory as `ready`, and two more per entry swap it in. If a run
stops between renames, this library reads the entries in `ready` and the next run finishes the swap.
Only one writer at a time is supported. Replaced entries are kept as backups and never deleted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from outturn.storage.files import SharedPath, create_unique_folder
from outturn.storage.scratch import write_new_folder

_BACKUP_NAME = "_old"


class Publication:
    """A group of entries in `folder`, identified by `name`, that are replaced together."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._folder = SharedPath(spark, folder)
        self._backstage = self._folder / f"_publishing/{name}"
        self._ready = self._backstage / "ready"

    def locate(self, entry: str) -> SharedPath:
        """Return the path of an entry's latest committed version."""
        pending_path = self._ready / entry
        return pending_path if pending_path.exists() else self._folder / entry

    @contextmanager
    def draft(self) -> Iterator[SharedPath]:
        """Yield a new staging directory, deleted on exit unless it was committed with `release`."""
        staging_dir = create_unique_folder(self._backstage, "draft")
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def release(self, staging_dir: SharedPath) -> None:
        """Commit the staged entries, replacing published entries with the same names."""
        if self._ready.exists():
            self._swap_in()
        staging_dir.move_to(self._ready)
        self._swap_in()

    def replaced_folders(self) -> list[str]:
        """List the backup directories of previous versions, which a cleanup job may delete."""
        return [
            (self._backstage / name).uri for name in self._backstage.names("replaced-*")
        ]

    def _swap_in(self) -> None:
        (self._ready / _BACKUP_NAME).make_folder()
        for entry in set(self._ready.names("*")) - {_BACKUP_NAME}:
            target = self._folder / entry
            if target.exists():
                target.move_to(self._ready / f"{_BACKUP_NAME}/{entry}")
            (self._ready / entry).move_to(target)
        self._ready.move_to(self._backstage / f"replaced-{uuid.uuid4().hex}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces `path` if the block succeeds."""
    parent_dir, _, name = SharedPath(spark, path).uri.rpartition("/")
    publication = Publication(spark, f"{parent_dir}/", name)
    with publication.draft() as staging_dir:
        yield f"{staging_dir.uri}/{name}"
        publication.release(staging_dir)


class ParquetLayer:
    """A layer stored as plain Parquet at `path`, so other tools can both read and write it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = SharedPath(spark, path).uri
        parent_dir, _, self._name = self.path.rpartition("/")
        self.publication = Publication(spark, f"{parent_dir}/", self._name)
        self._written: StructType | None = None

    def exists(self) -> bool:
        """Return whether the layer exists. An interrupted write does not create it."""
        return self.publication.locate(self._name).exists()

    def read(self) -> DataFrame:
        """Read the layer. The returned DataFrame is valid only until the layer is replaced."""
        location = self.publication.locate(self._name)
        if not location.exists():
            raise FileNotFoundError(f"no layer at {self.path}")
        reader = (
            self.spark.read.schema(self._written) if self._written else self.spark.read
        )
        return reader.parquet(location.uri)

    def replace(self, df: DataFrame, *, skip_if_empty: bool = False) -> bool:
        """Overwrite the layer with `df`, which may be derived from the layer itself.

        With `skip_if_empty`, an empty result leaves an existing layer unchanged, so that a failed
        delivery does not wipe it. Returns whether `df` was published.
        """
        with self.publication.draft() as staging_dir:
            staging_path = f"{staging_dir.uri}/{self._name}"
            write_new_folder(df, staging_path)
            if skip_if_empty and self.exists():
                if self.spark.read.schema(df.schema).parquet(staging_path).isEmpty():
                    return False
            self.publication.release(staging_dir)
        self._written = df.schema
        return True
