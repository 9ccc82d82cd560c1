"""Partitioned Parquet tables with atomic commits per load or micro-batch.

Every write goes to a new directory. A small numbered commit file, written last, lists the
directories that make up the table::

    ledger/
        data/write-3f9c.../part-00000.parquet
        commits/0000000007.json

Each table supports a single writer; if two writes overlap, the later one fails. An application
expires its own old versions, so streaming jobs do not accumulate them. Data written by earlier
applications is never deleted: `superseded_folders` lists it for a cleanup job. Use `ParquetLayer`
instead for tables that are fully overwritten or read by other tools.
"""

import json
from collections import defaultdict, deque
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from outturn.storage.files import OwnPath, SharedPath
from outturn.storage.scratch import (
    HIGH_COMPRESSION_CODEC,
    create_empty_df,
    write_new_folder,
)

_PARTITION_COLUMN = "table_part"
_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class _Commit:
    """Metadata for one table version. Commit number 0 means the table was never written."""

    number: int = 0
    schema: dict | None = None
    parts: dict[str, str] = field(default_factory=dict)
    load: str | None = None


@dataclass
class _ApplicationWrites:
    """The commit files and data directories that this application has written to one table."""

    commits: deque[tuple[_Commit, OwnPath]] = field(default_factory=deque)
    folders: dict[str, OwnPath] = field(default_factory=dict)

    def keep_last(self, num_versions: int) -> None:
        while len(self.commits) > num_versions:
            expired, commit_file = self.commits.popleft()
            commit_file.remove()
            live_paths = {
                path for commit, _ in self.commits for path in commit.parts.values()
            }
            live_dirs = {path.split("/")[1] for path in live_paths}
            for path in set(expired.parts.values()) - live_paths:
                _, write_dir, *subdirs = path.split("/")
                if write_dir in self.folders and write_dir not in live_dirs:
                    self.folders.pop(write_dir).remove()
                elif write_dir in self.folders:
                    (self.folders[write_dir] / subdirs[0]).remove()


_application_writes: defaultdict[str, _ApplicationWrites] = defaultdict(
    _ApplicationWrites
)


class StoredTable:
    """A Parquet table at `path` whose named partitions can be overwritten independently.

    A write may carry a `load` ID identifying its load or batch. The ID is committed with the data,
    so a restarted job can check `last_load` to see whether its write already succeeded.
    A snapshot stays readable until `versions_kept` further writes have been committed.
    """

    def __init__(self, spark: SparkSession, path: str, versions_kept: int = 3):
        if versions_kept < 1:
            raise ValueError("the current version must be kept")
        self._versions_kept = versions_kept
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._commits = SharedPath(spark, f"{self.path}/commits")

    def exists(self) -> bool:
        """Return whether the table has a commit. Files from incomplete writes are ignored."""
        return self._latest().number > 0

    def parts(self) -> list[str]:
        """Return the current partition names."""
        return list(self._latest().parts)

    def last_load(self) -> str | None:
        """Return the load ID of the latest commit."""
        return self._latest().load

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        latest = self._latest()
        if latest.number == 0:
            raise FileNotFoundError(f"no finished table at {self.path}")
        selected = (
            latest.parts
            if partitions is None
            else latest.parts.keys() & set(partitions)
        )
        paths = [latest.parts[partition] for partition in sorted(selected)]
        return self._scan(paths, StructType.fromJson(latest.schema))

    def read_filed(self, names: Iterable[str], *loads: str) -> DataFrame:
        """Read the partitions written by `put_filed` under `names`, limited to `loads` if given."""
        selected = set(names)
        parsed_names = (key.partition("@") for key in self.parts())
        return self.read(
            f"{name}@{load}"
            for name, _, load in parsed_names
            if name in selected and (not loads or load in loads)
        )

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table with `schema` if the table does not exist."""
        base = self._latest()
        if base.number == 0:
            self._commit(base, schema, {}, None)

    def replace(self, df: DataFrame, load: str | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._commit(
            self._latest(), df.schema, {_DEFAULT_PARTITION: self._write(df)}, load
        )

    def put(self, df: DataFrame, load: str) -> None:
        """Write `df` idempotently to a partition named `load`, overwriting it on retry."""
        base = self._latest()
        self._commit(base, df.schema, {**base.parts, load: self._write(df)}, load)

    def put_filed(
        self,
        df: DataFrame,
        partition_expr: Column,
        load: str,
        gather: bool = False,
        order: Sequence[str] = (),
    ) -> list[str]:
        """Like `put`, but write one partition `<name>@<load>` per value of `partition_expr`.

        Each file is sorted by the columns in `order`. Returns the names without the load suffix.
        """
        base = self._latest()
        written = self._write_parts(df, partition_expr, gather, order)
        partitions = {
            key: path
            for key, path in base.parts.items()
            if key.partition("@")[2] != load
        }
        partitions |= {f"{name}@{load}": path for name, path in written.items()}
        self._commit(base, df.schema, partitions, load)
        return list(written)

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append `df` to the table."""
        base = self._latest()
        write_dir = self._write(df)
        self._commit(base, df.schema, {**base.parts, write_dir: write_dir}, load)

    def replace_parts(
        self,
        df: DataFrame,
        partition_expr: Column,
        outdated: Iterable[str],
        load: str | None = None,
        gather: bool = False,
    ) -> None:
        """Replace the `outdated` partitions with `df`, partitioned by `partition_expr`.

        Other partitions are neither read nor written. Partition names must be valid directory
        names. By default each task writes its own rows without a shuffle. With many partitions,
        set `gather` to rebalance first and avoid small files; a large partition is still split
        across many tasks.
        """
        base, outdated = self._latest(), set(outdated)
        written = self._write_parts(df, partition_expr, gather)
        retained = {
            name: path for name, path in base.parts.items() if name not in outdated
        }
        if conflicts := sorted(retained.keys() & written.keys()):
            raise ValueError(
                f"rows fall in parts of {self.path} that are not outdated: {conflicts}"
            )
        self._commit(base, df.schema, retained | written, load)

    def superseded_folders(self) -> list[str]:
        """List data directories unreferenced by the latest commit. Do not call during a write."""
        live_dirs = {path.split("/")[1] for path in self._latest().parts.values()}
        all_dirs = SharedPath(self.spark, f"{self.path}/data").names("*")
        return [
            f"{self.path}/data/{name}" for name in all_dirs if name not in live_dirs
        ]

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        write_dir = SharedPath(self.spark, f"{self.path}/data").unique_child("write")
        write_new_folder(df, write_dir.uri, partition_by, HIGH_COMPRESSION_CODEC)
        name = write_dir.uri.rpartition("/")[2]
        _application_writes[self._commits.uri].folders[name] = write_dir
        return f"data/{name}"

    def _write_parts(
        self,
        df: DataFrame,
        partition_expr: Column,
        gather: bool,
        order: Sequence[str] = (),
    ) -> dict[str, str]:
        output_df = df.withColumn(_PARTITION_COLUMN, partition_expr)
        output_df = (
            output_df.hint("rebalance", _PARTITION_COLUMN) if gather else output_df
        )
        output_df = (
            output_df.sortWithinPartitions(_PARTITION_COLUMN, *order)
            if order
            else output_df
        )
        write_dir = self._write(output_df, _PARTITION_COLUMN)
        names = SharedPath(self.spark, f"{self.path}/{write_dir}").names(
            f"{_PARTITION_COLUMN}=*"
        )
        return {name.partition("=")[2]: f"{write_dir}/{name}" for name in names}

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{path}" for path in paths]
        )

    def _latest(self) -> _Commit:
        name = self._commits.last_name("*.json")
        return (
            _Commit(**json.loads((self._commits / name).read_text()))
            if name
            else _Commit()
        )

    def _commit(
        self,
        base: _Commit,
        schema: StructType,
        partitions: dict[str, str],
        load: str | None,
    ) -> None:
        commit = _Commit(base.number + 1, schema.jsonValue(), partitions, load)
        commit_file = self._commits / f"{commit.number:010d}.json"
        app_writes = _application_writes[self._commits.uri]
        if base.number == 0:
            app_writes.commits.clear()
        app_writes.commits.append(
            (commit, commit_file.create_text(json.dumps(asdict(commit))))
        )
        app_writes.keep_last(self._versions_kept)
