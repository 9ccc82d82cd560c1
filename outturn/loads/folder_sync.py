"""Sync the bronze tables with a folder as its files are added, replaced or removed."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from outturn.loads.upsert import collect_affected_partitions
from outturn.operators.joins import lookup_join
from outturn.plans.bronze import SOURCE_KINDS, Delivery, ingest_files
from outturn.plans.projects import ProjectRegistry
from outturn.session import run_concurrently
from outturn.sources.folder import (
    filter_delivery_files,
    list_files,
    require_folder,
    with_digest,
)
from outturn.sources.ledger_db import SIDE_FILE_ENDING
from outturn.storage.scratch import materialize
from outturn.storage.stored_table import StoredTable

_SYNC_STATE_COLUMNS = ("file_name", "stamp", "digest")


@dataclass(frozen=True)
class FolderSync:
    """Maintains the `bronze_budget`, `bronze_expenses` and `synced_files` tables in `out_dir`.

    Bronze is hash-partitioned by file name into `buckets` partitions, a count that must not change
    between syncs. A file's rows keep the registry tags they were given at ingestion.
    """

    spark: SparkSession
    out_dir: str
    projects: ProjectRegistry
    buckets: int = 8

    def bronze(self, kind: str) -> StoredTable:
        """Return the bronze table for `kind`, either 'budget' or 'expenses'."""
        return StoredTable(self.spark, f"{self.out_dir}/bronze_{kind}")

    def sync(self, folder: str) -> DataFrame:
        """Sync bronze with `folder` and return each `file_name` with its `change`.

        A file is 'added', 'removed', 'replaced' or 'unchanged'. It is read only if its size or
        mtime changed, and ingested only if its content also differs. Skipped files are reported.
        """
        state_table = StoredTable(self.spark, f"{self.out_dir}/synced_files")
        listing = self._stamped(folder)
        state_table.create_if_missing(
            listing.selectExpr("file_name", "stamp", "'' AS digest").schema
        )
        files = materialize(_detect_changes(listing, state_table.read()), "changes")
        changed = files.filter("change != 'unchanged'")
        partitions = collect_affected_partitions(changed, self._bucket)
        if partitions or not all(self.bronze(kind).exists() for kind in SOURCE_KINDS):
            # Invalidate the changed files' state first, so they are retried if this sync fails.
            unchanged = files.filter("change = 'unchanged'").select(
                *_SYNC_STATE_COLUMNS
            )
            state_table.replace(
                unchanged.union(changed.selectExpr("file_name", "NULL", "''"))
            )
            delivery = ingest_files(changed.filter("path IS NOT NULL"), self.projects)
            writes = [
                partial(self._swap_rows, kind, delivery, changed, partitions)
                for kind in SOURCE_KINDS
            ]
            run_concurrently(
                self.spark, [*writes, partial(delivery.report, self.out_dir)]
            )
        state_table.replace(
            files.filter("path IS NOT NULL").select(*_SYNC_STATE_COLUMNS)
        )
        return files.select("file_name", "change")

    @property
    def _bucket(self) -> Column:
        return expr(f"pmod(xxhash64(file_name), {self.buckets})")

    def _stamped(self, folder: str) -> DataFrame:
        """List delivery files with a `stamp` hashing the path, size and mtime of file and sidecar."""
        main_path_sql = rf"regexp_replace(path, r'\.db{SIDE_FILE_ENDING}\z', '.db')"
        files = (
            list_files(self.spark, require_folder(self.spark, folder))
            .withColumn("owner", expr(main_path_sql))
            .groupBy("owner")
            .agg(
                expr("max(if(path = owner, size, NULL)) AS size"),
                expr("bit_xor(xxhash64(path, size, modified_ns)) AS stamp"),
            )
        )
        return filter_delivery_files(files.dropna().withColumnRenamed("owner", "path"))

    def _swap_rows(
        self, kind: str, delivery: Delivery, changed: DataFrame, partitions: list[str]
    ) -> None:
        table = self.bronze(kind)
        incoming = delivery.rows(kind)
        table.create_if_missing(incoming.schema)
        unchanged = lookup_join(
            table.read(partitions),
            changed.select("file_name"),
            ["file_name"],
            "left_anti",
        )
        table.replace_parts(incoming.unionByName(unchanged), self._bucket, partitions)


def _detect_changes(listing: DataFrame, sync_state: DataFrame) -> DataFrame:
    previous = sync_state.selectExpr(
        "file_name", "stamp AS known_stamp", "digest AS known_digest"
    )
    files = materialize(listing.join(previous, "file_name", "full"), "files")
    needs_digest = expr("path IS NOT NULL AND stamp IS DISTINCT FROM known_stamp")
    hashed_files = with_digest(files.filter(needs_digest)).unionByName(
        files.filter(~needs_digest).withColumn("digest", col("known_digest"))
    )
    change = """CASE WHEN path IS NULL THEN 'removed'
                     WHEN known_digest IS NULL THEN 'added'
                     WHEN digest = known_digest THEN 'unchanged'
                     ELSE 'replaced' END"""
    return hashed_files.withColumn("change", expr(change))
