"""Bronze layer: raw rows from a landing directory, enriched with project registry metadata.

Each file is loaded atomically, and a bad file never blocks the others. Files are parsed once into
a scratch table, from which the bronze rows, ingest audit and column usage report are derived.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.types import StructType

from outturn.functions.numbers import finite, parse_decimal, parse_integer
from outturn.operators.joins import lookup_join
from outturn.operators.rows import union_tables
from outturn.operators.sizing import measured
from outturn.plans.projects import ProjectRegistry
from outturn.session import run_concurrently
from outturn.sources.folder import (
    SLICE_BYTES,
    build_chunk_fields_ddl,
    filter_delivery_files,
    list_files,
    read_chunks,
    require_folder,
    compute_input_stats,
)
from outturn.storage.publishing import ParquetLayer
from outturn.storage.scratch import materialize, create_empty_df

log = logging.getLogger(__name__)

_LINE_COLUMNS = ("id", "year", "month", "department", "category")
DECLARED_COLUMNS = {
    "budget": (*_LINE_COLUMNS, "budget_eur", "version"),
    "expenses": (*_LINE_COLUMNS, "amount_local", "amount_eur", "currency"),
}
SOURCE_KINDS = tuple(DECLARED_COLUMNS)

_FILE_COLUMNS = ("file_name", "kind", "project_id", "country", "original_currency")
_METADATA_COLUMNS = {
    "budget": ("project_id", "country"),
    "expenses": ("project_id", "country", "original_currency"),
}


@dataclass(frozen=True)
class Delivery:
    """A parsed batch of source files, created by `ingest_folder` or `ingest_files`."""

    chunks: DataFrame
    kinds: Sequence[str]

    @classmethod
    def empty(cls, spark: SparkSession) -> "Delivery":
        """Create an empty delivery whose tables have their full schemas."""
        fields = [
            *(f"{name} string" for name in _FILE_COLUMNS),
            build_chunk_fields_ddl(DECLARED_COLUMNS),
        ]
        return cls(
            create_empty_df(spark, StructType.fromDDL(", ".join(fields))), SOURCE_KINDS
        )

    def rows(self, kind: str) -> DataFrame:
        """Return the bronze rows for `kind`, either 'budget' or 'expenses'.

        The declared columns and registry metadata are followed by `file_name` and `extras`, a map
        of undeclared columns. The map keeps the schema stable when sources add columns, and can
        hold names that differ from a declared column only in case.
        """
        extras_expr = (
            "map_from_arrays(extra_names, coalesce(extras, array())) AS extras"
        )
        exploded_df = self._loaded_chunks(kind).selectExpr("*", "inline(rows)")
        return exploded_df.select(
            *map(_cast_bronze_column, DECLARED_COLUMNS[kind]),
            *_METADATA_COLUMNS[kind],
            "file_name",
            expr(extras_expr),
        )

    def audit(self) -> DataFrame:
        """Return one row per file with its `status`, loaded `row_count` and any read `error`."""
        file_stats_df = self.chunks.groupBy(
            "file_name", "kind", "project_id", "country"
        ).agg(
            expr("coalesce(sum(row_count), 0) AS rows_read"),
            expr("min(error) AS error"),
        )
        return file_stats_df.selectExpr(
            "file_name",
            "kind",
            "project_id",
            """CASE WHEN country IS NULL THEN 'unknown_project'
                    WHEN error IS NOT NULL THEN 'unreadable'
                    WHEN rows_read = 0 THEN 'empty'
                    ELSE 'loaded' END AS status""",
            "if(error IS NULL, rows_read, 0) AS row_count",
            "error",
        )

    def column_usage(self, kind: str) -> DataFrame:
        """Count the loaded files and populated rows for each declared or extra column.

        This exposes renamed or differently cased headers, which in bronze only leave the declared
        column null.
        """
        declared_expr = f"array({', '.join(map(repr, DECLARED_COLUMNS[kind]))})"
        chunks_df = self._loaded_chunks(kind).filter("row_count > 0")
        chunk_usage_df = chunks_df.selectExpr(
            "*",
            f"posexplode(concat({declared_expr}, extra_names)) AS (position, column_name)",
        ).selectExpr(
            "column_name",
            "CASE WHEN array_contains(header, column_name) THEN file_name END AS file_name",
            "filled[position] AS filled_rows",
        )
        declared_df = chunks_df.sparkSession.sql(
            f"SELECT explode({declared_expr}) AS column_name"
        )
        total_rows = chunks_df.selectExpr("coalesce(sum(row_count), 0)").scalar()
        return (
            union_tables([chunk_usage_df, declared_df])
            .groupBy("column_name")
            .agg(
                expr(f"array_contains({declared_expr}, column_name) AS is_expected"),
                expr("count(DISTINCT file_name) AS file_count"),
                expr("coalesce(sum(filled_rows), 0) AS filled_rows"),
            )
            .withColumn("null_rows", total_rows - col("filled_rows"))
        )

    def report(self, folder: str) -> None:
        """Write the audit to `folder`/ingest_audit and log warnings for skipped files."""
        audit_table = ParquetLayer(self.chunks.sparkSession, f"{folder}/ingest_audit")
        audit_table.replace(self.audit())
        skipped_df = (
            audit_table.read().filter("status != 'loaded'").groupBy("status").count()
        )
        for status, count in sorted(skipped_df.collect()):
            log.warning(
                "skipped %d file(s) as %s; see %s", count, status, audit_table.path
            )

    def store(self, folder: str) -> None:
        """Write each source kind to `folder`/bronze_<kind>, along with the audit.

        If a kind has no rows, its existing table is left unchanged.
        """
        spark = self.chunks.sparkSession
        writes = [
            partial(
                get_bronze_table(spark, folder, kind).replace,
                self.rows(kind),
                skip_if_empty=True,
            )
            for kind in self.kinds
        ]
        run_concurrently(spark, [*writes, partial(self.report, folder)])

    def _loaded_chunks(self, kind: str) -> DataFrame:
        chunks_df = self.chunks.filter(f"kind = '{kind}'")
        return lookup_join(chunks_df, self._broken_files, ["file_name"], "left_anti")

    @cached_property
    def _broken_files(self) -> DataFrame:
        return measured(self.chunks.filter("error IS NOT NULL").select("file_name"))


def _cast_bronze_column(name: str) -> Column:
    """Cast IDs and amounts to numbers. Periods stay strings until silver to expose bad values."""
    match name:
        case "id":
            return coalesce("id_number", parse_integer(name)).alias(name)
        case "amount_local" | "amount_eur":
            return coalesce(finite(f"{name}_number"), parse_decimal(name)).alias(name)
        case "budget_eur":
            return parse_decimal(name).alias(name)
    return col(name)


def get_bronze_table(spark: SparkSession, folder: str, kind: str) -> ParquetLayer:
    """Return the persisted bronze table for a source kind."""
    return ParquetLayer(spark, f"{folder}/bronze_{kind}")


def ingest_folder(
    spark: SparkSession,
    folder: str,
    projects: ProjectRegistry,
    kinds: Sequence[str] = SOURCE_KINDS,
    slice_bytes: int = SLICE_BYTES,
    counts_only: bool = False,
) -> Delivery:
    """Ingest the budget CSVs and SQLite ledgers in `folder`, ignoring subdirectories."""
    files_df = list_files(spark, require_folder(spark, folder))
    return ingest_files(files_df, projects, kinds, slice_bytes, counts_only)


def ingest_files(
    files_df: DataFrame,
    projects: ProjectRegistry,
    kinds: Sequence[str] = SOURCE_KINDS,
    slice_bytes: int = SLICE_BYTES,
    counts_only: bool = False,
) -> Delivery:
    """Ingest the delivery files listed in `files_df`, which has `path` and `size` columns.

    Zero-byte files and files from unregistered projects are audited without being opened. With
    `counts_only`, tasks return no row data, which suffices for the audit and column usage report.
    """
    selected_df = filter_delivery_files(files_df.select("path", "size")).filter(
        col("kind").isin(*kinds)
    )
    enriched_df = projects.resolve(selected_df, keep_unknown=True).drop("canonical_id")
    skip_condition = expr("country IS NULL OR size = 0")
    declared_cols = {kind: DECLARED_COLUMNS[kind] for kind in kinds}
    chunks_df = read_chunks(
        enriched_df,
        declared_cols,
        compute_input_stats(selected_df),
        skip_condition,
        slice_bytes,
        counts_only,
    )
    return Delivery(materialize(chunks_df.drop("path"), "delivery"), kinds)
