"""Pipelines that publish the star schema as seven CSV tables in one directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from outturn.operators.joins import lookup_join
from outturn.operators.rows import stack_tagged
from outturn.plans.bronze import ingest_folder
from outturn.plans.gold import join_budget_expenses
from outturn.plans.gold_csv import read_gold_csv
from outturn.plans.projects import ProjectRegistry
from outturn.plans.silver import clean_budget, clean_expenses
from outturn.plans.star import (
    FACT_COLUMNS,
    LABEL_DIMENSIONS,
    STAR_INPUT_COLUMNS,
    build_star_schema,
)
from outturn.session import run_concurrently
from outturn.storage.csv_export import CsvExport


def publish_gold(gold_df: DataFrame, out_dir: str) -> CsvExport:
    """Overwrite gold, its five dimensions and its fact table in `out_dir` as a single unit."""
    export = CsvExport(gold_df.sparkSession, out_dir)
    export.publish(build_star_schema(gold_df))
    return export


def publish_folder(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    projects: ProjectRegistry,
    rates_df: DataFrame,
    keep_extras: bool = False,
) -> CsvExport:
    """Run the full pipeline, from budget CSVs and SQLite ledgers to the published star schema.

    Skipped files are logged and listed in `out_dir`/ingest_audit. `rates_df` is read once, when
    gold is materialized, so all tables use the same rates. With `keep_extras`, gold also includes
    the files' undeclared columns as JSON in `extras_x` (budget) and `extras_y` (ledger).
    """
    delivery = ingest_folder(spark, landing_dir, projects)
    raw_budget_df = delivery.rows("budget")
    raw_expenses_df = delivery.rows("expenses")
    keep_cols = ["extras"] if keep_extras else []
    gold_df = join_budget_expenses(
        clean_budget(raw_budget_df, projects, keep_cols),
        clean_expenses(raw_expenses_df, projects, rates_df, keep_cols),
    )
    if keep_extras:
        gold_df = gold_df.withColumns(
            {name: to_json(name) for name in ("extras_x", "extras_y")}
        )
    export, _ = run_concurrently(
        spark,
        [lambda: publish_gold(gold_df, out_dir), lambda: delivery.report(out_dir)],
    )
    return export


def rebuild_star_from_gold_csv(
    spark: SparkSession, gold_path: str, out_dir: str
) -> CsvExport:
    """Rebuild the five dimensions and the fact table using only a gold CSV export.

    A missing column or an unparseable value fails the run before any output is overwritten.
    """
    gold_df = read_gold_csv(spark, gold_path).select(*STAR_INPUT_COLUMNS)
    return publish_star_schema(build_star_schema(gold_df), out_dir)


def publish_star_schema(
    star_tables: Mapping[str, DataFrame], out_dir: str
) -> CsvExport:
    """Publish the dimensions and fact table returned by `build_star_schema`.

    The fact table is limited to `FACT_COLUMNS`, and the date dimension to its key and date.
    """
    tables = {name: df for name, df in star_tables.items() if name != "gold_df"}
    tables["dim_date"] = tables["dim_date"].select("date_id", "date")
    tables["fact_expenses"] = tables["fact_expenses"].select(*FACT_COLUMNS)
    export = CsvExport(star_tables["gold_df"].sparkSession, out_dir)
    export.publish(tables)
    return export


def count_published_rows(export: CsvExport) -> DataFrame:
    """Read back each published table and return its `table_name` and `row_count`."""
    counts = {
        name: export.read(name).selectExpr("count(*) AS row_count")
        for name in export.tables()
    }
    return stack_tagged("table_name", counts)


def read_denormalized_fact(export: CsvExport) -> DataFrame:
    """Read the published fact table joined to its dimensions, as a reporting tool would see it."""
    dates_df = export.read("dim_date").select("date_id", "date")
    fact_df = lookup_join(export.read("fact_expenses"), dates_df, ["date_id"])
    for dimension in LABEL_DIMENSIONS:
        fact_df = lookup_join(
            fact_df, export.read(f"dim_{dimension.name}"), [dimension.key]
        )
    return fact_df.select(
        "date",
        "project_id",
        "country",
        "department",
        "category",
        "budget_eur",
        "amount_eur",
    )
