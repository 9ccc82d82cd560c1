"""Queries for the main pipeline's layers and models, each run on a directory of input tables.

Queries that write output use `out_dir`, or a working directory by default, and return the data
read back from there. Queries over source files first extract the directory archived in
`landing_files`.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from outturn.functions.periods import arrival_sort_key
from outturn.operators.joins import lookup_join
from outturn.plans import star
from outturn.plans.books import Books
from outturn.plans.bronze import get_bronze_table
from outturn.plans.gold import aggregate_gold_lines
from outturn.plans.gold_csv import export_gold_with_extras, format_extras, read_gold_csv
from outturn.plans.layered import MedallionRun
from outturn.plans.long_fact import build_long_fact, build_month_calendar
from outturn.plans.publish import (
    publish_folder,
    publish_gold,
    publish_star_schema,
    read_denormalized_fact,
    count_published_rows,
    rebuild_star_from_gold_csv,
)
from outturn.plans.silver import handle_expense_nulls, revalue_layer, store_layer
from outturn.rates.responses import get_latest_rates
from outturn.storage.csv_export import write_csv


def folder_to_star(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the star schema from source files and return the denormalized fact table."""
    sources = Books(spark, data_dir, out_dir, reused=True)
    rates_df = get_latest_rates(sources.rate_responses)
    export = publish_folder(
        spark, sources.landing_dir, sources.out_dir, sources.projects, rates_df
    )
    return read_denormalized_fact(export)


def layered_run_with_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run through silver, resume, and aggregate the long fact table by type, project and month."""
    sources = Books(spark, data_dir, out_dir, reused=True)
    rates_df = get_latest_rates(sources.rate_responses)
    run = MedallionRun(
        spark,
        sources.landing_dir,
        sources.out_dir,
        sources.projects,
        rates_df,
        uuid4().hex,
    )
    run.run(through="silver")
    run.run()
    totals_df = (
        run.table("fact_analysis")
        .read()
        .groupBy("record_type", "project_id", "year_month_key")
        .agg(expr("count(*) AS row_count"), expr("sum(amount_eur_final) AS total_eur"))
    )
    joined_df = lookup_join(
        totals_df, run.table("dim_month_calendar").read(), ["year_month_key"]
    )
    return joined_df.select(
        "record_type",
        "project_id",
        "year_month_key",
        "month_name",
        "row_count",
        "total_eur",
    )


def bronze_budget(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all budget CSVs into one bronze table, tagged with project and country."""
    return _read_bronze(Books(spark, data_dir, out_dir), "budget")


def bronze_expenses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all SQLite ledgers into bronze, tagged with project, country and registry currency."""
    return _read_bronze(Books(spark, data_dir, out_dir), "expenses")


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status, skip reason and row count of each source file."""
    return Books(spark, data_dir).delivery(counts_only=True).audit().drop("error")


def silver_budget(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write budgets with canonical project IDs, the registry's country and month-end dates."""
    sources = Books(spark, data_dir, out_dir)
    return store_layer(sources.budget(), sources.layer("silver_budget"))


def silver_expenses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write expenses with canonical project IDs, month-end dates and recomputed EUR amounts."""
    sources = Books(spark, data_dir, out_dir)
    return store_layer(sources.expenses(), sources.layer("silver_expenses"))


def silver_expenses_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver expenses with undated rows dropped and null EUR amounts filled with 0."""
    return handle_expense_nulls(Books(spark, data_dir).expenses())


def reconvert_stored_silver(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Revalue the silver expenses table at the latest fetched rates, creating it if missing."""
    sources = Books(spark, data_dir, out_dir)
    layer = sources.layer("silver_expenses")
    if not layer.exists():
        layer.replace(sources.expenses())
    revalue_layer(layer, get_latest_rates(sources.rate_responses))
    return layer.read()


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return budget versus actuals for each month, project, department and category."""
    return Books(spark, data_dir).gold()


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension for the dates present in gold."""
    return star.build_date_dimension(_load_gold_lines(spark, data_dir))


def label_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold's department, country, category and project dimensions in long format."""
    return star.build_dimension_members(_load_gold_lines(spark, data_dir))


def dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department dimension in its published form."""
    return _build_dimension(spark, data_dir, star.DEPARTMENT)


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country dimension in its published form."""
    return _build_dimension(spark, data_dir, star.COUNTRY)


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category dimension in its published form."""
    return _build_dimension(spark, data_dir, star.CATEGORY)


def dim_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the project dimension in its published form."""
    return _build_dimension(spark, data_dir, star.PROJECT)


def dim_key_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (key, name) dimensions, with keys assigned in budget row arrival order."""
    sources = Books(spark, data_dir)
    first_arrival = F.min(arrival_sort_key()).alias("arrival")
    lines_df = aggregate_gold_lines(
        sources.budget("received_at", "id"), sources.local_expenses(), first_arrival
    )
    dimensions = (star.DEPARTMENT, star.CATEGORY, star.PROJECT)
    return star.build_members_by_first_appearance(lines_df, dimensions, "arrival")


def fact_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema's fact table: five dimension keys, with budget and actuals in EUR."""
    gold_df = Books(spark, data_dir).gold().select(*star.STAR_INPUT_COLUMNS)
    return star.build_star_schema(gold_df)["fact_expenses"]


def publish_star(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish gold, five dimensions and the fact table as CSV, and return their row counts."""
    sources = Books(spark, data_dir, out_dir)
    return count_published_rows(publish_gold(sources.gold(), sources.out_dir))


def gold_csv_remodel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export gold as gzipped CSV, rebuild the star schema from it, and return the fact table."""
    sources = Books(spark, data_dir, out_dir)
    gold_path = f"{sources.out_dir}/gold_df"
    write_csv(sources.gold(), gold_path, packed=True)
    return rebuild_star_from_gold_csv(spark, gold_path, sources.out_dir).read(
        "fact_expenses"
    )


def extra_columns_to_star(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export gold with undeclared source columns, and rebuild the star schema from that export."""
    sources = Books(spark, data_dir, out_dir, reused=True)
    gold_path = f"{sources.out_dir}/gold_df"
    rates_df = get_latest_rates(sources.rate_responses)
    export_gold_with_extras(sources.delivery(), sources.projects, rates_df, gold_path)
    columns = (*star.STAR_INPUT_COLUMNS, format_extras().alias("extras"))
    tables = star.build_star_schema(
        read_gold_csv(spark, gold_path).select(*columns), carry=["extras"]
    )
    publish_star_schema(tables, sources.out_dir)
    return tables["fact_expenses"]


def dim_month_calendar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a contiguous month calendar that spans all budgets and expenses."""
    sources = Books(spark, data_dir, out_dir)
    table = sources.layer("dim_month_calendar")
    table.replace(
        build_month_calendar(sources.budget(), sources.local_expenses()),
        skip_if_empty=True,
    )
    return table.read()


def fact_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the long-format fact table: all budget and expense rows with a single EUR measure."""
    sources = Books(spark, data_dir, out_dir)
    table = sources.layer("fact_analysis")
    table.replace(
        build_long_fact(sources.budget(), sources.expenses()), skip_if_empty=True
    )
    return table.read()


def _read_bronze(sources: Books, kind: str) -> DataFrame:
    sources.delivery(kind).store(sources.out_dir)
    return (
        get_bronze_table(sources.spark, sources.out_dir, kind)
        .read()
        .drop("file_name", "extras")
    )


def _load_gold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = Books(spark, data_dir)
    return aggregate_gold_lines(sources.budget(), sources.local_expenses())


def _build_dimension(
    spark: SparkSession, data_dir: str, dimension: star.Dimension
) -> DataFrame:
    members_df = star.build_dimension_members(
        _load_gold_lines(spark, data_dir), [dimension]
    )
    return star.build_label_dimension(members_df, dimension)
