"""Standalone queries for each pipeline step, runnable on a directory of input tables.

Each query applies one step to its full input and returns the result alongside the source values.
The layers compose these steps, except that they derive the month-end directly from year and
month; `period_string` and `parse_date` reach the same dates through an intermediate string.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json

from outturn.functions import periods
from outturn.functions.dates import date_columns
from outturn.functions.numbers import parse_decimal
from outturn.operators.rows import union_tables, stack_tagged
from outturn.plans import star
from outturn.plans.books import Books
from outturn.plans.gold import LINE_KEYS
from outturn.plans.gold_csv import read_gold_csv
from outturn.plans.long_fact import (
    get_date_bounds,
    build_month_spine,
    union_with_record_type,
)
from outturn.quality.profile import count_nulls, profile_columns
from outturn.rates.conversion import with_rate
from outturn.sources.folder import filter_delivery_files
from outturn.storage.csv_export import read_csv, write_csv
from outturn.storage.scratch import materialize

_ENTRY_KEYS = ("project_id", "id")


# Reading and writing


def project_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the file kind and project id from each delivered file's name."""
    files_df = Books(spark, data_dir).landing_files.selectExpr("file_path AS path")
    return filter_delivery_files(files_df.filter("NOT contains(path, '/')")).drop(
        "path"
    )


def scan_budget_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read registered projects' budget CSVs, with the source file and JSON-encoded extra columns."""
    return _scanned(Books(spark, data_dir).delivery("budget").rows("budget"))


def scan_sqlite_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read registered projects' ledgers, with the source file and JSON-encoded extra columns."""
    return _scanned(Books(spark, data_dir).delivery("expenses").rows("expenses"))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union raw budget and ledger rows by column name, filling missing columns with null."""
    sources = Books(spark, data_dir)
    return union_tables([sources.budget_rows, sources.expense_rows])


def sink_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the silver budget as CSV and read it back."""
    sources = Books(spark, data_dir, out_dir)
    budget_df = sources.budget()
    path = f"{sources.out_dir}/silver_budget_csv"
    write_csv(budget_df, path)
    return read_csv(spark, path, budget_df.schema)


def scan_csv_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export gold as gzipped CSV and reload it by header name, as the remodelling step reads it."""
    sources = Books(spark, data_dir, out_dir)
    path = f"{sources.out_dir}/gold_csv"
    write_csv(sources.gold(), path, packed=True)
    return read_gold_csv(spark, path).drop("extras")


def sink_parquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write gold as Parquet and read it back. An empty result never replaces an existing layer."""
    sources = Books(spark, data_dir, out_dir)
    layer = sources.layer("gold_layer")
    layer.replace(sources.gold(), skip_if_empty=True)
    return layer.read()


def scan_parquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the stored silver budget, building it first if it does not exist."""
    sources = Books(spark, data_dir, out_dir)
    layer = sources.layer("silver_budget")
    if not layer.exists():
        layer.replace(sources.budget())
    return layer.read()


# Projection, filtering and null handling


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the source-provided id, currency and EUR amount from the ledger rows."""
    return Books(spark, data_dir).expense_rows.drop("id", "currency", "amount_eur")


def select_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the silver budget's line keys, starting with the date, followed by the amount."""
    return Books(spark, data_dir).budget().select(*LINE_KEYS, "budget_eur")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the silver budget columns to match the key-first dimensions and the long fact table."""
    column_mapping = {
        "department": "department_name",
        "category": "category_name",
        "project_id": "project_name",
        "budget_eur": "amount_eur_final",
    }
    return Books(spark, data_dir).budget().withColumnsRenamed(column_mapping)


def constant_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the literal `record_type` used in the long fact table to the silver budget."""
    return Books(spark, data_dir).budget().withColumn("record_type", lit("Budget"))


def filter_equals(
    spark: SparkSession, data_dir: str, year: str = "2025", month: str = "07"
) -> DataFrame:
    """Filter raw ledger rows on exact year and month strings, including unregistered projects."""
    ledger_df = Books(spark, data_dir).expense_rows
    return ledger_df.filter((col("year") == year) & (col("month") == month))


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 7, 1),
    end_date: date = date(2025, 12, 31),
) -> DataFrame:
    """Filter silver expenses to an inclusive date range, which defaults to the open months."""
    return (
        Books(spark, data_dir)
        .expenses()
        .filter(col("date").between(start_date, end_date))
    )


def filter_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver expenses whose amount is blank or non-numeric."""
    return Books(spark, data_dir).expenses().filter("amount_local IS NULL")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null EUR amounts in the silver expenses with 0, including on rows without a date."""
    return Books(spark, data_dir).expenses().fillna(0.0, subset="amount_eur")


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop silver expenses with a null date or EUR amount."""
    return Books(spark, data_dir).expenses().dropna(subset=["date", "amount_eur"])


# Projects and amounts


def normalize_project_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the normalized project id to each raw budget row as `canonical_id`."""
    sources = Books(spark, data_dir)
    return sources.projects.with_canonical_id(sources.budget_rows)


def registry_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered projects' ledger rows, enriched with registry id, country and currency."""
    sources = Books(spark, data_dir)
    return sources.projects.resolve(sources.expense_rows)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row's raw amount and its parsed numeric value."""
    ledger_df = Books(spark, data_dir).expense_rows
    return ledger_df.select(
        *_ENTRY_KEYS, "amount_local", parse_decimal("amount_local").alias("amount")
    )


def rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each expense's pinned exchange rate and the reason it applies."""
    sources = Books(spark, data_dir)
    currencies_df = sources.local_expenses("id").select(
        *_ENTRY_KEYS, "original_currency"
    )
    return with_rate(currencies_df, sources.pinned_rates)


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each expense's local amount, exchange rate and unrounded EUR amount."""
    expenses_df = Books(spark, data_dir).expenses("id")
    return expenses_df.select(*_ENTRY_KEYS, "amount_local", "rate", "amount_eur")


# Periods and calendars


def period_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ledger row's year and month as a first-of-month date string."""
    ledger_df = Books(spark, data_dir).expense_rows
    return ledger_df.select(
        *_ENTRY_KEYS, "year", "month", periods.period_text().alias("period")
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row's period string and its parsed date, or null if it is invalid."""
    return period_string(spark, data_dir).withColumn(
        "first_day", periods.parse_date("period")
    )


def month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row's year, month and month-end reporting date."""
    ledger_df = Books(spark, data_dir).expense_rows
    return ledger_df.select(
        *_ENTRY_KEYS, "year", "month", periods.period_end().alias("date")
    )


def date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive numeric YYYYMMDD and YYYYMM keys from each ledger row's date."""
    return _select_date_attributes(
        spark, data_dir, date_id="day_key", month_id="month_key"
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, quarter, month and day from each ledger row's date."""
    return _select_date_attributes(
        spark, data_dir, year="year", quarter="quarter", month="month", day="day"
    )


def date_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English month and day names for each ledger row's date."""
    names = ("month_name", "short_month_name", "day_name")
    return _select_date_attributes(spark, data_dir, **{name: name for name in names})


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ledger rows whose month-end falls on a Saturday or Sunday."""
    return _select_date_attributes(spark, data_dir, is_weekend="is_weekend")


def weekday_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday (Monday = 0) and ISO week for each ledger row's date."""
    return _select_date_attributes(
        spark, data_dir, day_of_week_num="days_since_monday", week_of_year="iso_week"
    )


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest date across both silver tables."""
    sources = Books(spark, data_dir)
    return get_date_bounds(sources.budget(), sources.local_expenses())


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every month-end from the earliest to the latest date across both silver tables."""
    sources = Books(spark, data_dir)
    return build_month_spine(sources.budget(), sources.local_expenses())


# Profiling


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct department and category pairs in the budget, including nulls."""
    return Books(spark, data_dir).budget().select("department", "category").distinct()


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each silver table's rows: in total, with a EUR amount and without one."""
    counts_by_table = {
        name: df.withColumnRenamed("budget_eur", "amount_eur").selectExpr(
            "count(*) AS row_count",
            "count(amount_eur) AS rows_with_amount",
            "count(*) - count(amount_eur) AS rows_without_amount",
        )
        for name, df in _silver(spark, data_dir).items()
    }
    return stack_tagged("table_name", counts_by_table)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column of the silver tables, without the cost of a full profile."""
    tables = _silver(spark, data_dir)
    return stack_tagged(
        "table_name", {name: count_nulls(df) for name, df in tables.items()}
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct non-null values per column of the silver tables."""
    profiles_df = union_tables(
        profile_columns(df, name) for name, df in _silver(spark, data_dir).items()
    )
    return profiles_df.select("table_name", "column_name", "distinct_count")


# Joins and dimensional modelling


def budget_actual_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold with source ids: `id_x` for the budget row and `id_y` for the ledger entry."""
    return Books(spark, data_dir).gold("id")


def union_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union expenses and budgets into one measure column, before null amounts are filled with 0."""
    return union_with_record_type(*Books(spark, data_dir).silver())


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to all budget labels, matched or not, in order of first appearance."""
    budget_df = Books(spark, data_dir).budget("received_at", "id")
    with_arrival_df = budget_df.withColumn("arrival", periods.arrival_sort_key())
    return star.build_members_by_first_appearance(
        with_arrival_df, star.LABEL_DIMENSIONS, "arrival"
    )


def attach_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the five dimension keys to gold, keeping the original dimension values."""
    gold_df = materialize(Books(spark, data_dir).gold(), "gold")
    return star.with_dimension_keys(
        gold_df, materialize(star.build_dimension_members(gold_df), "members")
    )


def _scanned(bronze_df: DataFrame) -> DataFrame:
    raw_df = bronze_df.drop("project_id", "country", "original_currency")
    return raw_df.withColumn("extras", to_json("extras"))


def _select_date_attributes(
    spark: SparkSession, data_dir: str, **attributes: str
) -> DataFrame:
    return month_end(spark, data_dir).select(
        *_ENTRY_KEYS, "date", *date_columns("date", **attributes)
    )


def _silver(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    sources = Books(spark, data_dir)
    return {"silver_budget": sources.budget(), "silver_expenses": sources.expenses()}
