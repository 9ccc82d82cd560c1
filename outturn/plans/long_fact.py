"""Long-format model: one fact table of all budget and expense rows, plus a gap-free calendar.

Unlike gold, it unions rather than joins, so unbudgeted expenses and unspent budgets are retained
and amounts can be summed directly.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from outturn.functions.dates import date_columns
from outturn.functions.periods import month_ends
from outturn.operators.rows import union_tables, stack_tagged
from outturn.plans.gold import LINE_KEYS


def union_with_record_type(budget_df: DataFrame, expenses_df: DataFrame) -> DataFrame:
    """Union both silver tables with a `record_type` column and one measure, `amount_eur_final`."""
    return stack_tagged(
        "record_type",
        {
            "Expense": expenses_df.selectExpr(
                *LINE_KEYS, "amount_eur AS amount_eur_final"
            ),
            "Budget": budget_df.selectExpr(
                *LINE_KEYS, "budget_eur AS amount_eur_final"
            ),
        },
    )


def build_long_fact(budget_df: DataFrame, expenses_df: DataFrame) -> DataFrame:
    """Build the long fact table with calendar keys and null amounts as 0. Keeps undated rows."""
    return union_with_record_type(budget_df, expenses_df).select(
        *date_columns("date", date_key="day_key", year_month_key="month_key"),
        "date",
        "record_type",
        expr("coalesce(amount_eur_final, 0D) AS amount_eur_final"),
        "project_id",
        "country",
        "department",
        "category",
    )


def get_date_bounds(*dfs: DataFrame) -> DataFrame:
    """Return one row with `first_date` and `last_date` across `dfs`; null if there are no dates."""
    dates_df = union_tables(df.select("date") for df in dfs)
    return dates_df.selectExpr("min(date) AS first_date", "max(date) AS last_date")


def build_month_spine(*dfs: DataFrame) -> DataFrame:
    """Generate every month-end `date` in the date range of `dfs`, including months with no rows."""
    return get_date_bounds(*dfs).select(
        explode(month_ends("first_date", "last_date")).alias("date")
    )


def build_month_calendar(budget_df: DataFrame, expenses_df: DataFrame) -> DataFrame:
    """Build the calendar dimension for the long fact table, so charts include empty months."""
    return build_month_spine(budget_df, expenses_df).select(
        date_columns(
            "date",
            date_key="day_key",
            date="date",
            year="year",
            month_num="month",
            month_name="short_month_name",
            month_name_full="month_name",
            quarter="quarter",
            day_of_week_num="days_since_monday",
            day_of_week_name="day_name",
            day_of_month="day",
            week_of_year="iso_week",
            year_month_key="month_key",
        )
    )
