"""Accounting period checks: invalid formats, open periods, reporting gaps and late arrivals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from outturn.fiscal import CLOSED_THROUGH, LATE_AFTER_DAYS
from outturn.functions.periods import days_after, period_end
from outturn.operators.rows import find_month_runs, stack_tagged
from outturn.quality.reconcile import compare_key_coverage


def profile_period_formats(
    raw_budget_df: DataFrame, raw_expenses_df: DataFrame
) -> DataFrame:
    """Return each raw (year, month) value with its parsed date, row count and project count."""
    periods_df = (
        stack_tagged("side", {"budget": raw_budget_df, "expenses": raw_expenses_df})
        .groupBy("side", "year", "month")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT project_id) AS project_count"),
        )
        .withColumn("date", period_end())
    )
    return periods_df.selectExpr(
        "side",
        "year",
        "month",
        "date IS NOT NULL AS is_valid",
        "date",
        "row_count",
        "project_count",
    )


def check_missing_actuals(
    expenses_df: DataFrame, closed_through: date = CLOSED_THROUGH
) -> DataFrame:
    """Check per project that amounts are null in the year's open months and non-null elsewhere.

    Ledgers include placeholder rows for open months. An amount in one is a future-dated posting,
    and a null in any other period is a missing actual.
    """
    open_start = closed_through + timedelta(days=1)
    is_open = (
        f"(date BETWEEN DATE '{open_start}' AND DATE '{open_start.year}-12-31') IS TRUE"
    )
    project_stats_df = expenses_df.groupBy("project_id").agg(
        expr(f"count_if({is_open}) AS open_rows"),
        expr(f"count_if({is_open} AND amount_local IS NOT NULL) AS open_filled_rows"),
        expr(f"count_if(NOT ({is_open}) AND amount_local IS NULL) AS other_blank_rows"),
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
        expr("max(date) FILTER (WHERE amount_local IS NOT NULL) AS last_actual_date"),
    )
    return project_stats_df.selectExpr(
        "project_id",
        "open_rows",
        "open_filled_rows",
        "other_blank_rows",
        "open_filled_rows = 0 AND other_blank_rows = 0 AS as_expected",
        "first_date",
        "last_date",
        "last_actual_date",
    )


def find_reporting_gaps(
    budget_df: DataFrame, expenses_df: DataFrame, closed_through: date = CLOSED_THROUGH
) -> DataFrame:
    """Find ranges of consecutive closed months in which a project has a budget but no actuals."""
    actuals_df = expenses_df.filter("amount_local IS NOT NULL")
    coverage_df = compare_key_coverage(budget_df, actuals_df, ["project_id", "date"])
    unreported_df = coverage_df.filter(
        f"date <= DATE '{closed_through}' AND NOT in_expenses"
    )
    return find_month_runs(unreported_df, ["project_id"])


def find_months_with_late_arrivals(
    expenses_df: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Find project-months with late-arriving rows, with on-time and late counts and EUR totals."""
    is_late = f"delay > {late_after_days}"
    return (
        expenses_df.filter("date IS NOT NULL")
        .withColumn("delay", days_after("date", "received_at"))
        .groupBy("project_id", "date")
        .agg(
            expr(f"count_if(NOT {is_late}) AS on_time_rows"),
            expr(f"count_if({is_late}) AS late_rows"),
            expr(
                f"coalesce(sum(amount_eur) FILTER (WHERE NOT {is_late}), 0D) AS on_time_eur"
            ),
            expr(f"coalesce(sum(amount_eur) FILTER (WHERE {is_late}), 0D) AS late_eur"),
            expr("max(delay) AS max_delay_days"),
        )
        .filter("late_rows > 0")
    )
