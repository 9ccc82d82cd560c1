"""The finance reports, each runnable on a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from outturn.loads.budgets import budget_in_force
from outturn.loads.ledger import latest_entries
from outturn.plans.books import Books
from outturn.plans.long_fact import build_long_fact
from outturn.reports import currencies, estimates, rankings, trends, variance


def budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare budget and actuals per monthly line, including unbudgeted and unspent lines."""
    return variance.compute_line_variances(*Books(spark, data_dir).silver())


def current_budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly variance per project from the current budget and latest entry versions."""
    tables = Books(spark, data_dir)
    budget_lines = budget_in_force(tables.budget("version", "received_at"))
    entries = latest_entries(
        tables.expenses("id", "received_at").drop("original_currency", "rate")
    )
    return variance.compute_project_month_variances(budget_lines, entries)


def variance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly variance from category through department, project and country."""
    return variance.build_yearly_rollup(*Books(spark, data_dir).silver())


def quarterly_spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard cube over quarter, country and department."""
    return variance.build_quarterly_cube(
        build_long_fact(*Books(spark, data_dir).silver())
    )


def monthly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot budget and expenses by month for each project, department and year."""
    return variance.pivot_by_month(build_long_fact(*Books(spark, data_dir).silver()))


def ytd_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's year-to-date use of its annual budget, by month."""
    return variance.compute_year_to_date(*Books(spark, data_dir).silver())


def year_end_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each department's total from closed-month actuals and open-month budgets."""
    return variance.forecast_year_end(*Books(spark, data_dir).silver())


def top_overspends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest overspends by project and category in each country and year."""
    return rankings.find_top_overspends(*Books(spark, data_dir).silver())


def project_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank projects by the share of their budget spent, within their country and overall."""
    return rankings.rank_projects(*Books(spark, data_dir).silver())


def category_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Pareto analysis of each country's spending by category."""
    return rankings.compute_category_shares(Books(spark, data_dir).expenses())


def spend_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly, prior-month, prior-year and trailing 12-month spend by project department."""
    return trends.compare_with_earlier_months(Books(spark, data_dir).expenses())


def overspend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find project departments that were over budget for three or more consecutive months."""
    return trends.find_overspend_streaks(*Books(spark, data_dir).silver())


def spend_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear spending trend per project department from January 2023 to December 2025."""
    expenses = Books(spark, data_dir).expenses()
    fits = trends.fit_linear_trends(
        expenses, origin=date(2023, 1, 1), horizon=date(2025, 12, 1)
    )
    return fits.withColumnRenamed("horizon_eur", "december_2025_eur")


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down yearly spending by currency, in local amounts and in EUR."""
    return currencies.spending_by_currency(Books(spark, data_dir).expenses())


def fx_variance_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each project's yearly variance into spending and the effect of the pinned FX rate."""
    tables = Books(spark, data_dir)
    return currencies.split_variance_by_cause(*tables.silver(), tables.rate_responses)


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active project and distinct entry counts per country and month, with totals."""
    return estimates.estimate_distinct_counts(
        Books(spark, data_dir).local_expenses("id")
    )


def approx_expense_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of entry amounts in EUR per country and department."""
    return estimates.estimate_amount_quantiles(Books(spark, data_dir).expenses())


def heavy_ledger_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent project and category pairs in the raw ledger rows."""
    hot_keys = estimates.find_frequent_keys(
        Books(spark, data_dir).expense_rows, ["project_id", "category"]
    )
    return hot_keys.withColumnRenamed("row_count", "approx_rows")


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 100 ledger entries per country, with weights."""
    return estimates.sample_entries(Books(spark, data_dir).local_expenses("id"))
