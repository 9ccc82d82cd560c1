"""Monthly time series per project department, with at most one row per calendar month."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from outturn.fiscal import CLOSED_THROUGH, HALF_CENT
from outturn.functions.periods import month_index
from outturn.operators.rows import find_month_runs
from outturn.plans.gold import union_budget_and_actuals
from outturn.reports.variance import sum_budget_and_actuals

SERIES_KEYS = ("project_id", "department")


def aggregate_monthly_spending(expenses: DataFrame) -> DataFrame:
    """Compute `actual_eur` per series and `date`, dropping null dates and null totals."""
    monthly = expenses.groupBy(*SERIES_KEYS, "date").agg(
        expr("sum(amount_eur) AS actual_eur")
    )
    return monthly.filter("date IS NOT NULL AND actual_eur IS NOT NULL")


def aggregate_monthly_totals(budget: DataFrame, expenses: DataFrame) -> DataFrame:
    """Sum `budget_eur` and `actual_eur` per series and `date`; a sum with no amounts is null."""
    combined = union_budget_and_actuals(budget, expenses).filter("date IS NOT NULL")
    return combined.groupBy(*SERIES_KEYS, "date").agg(*sum_budget_and_actuals())


def compare_with_earlier_months(expenses: DataFrame) -> DataFrame:
    """Compare monthly spending with the prior month, a year earlier and the trailing 12 months.

    Window frames range over calendar months rather than rows, so gaps do not shift the offsets.
    """
    window = Window.partitionBy(*SERIES_KEYS).orderBy("month_index")
    total = F.sum("actual_eur")
    trailing_window = window.rangeBetween(-11, 0)
    comparisons = (
        aggregate_monthly_spending(expenses)
        .withColumn("month_index", month_index("date"))
        .withColumns(
            {
                "prior_month_eur": total.over(window.rangeBetween(-1, -1)),
                "prior_year_eur": total.over(window.rangeBetween(-12, -12)),
                "trailing_12m_eur": total.over(trailing_window),
                "trailing_months": count("actual_eur").over(trailing_window),
            }
        )
    )
    return comparisons.selectExpr(
        *SERIES_KEYS,
        "date",
        "actual_eur",
        "prior_month_eur",
        "prior_year_eur",
        f"if(prior_year_eur >= {HALF_CENT}, actual_eur / prior_year_eur - 1, NULL) AS year_growth",
        "trailing_12m_eur",
        "int(trailing_months) AS trailing_months",
    )


def find_overspend_streaks(
    budget: DataFrame, expenses: DataFrame, min_months: int = 3
) -> DataFrame:
    """Find runs of at least `min_months` consecutive months in which a series was over budget."""
    overspends = aggregate_monthly_totals(budget, expenses).filter(
        f"actual_eur - budget_eur > {HALF_CENT}"
    )
    runs = find_month_runs(
        overspends, SERIES_KEYS, expr("sum(actual_eur - budget_eur) AS overspend_eur")
    )
    return runs.filter(f"month_count >= {min_months}")


def fit_linear_trends(
    expenses: DataFrame,
    origin: date,
    horizon: date,
    min_months: int = 6,
    closed_through: date = CLOSED_THROUGH,
) -> DataFrame:
    """Fit a least-squares regression line to each series' closed months.

    `slope_eur` is the change per month. `intercept_eur` and `horizon_eur` are the fitted values
    for the months of `origin` and `horizon`, respectively.
    """
    elapsed_template = f"months_between(last_day({{}}), last_day(DATE '{origin}'))"
    fits = (
        aggregate_monthly_spending(expenses.filter(f"date <= DATE '{closed_through}'"))
        .selectExpr("*", f"{elapsed_template.format('date')} AS elapsed")
        .groupBy(*SERIES_KEYS)
        .agg(
            expr("int(count(*)) AS month_count"),
            expr("regr_slope(actual_eur, elapsed) AS slope_eur"),
            expr("regr_intercept(actual_eur, elapsed) AS intercept_eur"),
        )
        .filter(f"month_count >= {min_months}")
    )
    months_to_horizon = elapsed_template.format(f"DATE '{horizon}'")
    return fits.selectExpr(
        "*", f"intercept_eur + slope_eur * {months_to_horizon} AS horizon_eur"
    )
