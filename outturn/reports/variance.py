"""Budget vs. actual reports: line and monthly variances, rollups, year-to-date and forecasts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from outturn.fiscal import CLOSED_THROUGH
from outturn.functions.dates import date_attribute
from outturn.functions.numbers import safe_ratio
from outturn.plans.gold import union_budget_and_actuals

_MONTHS = range(1, 13)
_VARIANCE_EXPR = "actual_eur - budget_eur AS variance_eur"


def aggregate_closed_months(
    budget: DataFrame,
    expenses: DataFrame,
    keys: Sequence[str],
    closed_through: date = CLOSED_THROUGH,
) -> DataFrame:
    """Sum `budget_eur` and `actual_eur` per `year` and `keys`; a sum with no amounts is null.

    Open months are excluded because their budgets would look like underspending.
    """
    closed = union_budget_and_actuals(budget, expenses).filter(
        f"date <= DATE '{closed_through}'"
    )
    return closed.groupBy(expr("year(date) AS year"), *keys).agg(
        *sum_budget_and_actuals()
    )


def sum_budget_and_actuals() -> list[Column]:
    """Return sum expressions for `budget_eur` and `actual_eur`, aliased to the same names."""
    return [
        expr("sum(budget_eur) AS budget_eur"),
        expr("sum(actual_eur) AS actual_eur"),
    ]


def compute_line_variances(budget: DataFrame, expenses: DataFrame) -> DataFrame:
    """Compute variance per monthly line in either input; `coverage` shows which inputs have it."""
    line_totals = (
        union_budget_and_actuals(budget, expenses)
        .groupBy("project_id", "date", "department", "category", "country")
        .agg(
            expr("count_if(is_budget) AS budget_row_count"),
            expr("count_if(NOT is_budget) AS expense_row_count"),
            *sum_budget_and_actuals(),
        )
    )
    coverage = """CASE WHEN expense_row_count = 0 THEN 'budget_only'
                       WHEN budget_row_count = 0 THEN 'expenses_only'
                       ELSE 'both' END AS coverage"""
    spent_ratio = safe_ratio("actual_eur", "budget_eur").alias("spent_ratio")
    return line_totals.select("*", expr(_VARIANCE_EXPR), spent_ratio, expr(coverage))


def compute_project_month_variances(
    budget_lines: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compute variance per project and month from current `budget_lines` and latest `entries`."""
    return (
        union_budget_and_actuals(budget_lines, entries)
        .filter("date IS NOT NULL")
        .groupBy("project_id", "date", "country")
        .agg(
            expr("count_if(is_budget) AS budget_lines"),
            expr("count_if(NOT is_budget) AS entry_count"),
            *sum_budget_and_actuals(),
        )
        .selectExpr("*", _VARIANCE_EXPR)
    )


def build_yearly_rollup(
    budget: DataFrame, expenses: DataFrame, closed_through: date = CLOSED_THROUGH
) -> DataFrame:
    """Roll up yearly variance at five levels, from the year total (0) down to category (4).

    `depth` distinguishes a subtotal from a group whose key is null.
    """
    levels = ("country", "project_id", "department", "category")
    leaf_totals = aggregate_closed_months(
        budget, expenses, levels, closed_through
    ).fillna(0.0)
    groupings = [("year", *levels[:depth]) for depth in range(len(levels) + 1)]
    depth = expr(f"{len(levels)} - bit_count(grouping_id()) AS depth")
    rollup = leaf_totals.groupingSets(groupings, "year", *levels).agg(
        depth, *sum_budget_and_actuals()
    )
    return rollup.selectExpr(
        "year", "depth", *levels, "budget_eur", "actual_eur", _VARIANCE_EXPR
    )


def build_quarterly_cube(fact: DataFrame) -> DataFrame:
    """Aggregate the long fact table by every subset of quarter, country and department.

    `rolled_up` is a bitmask of the rolled-up dimensions: quarter (4), country (2), department (1).
    The fact table is first aggregated per project. Because a project belongs to one country, each
    pre-aggregated row counts as one project, both in that country and overall.
    """
    per_project = (
        fact.filter("date IS NOT NULL")
        .withColumn("year_quarter", date_attribute("date", "year_quarter"))
        .groupBy("project_id", "country", "year_quarter", "department")
        .agg(
            expr("sum(if(record_type = 'Budget', amount_eur_final, 0)) AS budget_eur"),
            expr("sum(if(record_type = 'Expense', amount_eur_final, 0)) AS actual_eur"),
        )
    )
    dims = ("year_quarter", "department")
    groupings = [
        ("project_id", "country", *subset) for subset in (dims, dims[:1], dims[1:], ())
    ]
    slices = per_project.groupingSets(groupings, *groupings[0]).agg(
        expr("4 * grouping(year_quarter) + grouping(department) AS slice"),
        *sum_budget_and_actuals(),
    )
    keys = ("slice", *dims)
    cube = slices.groupingSets([(*keys, "country"), keys], *keys, "country").agg(
        expr("slice + 2 * grouping(country) AS rolled_up"),
        *sum_budget_and_actuals(),
        expr("count(*) AS project_count"),
    )
    measures = ("budget_eur", "actual_eur", "project_count")
    return cube.select("rolled_up", "year_quarter", "country", "department", *measures)


def pivot_by_month(fact: DataFrame) -> DataFrame:
    """Pivot the long fact table by month for each project, department, year and record type.

    A month with no rows is null, to distinguish it from a month that sums to 0.
    """
    month_columns = [
        expr(f"sum(amount_eur_final) FILTER (WHERE month = {month}) AS m{month:02d}")
        for month in _MONTHS
    ]
    return (
        fact.filter("date IS NOT NULL")
        .selectExpr("*", "year(date) AS year", "month(date) AS month")
        .groupBy("project_id", "department", "year", "record_type")
        .agg(*month_columns, expr("sum(amount_eur_final) AS total_eur"))
    )


def compute_year_to_date(budget: DataFrame, expenses: DataFrame) -> DataFrame:
    """Compute year-to-date use of the annual budget, as 12 monthly rows per project and year."""
    ytd_structs = [
        f"""struct(
            last_day(make_date(year, {month}, 1)) AS date,
            coalesce(sum(budget_eur) FILTER (WHERE month <= {month}), 0D) AS ytd_budget_eur,
            coalesce(sum(actual_eur) FILTER (WHERE month <= {month}), 0D) AS ytd_actual_eur)"""
        for month in _MONTHS
    ]
    yearly = (
        union_budget_and_actuals(budget, expenses)
        .filter("date IS NOT NULL")
        .selectExpr("*", "year(date) AS year", "month(date) AS month")
        .groupBy("project_id", "year")
        .agg(expr(f"array({', '.join(ytd_structs)}) AS months"))
    )
    monthly = yearly.selectExpr(
        "project_id", "inline(months)", "months[11].ytd_budget_eur AS annual_budget_eur"
    )
    return monthly.select(
        "*",
        expr("annual_budget_eur - ytd_actual_eur AS remaining_eur"),
        safe_ratio("ytd_actual_eur", "annual_budget_eur").alias("burn_ratio"),
    )


def forecast_year_end(
    budget: DataFrame, expenses: DataFrame, closed_through: date = CLOSED_THROUGH
) -> DataFrame:
    """Forecast each project department's total for the year of `closed_through` in two ways.

    `outlook_eur` assumes that open months are exactly on budget. `paced_outlook_eur` assumes
    that they have the same actual-to-budget ratio as the closed months.
    """
    is_closed = f"date <= DATE '{closed_through}'"
    department_totals = (
        union_budget_and_actuals(budget, expenses)
        .filter(f"year(date) = {closed_through.year}")
        .groupBy("project_id", "department")
        .agg(
            expr(
                f"coalesce(sum(if({is_closed}, budget_eur, 0)), 0D) AS closed_budget_eur"
            ),
            expr(
                f"coalesce(sum(if({is_closed}, 0, budget_eur)), 0D) AS open_budget_eur"
            ),
            expr(f"sum(actual_eur) FILTER (WHERE {is_closed}) AS closed_actual_eur"),
        )
    )
    paced_numerator = "closed_actual_eur * (closed_budget_eur + open_budget_eur)"
    return department_totals.select(
        "*",
        expr("closed_actual_eur + open_budget_eur AS outlook_eur"),
        safe_ratio(paced_numerator, "closed_budget_eur").alias("paced_outlook_eur"),
    )
