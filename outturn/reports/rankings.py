"""Overspend rankings and spending shares by category."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from outturn.fiscal import CLOSED_THROUGH, HALF_CENT
from outturn.operators.joins import lookup_join
from outturn.operators.ordering import first_per_group, with_preceding, with_rank
from outturn.operators.sizing import measured
from outturn.reports.variance import aggregate_closed_months
from outturn.storage.scratch import materialize


def find_top_overspends(
    budget: DataFrame,
    expenses: DataFrame,
    top_n: int = 10,
    closed_through: date = CLOSED_THROUGH,
) -> DataFrame:
    """Return the `top_n` project categories most over budget in each country and year.

    Unbudgeted spending counts entirely as overspend.
    """
    overspends = (
        aggregate_closed_months(
            budget, expenses, ["country", "project_id", "category"], closed_through
        )
        .fillna(0.0)
        .selectExpr("*", "actual_eur - budget_eur AS overspend_eur")
        .filter(f"overspend_eur > {HALF_CENT}")
    )
    order_by = [desc("overspend_eur"), "project_id", asc_nulls_last("category")]
    return first_per_group(
        overspends, ["country", "year"], order_by, top_n, "place"
    ).selectExpr("country", "year", "place", "* EXCEPT (country, year, place)")


def rank_projects(
    budget: DataFrame, expenses: DataFrame, closed_through: date = CLOSED_THROUGH
) -> DataFrame:
    """Rank each year's projects by share of budget spent, within their country and overall."""
    project_totals = materialize(
        aggregate_closed_months(
            budget, expenses, ["project_id", "country"], closed_through
        )
        .filter("budget_eur > 0 AND actual_eur IS NOT NULL")
        .selectExpr("*", "actual_eur / budget_eur AS spent_ratio"),
        "projects",
    )
    country_ratios = project_totals.groupBy("year", "country").agg(
        expr("sum(actual_eur) / sum(budget_eur) AS country_ratio")
    )
    ranked = with_rank(
        project_totals, ["year", "country"], "spent_ratio", "country_rank"
    )
    ranked = with_rank(measured(ranked), ["year"], "spent_ratio", "overall_rank")
    return lookup_join(ranked, measured(country_ratios), ["year", "country"])


def compute_category_shares(expenses: DataFrame) -> DataFrame:
    """Rank each country's categories by spending and compute their cumulative share.

    `in_top_80` flags the categories needed to reach 80%, including the one crossing the threshold.
    """
    category_totals = materialize(
        expenses.groupBy("country", "category")
        .agg(expr("sum(amount_eur) AS actual_eur"))
        .filter(f"actual_eur > {HALF_CENT}"),
        "categories",
    )
    country_totals = category_totals.groupBy("country").agg(
        expr("sum(actual_eur) AS country_eur")
    )
    running_totals = with_preceding(
        category_totals,
        ["country"],
        [desc("actual_eur"), asc_nulls_last("category")],
        rows_before=("sum", "1"),
        eur_before=("sum", "actual_eur"),
    ).fillna(0, ["rows_before", "eur_before"])
    return lookup_join(
        running_totals, measured(country_totals), ["country"]
    ).selectExpr(
        "country",
        "category",
        "actual_eur",
        "int(rows_before + 1) AS place",
        "actual_eur / country_eur AS spend_share",
        "(eur_before + actual_eur) / country_eur AS cumulative_share",
        "eur_before / country_eur < 0.8 AS in_top_80",
    )
