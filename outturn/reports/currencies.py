"""Reports on currency exposure and the impact of exchange rates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from outturn.fiscal import CLOSED_THROUGH
from outturn.functions.numbers import safe_ratio
from outturn.operators.rows import union_tables
from outturn.rates.history import convert_at_month_end


def spending_by_currency(expenses: DataFrame) -> DataFrame:
    """Return local and EUR spending per year and currency, with its share of the yearly total."""
    totals = (
        expenses.filter("date IS NOT NULL")
        .groupBy(expr("year(date) AS year"), "original_currency")
        .agg(
            expr(
                "count(DISTINCT nvl2(amount_local, project_id, NULL)) AS project_count"
            ),
            expr("sum(amount_local) AS total_local"),
            expr("sum(amount_eur) AS total_eur"),
        )
        .filter("project_count > 0")
        .withColumn("year_eur", F.sum("total_eur").over(Window.partitionBy("year")))
    )
    return totals.withColumn("eur_share", safe_ratio("total_eur", "year_eur")).drop(
        "year_eur"
    )


def split_variance_by_cause(
    budget: DataFrame,
    expenses: DataFrame,
    responses: DataFrame,
    closed_through: date = CLOSED_THROUGH,
) -> DataFrame:
    """Split each project's yearly variance into spending variance and the pinned-rate FX effect.

    Only rows convertible at both pinned and historical rates are compared. `skipped_rows` counts
    the excluded amounts, so a partial comparison is not mistaken for a complete one.
    """
    converted_df = convert_at_month_end(
        expenses.drop("rate").withColumnRenamed("amount_eur", "pinned_eur"), responses
    )
    is_comparable = "pinned_eur IS NOT NULL AND amount_eur IS NOT NULL"
    yearly_totals = (
        union_tables([budget, converted_df])
        .filter(f"date <= DATE '{closed_through}'")
        .groupBy("project_id", expr("year(date) AS year"))
        .agg(
            expr("coalesce(sum(budget_eur), 0D) AS budget_eur"),
            expr(f"sum(pinned_eur) FILTER (WHERE {is_comparable}) AS pinned_eur"),
            expr(f"sum(amount_eur) FILTER (WHERE {is_comparable}) AS historical_eur"),
            expr(
                f"count(amount_local) FILTER (WHERE NOT ({is_comparable})) AS skipped_rows"
            ),
        )
    )
    return yearly_totals.filter("historical_eur IS NOT NULL").selectExpr(
        "*",
        "historical_eur - budget_eur AS spending_variance_eur",
        "pinned_eur - historical_eur AS fx_effect_eur",
    )
