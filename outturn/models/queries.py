"""Entry points that run each model on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from outturn.fiscal import CLOSED_THROUGH, HALF_CENT
from outturn.models.anomalies import score_entries
from outturn.models.peer_groups import cluster_projects
from outturn.models.spending import CASE, SpendingModel, monthly_cases
from outturn.plans.books import Books
from outturn.storage.scratch import materialize


def spend_forecast(
    spark: SparkSession, data_dir: str, year: int = CLOSED_THROUGH.year
) -> DataFrame:
    """Forecast monthly spend per project department for `year`, training on earlier years."""
    predictions = _predict_year(Books(spark, data_dir), year)
    return predictions.select(*CASE, "budget_eur", "actual_eur", "forecast_eur")


def overspend_risk(
    spark: SparkSession, data_dir: str, year: int = CLOSED_THROUGH.year
) -> DataFrame:
    """Estimate the probability that each project department overspends in each month of `year`."""
    predictions = _predict_year(Books(spark, data_dir), year)
    overspent_expr = f"actual_eur - budget_eur > {HALF_CENT} AS overspent"
    return predictions.selectExpr(*CASE, overspent_expr, "risk")


def project_spend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster projects into four peer groups by their share of spending per department."""
    return cluster_projects(Books(spark, data_dir).local_expenses())


def expense_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ledger row for anomalies in its amount, labels, currency and arrival delay."""
    expenses = Books(spark, data_dir).expenses("id", "received_at", "currency")
    return score_entries(expenses.withColumnRenamed("currency", "stated_currency"))


def _predict_year(sources: Books, year: int) -> DataFrame:
    cases = materialize(monthly_cases(*sources.silver()), "cases")
    model = SpendingModel.fit(cases, before=date(year, 1, 1))
    return model.predict(cases.filter(f"year(date) = {year}"))
