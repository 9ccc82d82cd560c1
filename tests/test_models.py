"""Evaluate the models on held-out months and against brute-force reference results."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from outturn.models import queries as models
from outturn.session import scoped_settings
from tests.odd_rows import REGISTRY, DEFAULT_RECEIVED_AT, budget_row, expense_row
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_tuples,
    write_tables,
)

CASE = ["project_id", "department", "date"]
FIRST_UNSEEN = date(2025, 1, 1)
FIRST_OPEN = date(2025, 7, 1)
MODELS = (
    models.spend_forecast,
    models.overspend_risk,
    models.project_spend_clusters,
    models.expense_anomaly_scores,
)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def cases(folder) -> pd.DataFrame:
    query = """SELECT project_id, department, date,
                       sum(budget_eur) AS budget_eur, sum(actual_eur) AS actual_eur
                FROM stated WHERE date IS NOT NULL GROUP BY ALL HAVING sum(budget_eur) > 0"""
    return run_reference_sql(folder, "budget_vs_actual", query).to_pandas()


def load_training_examples(folder) -> pd.DataFrame:
    labeled_pdf = cases(folder).dropna(subset="actual_eur")
    return labeled_pdf[labeled_pdf.date < FIRST_UNSEEN]


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def profiles(folder) -> pd.DataFrame:
    query = """SELECT project_id, coalesce('=' || department, 'null') AS department,
                       sum(amount_local) AS amount
                FROM stated WHERE amount_local > 0 GROUP BY ALL"""
    amounts_pdf = run_reference_sql(folder, "silver_expenses", query).to_pandas()
    pivoted_pdf = amounts_pdf.pivot(
        index="project_id", columns="department", values="amount"
    ).fillna(0)
    return pivoted_pdf.div(pivoted_pdf.sum(axis=1), axis=0)


def test_forecast_outperforms_project_median_ratio_baseline(spark, sample_tables):
    forecast_pdf = to_pandas(models.spend_forecast(spark, str(sample_tables)))
    holdout_pdf = forecast_pdf[
        (forecast_pdf.date < FIRST_OPEN) & forecast_pdf.actual_eur.notna()
    ]
    train_pdf = load_training_examples(sample_tables)
    ratios = (
        (train_pdf.actual_eur / train_pdf.budget_eur)
        .groupby(train_pdf.project_id)
        .median()
    )
    baseline = holdout_pdf.budget_eur * holdout_pdf.project_id.map(ratios).fillna(1)

    def median_scaled_error(predicted):
        return (
            (predicted - holdout_pdf.actual_eur).abs() / holdout_pdf.budget_eur
        ).median()

    assert len(holdout_pdf) > 1000
    assert median_scaled_error(holdout_pdf.forecast_eur) < median_scaled_error(baseline)


def test_risk_model_outperforms_project_overspend_rate_baseline(spark, sample_tables):
    risk_pdf = to_pandas(models.overspend_risk(spark, str(sample_tables)))
    holdout_pdf = risk_pdf[(risk_pdf.date < FIRST_OPEN) & risk_pdf.overspent.notna()]
    labels = holdout_pdf.overspent.astype(bool)
    train_pdf = load_training_examples(sample_tables)
    is_overspent = train_pdf.actual_eur - train_pdf.budget_eur > 0.005
    overspend_rates = holdout_pdf.project_id.map(
        is_overspent.groupby(train_pdf.project_id).mean()
    )
    baseline_auc = compute_roc_auc(overspend_rates.fillna(is_overspent.mean()), labels)
    assert risk_pdf.risk.between(0, 1).all()
    assert compute_roc_auc(holdout_pdf.risk, labels) > baseline_auc
    assert abs(holdout_pdf.risk.mean() - labels.mean()) < 0.1


def test_forecast_is_complete_and_independent_of_query_plan(
    spark, as_if_large, odd_tables
):
    forecast_df = models.spend_forecast(spark, str(odd_tables))
    actual_pdf = to_pandas(forecast_df)
    expected_pdf = cases(odd_tables)
    expected_pdf = expected_pdf[
        expected_pdf.date.map(lambda day: day.year == FIRST_UNSEEN.year)
    ]
    pd.testing.assert_frame_equal(
        actual_pdf[expected_pdf.columns].sort_values(CASE, ignore_index=True),
        expected_pdf.sort_values(CASE, ignore_index=True),
    )
    assert (
        np.isfinite(actual_pdf.forecast_eur).all()
        and (actual_pdf.forecast_eur >= 0).all()
    )
    assert_same_rows(models.spend_forecast(as_if_large, str(odd_tables)), forecast_df)


def test_forecast_year_actuals_do_not_leak_into_predictions(spark, tmp_path):
    months = [(year, "03") for year in ("2023", "2024", "2025")]
    predictions = []
    for last_amount in ("1", "900"):
        folder = write_tables(
            tmp_path / last_amount,
            project_registry=REGISTRY,
            budget_rows=[
                *[budget_row(period=m) for m in months],
                budget_row("T2", months[-1]),
            ],
            expense_rows=[
                expense_row(period=month, amount=amount)
                for month, amount in zip(
                    months, ("90", "120", last_amount), strict=True
                )
            ],
        )
        forecast_df = models.spend_forecast(spark, str(folder)).select(
            "project_id", "forecast_eur"
        )
        risk_df = models.overspend_risk(spark, str(folder)).select("project_id", "risk")
        predictions.append(
            (dict(collect_tuples(forecast_df)), dict(collect_tuples(risk_df)))
        )
    assert predictions[0] == predictions[1]
    assert all(90 < amount < 120 for amount in predictions[0][0].values())
    assert set(predictions[0][1]) == {"T1", "T2"}


def test_forecast_is_finite_with_near_zero_budget(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        project_registry=REGISTRY,
        budget_rows=[budget_row(amount=1e-320), budget_row(period=("2025", "02"))],
        expense_rows=[expense_row()],
    )
    (forecast,) = to_pandas(models.spend_forecast(spark, str(folder))).forecast_eur
    assert np.isfinite(forecast)


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_projects_are_assigned_to_nearest_centroid(spark, request, tables):
    folder = request.getfixturevalue(tables)
    shares = profiles(folder)
    clusters_pdf = to_pandas(
        models.project_spend_clusters(spark, str(folder))
    ).set_index("project_id")
    assert sorted(clusters_pdf.index) == sorted(shares.index)
    clusters_pdf = clusters_pdf.loc[shares.index]
    centroids = shares.groupby(clusters_pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(clusters_pdf.distance, distances.min(axis=1), atol=1e-3)
    assert (clusters_pdf.distance**2).sum() < 0.6 * (
        (shares - shares.mean()) ** 2
    ).sum().sum()


def test_clusters_are_independent_of_query_plan_and_partition_count(
    spark, as_if_large, odd_tables
):
    with scoped_settings(as_if_large, {"spark.sql.shuffle.partitions": "3"}):
        results = [
            models.project_spend_clusters(s, str(odd_tables))
            for s in (spark, as_if_large)
        ]
    assert_same_rows(*results)


def compute_spend_clusters(spark, folder, expenses: list[tuple]) -> pd.DataFrame:
    rows = [
        expense_row(project, department=name, amount=amount)
        for project, name, amount in expenses
    ]
    write_tables(folder, project_registry=REGISTRY, expense_rows=rows)
    return to_pandas(models.project_spend_clusters(spark, str(folder))).set_index(
        "project_id"
    )


@pytest.mark.parametrize("distinct", [1, 2, 3])
def test_few_distinct_profiles_each_get_own_cluster(spark, tmp_path, distinct):
    same_profile = [
        ("T1", "A", "1"),
        ("T1", "C", "2"),
        ("T2", "A", "0.1"),
        ("T2", "C", "0.2"),
    ]
    other_profiles = [("T3", "B", "5"), ("T4", None, "5")]
    clusters_pdf = compute_spend_clusters(
        spark, tmp_path, same_profile + other_profiles[: distinct - 1]
    )
    assert clusters_pdf.cluster_id["T1"] == clusters_pdf.cluster_id["T2"]
    assert set(clusters_pdf.cluster_id) == set(range(distinct))
    assert (clusters_pdf.distance == 0).all()


def test_high_cardinality_department_features_do_not_collide(spark, tmp_path):
    dense_profile = [("T1", f"{n:04d}", "1") for n in range(3000)]
    sparse_profiles = [
        ("T2", "0000", "1"),
        ("T3", "2048", "1"),
        ("T4", "2999", "1"),
        ("T5", "2999", "7"),
    ]
    clusters_pdf = compute_spend_clusters(
        spark, tmp_path, dense_profile + sparse_profiles
    )
    assert clusters_pdf.cluster_id.nunique() == 4 and (clusters_pdf.distance == 0).all()


def test_injected_anomalies_rank_highest(any_size, tmp_path):
    normal_rows = [
        expense_row(amount=str(80 + n % 60), row_id=n) for n in range(10, 3000)
    ]
    anomalous_rows = [
        expense_row(amount="11000", row_id=1),
        expense_row(amount="110", category="Feul", row_id=2),
        expense_row(amount="110", stated=(None, "TWO"), row_id=3),
        expense_row(
            amount="110", received=DEFAULT_RECEIVED_AT + timedelta(days=400), row_id=4
        ),
        expense_row(amount="-110", category=None, stated=(None, None), row_id=5),
    ]
    folder = write_tables(
        tmp_path, project_registry=REGISTRY, expense_rows=normal_rows + anomalous_rows
    )
    scores_pdf = to_pandas(models.expense_anomaly_scores(any_size, str(folder)))
    scores_pdf = scores_pdf.sort_values(
        ["anomaly_score", "id"], ascending=[False, True]
    ).set_index("id")
    assert scores_pdf.index[0] == 5
    assert set(scores_pdf.index[:5]) == {1, 2, 3, 4, 5}
    assert list(scores_pdf.main_reason[[1, 2, 3, 4]]) == [
        "amount",
        "labels",
        "currency",
        "arrival",
    ]


def test_every_row_is_scored_and_known_outliers_score_high(spark, odd_tables):
    scores_pdf = to_pandas(models.expense_anomaly_scores(spark, str(odd_tables)))
    assert len(scores_pdf) == len(run_reference_sql(odd_tables, "silver_expenses"))
    assert (
        np.isfinite(scores_pdf.anomaly_score).all()
        and (scores_pdf.anomaly_score >= 0).all()
    )
    outliers_pdf = run_reference_sql(odd_tables, "expense_outliers").to_pandas()
    flagged_pdf = scores_pdf.merge(
        outliers_pdf[["project_id", "category", "amount_local"]]
    )
    assert flagged_pdf.anomaly_score.median() > scores_pdf.anomaly_score.quantile(0.9)


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_empty_result(spark, empty_tables, model):
    assert model(spark, str(empty_tables)).isEmpty()
