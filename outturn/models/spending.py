"""A model of actual spend relative to budget, used for both the forecast and the overspend risk.

A case is one project department in one month. Its actual is modelled as its planned amount times
a factor for the project, one for the department within it and one for the calendar month::

    ln(actual / planned) = project level + department effect + month effect + noise

Misplaced decimal points and missing months are common in ledgers, so the level is a median and the
effects are means of clipped residuals. Estimates based on few months are shrunk toward the global
baseline. Fitting takes a fixed number of aggregations, and the fitted model is stored as a table
because it grows with the number of projects.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import month

from outturn.fiscal import HALF_CENT
from outturn.operators.joins import lookup_join
from outturn.operators.medians import with_group_median
from outturn.operators.rows import union_tables
from outturn.operators.sizing import measured
from outturn.storage.scratch import materialize

CASE = ("project_id", "department", "date")

# Clip the actual-to-planned ratio to this range so that its log stays finite when a month nets to
# zero or its planned amount is close to zero.
_LEAST_RATIO, _GREATEST_RATIO = 0.01, 10_000

# Clip residuals to a factor of two in either direction.
_RESIDUAL_LIMIT = math.log(2)

# Prior weights, in pseudo-observations, that shrink levels and effects toward the global baseline.
_LEVEL_PRIOR_CASES = 1
_EFFECT_PRIOR_CASES = 20

# The noise scale used when there is no training data, and the lower bound on the fitted scale.
_DEFAULT_NOISE = 0.25
_MIN_NOISE = 0.01


def monthly_cases(budget: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return the cases with a positive `budget_eur`, with their `planned_eur` and `actual_eur`.

    `budget_eur` sums every budget row, as the reports do. Spending depends on a line's amount, not
    its number of versions, so `planned_eur` counts each line once, averaging its positive versions.
    """
    budget_lines = budget.groupBy(*CASE, "category").agg(
        F.expr("sum(budget_eur) AS budget_eur"),
        F.expr("avg(budget_eur) FILTER (WHERE budget_eur > 0) AS planned_eur"),
    )
    totals = [
        F.sum(name).alias(name) for name in ("budget_eur", "planned_eur", "actual_eur")
    ]
    return (
        union_tables(
            [budget_lines, expenses.selectExpr(*CASE, "amount_eur AS actual_eur")]
        )
        .groupBy(*CASE)
        .agg(*totals)
        .filter("date IS NOT NULL AND budget_eur > 0")
    )


@dataclass(frozen=True)
class SpendingModel:
    """A fitted model: its `terms` table, the fallback level for unseen projects and noise scale."""

    terms: DataFrame
    general_level: float
    noise: float

    @classmethod
    def fit(cls, cases: DataFrame, before: date) -> "SpendingModel":
        """Fit the model using only cases dated earlier than `before` with a non-null actual."""
        ratio = _clip_sql("actual_eur / planned_eur", _LEAST_RATIO, _GREATEST_RATIO)
        train_df = cases.filter(
            f"date < DATE '{before}' AND actual_eur IS NOT NULL"
        ).selectExpr(
            "project_id",
            "department",
            "month(date) AS month",
            f"ln({ratio}) AS log_ratio",
        )
        residual_expr = _clip_sql(
            "log_ratio - group_median", -_RESIDUAL_LIMIT, _RESIDUAL_LIMIT
        )
        with_medians = with_group_median(train_df, ["project_id"], "log_ratio")
        residuals = with_medians.selectExpr("*", f"{residual_expr} AS residual")
        groupings = [("project_id", "department"), ("project_id",), ("month",), ()]
        terms = residuals.groupingSets(
            groupings, "project_id", "department", "month"
        ).agg(
            F.expr("""CASE WHEN grouping(department) = 0 THEN 'department'
                        WHEN grouping(project_id) = 0 THEN 'project'
                        WHEN grouping(month) = 0 THEN 'month'
                        ELSE 'general' END AS term"""),
            F.expr("count(*) AS cases"),
            F.expr("avg(group_median) AS level"),
            F.expr(f"sum(residual) / (count(*) + {_EFFECT_PRIOR_CASES}) AS effect"),
            F.expr("avg(abs(residual)) AS deviation"),
        )
        terms = materialize(terms, "model")
        global_stats = terms.filter("term = 'general' AND cases > 0").first()
        if global_stats is None:
            return cls(terms, 0.0, _DEFAULT_NOISE)
        # A logistic distribution with scale s has a mean absolute deviation of 2 ln(2) s.
        return cls(
            terms,
            global_stats.level,
            max(global_stats.deviation / math.log(4), _MIN_NOISE),
        )

    def predict(self, cases: DataFrame) -> DataFrame:
        """Add `forecast_eur`, the predicted median, and `risk`, the probability of overspending."""
        prior = f"{self.general_level!r}D"
        project_level = (
            f"{prior} + (level - {prior}) * cases / (cases + {_LEVEL_PRIOR_CASES})"
        )
        scored = cases.withColumn("month", month("date"))
        for term, keys, value_expr in (
            ("project", ["project_id"], project_level),
            ("department", ["project_id", "department"], "effect"),
            ("month", ["month"], "effect"),
        ):
            fitted = self.terms.filter(f"term = '{term}'")
            coefficients = fitted.selectExpr(*keys, f"{value_expr} AS {term}_term")
            scored = lookup_join(scored, measured(coefficients), keys)
        log_forecast = f"""ln(planned_eur) + coalesce(project_term, {prior})
                           + coalesce(department_term, 0) + coalesce(month_term, 0)"""
        log_margin = f"ln(budget_eur + {HALF_CENT}) - ({log_forecast})"
        return scored.selectExpr(
            *cases.columns,
            f"bround(exp({log_forecast}), 2) AS forecast_eur",
            f"bround(1 / (1 + exp(({log_margin}) / {self.noise!r}D)), 9) AS risk",
        )


def _clip_sql(expr: str, lower: float, upper: float) -> str:
    return f"greatest(least({expr}, {upper}), {lower})"
