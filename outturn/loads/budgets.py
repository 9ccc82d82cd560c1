"""Current and historical effective budget versions for each budget line.

All functions take a silver budget with `version` and `received_at` columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, year

from outturn.functions.numbers import version_number
from outturn.functions.periods import days_after
from outturn.loads.upsert import upsert
from outturn.operators.ordering import Groups, apply_to_groups
from outturn.operators.rows import greatest_per_key
from outturn.storage.stored_table import StoredTable

_LINE_KEY = ("project_id", "date", "department", "category")

# The highest version takes precedence, so a late-arriving older version never overwrites it.
_PRECEDENCE = ("version_number", "received_at", "budget_eur")


def budget_in_force(budget: DataFrame) -> DataFrame:
    """Return the highest version of each dated budget line."""
    return greatest_per_key(_select_versions(budget, "country"), _LINE_KEY, _PRECEDENCE)


def merge_budget_load(table: StoredTable, load: str, budget: DataFrame) -> None:
    """Upsert one load into the current budget lines, rewriting only the affected years."""
    upsert(
        table,
        load,
        _select_versions(budget),
        _LINE_KEY,
        _PRECEDENCE,
        part_of=year("date"),
    )


def budget_history(budget: DataFrame) -> DataFrame:
    """Return each line's SCD Type 2 history, with validity intervals [`valid_from`, `valid_to`).

    A record opens an interval only if it takes precedence over all earlier ones and changes the
    version or amount, so duplicates and late-arriving lower versions are ignored.
    """
    return apply_to_groups(
        _select_versions(budget), _LINE_KEY, _build_validity_intervals
    )


def revisions_after_month_end(budget: DataFrame) -> DataFrame:
    """Return the project-months whose current budget differs from the budget as of month end.

    Raising a budget retroactively hides an overspend from the reports.
    """
    latest_sql = f"max(struct({', '.join(_PRECEDENCE)}))"
    lines = (
        _select_versions(budget)
        .withColumn("delay", days_after("date", "received_at"))
        .groupBy(*_LINE_KEY)
        .agg(
            expr(f"{latest_sql} FILTER (WHERE delay <= 0) AS old"),
            expr(f"{latest_sql} AS new"),
        )
    )
    monthly_totals = lines.groupBy("project_id", "date").agg(
        expr(
            "count_if(new.budget_eur IS DISTINCT FROM old.budget_eur) AS revised_lines"
        ),
        expr("coalesce(sum(old.budget_eur), 0D) AS month_end_budget_eur"),
        expr("coalesce(sum(new.budget_eur), 0D) AS current_budget_eur"),
    )
    revised = monthly_totals.filter("revised_lines > 0")
    return revised.selectExpr(
        "*", "current_budget_eur - month_end_budget_eur AS revision_eur"
    )


def _build_validity_intervals(versions: DataFrame, lines: Groups) -> DataFrame:
    deduplicated = greatest_per_key(versions, [*_LINE_KEY, "received_at"], _PRECEDENCE)
    latest_agg = ("max", f"struct({', '.join(_PRECEDENCE)})")
    changes = lines.with_preceding(
        deduplicated, ["received_at"], standing=latest_agg
    ).filter(
        """standing IS NULL
           OR version_number > standing.version_number
           OR version_number = standing.version_number
              AND budget_eur IS DISTINCT FROM standing.budget_eur"""
    )
    newest_first = [desc("received_at")]
    intervals = lines.with_preceding(
        changes.drop("standing"), newest_first, valid_to=("min", "received_at")
    )
    return intervals.selectExpr(
        *_LINE_KEY,
        "received_at AS valid_from",
        "valid_to",
        "version_number",
        "budget_eur",
        "valid_to IS NULL AS is_current",
    )


def _select_versions(budget: DataFrame, *extra_cols: str) -> DataFrame:
    version_col = version_number("version").alias("version_number")
    dated = budget.filter("date IS NOT NULL")
    return dated.select(
        *_LINE_KEY, version_col, "budget_eur", "received_at", *extra_cols
    )
