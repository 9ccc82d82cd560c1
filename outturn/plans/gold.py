"""Gold layer: budget joined with actual expenses on the budget line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from outturn.operators.joins import spread_join
from outturn.operators.rows import union_tables
from outturn.rates.conversion import AMOUNT_EUR_EXPR

# Budget line keys. The project determines the country, included here to avoid a duplicate column.
LINE_KEYS = ("date", "project_id", "country", "department", "category")

# This key order sorts fastest and best clusters similar rows.
LINE_SORT_KEYS = ("project_id", "date", "department", "category", "country")


def join_budget_expenses(
    budget_df: DataFrame,
    expenses_df: DataFrame,
    samples: tuple[DataFrame, DataFrame] | None = None,
    bundle: str | None = None,
) -> DataFrame:
    """Build gold as a many-to-many inner join of silver budget and expenses on the budget line.

    Unmatched rows are dropped and duplicate keys fan out, so gold amounts must not be summed; use
    `union_budget_and_actuals` for totals. Other columns pass through, and those on both sides are
    suffixed `_x` (budget) and `_y` (expenses). See `spread_join` for `bundle` and for `samples`,
    given here as (budget, expenses).

    `amount_eur` compresses poorly, so it is dropped before the shuffle and recomputed afterwards.
    """
    overlapping_cols = set(budget_df.columns) & set(expenses_df.columns) - set(
        LINE_KEYS
    )
    budget_df = budget_df.withColumnsRenamed(
        {name: f"{name}_x" for name in overlapping_cols}
    )
    expenses_df = expenses_df.withColumnsRenamed(
        {name: f"{name}_y" for name in overlapping_cols}
    )
    output_cols = [
        *budget_df.columns,
        *[name for name in expenses_df.columns if name not in LINE_KEYS],
    ]
    is_converted = {"amount_local", "rate", "amount_eur"} <= set(expenses_df.columns)
    derived_exprs = {"amount_eur": AMOUNT_EUR_EXPR} if is_converted else {}
    samples = samples and samples[::-1]
    joined_df = spread_join(
        expenses_df.drop(*derived_exprs), budget_df, LINE_SORT_KEYS, samples, bundle
    )
    return joined_df.selectExpr(
        *[derived_exprs.get(name, f"`{name}`") for name in output_cols]
    )


def union_silver_tables(budget_df: DataFrame, expenses_df: DataFrame) -> DataFrame:
    """Union both silver tables, keeping all columns and adding an `is_budget` flag."""
    inputs = ((budget_df, True), (expenses_df, False))
    return union_tables(
        df.withColumn("is_budget", lit(is_budget)) for df, is_budget in inputs
    )


def split_silver_tables(
    df: DataFrame, budget_cols: Sequence[str], expense_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the output of `union_silver_tables` back into budget and expenses."""
    budget_df = df.filter("is_budget")
    expenses_df = df.filter("NOT is_budget")
    return budget_df.select(*budget_cols), expenses_df.select(*expense_cols)


def aggregate_gold_lines(
    budget_df: DataFrame, expenses_df: DataFrame, *budget_measures: Column
) -> DataFrame:
    """Return one row per gold budget line with `budget_measures`, without running the join."""
    planned_df = budget_df.selectExpr("*", "true AS is_budget")
    actuals_df = expenses_df.selectExpr(*LINE_KEYS, "false AS is_budget")
    is_paired = expr("bool_or(is_budget) AND NOT bool_and(is_budget) AS is_paired")
    lines_df = (
        union_tables([planned_df, actuals_df])
        .groupBy(*LINE_KEYS)
        .agg(is_paired, *budget_measures)
    )
    return lines_df.filter("is_paired").drop("is_paired")


def union_budget_and_actuals(budget_df: DataFrame, expenses_df: DataFrame) -> DataFrame:
    """Union both silver tables, with `is_budget`, `budget_eur` and `actual_eur` columns.

    Each row has only its own side's amount. Grouping the result compares budget and actuals in a
    single pre-aggregated shuffle, avoids double counting and keeps unmatched budget lines.
    """
    planned_df = budget_df.selectExpr(
        *LINE_KEYS, "true AS is_budget", "budget_eur", "double(NULL) AS actual_eur"
    )
    actuals_df = expenses_df.selectExpr(
        *LINE_KEYS,
        "false AS is_budget",
        "double(NULL) AS budget_eur",
        "amount_eur AS actual_eur",
    )
    return planned_df.unionByName(actuals_df)
