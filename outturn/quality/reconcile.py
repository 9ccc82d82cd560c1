"""Reconcile budgets against expenses, and each layer against its upstream layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from outturn.operators.grouping import aggregate_fine_groups
from outturn.operators.rows import union_tables, stack_tagged
from outturn.plans.gold import LINE_KEYS, union_budget_and_actuals
from outturn.plans.projects import ProjectRegistry
from outturn.plans.silver import clean_budget, clean_expenses


def compare_key_coverage(
    budget: DataFrame, expenses: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each distinct key from either table with `in_budget` and `in_expenses` flags."""
    combined_df = stack_tagged(
        "side", {"budget": budget.select(*keys), "expenses": expenses.select(*keys)}
    )
    return combined_df.groupBy(*keys).agg(
        expr("bool_or(side = 'budget') AS in_budget"),
        expr("bool_or(side = 'expenses') AS in_expenses"),
    )


def compare_project_coverage(
    raw_budget: DataFrame, raw_expenses: DataFrame, projects: ProjectRegistry
) -> DataFrame:
    """Compare key coverage of registered projects before and after alias resolution.

    If a project is missing from one side at stage 'raw' but not at 'canonical', an alias
    resolved the mismatch.
    """
    coverage_df = projects.resolve(
        compare_key_coverage(raw_budget, raw_expenses, ["project_id"])
    )
    unpivoted_df = coverage_df.selectExpr(
        "stack(2, 'raw', project_id, 'canonical', canonical_id) AS (stage, project_id)",
        "in_budget",
        "in_expenses",
    )
    return unpivoted_df.groupBy("stage", "project_id").agg(
        expr("bool_or(in_budget) AS in_budget"),
        expr("bool_or(in_expenses) AS in_expenses"),
    )


def reconcile_row_counts(
    raw_budget: DataFrame,
    raw_expenses: DataFrame,
    projects: ProjectRegistry,
    rates: DataFrame,
) -> DataFrame:
    """Count each side's rows dropped or kept in silver, with data quality and match counts."""
    source_columns = ("*", "project_id AS delivered_id")
    budget = clean_budget(
        raw_budget.selectExpr(*source_columns), projects, ["delivered_id"]
    )
    expenses = clean_expenses(
        raw_expenses.selectExpr(*source_columns), projects, rates, ["delivered_id"]
    )
    silver_df = stack_tagged(
        "side",
        {
            "budget": budget.withColumnRenamed("budget_eur", "amount_eur"),
            "expenses": expenses,
        },
    )
    side_count_exprs = [
        f"""struct(
            '{side}' AS side,
            count_if(side = '{side}') AS silver_rows,
            count_if(side = '{side}' AND project_id != delivered_id) AS aliased_rows,
            count_if(side = '{side}' AND date IS NULL) AS undated_rows,
            count_if(side = '{side}' AND amount_eur IS NULL) AS missing_eur_rows,
            if(bool_or(side != '{side}'), count_if(side = '{side}'), 0) AS matched_rows)"""
        for side in ("budget", "expenses")
    ]
    line_counts = aggregate_fine_groups(
        silver_df, LINE_KEYS, expr(f"array({', '.join(side_count_exprs)}) AS sides")
    )
    source_counts = stack_tagged(
        "side",
        {
            "budget": raw_budget.selectExpr("count(*) AS source_rows"),
            "expenses": raw_expenses.selectExpr("count(*) AS source_rows"),
        },
    )
    count_columns = (
        "silver_rows",
        "aliased_rows",
        "undated_rows",
        "missing_eur_rows",
        "matched_rows",
    )
    return (
        union_tables([source_counts, line_counts.selectExpr("inline(sides)")])
        .groupBy("side")
        .agg(
            expr("sum(source_rows) AS source_rows"),
            expr(
                "sum(source_rows) - coalesce(sum(silver_rows), 0) AS unregistered_rows"
            ),
            *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns],
        )
    )


def measure_join_loss_and_fanout(budget: DataFrame, expenses: DataFrame) -> DataFrame:
    """Measure the rows and amounts dropped or duplicated by the gold join, per project.

    For each side, the gold total is the silver total minus unmatched amounts plus amounts
    duplicated by fan-out. Per-line counts and sums are sufficient, so the join is never run.
    """
    line_totals = (
        union_budget_and_actuals(budget, expenses)
        .groupBy(*LINE_KEYS)
        .agg(
            expr("count_if(is_budget) AS budgets"),
            expr("count_if(NOT is_budget) AS entries"),
            expr("coalesce(sum(budget_eur), 0D) AS budget_eur"),
            expr("coalesce(sum(actual_eur), 0D) AS actual_eur"),
        )
    )
    return line_totals.groupBy("project_id").agg(
        expr("sum(budgets * entries) AS gold_rows"),
        expr("sum(if(entries = 0, budgets, 0)) AS budget_rows_lost"),
        expr("sum(if(budgets = 0, entries, 0)) AS expense_rows_lost"),
        expr("sum(if(entries = 0, budget_eur, 0)) AS budget_eur_lost"),
        expr("sum(if(budgets = 0, actual_eur, 0)) AS actual_eur_lost"),
        expr("sum(budget_eur * greatest(entries - 1, 0)) AS budget_eur_repeated"),
        expr("sum(actual_eur * greatest(budgets - 1, 0)) AS actual_eur_repeated"),
    )


def classify_unbudgeted_expenses(budget: DataFrame, expenses: DataFrame) -> DataFrame:
    """Summarize each project's unmatched expenses by the coarsest level that has no budget.

    A `no_budget_for` of 'project' or 'month' suggests a missing delivery or an invalid period;
    'department' or 'category' suggests a misspelled label or unplanned spending. Lines are rolled
    up one level at a time, and an unbudgeted group is classified once its parent has a budget.
    """
    keys = ["project_id", "date", "department", "category"]
    rollup_df = (
        union_budget_and_actuals(budget, expenses)
        .groupBy(*keys)
        .agg(
            expr("bool_or(is_budget) AS budgeted"),
            expr("count_if(NOT is_budget) AS entries"),
            expr("sum(actual_eur) AS eur"),
        )
    )
    measures, levels = ["entries", "eur"], ("category", "department", "month")
    for depth, level in enumerate(levels, start=1):
        agg_exprs = {name: f"sum({name})" for name in measures}
        for name in ("entries", "eur"):
            unbudgeted_expr = f"sum({name}) FILTER (WHERE NOT budgeted)"
            agg_exprs[f"{level}_{name}"] = (
                f"if(bool_or(budgeted), {unbudgeted_expr}, NULL)"
            )
        rollup_df = rollup_df.groupBy(*keys[:-depth]).agg(
            expr("bool_or(budgeted) AS budgeted"),
            *[expr(f"{agg_expr} AS {name}") for name, agg_expr in agg_exprs.items()],
        )
        measures = list(agg_exprs)
    stack_args = ", ".join(
        f"'{level}', {level}_entries, {level}_eur" for level in levels
    )
    unpivoted_df = rollup_df.selectExpr(
        "project_id",
        f"stack(4, {stack_args}, 'project', if(budgeted, 0, entries), eur)"
        " AS (no_budget_for, row_count, actual_eur)",
    )
    return unpivoted_df.filter("row_count > 0").fillna(0.0, "actual_eur")
