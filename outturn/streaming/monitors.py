"""Incrementally updated summary tables for the incoming ledger.

Late rows are accepted indefinitely, so aggregates are kept only in the stored table, not in
executor state. Each batch's totals are committed with its load ID, so they are merged exactly once.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from outturn.fiscal import LATE_AFTER_DAYS
from outturn.functions.periods import quarter_name, utc_date
from outturn.loads.upsert import merge_load, collect_affected_partitions
from outturn.operators.rows import union_tables
from outturn.plans.projects import ProjectRegistry
from outturn.plans.silver import clean_expenses, clean_local_expenses
from outturn.storage.scratch import materialize
from outturn.streaming.runtime import StreamJob

# Maps each delivery metric column to the SQL predicate for the rows it counts.
_DAILY_COUNTS = {
    "row_count": "true",
    "undated_rows": "date IS NULL",
    "no_amount_rows": "amount_local IS NULL",
    "late_rows": f"datediff(arrival_date, date) > {LATE_AFTER_DAYS}",
}


def materialize_monthly_budgets(budget: DataFrame) -> DataFrame:
    """Materialize `budget_eur` per project and month, partitioned by `quarter` for pruning."""
    totals = budget.groupBy("project_id", "date").agg(
        expr("sum(budget_eur) AS budget_eur")
    )
    with_quarter_df = totals.withColumn("quarter", quarter_name("date"))
    return materialize(with_quarter_df, "budgets", partition_by=["quarter"])


def monitor_spending(
    job: StreamJob,
    expense_rows: DataFrame,
    budgets: DataFrame,
    projects: ProjectRegistry,
    rates: DataFrame,
) -> StreamingQuery:
    """Maintain the `spending` table of actuals to date versus budget per project and month.

    `budgets` is the output of `materialize_monthly_budgets`.
    """

    def aggregate_expenses(df: DataFrame) -> DataFrame:
        expenses = clean_expenses(df, projects, rates, ["received_at"]).filter(
            "date IS NOT NULL"
        )
        return expenses.groupBy("project_id", "date").agg(
            expr("count(*) AS row_count"),
            expr("sum(amount_eur) AS actual_eur"),
            expr("max(received_at) AS last_received_at"),
        )

    def compare_to_budget(quarters: list[str], monthly_df: DataFrame) -> DataFrame:
        return (
            union_tables(
                [
                    monthly_df.drop("budget_eur"),
                    budgets.filter(col("quarter").isin(quarters)),
                ]
            )
            .groupBy("project_id", "date")
            .agg(
                expr("sum(row_count) AS row_count"),
                expr("sum(actual_eur) AS actual_eur"),
                expr("sum(budget_eur) AS budget_eur"),
                expr("sum(budget_eur) - sum(actual_eur) AS remaining_eur"),
                expr("max(last_received_at) AS last_received_at"),
            )
            .filter("row_count > 0")
        )

    table = job.output(
        "spending",
        expense_rows,
        lambda df: compare_to_budget([], aggregate_expenses(df)),
    )

    def process_batch(batch_df: DataFrame, load: str) -> None:
        changes = materialize(aggregate_expenses(batch_df), "changes")
        quarter = quarter_name("date")
        merge_fn = partial(
            compare_to_budget, collect_affected_partitions(changes, quarter)
        )
        merge_load(table, load, changes, merge_fn, part_of=quarter)

    return job.for_each_batch(expense_rows, process_batch)


def monitor_deliveries(
    job: StreamJob, expense_rows: DataFrame, projects: ProjectRegistry
) -> StreamingQuery:
    """Maintain the `deliveries` table of volume and quality metrics per arrival date and country.

    Rows of unregistered projects are counted under a null country.
    """

    def compute_daily_counts(df: DataFrame) -> DataFrame:
        return (
            clean_local_expenses(df, projects, ["received_at"], keep_unknown=True)
            .withColumn("arrival_date", utc_date("received_at"))
            .groupBy("arrival_date", "country")
            .agg(
                *[
                    expr(f"count_if({predicate}) AS {name}")
                    for name, predicate in _DAILY_COUNTS.items()
                ]
            )
        )

    def merge_daily_counts(daily_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in _DAILY_COUNTS]
        return daily_df.groupBy("arrival_date", "country").agg(*sum_exprs)

    table = job.output("deliveries", expense_rows, compute_daily_counts)
    return job.for_each_batch(
        expense_rows,
        lambda batch_df, load: merge_load(
            table, load, compute_daily_counts(batch_df), merge_daily_counts
        ),
    )
