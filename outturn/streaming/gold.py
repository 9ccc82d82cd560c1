"""Incremental join of the budget and expense streams.

Matching rows may arrive years apart, so state can never be evicted. Spark's stream-stream join
would hold both tables in executor state, with all rows for a hot key in one partition. History is
instead stored as Parquet, partitioned by quarter, and each batch is joined to the affected quarters
using the skew-aware batch join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from outturn.functions.periods import quarter_name
from outturn.operators.rows import union_tables
from outturn.operators.sieve import BloomFilter
from outturn.operators.sizing import is_broadcastable
from outturn.operators.skew import sampled
from outturn.plans.gold import join_budget_expenses, union_silver_tables
from outturn.plans.projects import ProjectRegistry
from outturn.plans.silver import clean_budget, clean_expenses
from outturn.rates.conversion import AMOUNT_EUR_EXPR
from outturn.streaming.runtime import StreamJob

# Concurrent file writers per task, one per quarter. Above this limit, a task falls back to sorting.
_OPEN_QUARTERS = 32


def pair_as_rows_arrive(
    job: StreamJob,
    budget_rows: DataFrame,
    expense_rows: DataFrame,
    projects: ProjectRegistry,
    rates: DataFrame,
) -> StreamingQuery:
    """Append each matched pair to `gold` once, with the later arrival time as `paired_at`."""
    stream_df = union_silver_tables(budget_rows, expense_rows)

    def clean(df: DataFrame) -> DataFrame:
        passthrough_cols = ["received_at", "is_budget"]
        budget = clean_budget(df.filter("is_budget"), projects, passthrough_cols)
        expenses = clean_expenses(
            df.filter("NOT is_budget"), projects, rates, passthrough_cols
        )
        return union_tables([budget, expenses.drop("amount_eur")])

    history = job.output("silver_history", stream_df, clean)
    gold = job.output("gold", history.read([]), lambda df: _build_gold_rows(df, df))

    def process_batch(batch_df: DataFrame, load: str) -> None:
        # The batch uses the stream's cloned session, so the caller's config is unaffected.
        batch_df.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", _OPEN_QUARTERS
        )
        quarters = history.put_filed(clean(batch_df), quarter_name("date"), load)
        new_df = history.read_filed(quarters, load)
        previous_loads = set(gold.parts()) - {load}
        if previous_loads:
            old_df = _filter_join_candidates(
                history.read_filed(quarters, *previous_loads), new_df
            )
            gold.put(
                _build_gold_rows(new_df.unionByName(old_df), new_df).unionByName(
                    _build_gold_rows(new_df, old_df)
                ),
                load,
            )
        else:
            gold.put(_build_gold_rows(new_df, new_df), load)

    return job.for_each_batch(stream_df, process_batch)


def _build_gold_rows(budget_source: DataFrame, expense_source: DataFrame) -> DataFrame:
    budget = budget_source.filter("is_budget").select(
        "department",
        "category",
        "budget_eur",
        "project_id",
        "country",
        "date",
        "received_at",
    )
    expenses = expense_source.filter("NOT is_budget").drop("is_budget", "budget_eur")
    samples = sampled(budget), sampled(expenses)
    return join_budget_expenses(
        budget, expenses.selectExpr("*", AMOUNT_EUR_EXPR), samples
    ).selectExpr(
        "* EXCEPT (received_at_x, received_at_y)",
        "greatest(received_at_x, received_at_y) AS paired_at",
    )


def _filter_join_candidates(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Prune a large history to project-months with new rows on the other side of the join.

    Uses a Bloom filter, so false positives may remain.
    """
    if is_broadcastable(history_df):
        return history_df
    return union_tables(
        BloomFilter(new_df.filter(f"NOT {side}"), ["project_id", "date"]).maybe_listed(
            history_df.filter(side)
        )
        for side in ("is_budget", "NOT is_budget")
    )
