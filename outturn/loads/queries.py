"""Backfills of the stored tables from an input directory, and reports on late-arriving changes.

A backfill applies the source rows in batches by arrival time. It then replays the last batch, to
simulate a scheduler retrying a successful run, and returns the stored table.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outturn.functions.periods import utc_date
from outturn.loads.budgets import (
    budget_history,
    merge_budget_load,
    revisions_after_month_end,
)
from outturn.loads.closing import close_months
from outturn.loads.dimensions import extend_dimensions
from outturn.loads.gold_refresh import GoldStore
from outturn.loads.ledger import (
    corrected_entries,
    read_bronze_period,
    merge_ledger_load,
    write_bronze_expenses,
)
from outturn.plans.books import Books

# Batch boundaries: each UTC date starts a new batch.
YEARLY_LOADS = ("2024-01-01", "2025-01-01")
LATEST_DELIVERY = ("2025-07-01",)


def ledger_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert ledger batches into a table that holds the latest state of each entry."""
    sources = Books(spark, data_dir, out_dir, reused=True)
    ledger = sources.stored("ledger")
    null_id_table = sources.stored("ledger_unnumbered")
    batches = _split_by_arrival(sources.expenses("id", "received_at"), YEARLY_LOADS)
    for batch_id, batch_df in _with_replay(batches):
        merge_ledger_load(ledger, null_id_table, f"load-{batch_id}", batch_df)
    return ledger.read()


def budget_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert budget batches into a table that holds the current version of each line."""
    sources = Books(spark, data_dir, out_dir, reused=True)
    table = sources.stored("budget_in_force")
    batches = _split_by_arrival(sources.budget("version", "received_at"), YEARLY_LOADS)
    for batch_id, batch_df in _with_replay(batches):
        merge_budget_load(table, f"load-{batch_id}", batch_df)
    return table.read()


def stable_dimension_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the label dimensions incrementally, preserving existing surrogate keys."""
    sources = Books(spark, data_dir, out_dir, reused=True)
    table = sources.stored("stable_dimensions")
    batches = _split_by_arrival(sources.local_expenses("received_at"), YEARLY_LOADS)
    for batch_id, batch_df in _with_replay(batches):
        extend_dimensions(table, batch_id, batch_df)
    return table.read()


def incremental_gold_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the gold table, then apply the latest batch; `refreshed` flags the recomputed rows."""
    sources = Books(spark, data_dir, out_dir, reused=True)
    gold = sources.stored("gold")
    store = GoldStore(gold, sources.stored("gold_sources"))
    input_dfs = (sources.budget("received_at"), sources.expenses("received_at"))
    earlier, latest = zip(*(_split_by_arrival(df, LATEST_DELIVERY) for df in input_dfs))
    for load_id, batch_dfs in (
        ("earlier", earlier),
        ("latest", latest),
        ("latest", latest),
    ):
        store.add_load(load_id, *(df.drop("received_at") for df in batch_dfs))
    return gold.read().selectExpr(
        "* EXCEPT (computed_in)", "computed_in = 'latest' AS refreshed"
    )


def month_end_close(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Post each month-end close to a journal, recording later changes as adjustments."""
    sources = Books(spark, data_dir, out_dir, reused=True)
    journal = sources.stored("closing_journal")
    full_dfs = (sources.expense_rows, sources.expenses("id", "received_at"))
    earlier_dfs = [_split_by_arrival(df, YEARLY_LOADS[-1:])[0] for df in full_dfs]
    for raw_expenses, expenses in (earlier_dfs, full_dfs, full_dfs):
        (last_received_date,) = raw_expenses.select(
            F.max(utc_date("received_at"))
        ).first()
        close_months(journal, expenses, today=last_received_date)
    return journal.read()


def budget_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each budget line's version history for point-in-time reporting."""
    sources = Books(spark, data_dir, out_dir)
    table = sources.layer("budget_history")
    table.replace(budget_history(sources.budget("version", "received_at")))
    return table.read()


def late_budget_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return project-months whose budget was revised after month end, with the amount changed."""
    return revisions_after_month_end(
        Books(spark, data_dir).budget("version", "received_at")
    )


def ledger_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries corrected after they first arrived, with their first and latest amounts."""
    return corrected_entries(Books(spark, data_dir).expenses("id", "received_at"))


def period_slice(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = 2025,
    month: int = 7,
) -> DataFrame:
    """Write raw ledger rows to bronze, enriched from the project registry, and read one period."""
    sources = Books(spark, data_dir, out_dir)
    bronze = sources.stored("delivered_expenses")
    write_bronze_expenses(bronze, sources.expense_rows, sources.projects)
    project_cols = ("project_id", "country", "original_currency")
    df = read_bronze_period(bronze, year, month).drop("received_at")
    return df.select(
        *[name for name in df.columns if name not in project_cols], *project_cols
    )


def _split_by_arrival(df: DataFrame, boundaries: Sequence[str]) -> list[DataFrame]:
    """Split `df` into batches by `received_at`, starting a new batch at each UTC boundary date."""
    batches = []
    for start, end in pairwise([None, *boundaries, None]):
        batch = (
            df.filter(f"received_at >= TIMESTAMP '{start} 00:00:00Z'") if start else df
        )
        batches.append(
            batch.filter(f"received_at < TIMESTAMP '{end} 00:00:00Z'") if end else batch
        )
    return batches


def _with_replay(batches: Sequence[DataFrame]) -> list[tuple[int, DataFrame]]:
    """Number the batches from 1 and repeat the last one to simulate a retry."""
    numbered = list(enumerate(batches, start=1))
    return [*numbered, numbered[-1]]
