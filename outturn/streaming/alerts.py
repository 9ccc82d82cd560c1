"""Alert once when a project department's spending first exceeds its annual budget.

The job maintains a balances table with one row per project, department and year. Each batch is
aggregated by timestamp and added to the stored balances to compute running totals. The ordering
operator spreads a skewed department across many tasks, whereas per-key state would use only one.

Balances are partitioned by year, and a batch reads and rewrites only the affected years.

Batches must be ordered by `received_at`; an out-of-order batch fails the job. Rows with the same
timestamp are netted together but may span batches. A breach at a batch's latest timestamp could
still be reversed, so its alert is deferred until the next batch or `flush_pending_alerts`.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, unix_micros, year
from pyspark.sql.streaming import StreamingQuery

from outturn.fiscal import HALF_CENT
from outturn.functions.periods import period_end
from outturn.operators.ordering import Groups, apply_to_groups
from outturn.operators.rows import union_tables
from outturn.operators.sizing import measured
from outturn.plans.projects import ProjectRegistry
from outturn.plans.silver import clean_expenses
from outturn.storage.files import SharedPath
from outturn.streaming.runtime import StreamJob

_GROUP_KEYS = ("project_id", "department", "year")
_IS_OVER_BUDGET = f"spent_eur - annual_budget_eur > {HALF_CENT}"

# The `alerted_in` value set by `flush_pending_alerts`. Other alerts carry their batch's load ID.
_FINAL_LOAD_ID = "close"

# Over-budget balances have their own partition because every batch has to read them.
_OVER_BUDGET_PARTITION = "crossed"
_PARTITION_EXPR = f"if({_IS_OVER_BUDGET}, '{_OVER_BUDGET_PARTITION}', string(year))"


class RowsOutOfOrder(RuntimeError):
    """Raised when a batch contains a row older than the latest row of an earlier batch."""


def alert_on_overspending(
    job: StreamJob,
    expense_rows: DataFrame,
    budget: DataFrame,
    projects: ProjectRegistry,
    rates: DataFrame,
) -> StreamingQuery:
    """Append alerts to the `alerts` table. The silver `budget` is read only on the first run."""
    balances = job.table("balances")
    if not balances.exists():
        balances.replace_parts(
            _build_opening_balances(budget), expr(_PARTITION_EXPR), []
        )
    job.table("alerts").create_if_missing(_to_alerts(balances.read([])).schema)
    high_water_mark = SharedPath(job.spark, f"{job.folder}/settled_until")

    def process_batch(batch_df: DataFrame, load: str) -> None:
        received_ts = unix_micros("received_at")
        years = collect_set(year(period_end()).cast("string"))
        min_ts, max_ts, partitions = batch_df.select(
            F.min(received_ts), F.max(received_ts), years
        ).first()
        if balances.last_load() != load:
            if (
                min_ts is not None
                and high_water_mark.exists()
                and min_ts < int(high_water_mark.read_text())
            ):
                raise RowsOutOfOrder(
                    f"{load} has rows received before those of an earlier batch"
                )
            partitions.append(_OVER_BUDGET_PARTITION)
            # Recomputing the cleaned batch would fetch and broadcast the registry again.
            postings = measured(
                _select_postings(
                    clean_expenses(batch_df, projects, rates, ["received_at"])
                )
            )
            combined_df = union_tables(
                [balances.read(partitions).filter("alerted_in IS NULL"), postings]
            )
            update_fn = partial(_update_balances, last_instant=max_ts or 0, load=load)
            balances.replace_parts(
                apply_to_groups(combined_df, _GROUP_KEYS, update_fn),
                expr(_PARTITION_EXPR),
                partitions,
                load,
            )
        if max_ts is not None:
            high_water_mark.write_text(str(max_ts))
        _publish_alerts(job, load)

    return job.for_each_batch(expense_rows, process_batch)


def flush_pending_alerts(job: StreamJob) -> None:
    """Emit the alerts deferred at the latest timestamp. Call after all input has been processed."""
    balances = job.table("balances")
    alerted_df = balances.read([_OVER_BUDGET_PARTITION]).fillna(
        _FINAL_LOAD_ID, subset="alerted_in"
    )
    balances.replace_parts(
        alerted_df,
        expr(_PARTITION_EXPR),
        [_OVER_BUDGET_PARTITION],
        balances.last_load(),
    )
    _publish_alerts(job, _FINAL_LOAD_ID)


def _build_opening_balances(budget: DataFrame) -> DataFrame:
    annual_budgets = budget.groupBy(
        "project_id", "department", expr("year(date) AS year")
    ).agg(expr("sum(budget_eur) AS annual_budget_eur"))
    return annual_budgets.filter(
        "year IS NOT NULL AND annual_budget_eur > 0"
    ).selectExpr(
        "*",
        "timestamp(NULL) AS received_at",
        "0D AS spent_eur",
        "string(NULL) AS alerted_in",
    )


def _select_postings(expenses: DataFrame) -> DataFrame:
    return expenses.filter("amount_eur IS NOT NULL").selectExpr(
        "project_id",
        "department",
        "year(date) AS year",
        "received_at",
        "amount_eur AS spent_eur",
    )


def _update_balances(
    rows: DataFrame, groups: Groups, last_instant: int, load: str
) -> DataFrame:
    """Compute new balances from `rows`, the union of stored balances and a batch's postings.

    A balance that exceeds its budget is frozen at the breach and removed by the next batch.
    """
    deltas = rows.groupBy(*_GROUP_KEYS, "received_at").agg(
        expr("sum(spent_eur) AS step_eur"), expr("max(annual_budget_eur) AS limit_eur")
    )
    # The stored balance sorts first in its group, so forward-fill its budget to later rows.
    running_totals = groups.with_preceding(
        deltas,
        ["received_at"],
        spent_before=("sum", "step_eur"),
        limit_before=("max", "limit_eur"),
    ).selectExpr(
        *_GROUP_KEYS,
        "received_at",
        "coalesce(spent_before, 0) + step_eur AS spent_eur",
        "coalesce(limit_eur, limit_before) AS annual_budget_eur",
    )
    alert_condition = f"{_IS_OVER_BUDGET} AND unix_micros(received_at) < {last_instant}"
    return (
        running_totals.filter("annual_budget_eur IS NOT NULL")
        .selectExpr("*", f"if({alert_condition}, received_at, NULL) AS crossed_at")
        .groupBy(*_GROUP_KEYS, "annual_budget_eur")
        .agg(
            expr("coalesce(min(crossed_at), max(received_at)) AS received_at"),
            expr(
                "coalesce(min_by(spent_eur, crossed_at), max_by(spent_eur, received_at), 0D)"
                " AS spent_eur"
            ),
            expr(f"nvl2(min(crossed_at), '{load}', NULL) AS alerted_in"),
        )
    )


def _publish_alerts(job: StreamJob, load: str) -> None:
    alerted_df = (
        job.table("balances")
        .read([_OVER_BUDGET_PARTITION])
        .filter(f"alerted_in = '{load}'")
    )
    job.table("alerts").put(_to_alerts(alerted_df), load)


def _to_alerts(balances: DataFrame) -> DataFrame:
    return balances.selectExpr(
        *_GROUP_KEYS, "received_at AS alerted_at", "spent_eur", "annual_budget_eur"
    )
