"""Validate ledger rows and quarantine those that the sender needs to correct."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from outturn.fiscal import CLOSED_THROUGH
from outturn.functions.numbers import parse_decimal
from outturn.functions.periods import period_end
from outturn.functions.text import is_blank
from outturn.loads.upsert import already_applied
from outturn.plans.projects import ProjectRegistry
from outturn.quality.aliases import with_inferred_aliases
from outturn.session import run_concurrently
from outturn.storage.scratch import materialize
from outturn.storage.stored_table import StoredTable


class RowCountMismatchError(RuntimeError):
    """Raised when the accepted and rejected row counts do not add up to the input row count."""


def _with_rejection_reason(
    df: DataFrame, projects: ProjectRegistry, rates: DataFrame, closed_through: date
) -> DataFrame:
    """Add the parsed values and `reason`, the first failed validation rule (null for valid rows).

    A missing amount is only invalid in a closed month.
    """
    parsed_df = projects.resolve(df, keep_unknown=True, rates=rates).withColumns(
        {
            "date": period_end(),
            "amount": parse_decimal("amount_local"),
            "lacks_label": is_blank("department") | is_blank("category"),
        }
    )
    reason_expr = f"""
        CASE WHEN canonical_id IS NULL THEN 'unknown_project'
             WHEN date IS NULL THEN 'bad_period'
             WHEN lacks_label THEN 'missing_label'
             WHEN amount_local IS NULL
                  THEN if(date <= DATE '{closed_through}', 'missing_amount', NULL)
             WHEN amount IS NULL THEN 'bad_amount'
             WHEN rate IS NULL THEN 'no_rate' END
    """
    return parsed_df.withColumn("reason", expr(reason_expr))


def quarantine_rows(
    df: DataFrame,
    projects: ProjectRegistry,
    rates: DataFrame,
    accepted: StoredTable,
    quarantine: StoredTable,
    closed_through: date = CLOSED_THROUGH,
) -> None:
    """Write valid rows to `accepted` and invalid rows to `quarantine`, then verify row counts."""
    validated_df = _with_rejection_reason(df, projects, rates, closed_through).select(
        *df.columns, "reason"
    )
    write_tasks = [
        partial(accepted.replace, validated_df.filter("reason IS NULL").drop("reason")),
        partial(quarantine.replace, validated_df.filter("reason IS NOT NULL")),
    ]
    run_concurrently(df.sparkSession, write_tasks)
    require_matching_row_counts(df, accepted, quarantine)


def replay_quarantine(
    replay_id: str,
    projects: ProjectRegistry,
    rates: DataFrame,
    accepted: StoredTable,
    quarantine: StoredTable,
    outcomes: StoredTable,
    closed_through: date = CLOSED_THROUGH,
) -> None:
    """Revalidate quarantined rows and move those that pass to `accepted` with their raw values.

    Unknown project IDs are first resolved where the match is unambiguous, and `rates` may cover
    more currencies than before. Each row's result is written to `outcomes` under `replay_id`.
    Replays are idempotent: rerunning one, even after an interruption, never releases a row twice.
    """
    if already_applied(quarantine, replay_id):
        return
    quarantined_df = quarantine.read()
    updated_projects = with_inferred_aliases(
        projects, quarantined_df.filter("reason = 'unknown_project'")
    )
    replay_df = quarantined_df.withColumnRenamed("reason", "old_reason")
    validated_df = materialize(
        _with_rejection_reason(replay_df, updated_projects, rates, closed_through),
        "checked",
    )
    outcomes_df = validated_df.selectExpr(
        "project_id AS delivered_id",
        "id",
        "received_at",
        "canonical_id AS project_id",
        "old_reason",
        "reason AS new_reason",
        "if(reason IS NULL, amount * rate, NULL) AS amount_eur",
    )
    ledger_df = validated_df.select(*quarantined_df.columns)
    outcomes.put(outcomes_df, replay_id)
    accepted.put(ledger_df.filter("reason IS NULL").drop("reason"), replay_id)
    quarantine.replace(ledger_df.filter("reason IS NOT NULL"), replay_id)


def require_matching_row_counts(
    source_df: DataFrame, accepted: StoredTable, quarantine: StoredTable
) -> None:
    """Raise unless the accepted and quarantined row counts add up to the source row count."""
    count_tasks = [df.count for df in (source_df, accepted.read(), quarantine.read())]
    source_count, accepted_count, rejected_count = run_concurrently(
        source_df.sparkSession, count_tasks
    )
    if accepted_count + rejected_count != source_count:
        raise RowCountMismatchError(
            f"{source_count} rows came, {accepted_count} were kept and {rejected_count} rejected"
        )
