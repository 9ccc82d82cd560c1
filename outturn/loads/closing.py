"""Record month-end closes in an append-only journal.

Reported figures are immutable. A correction or late-arriving entry is posted in the first close
after it is received, as an adjustment to the month it belongs to.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from outturn.fiscal import LATE_AFTER_DAYS
from outturn.functions.periods import UTC_DATE
from outturn.loads.ledger import ENTRY_KEY, PRECEDENCE
from outturn.operators.rows import greatest_per_key
from outturn.storage.stored_table import StoredTable

log = logging.getLogger(__name__)

_NO_CLOSE_SENTINEL = date(1, 1, 31)


def close_months(
    journal: StoredTable,
    expenses: DataFrame,
    today: date | None,
    grace_days: int = LATE_AFTER_DAYS,
) -> None:
    """Append every close that is due by `today` and not yet in the journal.

    A month is closed `grace_days` after it ends, using the silver `expenses` (with `id` and
    `received_at`) received through that UTC day. Nothing is due if `today` is None.
    """
    last_closed = date.fromisoformat(journal.last_load() or str(_NO_CLOSE_SENTINEL))
    last_due = (
        last_closed if today is None else _last_month_end(today - timedelta(grace_days))
    )
    postings = build_journal_rows(expenses, last_closed, last_due, grace_days)
    journal.create_if_missing(postings.schema)
    if last_due > last_closed:
        journal.put(postings, str(last_due))
    else:
        log.info("%s: no month is due to be closed", journal.path)


def build_journal_rows(
    expenses: DataFrame, after: date, through: date, grace_days: int
) -> DataFrame:
    """Return one row per project, month and close in (`after`, `through`] with changed entries.

    `reported_eur` is the month's total as of the close, and `posted_eur` the change in that total.
    """
    events = _build_state_intervals(expenses, after, through, grace_days).selectExpr(
        *ENTRY_KEY,
        "date",
        "amount_local",
        "until",
        "stack(2, since, amount_eur, until, NULL) AS (closed_month, starts_eur)",
    )
    # A state superseded by one with the same amount and month does not count as a change.
    entries = (
        events.filter(f"closed_month <= DATE '{through}'")
        .groupBy(*ENTRY_KEY, "date", "closed_month")
        .agg(
            expr(
                "count(*) = 1 OR min(amount_local) != max(amount_local) AS has_changed"
            ),
            expr("max(starts_eur) AS starts_eur"),
            expr("max_by(until, starts_eur) AS until"),
        )
    )
    interval_totals = entries.groupBy(
        "project_id", "date", "closed_month", "until"
    ).agg(expr("count_if(has_changed) AS changes"), expr("sum(starts_eur) AS eur"))

    def sum_sql(measure: str, condition: str) -> str:
        values_sql = (
            f"filter(steps, s -> s.{measure} IS NOT NULL AND {condition}).{measure}"
        )
        return f"aggregate({values_sql}, 0D, (total, each) -> total + each)"

    # The size of `steps` is bounded by the calendar, not by data volume. Totals are recomputed for
    # each close, so a reversed amount leaves no floating-point residue, however large it was.
    reported_sql = sum_sql(
        "eur", "s.since <= closed_month AND (s.until > closed_month) IS NOT FALSE"
    )
    previous_sql = sum_sql(
        "eur", "s.since < closed_month AND (s.until >= closed_month) IS NOT FALSE"
    )
    closes_sql = f"array_distinct(filter(steps, s -> s.changes > 0 AND s.since > DATE '{after}').since)"
    return (
        interval_totals.groupBy("project_id", "date")
        .agg(
            expr(
                "collect_list(struct(closed_month AS since, until, changes, eur)) AS steps"
            )
        )
        .withColumn("closed_month", expr(f"explode({closes_sql})"))
        .selectExpr(
            "project_id",
            "date",
            "closed_month",
            "date < closed_month AS is_adjustment",
            f"bigint({sum_sql('changes', 's.since = closed_month')}) AS changed_entries",
            f"{reported_sql} - {previous_sql} AS posted_eur",
            f"{reported_sql} AS reported_eur",
        )
    )


def _build_state_intervals(
    expenses: DataFrame, after: date, through: date, grace_days: int
) -> DataFrame:
    """Return each entry state that applies to a close, with its range of closes [`since`, `until`).

    Of the states already known at the close `after`, only the latest is needed.
    """
    first_close_sql = (
        f"last_day(date_sub({UTC_DATE.format('received_at')}, {grace_days}))"
    )
    known_states = (
        expenses.filter("id IS NOT NULL")
        .select(*ENTRY_KEY, *PRECEDENCE, "amount_eur")
        .withColumn("known_at", expr(f"greatest({first_close_sql}, DATE '{after}')"))
        .filter(f"known_at <= DATE '{through}'")
    )
    next_known_sql = (
        f"lead(known_at) OVER (PARTITION BY {', '.join(ENTRY_KEY)} ORDER BY known_at)"
    )
    return (
        greatest_per_key(known_states, [*ENTRY_KEY, "known_at"], PRECEDENCE)
        .selectExpr(
            "*", "greatest(known_at, date) AS since", f"{next_known_sql} AS until"
        )
        .filter(
            "date IS NOT NULL AND amount_eur IS NOT NULL AND (since < until) IS NOT FALSE"
        )
    )


def _last_month_end(day: date) -> date:
    return (day + timedelta(1)).replace(day=1) - timedelta(1)
