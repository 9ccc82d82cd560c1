"""Maintain the ledger: the latest state of each entry, and the raw rows partitioned by period."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from outturn.functions.periods import period_end, quarter_name
from outturn.loads.upsert import upsert
from outturn.operators.rows import greatest_per_key
from outturn.plans.projects import ProjectRegistry
from outturn.session import run_concurrently
from outturn.storage.stored_table import StoredTable

ENTRY_KEY = ("project_id", "id")

# The latest record wins. Tie-breakers cover corrections received in the same second as the original.
PRECEDENCE = ("received_at", "amount_local", "date", "department", "category")


def latest_entries(expenses: DataFrame) -> DataFrame:
    """Return the latest state of each entry in silver expenses with `id` and `received_at`."""
    return greatest_per_key(expenses.filter("id IS NOT NULL"), ENTRY_KEY, PRECEDENCE)


def corrected_entries(expenses: DataFrame) -> DataFrame:
    """Return the entries whose latest state differs from their first, with the change in EUR.

    `was_moved` flags entries reassigned to another month, department or category. A null amount
    counts as 0 in `change_eur`, which is null only if neither state has a EUR amount.
    """
    state_sql = f"struct({', '.join(PRECEDENCE)}, amount_eur)"
    entries = (
        expenses.filter("id IS NOT NULL")
        .groupBy(*ENTRY_KEY)
        .agg(expr(f"min({state_sql}) AS old"), expr(f"max({state_sql}) AS new"))
    )
    same_line_sql = " AND ".join(
        f"old.{name} <=> new.{name}" for name in PRECEDENCE[2:]
    )
    return entries.selectExpr(
        *ENTRY_KEY,
        "old.received_at AS first_received_at",
        "new.received_at AS corrected_at",
        "old.amount_local AS first_amount_local",
        "new.amount_local",
        "coalesce(new.amount_eur - old.amount_eur, new.amount_eur, -old.amount_eur) AS change_eur",
        f"NOT ({same_line_sql}) AS was_moved",
    ).filter("was_moved OR amount_local IS DISTINCT FROM first_amount_local")


def merge_ledger_load(
    ledger: StoredTable,
    unkeyed_table: StoredTable,
    load: str,
    expenses: DataFrame,
    buckets: int = 16,
) -> None:
    """Upsert one load of silver expenses, with `id` and `received_at`, into `ledger`.

    Entries are hash-partitioned by project and id range into `buckets` partitions, a count that
    must not change between loads. An entry never changes bucket, so only the affected buckets are
    read and rewritten, once each. Rows without an id cannot be matched to a correction; they are
    stored in `unkeyed_table` under the name of their `load`.
    """
    columns = (
        "received_at",
        "date",
        "department",
        "category",
        "amount_local",
        "amount_eur",
    )
    incoming = expenses.select(*ENTRY_KEY, *columns)
    bucket = expr(f"pmod(xxhash64(project_id, shiftright(id, 16)), {buckets})")
    keyed_rows = incoming.filter("id IS NOT NULL")
    writes = [partial(upsert, ledger, load, keyed_rows, ENTRY_KEY, PRECEDENCE, bucket)]
    if unkeyed_table.last_load() != load:
        writes.append(partial(unkeyed_table.put, incoming.filter("id IS NULL"), load))
    run_concurrently(incoming.sparkSession, writes)


def write_bronze_expenses(
    bronze: StoredTable, expense_rows: DataFrame, projects: ProjectRegistry
) -> None:
    """Overwrite `bronze` with the tagged raw rows of registered projects, partitioned by quarter."""
    tagged = projects.resolve(expense_rows).drop("canonical_id")
    dated = tagged.withColumn("date", period_end())
    bronze.replace_parts(dated, quarter_name("date"), outdated=bronze.parts())


def read_bronze_period(bronze: StoredTable, year: int, month: int) -> DataFrame:
    """Return the raw rows matching the period in `YYYY` and `MM` format. Reads one quarter only."""
    quarter = bronze.read([f"{year}-Q{(month + 2) // 3}"])
    return quarter.filter(f"year = '{year}' AND month = '{month:02d}'").drop("date")
