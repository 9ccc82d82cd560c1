"""Idempotent upserts into a stored table that holds one row per key."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from outturn.operators.rows import greatest_per_key, union_tables
from outturn.storage.stored_table import StoredTable

log = logging.getLogger(__name__)


def already_applied(table: StoredTable, load: str) -> bool:
    """Return whether `load` was the table's latest write, logging a skip warning if so."""
    applied = table.last_load() == load
    if applied:
        log.warning(
            "%s already has %s; skipped. Corrected rows need a new name",
            table.path,
            load,
        )
    return applied


def merge_load(
    table: StoredTable,
    load: str,
    rows: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    part_of: Column | None = None,
) -> None:
    """Overwrite the table with `merge_fn` applied to the union of its existing rows and `rows`.

    The merge is skipped if `load` was the latest write, and the table is unchanged until the merge
    completes. If it is partitioned by `part_of`, which must be derived from the keys, only the
    partitions affected by `rows` are read and rewritten.
    """
    if already_applied(table, load):
        return
    partitions = table.parts()
    if partitions and part_of is not None:
        partitions = collect_affected_partitions(rows, part_of)
    merged = merge_fn(
        union_tables([table.read(partitions), rows]) if partitions else rows
    )
    if part_of is None:
        table.replace(merged, load)
    else:
        table.replace_parts(merged, part_of, partitions, load)


def upsert(
    table: StoredTable,
    load: str,
    rows: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    part_of: Column | None = None,
) -> None:
    """Insert new keys; for existing keys, keep the row that ranks highest by `precedence`.

    Conflicts are resolved by row values rather than load order, so loads can be applied in any
    order and safely replayed.
    """
    deduplicate = partial(greatest_per_key, keys=keys, precedence=precedence)
    merge_load(table, load, rows, deduplicate, part_of)


def collect_affected_partitions(rows: DataFrame, part_of: Column) -> list[str]:
    """Return the distinct partition values of `rows`.

    Partitions are periods or hash buckets, so there are few enough to collect to the driver.
    """
    return [
        name for (name,) in rows.select(part_of.cast("string")).distinct().collect()
    ]
