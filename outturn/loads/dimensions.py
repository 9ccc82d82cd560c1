"""Append-only dimensions, which keep the surrogate keys in previously published facts valid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from outturn.loads.upsert import already_applied
from outturn.operators.joins import lookup_join, null_safe_join
from outturn.operators.sizing import measured
from outturn.plans.star import (
    LABEL_DIMENSIONS,
    Dimension,
    labels,
    assign_surrogate_keys,
)
from outturn.storage.stored_table import StoredTable


def extend_dimensions(
    table: StoredTable,
    load: int,
    df: DataFrame,
    dimensions: Sequence[Dimension] = LABEL_DIMENSIONS,
) -> None:
    """Append new labels in `df` as members, with ids continuing from each dimension's maximum.

    Existing members are never rewritten. `first_load` records the load that added each one.
    """
    if already_applied(table, str(load)):
        return
    members = labels(df, dimensions).distinct()
    if table.parts():
        existing = table.read()
        new_members = null_safe_join(
            members, existing, ["dimension", "member"], "left_anti"
        )
        max_ids = measured(
            existing.groupBy("dimension").agg(expr("max(member_id) AS last_id"))
        )
        inserts = lookup_join(
            assign_surrogate_keys(new_members), max_ids, ["dimension"]
        ).selectExpr(
            "dimension", "member", "member_id + coalesce(last_id, 0) AS member_id"
        )
    else:
        inserts = assign_surrogate_keys(members)
    table.append(inserts.withColumn("first_load", lit(load)), str(load))
