"""Compact, lossless bitmap encoding of ledger entry IDs.

Ledger IDs are sequential, so 64 consecutive IDs of a project fit in one row: `base` is the first ID
in the range and the `seen` bitmask has one bit per ID. Bitmasks are built map-side, which leaves
little data to shuffle, sort or broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_BASE = "id & ~63L AS base"
_BIT = "int(id & 63)"


def id_masks(entries: DataFrame) -> DataFrame:
    """Encode the non-null `id`s of each `project_id` as rows of `base` and `seen` bitmask."""
    return (
        entries.filter("id IS NOT NULL")
        .groupBy("project_id", expr(_BASE))
        .agg(expr(f"bit_or(shiftleft(1L, {_BIT})) AS seen"))
    )
