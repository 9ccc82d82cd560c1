"""Null-safe equi-joins that distribute hot keys across tasks.

A missing label or an invalid period is treated as a regular key value: a budget row with a null
department matches the expense rows with a null department.

The cost of a lookup join depends on its input size, so adaptive query execution (AQE) can detect
and split skewed shuffle partitions without an extra pass. The cost of a many-to-many join depends
on its output size, which AQE cannot see, so its hot keys are found by sampling and salted on a
two-dimensional grid.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from outturn.operators.sizing import (
    is_broadcastable,
    measured,
    get_shuffle_partitions,
    estimate_partition_count,
)
from outturn.operators.skew import (
    SaltGrid,
    plan_salt_grids,
    find_hot_keys,
    build_in_predicate,
    key_hash,
    sampled,
    is_aqe_skew_join_enabled,
)

# Join types that never output unmatched right-side rows.
_LEFT_DRIVEN_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Lets Spark reuse the partitioning from a join's `partition_expr` instead of shuffling again.
CO_PARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping left column order and one set of keys."""
    if how not in _LEFT_DRIVEN_JOIN_TYPES:
        raise ValueError(f"how must be one of {_LEFT_DRIVEN_JOIN_TYPES}, not {how!r}")
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salted: bool = False,
    hold_table: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per key.

    The lookup table is broadcast if it is known to be small; pass aggregates of large inputs
    through `measured` first. Otherwise both sides are shuffled. If `salted` is set or AQE skew join
    handling is disabled, `df` is sampled and its hot keys are salted with the partition ID.

    A sort-merge join sorts both sides, so each task buffers its whole partition of `df`. When the
    lookup table is much smaller, set `hold_table` to use a shuffle hash join, which buffers only
    the lookup partition and streams `df`. The hash table cannot spill, so a lookup table that is
    too large falls back to a sort-merge join.
    """
    if is_broadcastable(lookup_df):
        return null_safe_join(df, broadcast(lookup_df), keys, how)
    hash_expr = key_hash(df, keys)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    left_key = right_key = hash_expr
    if (salted or not is_aqe_skew_join_enabled(df.sparkSession)) and (
        hot_keys := find_hot_keys(df, hash_expr)
    ):
        num_salts = (
            f"if({build_in_predicate(hash_expr, hot_keys)}, {num_partitions}, 1)"
        )
        left_key = f"{hash_expr} + spark_partition_id() % {num_salts}"
        right_key = f"explode(sequence({hash_expr}, {hash_expr} + {num_salts} - 1))"
    # Joining on `_slot` gives the join dedicated shuffles that AQE is free to split, and makes the
    # leading sort key numeric rather than a string label.
    df = df.withColumn("_slot", expr(left_key))
    lookup_df = lookup_df.withColumn("_slot", expr(right_key))
    if hold_table and estimate_partition_count(lookup_df) <= num_partitions:
        lookup_df = lookup_df.hint("shuffle_hash")
    return null_safe_join(df, lookup_df, ["_slot", *keys], how).drop("_slot")


def spread_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    samples: tuple[DataFrame, DataFrame] | None = None,
    partition_expr: str | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys.

    `samples` holds both sides as computed from `sampled` source rows. If it is omitted, sides that
    are expensive to compute are materialized so that sampling does not recompute them.

    Neither side is ever broadcast. Spark estimates size from the source files, which is unreliable
    for rows that have since been exploded or that compress well. Rows are sorted by `keys`, so put
    the highest-cardinality key first.

    `partition_expr` is a SQL expression over the keys. With `CO_PARTITION_CONF` set, non-hot keys
    that share its value are joined in the same partition, so a downstream step can avoid a shuffle.
    """
    if samples is None:
        left, right = measured(left), measured(right)
        samples = sampled(left), sampled(right)
    hash_expr = key_hash(left, keys)
    grids = plan_salt_grids(*samples, hash_expr)
    if not grids:
        return _merge_join(left, right, keys, partition_expr)
    is_hot = expr(build_in_predicate(hash_expr, list(grids)))
    regular_df = _merge_join(
        left.filter(~is_hot), right.filter(~is_hot), keys, partition_expr
    )
    left, right = (
        df.filter(is_hot).withColumn("_slot", expr(hash_expr)) for df in (left, right)
    )
    dtypes = dict(left.dtypes)
    keys_sql = ", ".join(f"try_cast({name} AS {dtypes[name]})" for name in keys)
    salted_left = _salt_to_grid(left, keys_sql, grids, "rows")
    salted_right = _salt_to_grid(right, keys_sql, grids, "columns")
    hot_df = salted_left.join(salted_right.drop(*keys).hint("merge"), "_tile").drop(
        "_tile"
    )
    return regular_df.unionByName(hot_df)


def _merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], partition_expr: str | None
) -> DataFrame:
    if partition_expr is None:
        return null_safe_join(left, right.hint("merge"), keys)
    left, right = (
        df.withColumn(name, expr(f"xxhash64({partition_expr})")).repartition(name)
        for df, name in ((left, "_bundle"), (right, "_right_bundle"))
    )
    joined = null_safe_join(left, right.hint("merge"), keys)
    return joined.filter("_bundle = _right_bundle").drop("_bundle", "_right_bundle")


def _salt_to_grid(
    df: DataFrame, keys_sql: str, grids: Mapping[int, SaltGrid], axis: str
) -> DataFrame:
    """Salt one join side along `axis` ('rows' or 'columns') and replicate it along the other.

    The salt is derived from row content, so it is deterministic across partitionings and task
    retries. Duplicates are shuffled as one row with a count, which is divided among the salts.
    """
    map_entries = ", ".join(
        f"{hash_value}L, struct({grid.rows} AS rows, {grid.columns} AS columns)"
        for hash_value, grid in grids.items()
    )
    num_salts = f"_grid.{axis}"
    cell_expr = "array(_band, _along)" if axis == "rows" else "array(_along, _band)"
    return (
        df.select("_slot", struct("*").dropFields("_slot").alias("_row"))
        .groupBy("_slot", "_row")
        .agg(expr("count(*) AS _copies"))
        .selectExpr(
            "*", f"map({map_entries})[_slot] AS _grid", "hash(to_json(_row)) AS _lot"
        )
        .selectExpr(
            "*", f"explode(sequence(0, least(_copies, {num_salts}) - 1)) AS _step"
        )
        .selectExpr(
            "_row.*",
            f"pmod(_lot + _step, {num_salts}) AS _band",
            f"explode(sequence(0, _grid.rows * _grid.columns DIV {num_salts} - 1)) AS _along",
            f"(_copies - _step + {num_salts} - 1) DIV {num_salts} AS _copies",
        )
        .withColumn("_tile", expr(f"struct({cell_expr}, {keys_sql})"))
        .repartition(get_shuffle_partitions(df.sparkSession), "_tile")
        .withColumn("_copy", expr("explode(sequence(1, _copies))"))
        .drop("_band", "_along", "_copies", "_copy")
    )
