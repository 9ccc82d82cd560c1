"""Hot key detection for skewed data.

A key is hot when its cost, estimated from a sample, exceeds the average cost per shuffle partition.
There are therefore fewer hot keys than partitions, and only their hashes are collected. Sampling
affects only how work is distributed, never the results.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc, expr

from outturn.operators.sizing import fits_in_one_partition, get_shuffle_partitions

_SAMPLE_FRACTION = 0.01

# A key needs more sampled rows than this for a reliable estimate of its share.
_MIN_SAMPLED_ROWS = 10

# Salt grid tiles are hash-partitioned, so each task needs several to balance the load.
_TILES_PER_TASK = 16


class SaltGrid(NamedTuple):
    """A hot key's salt bucket counts for the left (`rows`) and right (`columns`) join sides."""

    rows: int
    columns: int


def sampled(rows: DataFrame) -> DataFrame:
    """Return the sample of `rows` used for hot key detection."""
    return rows.sample(_SAMPLE_FRACTION, seed=0)


def is_aqe_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether AQE skew join handling is enabled and has accurate shuffle block sizes."""
    get_conf = spark.conf.get
    aqe_flags = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    compression_threshold = int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    tracks_skewed_blocks = (
        float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    has_accurate_sizes = (
        tracks_skewed_blocks or get_shuffle_partitions(spark) <= compression_threshold
    )
    return has_accurate_sizes and all(
        get_conf(flag).lower() == "true" for flag in aqe_flags
    )


def key_hash(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL for a 32-bit hash of `keys` that is consistent across tables with these columns."""
    dtypes = dict(rows.dtypes)
    cast_keys = ", ".join(f"try_cast({key} AS {dtypes[key]})" for key in keys)
    return f"shiftrightunsigned(xxhash64({cast_keys}), 32)"


def build_in_predicate(hash_expr: str, hashes: Sequence[int]) -> str:
    """Build a SQL predicate that tests whether `hash_expr` is in `hashes`."""
    return f"{hash_expr} IN ({', '.join(f'{value}L' for value in hashes)})"


def find_hot_keys(rows: DataFrame, hash_expr: str) -> list[int]:
    """Return the hot values of `hash_expr`; empty if `rows` is streaming or fits one partition."""
    if rows.isStreaming or fits_in_one_partition(rows):
        return []
    return [
        key.key_hash
        for key, _ in _estimate_hot_key_shares(
            _select_key_hashes(sampled(rows), hash_expr, is_left=True)
        )
    ]


def plan_salt_grids(
    left_df: DataFrame, right_df: DataFrame, hash_expr: str
) -> dict[int, SaltGrid]:
    """Plan a salt grid for each hot key of a many-to-many join, given both sides' `sampled` rows.

    A key's cost includes its join output, so it can be hot even in small tables. The tile count
    scales with its share of the cost, and tiles are square where possible to minimize replication.
    """
    num_partitions = get_shuffle_partitions(left_df.sparkSession)
    hashes_df = _select_key_hashes(left_df, hash_expr, is_left=True).union(
        _select_key_hashes(right_df, hash_expr, is_left=False)
    )
    grids = {}
    for key, share in _estimate_hot_key_shares(hashes_df):
        num_tiles = math.ceil(_TILES_PER_TASK * num_partitions * share)
        ideal_left_buckets = math.sqrt(
            num_tiles * (key.left_rows + 1) / (key.right_rows + 1)
        )
        left_buckets = min(max(round(ideal_left_buckets), 1), num_tiles)
        grids[key.key_hash] = SaltGrid(
            left_buckets, math.ceil(num_tiles / left_buckets)
        )
    return grids


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into non-skewed and hot groups. The second result is None if no key is hot."""
    hash_expr = key_hash(rows, keys)
    hot_hashes = find_hot_keys(rows, hash_expr)
    if not hot_hashes:
        return rows, None
    return rows.filter(f"NOT {build_in_predicate(hash_expr, hot_hashes)}"), rows.filter(
        build_in_predicate(hash_expr, hot_hashes)
    )


def _select_key_hashes(
    sample_df: DataFrame, hash_expr: str, is_left: bool
) -> DataFrame:
    return sample_df.selectExpr(f"{hash_expr} AS key_hash", f"{is_left} AS is_left")


def _estimate_hot_key_shares(sample_df: DataFrame) -> list[tuple[Row, float]]:
    """Return each hot key with its estimated share of the total cost."""
    num_partitions = get_shuffle_partitions(sample_df.sparkSession)
    key_stats_df = (
        sample_df.groupBy("key_hash")
        .agg(
            expr("count_if(is_left) AS left_rows"),
            expr("count_if(!is_left) AS right_rows"),
        )
        .selectExpr(
            "*",
            f"left_rows + right_rows + left_rows / {_SAMPLE_FRACTION}D * right_rows AS work",
        )
    )
    # The grand total has the highest cost and sorts first, so one job returns it with the top keys.
    rollup_df = key_stats_df.rollup("key_hash").agg(
        *[
            expr(f"sum({name}) AS {name}")
            for name in ("left_rows", "right_rows", "work")
        ]
    )
    top_rows = rollup_df.orderBy(desc("work"), "key_hash").take(num_partitions + 1)
    return [
        (key, key.work / top_rows[0].work)
        for key in top_rows[1:]
        if key.work > top_rows[0].work / num_partitions
        and key.left_rows + key.right_rows > _MIN_SAMPLED_ROWS
    ]
