"""Size estimates used to decide whether to broadcast a DataFrame or sample it for hot keys."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from outturn.storage.scratch import materialize

_TASK_SIZE_CONF_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SIZE_PATTERN = re.compile(r"(?P<number>-?[0-9]+)(?P<prefix>[kmgtp]?)b?")
_UNIT_PREFIXES = ("", "k", "m", "g", "t", "p")

# On-disk bytes for a task that buffers all its rows, which are about 15x larger in memory.
_HELD_BYTES = 16 * 1024**2


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total source size of `df` is within the broadcast threshold.

    Uses file sizes and does not trigger a job. The size is an upper bound for filters, lookups and
    aggregations; do not use it after operations that multiply rows. Returns False if a source's
    size is unknown or broadcast joins are disabled.
    """
    return get_source_size_bytes(df) <= _get_config_bytes(
        df, "spark.sql.autoBroadcastJoinThreshold"
    )


def fits_in_one_partition(df: DataFrame) -> bool:
    """Return whether the total source size of `df` is within Spark's target partition size."""
    return get_source_size_bytes(df) <= min(
        _get_config_bytes(df, key) for key in _TASK_SIZE_CONF_KEYS
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate how many partitions `df` needs for each to fit in a task's memory.

    Capped at 32 times the shuffle partition count, since an unknown size is treated as unbounded.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return min(
        max(num_partitions, 2 * get_source_size_bytes(df) // _HELD_BYTES),
        32 * num_partitions,
    )


def get_scan_split_config(df: DataFrame) -> dict[str, str]:
    """Return the Spark config that keeps each input split of `df` small enough to buffer."""
    key = "spark.sql.files.maxPartitionBytes"
    return {key: str(min(_get_config_bytes(df, key), _HELD_BYTES))}


def measured(df: DataFrame) -> DataFrame:
    """Materialize `df` so its size is known, unless it is broadcastable or a plain table scan.

    An aggregate of large inputs is often small, but expensive to recompute.
    """
    is_leaf_plan = _get_logical_plan(df).children().isEmpty()
    return df if is_leaf_plan or is_broadcastable(df) else materialize(df, "measured")


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame across all cores by a unique `key`; leave larger ones as is.

    Use before expensive work on data that compresses so well that Spark would use only a few tasks.
    """
    if not fits_in_one_partition(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def get_source_size_bytes(df: DataFrame) -> int:
    """Return the total on-disk size of the source tables of `df`."""
    leaves = _get_logical_plan(df).collectLeaves()
    return sum(
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )


def _get_logical_plan(df: DataFrame) -> JavaObject:
    """Return the analyzed plan. PySpark has no public API for the sizes in `explain('cost')`."""
    return df._jdf.queryExecution().analyzed()


def _get_config_bytes(df: DataFrame, key: str) -> int:
    """Parse a Spark size config such as '10MB', '128m' or '-1' into bytes."""
    size_match = _SIZE_PATTERN.fullmatch(df.sparkSession.conf.get(key).strip().lower())
    return int(size_match["number"]) * 1024 ** _UNIT_PREFIXES.index(
        size_match["prefix"]
    )
