"""Aggregation on high-cardinality keys, where there are nearly as many groups as rows.

Spark runs a partial aggregation before the shuffle. With such keys this saves little, and each task
builds a hash table of every group in its input split, possibly millions. This module repartitions
across enough tasks first. Only the few hot groups are still aggregated map-side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from outturn.operators.rows import union_tables
from outturn.operators.sizing import fits_in_one_partition, estimate_partition_count
from outturn.operators.skew import split_hot_groups


def aggregate_fine_groups(
    df: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return one row per distinct value of `keys`, with the aggregates in `aggs`."""

    def aggregate(subset: DataFrame) -> DataFrame:
        return (
            subset.groupBy(*keys).agg(*aggs)
            if aggs
            else subset.select(*keys).distinct()
        )

    if fits_in_one_partition(df):
        return aggregate(df)
    regular_df, hot_df = split_hot_groups(df, keys)
    subsets = (regular_df.repartition(estimate_partition_count(df), *keys), hot_df)
    return union_tables(aggregate(subset) for subset in subsets if subset is not None)
