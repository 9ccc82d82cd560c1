"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, broadcast, count, expr, median

from outturn.operators.joins import null_safe_join
from outturn.operators.ordering import HotGroups
from outturn.operators.skew import split_hot_groups
from outturn.storage.scratch import materialize


def with_group_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add `group_median` and `group_rows`, the median and count of non-null `column` per group.

    Groups that fit in one task use a single window. Hot groups are never shuffled to one task:
    their medians are computed from value counts and attached with a broadcast join. There are fewer
    hot groups than shuffle partitions, which bounds the broadcast size.
    """
    regular_df, hot_df = split_hot_groups(df, keys)
    window = Window.partitionBy(*keys)
    result = regular_df.withColumns(
        {
            "group_median": median(column).over(window),
            "group_rows": count(column).over(window),
        }
    )
    if hot_df is None:
        return result
    medians = _medians_from_counts(hot_df.filter(f"{column} IS NOT NULL"), keys, column)
    hot_result = null_safe_join(hot_df, broadcast(medians), keys, "left")
    return result.unionByName(hot_result.fillna(0, "group_rows"))


def _medians_from_counts(
    hot_df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Find each group's one or two middle values from cumulative counts and average them."""
    counts = materialize(
        hot_df.groupBy(*keys, column).agg(expr("count(*) AS copies")), "counts"
    )
    group_sizes = counts.groupBy(*keys).agg(expr("sum(copies) AS group_rows"))
    cumulative_counts = HotGroups(keys).with_preceding(
        counts, [column], below=("sum", "copies")
    )
    return (
        null_safe_join(cumulative_counts, broadcast(group_sizes), keys)
        .filter("group_rows - 2 * coalesce(below, 0) BETWEEN 0 AND 2 * copies")
        .groupBy(*keys, "group_rows")
        .agg(avg(column).alias("group_median"))
    )
