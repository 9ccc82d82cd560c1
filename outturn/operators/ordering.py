"""Skew-aware ranking and running aggregates.

A window function sorts each group in a single task, which works for non-skewed groups. Hot groups
are instead range-partitioned by (group, order) into evenly sized slices, so each spans many slices.
The window runs per slice and is combined with the totals of the group's preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, spark_partition_id

from outturn.operators.joins import lookup_join, null_safe_join
from outturn.operators.sizing import measured
from outturn.operators.skew import split_hot_groups
from outturn.storage.scratch import materialize

Order = Sequence[Column | str]

# An aggregate function ('sum', 'min' or 'max') and the SQL expression to aggregate.
Measure = tuple[str, str]

# SQL templates that merge two partial aggregates. Null means "no rows".
_COMBINE_SQL = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class Groups:
    """Running aggregates for groups that each fit in a single task."""

    keys: Sequence[str]

    def with_preceding(
        self, rows: DataFrame, order: Order, **measures: Measure
    ) -> DataFrame:
        """Add each measure, aggregated over the group's preceding rows (null for the first row)."""
        window = Window.partitionBy(*self.keys).orderBy(*order)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns(
            {
                name: F.expr(f"{agg}({expr})").over(preceding)
                for name, (agg, expr) in measures.items()
            }
        )


class HotGroups(Groups):
    """Running aggregates for skewed groups that must be split across partitions."""

    def with_preceding(
        self, rows: DataFrame, order: Order, **measures: Measure
    ) -> DataFrame:
        sliced_df = self._slice(rows, order, measures)
        windowed_df = Groups([*self.keys, "_slice"]).with_preceding(
            sliced_df, order, **measures
        )
        combine_exprs = [
            f"{_COMBINE_SQL[agg].format(f'_carried_{name}', name)} AS {name}"
            for name, (agg, _) in measures.items()
        ]
        return windowed_df.selectExpr(*rows.columns, *combine_exprs)

    def _slice(
        self, rows: DataFrame, order: Order, measures: Mapping[str, Measure]
    ) -> DataFrame:
        """Add `_slice` and `_carried_<measure>`, the aggregate of the group's preceding slices."""
        # Range boundaries are sampled, so materialize the slices before reading them twice.
        partitioned_df = rows.repartitionByRange(*self.keys, *order)
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", spark_partition_id()), "slices"
        )
        totals_df = sliced_df.groupBy(*self.keys, "_slice").agg(
            *[
                F.expr(f"{agg}({expr}) AS _total_{name}")
                for name, (agg, expr) in measures.items()
            ]
        )
        prefix_measures = {
            f"_carried_{name}": (agg, f"_total_{name}")
            for name, (agg, _) in measures.items()
        }
        prefix_df = (
            Groups(self.keys)
            .with_preceding(
                totals_df,
                ["_slice"],
                _previous_slice=("max", "_slice"),
                **prefix_measures,
            )
            .filter("_previous_slice IS NOT NULL")
        )
        # Only a slice's first group can start earlier, so at most one row per slice is broadcast.
        return null_safe_join(
            sliced_df, broadcast(prefix_df), [*self.keys, "_slice"], "left"
        )


def apply_to_groups(
    rows: DataFrame, keys: Sequence[str], func: Callable[[DataFrame, Groups], DataFrame]
) -> DataFrame:
    """Apply `func` to non-skewed groups (with `Groups`) and hot groups (with `HotGroups`).

    Intended for multi-step transformations: non-skewed groups are shuffled once for all steps.
    `rows` is evaluated more than once, so pass expensive inputs through `measured` first.
    """
    regular_df, hot_df = split_hot_groups(rows, keys)
    result_df = func(regular_df.repartition(*keys), Groups(keys))
    return (
        result_df
        if hot_df is None
        else result_df.unionByName(func(hot_df, HotGroups(keys)))
    )


def with_preceding(
    rows: DataFrame, keys: Sequence[str], order: Order, **measures: Measure
) -> DataFrame:
    """Add each measure, aggregated over the group's preceding rows (null for the first row).

    For example, `spent_before=("sum", "amount_eur")`. `order` must be unique within a group.
    """
    return apply_to_groups(
        measured(rows),
        keys,
        lambda df, groups: groups.with_preceding(df, order, **measures),
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group as `output_col`. `order` must be unique within a group."""
    counted_df = with_preceding(rows, keys, order, _before=("sum", "1"))
    return counted_df.selectExpr(
        *rows.columns, f"coalesce(_before, 0) + 1 AS {output_col}"
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the rank within each group by descending `value_col`, with gaps after ties.

    Only distinct values are sorted, so any number of rows may tie. `rows` is evaluated twice and
    computed floats may differ between evaluations, so materialize such inputs first.
    """
    value_counts_df = rows.groupBy(*keys, value_col).agg(F.expr("count(*) AS _tied"))
    cumulative_df = with_preceding(
        value_counts_df, keys, [desc(value_col)], _above=("sum", "_tied")
    )
    ranks_df = cumulative_df.selectExpr(
        *keys, value_col, f"coalesce(_above, 0) + 1 AS {output_col}"
    )
    return lookup_join(rows, ranks_df, [*keys, value_col], salted=True)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int, output_col: str
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `output_col`.

    For a `limit` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies it in each
    input task before the shuffle, so a large group never ends up in a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(output_col, row_number).filter(f"{output_col} <= {limit}")
