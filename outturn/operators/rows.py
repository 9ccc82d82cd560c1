"""Helpers to union tables, deduplicate rows and find runs of consecutive months."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from outturn.functions.periods import month_index


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_tagged(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with `union_tables`, adding each one's name in a leading `tag_col`."""
    return union_tables(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `precedence` values (nulls lowest).

    The remaining columns break ties, so the result does not depend on row order. Using an
    aggregate allows partial aggregation before the shuffle, however many duplicates a key has.
    """
    columns = rows.columns
    tiebreak_cols = [
        name for name in columns if name not in keys and name not in precedence
    ]
    max_struct = expr(
        f"max(struct({', '.join([*precedence, *tiebreak_cols])})) AS _winner"
    )
    deduped_df = rows.groupBy(*keys).agg(max_struct)
    return deduped_df.selectExpr(
        *[name if name in keys else f"_winner.{name}" for name in columns]
    )


def find_month_runs(
    monthly_df: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Find maximal runs of consecutive months per key (gaps and islands).

    Returns `first_date`, `last_date`, `month_count` and `measures` for each run. `monthly_df` must
    have one row per key and `date`, so window size is bounded by the number of months.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("date"))
    return (
        monthly_df.withColumn("_run", month_index("date") - row_number)
        .groupBy(*keys, "_run")
        .agg(
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("int(count(*)) AS month_count"),
            *measures,
        )
        .drop("_run")
    )
