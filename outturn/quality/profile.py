"""Data profiling: column statistics and head/tail previews."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    desc_nulls_first,
    explode,
    expr,
    get,
    lit,
    row_number,
)

from outturn.operators.joins import lookup_join
from outturn.operators.rows import union_tables, stack_tagged
from outturn.plans.gold import LINE_KEYS
from outturn.session import run_concurrently


def count_nulls(df: DataFrame) -> DataFrame:
    """Compute `null_count` per column in one pass that shuffles a single row per task."""
    counts_df = df.selectExpr(
        *[f"count_if(`{name}` IS NULL) AS `{name}`" for name in df.columns]
    )
    return counts_df.unpivot([], None, "column_name", "null_count")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's data type, row count, null counts and exact `distinct_count`."""
    return _compute_weighted_profiles(df, df.dtypes, {table_name: "1L"})


def profile_layers(budget_df: DataFrame, expenses_df: DataFrame) -> DataFrame:
    """Profile the columns of both silver tables and gold, without computing the gold join.

    A silver row appears in gold once per matching row on the other side of the join. Weighting
    each row by its match count therefore gives the gold statistics in the same pass.
    """

    def profile_side(name: str, df: DataFrame, other_df: DataFrame) -> DataFrame:
        match_counts_df = other_df.groupBy(*LINE_KEYS).agg(expr("count(*) AS partners"))
        weighted_df = lookup_join(df, match_counts_df, LINE_KEYS)
        return _compute_weighted_profiles(
            weighted_df, df.dtypes, {name: "1L", "gold": "partners"}
        )

    expenses_profile_df = profile_side("silver_expenses", expenses_df, budget_df)
    is_duplicate_key_col = f"table_name = 'gold' AND column_name IN {LINE_KEYS}"
    return profile_side("silver_budget", budget_df, expenses_df).unionByName(
        expenses_profile_df.filter(f"NOT ({is_duplicate_key_col})")
    )


def get_head_and_tail(
    dfs: Sequence[DataFrame], order_by: Sequence[str], num_rows: int = 5
) -> DataFrame:
    """Return a table's first and last `num_rows` rows, tagged with `edge` and `row_position`.

    The table is the concatenation of `dfs`, each sorted ascending by `order_by` with nulls last.
    Only inputs that overlap the head or tail are searched, and each task keeps only its top N rows.
    """
    row_counts = run_concurrently(dfs[0].sparkSession, [df.count for df in dfs])

    def take_top_n(step: int, sort_fn: Callable[[str], Column]) -> DataFrame:
        offsets = accumulate(row_counts[::step], initial=0)
        candidates_df = union_tables(
            df.withColumn("_passed", lit(offset))
            for df, offset in zip(dfs[::step], offsets, strict=False)
            if offset < num_rows
        )
        sort_keys = ["_passed", *map(sort_fn, order_by)]
        row_num = (
            row_number()
            .over(Window.orderBy(*sort_keys))
            .cast("bigint")
            .alias("row_position")
        )
        return (
            candidates_df.orderBy(*sort_keys)
            .limit(num_rows)
            .select(row_num, *dfs[0].columns)
        )

    absolute_position = expr(f"{sum(row_counts) + 1} - row_position")
    tail_df = take_top_n(-1, desc_nulls_first).withColumn(
        "row_position", absolute_position
    )
    return stack_tagged(
        "edge", {"head": take_top_n(1, asc_nulls_last), "tail": tail_df}
    )


def _compute_weighted_profiles(
    df: DataFrame, columns: Sequence[tuple[str, str]], weights: Mapping[str, str]
) -> DataFrame:
    """Profile `columns` once for each table in `weights`.

    `weights` maps each table name to a SQL expression for how many times a row occurs in it.
    """
    # Unpivot into one value column per data type, so values are compared without a cast to string.
    distinct_types = dict.fromkeys(dtype for _, dtype in columns)
    value_cols = [f"value_{i}" for i in range(len(distinct_types))]
    stack_rows = [
        ", ".join(
            [
                str(position),
                *[
                    f"`{name}`" if col_type == dtype else "NULL"
                    for dtype in distinct_types
                ],
            ]
        )
        for position, (name, col_type) in enumerate(columns)
    ]
    stack_expr = f"stack({len(columns)}, {', '.join(stack_rows)}) AS (position, {', '.join(value_cols)})"
    map_args = ", ".join(
        f"'{table}', sum({weight})" for table, weight in weights.items()
    )
    value_counts_df = (
        df.selectExpr("*", stack_expr)
        .groupBy("position", *value_cols)
        .agg(expr(f"map({map_args}) AS per_table"))
        .selectExpr(
            "position",
            f"{' OR '.join(f'{value_col} IS NOT NULL' for value_col in value_cols)} AS is_filled",
            "explode(per_table) AS (table_name, copies)",
        )
    )
    placeholders_df = df.sparkSession.range(len(columns), numPartitions=1).select(
        expr("int(id) AS position"), explode(lit(list(weights))).alias("table_name")
    )
    column_names, data_types = (
        lit(list(values)) for values in zip(*columns, strict=True)
    )
    return (
        union_tables([value_counts_df, placeholders_df])
        .groupBy("table_name", "position")
        .agg(
            get(column_names, "position").alias("column_name"),
            get(data_types, "position").alias("data_type"),
            expr("coalesce(sum(copies), 0) AS row_count"),
            expr("coalesce(sum(copies) FILTER (WHERE is_filled), 0) AS non_null_count"),
            expr("coalesce(sum(copies) FILTER (WHERE NOT is_filled), 0) AS null_count"),
            expr("count(copies) FILTER (WHERE is_filled) AS distinct_count"),
        )
        .drop("position")
    )
