"""Star schema for reporting tools: a date dimension, four label dimensions and a fact table.

Surrogate keys are dense and depend only on the dimension members, so they are deterministic
regardless of row order. Keys change when the members do, so the fact table and dimensions are
published together. Use `outturn.loads.dimensions` for keys that are stable across loads.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from outturn.functions.dates import date_attribute, date_columns
from outturn.operators.joins import lookup_join
from outturn.operators.ordering import with_row_number
from outturn.operators.sizing import measured
from outturn.storage.scratch import HIGH_COMPRESSION_CODEC, materialize


class Dimension(NamedTuple):
    """A label dimension's name, member column and surrogate key column."""

    name: str
    column: str
    key: str


DEPARTMENT = Dimension("department", "department", "department_id")
COUNTRY = Dimension("country", "country", "country_id")
CATEGORY = Dimension("category", "category", "category_id")
PROJECT = Dimension("project", "project_id", "project_id_numeric")
LABEL_DIMENSIONS = (DEPARTMENT, COUNTRY, CATEGORY, PROJECT)

# Gold columns required to build the star schema, and the fact table's output columns.
STAR_INPUT_COLUMNS = (
    "date",
    *(dim.column for dim in LABEL_DIMENSIONS),
    "budget_eur",
    "amount_eur",
)
FACT_COLUMNS = (
    "date_id",
    *(dim.key for dim in LABEL_DIMENSIONS),
    "budget_eur",
    "amount_eur",
)

_DATE_LABEL_DIMENSION = Dimension("date", "string(date)", "date_id")


def build_date_dimension(df: DataFrame) -> DataFrame:
    """Build one row of calendar attributes per date in `df`. Months without data are omitted.

    The number of distinct dates is bounded, so the result is coalesced into one sorted partition
    and exported as a single file.
    """
    dates_df = (
        df.select("date").dropna().distinct().coalesce(1).sortWithinPartitions("date")
    )
    return dates_df.select(
        date_columns(
            "date",
            date_id="day_key",
            date="date",
            year="year",
            month="month",
            day="day",
            year_id="year",
            month_id="month_key",
            month_name="month_name",
            day_name="day_name",
            quarter="quarter",
            is_weekend="is_weekend",
        )
    )


def labels(
    df: DataFrame,
    dimensions: Sequence[Dimension] = LABEL_DIMENSIONS,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot label columns to (`dimension`, `member`) rows, so one pass covers all dimensions."""
    stack_args = ", ".join(f"'{dim.name}', {dim.column}" for dim in dimensions)
    return df.selectExpr(
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, member)", *keep_cols
    )


def assign_surrogate_keys(members_df: DataFrame) -> DataFrame:
    """Add `member_id` to distinct members, from 1 per dimension in code point order, nulls last."""
    return with_row_number(
        members_df, ["dimension"], [asc_nulls_last("member")], "member_id"
    )


def build_dimension_members(
    df: DataFrame, dimensions: Sequence[Dimension] = LABEL_DIMENSIONS
) -> DataFrame:
    """Return distinct members with surrogate keys in long format. Null counts as a member."""
    return assign_surrogate_keys(labels(df, dimensions).distinct())


def build_members_by_first_appearance(
    df: DataFrame, dimensions: Sequence[Dimension], order_col: str
) -> DataFrame:
    """Build long-format (key, name) dimensions, numbered by each member's minimum `order_col`.

    Ties are broken by member name.
    """
    first_seen_df = (
        labels(df, dimensions, [order_col])
        .groupBy("dimension", "member")
        .agg(F.min(order_col).alias("first_seen"))
    )
    sort_keys = [asc_nulls_last("first_seen"), asc_nulls_last("member")]
    numbered_df = with_row_number(first_seen_df, ["dimension"], sort_keys, "member_key")
    return numbered_df.selectExpr("dimension", "member_key", "member AS member_name")


def build_label_dimension(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Extract one table, such as (country, country_id), from `build_dimension_members` output."""
    dimension_df = members_df.filter(f"dimension = '{dimension.name}'")
    return dimension_df.selectExpr(
        f"member AS {dimension.column}", f"member_id AS {dimension.key}"
    )


def with_dimension_keys(gold_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Add the five dimension keys to gold. The date key is computed and needs no join."""
    keyed_df = gold_df.withColumn("date_id", date_attribute("date", "day_key"))
    for dim in LABEL_DIMENSIONS:
        keyed_df = lookup_join(
            keyed_df, measured(build_label_dimension(members_df, dim)), [dim.column]
        )
    return keyed_df


def build_star_schema(
    gold_df: DataFrame, carry: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return gold, the five dimensions and the fact table, keyed by table name.

    `carry` lists extra columns to include in the fact table. Gold and its dimension members are
    each materialized once, which keeps all seven tables consistent and guarantees referential
    integrity.
    """
    gold_df = materialize(gold_df, "gold", codec=HIGH_COMPRESSION_CODEC)
    members_df = materialize(
        build_dimension_members(gold_df, [*LABEL_DIMENSIONS, _DATE_LABEL_DIMENSION]),
        "members",
    )
    dates_df = members_df.filter("dimension = 'date'").selectExpr(
        "try_cast(member AS date) AS date"
    )
    fact_df = with_dimension_keys(gold_df, members_df).select(*FACT_COLUMNS, *carry)
    return {
        "gold_df": gold_df,
        "dim_date": build_date_dimension(dates_df),
        **{
            f"dim_{dim.name}": build_label_dimension(members_df, dim)
            for dim in LABEL_DIMENSIONS
        },
        "fact_expenses": fact_df,
    }
