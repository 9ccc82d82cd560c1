"""Export the gold table to CSV with extra source columns, and read it back by header name."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    nullif,
)

from outturn.functions.periods import parse_date
from outturn.plans.bronze import SOURCE_KINDS, Delivery
from outturn.plans.gold import join_budget_expenses
from outturn.plans.projects import ProjectRegistry
from outturn.plans.silver import clean_budget, clean_expenses
from outturn.plans.star import STAR_INPUT_COLUMNS
from outturn.schemas import SchemaError
from outturn.sources.folder import list_files, read_chunks, compute_input_stats
from outturn.storage.csv_export import write_csv_columns
from outturn.storage.scratch import HIGH_COMPRESSION_CODEC, materialize

_GOLD_TYPES = {
    "department": "string",
    "category": "string",
    "budget_eur": "double",
    "project_id": "string",
    "country": "string",
    "date": "date",
    "amount_local": "double",
    "original_currency": "string",
    "rate": "double",
    "amount_eur": "double",
}

# Roughly the spreadsheet column limit. Exceeding it indicates files without a valid header.
_MAX_EXTRA_COLUMNS = 16_000


def export_gold_with_extras(
    delivery: Delivery, projects: ProjectRegistry, rates_df: DataFrame, path: str
) -> None:
    """Overwrite `path` with the delivery's gold and extra columns, ordered by column name.

    Extra columns that collide with a gold column are dropped. Those present in both sources are
    suffixed `_x` (budget) and `_y` (expenses).
    """
    gold_df = join_budget_expenses(
        clean_budget(delivery.rows("budget"), projects, ["extras"]),
        clean_expenses(delivery.rows("expenses"), projects, rates_df, ["extras"]),
    )
    columns = {name: col(name) for name in _GOLD_TYPES}
    budget_extras, expense_extras = (
        _get_extra_column_names(delivery, kind) - columns.keys()
        for kind in SOURCE_KINDS
    )
    for suffix, names in (("_x", budget_extras), ("_y", expense_extras)):
        for name in sorted(names):
            output_col = (
                name + suffix
                if name in budget_extras and name in expense_extras
                else name
            )
            while output_col in columns:
                output_col += suffix
            columns[output_col] = col(f"extras{suffix}")[name]
    write_csv_columns(gold_df, dict(sorted(columns.items())), path)


def read_gold_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read gold from a CSV file or directory, putting additional columns in the `extras` map.

    Each file is parsed using its own header; LF, CRLF and `*.gz` are supported. A malformed file,
    or one missing a column required by the star schema, fails immediately. An unparseable date or
    amount fails the job that evaluates it.
    """
    visible_df = list_files(spark, path).filter("path NOT RLIKE '/[_.][^/]*$'")
    files_df = visible_df.selectExpr("path", "size", "'gold' AS kind")
    chunks_df = read_chunks(
        files_df,
        {"gold": list(_GOLD_TYPES)},
        compute_input_stats(files_df),
        expr("size = 0"),
    )
    chunks_df = materialize(chunks_df, "gold_csv", codec=HIGH_COMPRESSION_CODEC)
    _validate_chunks(chunks_df, STAR_INPUT_COLUMNS)
    extras_expr = expr(
        "map_from_arrays(extra_names, coalesce(extras, array())) AS extras"
    )
    typed_cols = [
        _cast_or_fail(name, dtype).alias(name) for name, dtype in _GOLD_TYPES.items()
    ]
    return chunks_df.selectExpr("extra_names", "inline(rows)").select(
        *typed_cols, extras_expr
    )


def format_extras(map_col: str = "extras") -> Column:
    """Format a map's non-null entries as 'name=value|name=value', or null if there are none."""
    entries_expr = (
        f"transform(map_entries({map_col}), cell -> cell.key || '=' || cell.value)"
    )
    return expr(f"nullif(array_join({entries_expr}, '|'), '')")


def _get_extra_column_names(delivery: Delivery, kind: str) -> set[str]:
    extras_df = (
        delivery.column_usage(kind).filter("NOT is_expected").select("column_name")
    )
    names = {name for (name,) in extras_df.take(_MAX_EXTRA_COLUMNS + 1)}
    if len(names) > _MAX_EXTRA_COLUMNS:
        raise SchemaError(
            f"the {kind} files have over {_MAX_EXTRA_COLUMNS} different columns"
        )
    return names


def _validate_chunks(chunks_df: DataFrame, required_cols: Collection[str]) -> None:
    missing_cols = array_join(array_except(lit(list(required_cols)), "header"), ", ")
    missing_message = concat(
        lit("lacks required columns: "), nullif(missing_cols, lit(""))
    )
    first_error = (
        chunks_df.select("path", coalesce("error", missing_message).alias("fault"))
        .dropna()
        .first()
    )
    if first_error is not None:
        raise SchemaError(f"{first_error.path}: {first_error.fault}")


def _cast_or_fail(name: str, dtype: str) -> Column:
    if dtype == "date":
        return parse_date(name, strict=True)
    error_expr = f"raise_error(concat('not a number: ', {name}))"
    return expr(
        f"if({name} IS NULL, NULL, coalesce(try_cast({name} AS {dtype}), {error_expr}))"
    )
