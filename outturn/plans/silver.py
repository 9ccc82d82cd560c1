"""Silver layer: source rows with canonical project IDs, month-end dates and validated amounts.

Cleaning does not deduplicate. Duplicates, corrections and all budget versions are retained, and
an unparseable value becomes null without affecting other rows. Only rows of unregistered
projects are dropped.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from outturn.functions.numbers import finite, parse_decimal
from outturn.functions.periods import period_end
from outturn.plans.projects import ProjectRegistry
from outturn.rates.conversion import AMOUNT_EUR_EXPR, convert_to_eur
from outturn.schemas import require_columns
from outturn.storage.publishing import ParquetLayer

log = logging.getLogger(__name__)

_LINE_COLUMNS = ("project_id", "year", "month", "department", "category")


def clean_budget(
    df: DataFrame, projects: ProjectRegistry, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the silver budget. `keep_cols` lists source columns to retain, such as `version`."""
    require_columns(
        "the budget", df.columns, [*_LINE_COLUMNS, "budget_eur", *keep_cols]
    )
    return projects.resolve(df).select(
        "department",
        "category",
        finite("budget_eur").alias("budget_eur"),
        expr("canonical_id AS project_id"),
        "country",
        period_end().alias("date"),
        *keep_cols,
    )


def clean_local_expenses(
    df: DataFrame,
    projects: ProjectRegistry,
    keep_cols: Sequence[str] = (),
    keep_unknown: bool = False,
) -> DataFrame:
    """Build silver expenses in each project's registry currency, before EUR conversion.

    The source's `currency` and `amount_eur` are untrusted and ignored. With `keep_unknown`,
    rows of unregistered projects are retained with a null project and country.
    """
    columns = _build_ledger_columns(df, keep_cols)
    return projects.resolve(df, keep_unknown).select(*columns)


def clean_expenses(
    df: DataFrame,
    projects: ProjectRegistry,
    rates_df: DataFrame,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Build silver expenses as in `clean_local_expenses`, adding `rate` and `amount_eur`."""
    columns = _build_ledger_columns(df, keep_cols)
    return (
        projects.resolve(df, rates=rates_df)
        .select(*columns, "rate")
        .selectExpr("*", AMOUNT_EUR_EXPR)
    )


def handle_expense_nulls(expenses_df: DataFrame) -> DataFrame:
    """Drop undated rows and fill null EUR amounts with 0, for tools that cannot handle nulls."""
    return (
        expenses_df.dropna(subset="date")
        .fillna(0.0, subset="amount_eur")
        .select(
            "date",
            "department",
            "category",
            "amount_local",
            "amount_eur",
            "project_id",
            "country",
        )
    )


def store_layer(silver: DataFrame, table: ParquetLayer) -> DataFrame:
    """Overwrite a silver table, warn if any period is invalid, and return the stored data."""
    table.replace(silver)
    stored_df = table.read()
    if not stored_df.filter("date IS NULL").isEmpty():
        log.warning(
            "%s holds rows with an invalid period; their date is null", table.path
        )
    return stored_df


def revalue_layer(table: ParquetLayer, rates_df: DataFrame) -> None:
    """Recompute the EUR amounts of stored silver expenses at new rates, without re-ingesting.

    Previous rates are not retained. The old table stays readable until the new one is complete.
    """
    table.replace(convert_to_eur(table.read(), rates_df))


def _build_ledger_columns(
    df: DataFrame, keep_cols: Sequence[str]
) -> list[Column | str]:
    dtypes = dict(df.dtypes)
    require_columns("the ledger", dtypes, [*_LINE_COLUMNS, "amount_local", *keep_cols])
    parse_amount = parse_decimal if dtypes["amount_local"] == "string" else finite
    return [
        "department",
        "category",
        parse_amount("amount_local").alias("amount_local"),
        expr("canonical_id AS project_id"),
        "country",
        "original_currency",
        period_end().alias("date"),
        *keep_cols,
    ]
