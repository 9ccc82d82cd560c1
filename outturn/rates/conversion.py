"""Convert local amounts using a lookup table with one `rate` per `currency`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from outturn.fiscal import REPORTING_CURRENCY
from outturn.functions.numbers import finite
from outturn.operators.joins import lookup_join
from outturn.operators.sizing import measured

IS_REPORTING_CURRENCY = f"original_currency = '{REPORTING_CURRENCY}'"
AMOUNT_EUR_EXPR = "amount_local * rate AS amount_eur"


def with_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Look up each row's `original_currency` and add `rate` and `rate_status`.

    The status is 'identity' for the reporting currency, whose rate is 1 regardless of `rates`;
    'unknown_currency' if the currency is not in `rates`; 'missing_rate' if it is listed without a
    valid rate; and 'converted' otherwise.
    """
    rate_lookup = measured(rates).select(
        expr("currency AS original_currency"),
        finite("rate").alias("rate"),
        expr("'missing_rate' AS rate_status"),
    )
    status_expr = f"""CASE WHEN {IS_REPORTING_CURRENCY} THEN 'identity'
                      WHEN rate IS NOT NULL THEN 'converted'
                      ELSE coalesce(rate_status, 'unknown_currency') END"""
    return lookup_join(df, rate_lookup, ["original_currency"]).withColumns(
        {
            "rate": expr(f"if({IS_REPORTING_CURRENCY}, 1D, rate)"),
            "rate_status": expr(status_expr),
        }
    )


def convert_to_eur(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `rate` and an unrounded `amount_eur`, overwriting any previous conversion.

    Rows without a rate are kept with a null amount, so they are not mistaken for zero spending.
    """
    with_rate_df = with_rate(df.drop("rate", "amount_eur"), rates).drop("rate_status")
    return with_rate_df.selectExpr("*", AMOUNT_EUR_EXPR)


def convert_and_explain(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert like `convert_to_eur` and add `status`: 'missing_amount' or the `rate_status`."""
    converted_df = with_rate(df.drop("rate", "amount_eur"), rates).selectExpr(
        "*",
        AMOUNT_EUR_EXPR,
        "if(amount_local IS NULL, 'missing_amount', rate_status) AS status",
    )
    return converted_df.drop("rate_status")


def find_currencies_without_rate(expenses: DataFrame, rates: DataFrame) -> DataFrame:
    """Return expense currencies that have no rate, with the reason and the unconverted total."""
    return (
        with_rate(expenses, rates)
        .filter("rate IS NULL")
        .groupBy("original_currency", expr("rate_status AS reason"))
        .agg(
            expr("count(DISTINCT project_id) AS project_count"),
            expr("count(*) AS row_count"),
            expr("coalesce(sum(amount_local), 0D) AS total_local"),
        )
    )
