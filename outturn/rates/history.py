"""Historical exchange rates and point-in-time conversion at each expense's month-end rate.

Responses are first deduplicated to one per currency and period, so window and join sizes are
bounded by the number of periods, regardless of how often the API was polled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lag,
    last_day,
    lead,
    when,
)

from outturn.functions.numbers import safe_ratio
from outturn.functions.periods import month_ends, utc_date
from outturn.operators.joins import lookup_join
from outturn.operators.rows import greatest_per_key
from outturn.operators.sizing import repartition_if_small
from outturn.rates.conversion import AMOUNT_EUR_EXPR, IS_REPORTING_CURRENCY
from outturn.rates.responses import RECENCY_COLUMNS, parse_response_rates
from outturn.storage.scratch import materialize


def build_daily_rates(responses: DataFrame) -> DataFrame:
    """Build a daily (UTC) rate series per currency, from its first quote to the last fetch date.

    Days without a quote are forward-filled. `age_days` is the age of the quote, and `day_ratio`
    is the ratio to the previous day's rate.
    """
    age_days_expr = "explode(sequence(0, datediff(held_through, period))) AS age_days"
    daily_df = _get_daily_quotes(responses).selectExpr("*", age_days_expr)
    return daily_df.selectExpr(
        "currency",
        "date_add(period, age_days) AS rate_date",
        "rate",
        "age_days",
        "if(age_days = 0, rate / previous_rate, 1D) AS day_ratio",
    )


def find_quote_gaps(responses: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least `min_days` in each currency's valid quotes, with the adjacent rates.

    Month-ends within a gap are converted at `rate_before`. `rate_after` indicates the potential
    error, and is null while the gap is still open.
    """
    gaps = _get_daily_quotes(responses).selectExpr(
        "currency",
        "date_add(period, 1) AS first_day",
        "held_through AS last_day",
        "datediff(held_through, period) AS day_count",
        "rate AS rate_before",
        "next_rate AS rate_after",
    )
    return gaps.filter(f"day_count >= {min_days}")


def compute_rate_drift(expenses: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare the pinned rate with the latest valid quote for each foreign currency in use."""
    currency_totals = (
        expenses.filter(f"NOT ({IS_REPORTING_CURRENCY})")
        .groupBy(expr("original_currency AS currency"))
        .agg(
            expr("coalesce(sum(amount_local), 0D) AS total_local"),
            expr("max(rate) AS pinned_rate"),
        )
    )
    market_rates = greatest_per_key(
        _get_valid_quotes(responses), ["currency"], RECENCY_COLUMNS
    ).selectExpr("currency", "rate AS market_rate", "fetched_at AS quoted_at")
    return currency_totals.join(market_rates, "currency", "left").select(
        "*",
        safe_ratio("market_rate", "pinned_rate").alias("market_ratio"),
        expr("total_local * (market_rate - pinned_rate) AS revaluation_eur"),
    )


def convert_at_month_end(expenses: DataFrame, responses: DataFrame) -> DataFrame:
    """Add `rate`, `rate_fetched_at` and `amount_eur` using the latest quote as of each row's date.

    The as-of join is implemented as an equi-join. Expenses are dated at month-end, so quotes are
    forward-filled to one row per month. Expenses dated after the last response use the last
    available month.
    """
    month_window = Window.partitionBy("currency").orderBy("period")
    last_month = last_day(_get_last_fetch_date(responses))
    next_quote_month = lead("period").over(month_window)
    monthly_rates = (
        _get_closing_quotes(responses, last_day(utc_date("fetched_at")))
        .withColumn("held_through", coalesce(date_sub(next_quote_month, 1), last_month))
        .select(
            expr("currency AS original_currency"),
            explode(month_ends("period", "held_through")).alias("rate_month"),
            "rate",
            expr("fetched_at AS rate_fetched_at"),
        )
        .filter(f"NOT ({IS_REPORTING_CURRENCY})")
    )
    rate_month = when(col("date") > last_month, last_month).otherwise(col("date"))
    keyed_df = expenses.withColumn("rate_month", rate_month)
    return (
        lookup_join(
            keyed_df,
            materialize(monthly_rates, "rates"),
            ["original_currency", "rate_month"],
        )
        .drop("rate_month")
        .withColumn("rate", expr(f"if({IS_REPORTING_CURRENCY}, 1D, rate)"))
        .selectExpr("*", AMOUNT_EUR_EXPR)
    )


def _get_daily_quotes(responses: DataFrame) -> DataFrame:
    """Return each daily closing quote with its previous rate, next rate and validity end date."""
    day_window = Window.partitionBy("currency").orderBy("period")
    day_before_next_quote = date_sub(lead("period").over(day_window), 1)
    return _get_closing_quotes(responses, utc_date("fetched_at")).withColumns(
        {
            "previous_rate": lag("rate").over(day_window),
            "next_rate": lead("rate").over(day_window),
            "held_through": coalesce(
                day_before_next_quote, _get_last_fetch_date(responses)
            ),
        }
    )


def _get_closing_quotes(responses: DataFrame, period: Column) -> DataFrame:
    """Return the latest valid quote per `currency` and `period`."""
    quotes = _get_valid_quotes(responses).withColumn("period", period)
    return greatest_per_key(quotes, ["currency", "period"], RECENCY_COLUMNS)


def _get_valid_quotes(responses: DataFrame) -> DataFrame:
    valid_df = parse_response_rates(
        repartition_if_small(responses, "response_id")
    ).filter("rate > 0")
    return valid_df.selectExpr("base_currency AS currency", *RECENCY_COLUMNS, "rate")


def _get_last_fetch_date(responses: DataFrame) -> Column:
    return responses.select(F.max(utc_date("fetched_at"))).scalar()
