"""Exchange rate and conversion queries, each runnable on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from outturn.operators.joins import lookup_join
from outturn.plans.books import Books
from outturn.rates import history
from outturn.rates.conversion import convert_and_explain, find_currencies_without_rate
from outturn.rates.responses import (
    get_latest_quotes,
    get_latest_rates,
    parse_response_rates,
)
from outturn.rates.routes import find_shortest_conversion_paths

_ENTRY_COLUMNS = ("project_id", "id", "date", "original_currency", "amount_local")


def rate_json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the EUR rate or error from each stored API response."""
    return parse_response_rates(Books(spark, data_dir).rate_responses)


def rate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest EUR rate per currency, or the error if it is unavailable."""
    return get_latest_rates(Books(spark, data_dir).rate_responses)


def latest_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate per currency pair, for reporting in currencies other than EUR."""
    return get_latest_quotes(Books(spark, data_dir).rate_responses)


def daily_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a forward-filled daily EUR rate series with the age of each rate."""
    return history.build_daily_rates(Books(spark, data_dir).rate_responses)


def rate_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of a week or more in which a currency has no valid EUR quote."""
    return history.find_quote_gaps(Books(spark, data_dir).rate_responses)


def pinned_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pinned rate with the latest valid quote and compute the revaluation impact."""
    sources = Books(spark, data_dir)
    return history.compute_rate_drift(sources.expenses(), sources.rate_responses)


def cross_rate_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each registry currency's EUR rate from its shortest conversion path, if any."""
    sources = Books(spark, data_dir)
    currencies = sources.projects.registry.select("currency").distinct()
    return lookup_join(
        currencies,
        find_shortest_conversion_paths(get_latest_quotes(sources.rate_responses)),
        ["currency"],
    )


def convert_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each expense to EUR at the pinned rates, with a status explaining any failure."""
    sources = Books(spark, data_dir)
    converted_df = convert_and_explain(
        sources.local_expenses("id"), sources.pinned_rates
    )
    return converted_df.select(*_ENTRY_COLUMNS, "amount_eur", "status")


def unmapped_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expense currencies that have no pinned rate, with their unconverted totals."""
    sources = Books(spark, data_dir)
    return find_currencies_without_rate(sources.local_expenses(), sources.pinned_rates)


def historical_rate_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each expense to EUR at the latest rate as of its month-end."""
    sources = Books(spark, data_dir)
    converted_df = history.convert_at_month_end(
        sources.local_expenses("id"), sources.rate_responses
    )
    return converted_df.select(*_ENTRY_COLUMNS, "rate", "rate_fetched_at", "amount_eur")
