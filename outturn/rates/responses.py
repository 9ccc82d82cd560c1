"""Parse stored responses from the exchange rate API.

A successful response is ``{"result": "success", "conversion_rates": {"EUR": 0.0083, ...}}``, in
target units per base unit. An error is ``{"result": "error", "error-type": "invalid-key"}``. The
payload may also be null, truncated, or an HTML page from a gateway.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit

from outturn.fiscal import REPORTING_CURRENCY
from outturn.functions.json_values import (
    json_entries,
    json_member,
    json_number,
    json_text,
    with_json_object,
)
from outturn.functions.periods import arrival_sort_key
from outturn.operators.rows import greatest_per_key
from outturn.operators.sizing import repartition_if_small

# Orders responses from oldest to latest. The ID breaks ties, as retries may share a timestamp.
RECENCY_COLUMNS = ("fetched_at", "response_id")

_RESPONSE_COLUMNS = ("response_id", "base_currency", "fetched_at")
_PAYLOAD_FIELDS = {
    "result": "result",
    "error_type": "error-type",
    "rates": "conversion_rates",
}


def parse_response_rates(
    responses: DataFrame, target_currency: str = REPORTING_CURRENCY
) -> DataFrame:
    """Parse each response into either a `rate` to `target_currency` or an `error`."""
    parsed_df = with_json_object(responses, "payload", "answer", _PAYLOAD_FIELDS)
    extracted_df = parsed_df.withColumn(
        "entry", expr(json_member("answer.rates", target_currency))
    ).select(
        *_RESPONSE_COLUMNS,
        "payload",
        "answer",
        json_text("answer.result").alias("result"),
        json_text("answer.error_type").alias("error_type"),
        json_number("entry").alias("quoted"),
    )
    return extracted_df.selectExpr(
        *_RESPONSE_COLUMNS,
        "CASE WHEN result = 'success' THEN quoted END AS rate",
        """CASE WHEN payload IS NULL THEN 'no-response'
                WHEN answer IS NULL THEN 'malformed-json'
                WHEN result IS DISTINCT FROM 'success' THEN coalesce(error_type, 'Unknown error')
                WHEN quoted IS NULL THEN 'missing-target' END AS error""",
    )


def get_latest_rates(
    responses: DataFrame, target_currency: str = REPORTING_CURRENCY
) -> DataFrame:
    """Return the `rate` or `error` from the latest response for each `currency`.

    The rate of `target_currency` is always 1. A failed response does not fall back to an older
    rate, because the snapshot reflects the API's most recent result.
    """
    foreign_responses = responses.filter(col("base_currency") != target_currency)
    latest_df = parse_response_rates(
        greatest_per_key(foreign_responses, ["base_currency"], RECENCY_COLUMNS),
        target_currency,
    )
    identity_df = responses.sparkSession.sql(
        "SELECT :target AS currency, 1D AS rate, string(NULL) AS error",
        args={"target": target_currency},
    )
    rates = latest_df.selectExpr(
        "base_currency AS currency", "rate", "error"
    ).unionByName(identity_df)
    return rates.select(
        "currency", lit(target_currency).alias("target_currency"), "rate", "error"
    )


def get_latest_quotes(responses: DataFrame) -> DataFrame:
    """Return the latest `rate` and the quote count for each currency pair.

    Non-numeric and non-positive rates are skipped without discarding the rest of the response.
    """
    quotes = (
        with_json_object(
            repartition_if_small(responses, "response_id"),
            "payload",
            "answer",
            _PAYLOAD_FIELDS,
        )
        .filter(json_text("answer.result") == "success")
        .withColumn("recency", arrival_sort_key(*RECENCY_COLUMNS))
        .select(
            "*", inline(json_entries("answer.rates")).alias("target_currency", "quoted")
        )
        .withColumn("rate", json_number("quoted"))
        .withColumn("recency", expr("if(rate > 0, recency, NULL)"))
    )
    latest_quotes = quotes.groupBy("base_currency", "target_currency").agg(
        expr("max_by(rate, recency) AS rate"),
        expr("max_by(fetched_at, recency) AS fetched_at"),
        expr("count(recency) AS quote_count"),
    )
    return latest_quotes.filter("quote_count > 0")
