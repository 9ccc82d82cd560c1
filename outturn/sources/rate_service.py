"""Client for the exchange-rate service. Responses are stored raw; `outturn.rates` parses them."""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from outturn.session import register_pickle_by_value
from outturn.storage.scratch import materialize

PLACEHOLDER = "{currency}"


def fetch_responses(
    currencies_df: DataFrame, url: str, max_connections: int = 4, timeout: float = 30
) -> DataFrame:
    """Fetch one `rate_responses` row per distinct `currency`, substituting `{currency}` in `url`.

    Executors make at most `max_connections` concurrent requests. Responses are materialized
    eagerly, so reusing the result does not repeat the requests. The URL may contain an API key
    and is never stored.
    """
    if PLACEHOLDER not in url:
        raise ValueError(f"the rate service's address must contain {PLACEHOLDER}")
    register_pickle_by_value()
    requests_df = (
        currencies_df.select("currency")
        .distinct()
        .repartition(max_connections, "currency")
    )
    responses_df = requests_df.mapInArrow(
        partial(_fetch_response_batches, url=url, timeout=timeout),
        "base_currency string, fetched_at timestamp, payload string",
    )
    keyed_df = responses_df.selectExpr(
        "xxhash64(base_currency, fetched_at) AS response_id", "*"
    )
    return materialize(keyed_df, "responses")


def fetch_payload(url: str, timeout: float) -> str | None:
    """Return the response body, or None if no response was received.

    HTTP error bodies are returned too, since they explain the failure.
    """
    try:
        try:
            response = urlopen(url, timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None


def _fetch_response_batches(
    batches: Iterable[pa.RecordBatch], url: str, timeout: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for currency in batch["currency"].to_pylist():
            payload = fetch_payload(
                url.replace(PLACEHOLDER, quote(currency, safe="")), timeout
            )
            yield pa.record_batch(
                {
                    "base_currency": [currency],
                    "fetched_at": [datetime.now(UTC)],
                    "payload": pa.array([payload], pa.string()),
                }
            )
