"""Track the latest valid rate per currency from responses that may arrive out of order.

A failure counter is not enough: when a valid response arrives late, the job needs to know which
failures came after it. It therefore stores the latest valid response and all subsequent failures
as table rows. Older responses are compacted into a count.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from outturn.loads.upsert import merge_load, upsert
from outturn.operators.joins import lookup_join
from outturn.operators.sizing import measured
from outturn.rates.responses import RECENCY_COLUMNS, parse_response_rates
from outturn.storage.scratch import materialize
from outturn.streaming.runtime import StreamJob


def track_latest_rates(job: StreamJob, responses: DataFrame) -> StreamingQuery:
    """Maintain the `latest_rates` table with `response_count` and `failures_since` per currency."""
    stream_df = parse_response_rates(responses).selectExpr(
        "base_currency AS currency",
        f"struct({', '.join(RECENCY_COLUMNS)}, if(rate > 0, rate, NULL) AS rate) AS response",
        "1L AS stands_for",
    )
    state_table = job.table("relevant_responses")
    rates_table = job.table("latest_rates")
    state_table.create_if_missing(stream_df.schema)
    rates_table.create_if_missing(_summarize_responses(state_table.read([])).schema)

    def process_batch(batch_df: DataFrame, load: str) -> None:
        batch_df = materialize(batch_df, "responses")
        merge_load(state_table, load, batch_df, _compact_responses)
        batch_currencies = measured(batch_df.select("currency").distinct())
        changed_df = lookup_join(
            state_table.read(), batch_currencies, ["currency"], "left_semi"
        )
        upsert(
            rates_table,
            load,
            _summarize_responses(changed_df),
            ["currency"],
            ["response_count"],
        )

    return job.for_each_batch(stream_df, process_batch)


def _compact_responses(responses: DataFrame) -> DataFrame:
    """Merge responses older than each currency's latest valid one into that row's count."""
    latest_valid_df = (
        responses.filter("response.rate IS NOT NULL")
        .groupBy("currency")
        .agg(expr("max(response) AS newest_good"))
    )
    return (
        lookup_join(responses, measured(latest_valid_df), ["currency"])
        .groupBy("currency", expr("greatest(response, newest_good) AS response"))
        .agg(expr("sum(stands_for) AS stands_for"))
    )


def _summarize_responses(compacted_df: DataFrame) -> DataFrame:
    return compacted_df.groupBy("currency").agg(
        expr("max(response.rate) AS rate"),
        expr("max(nvl2(response.rate, response.fetched_at, NULL)) AS rate_fetched_at"),
        expr("sum(stands_for) AS response_count"),
        expr("count_if(response.rate IS NULL) AS failures_since"),
    )
