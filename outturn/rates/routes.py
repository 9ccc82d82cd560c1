"""Derive cross rates for currencies that have no direct quote to the target currency."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from outturn.fiscal import REPORTING_CURRENCY
from outturn.functions.numbers import finite
from outturn.operators.joins import lookup_join
from outturn.operators.rows import union_tables
from outturn.storage.scratch import materialize


def find_shortest_conversion_paths(
    quotes: DataFrame, target_currency: str = REPORTING_CURRENCY
) -> DataFrame:
    """Return `hops`, `next_currency` and `rate` for each currency with a path to the target.

    Runs a breadth-first search from `target_currency`, with one job per hop and no depth limit.
    The shortest path is preferred because each hop adds a spread; ties are broken by the lowest
    `next_currency`. Quotes are never inverted.
    """
    edges = materialize(
        quotes.selectExpr(
            "base_currency AS currency",
            "target_currency AS next_currency",
            "rate AS step_rate",
        ),
        "quotes",
    )
    root_df = quotes.sparkSession.range(1, numPartitions=1).select(
        lit(target_currency).alias("currency")
    )
    levels = [
        root_df.selectExpr(
            "*", "0 AS hops", "string(NULL) AS next_currency", "1D AS rate"
        )
    ]
    for hops in count(1):
        frontier = levels[-1].selectExpr(
            "currency AS next_currency", "rate AS next_rate"
        )
        unvisited_edges = lookup_join(
            edges, union_tables(levels).select("currency"), ["currency"], "left_anti"
        )
        next_level = (
            lookup_join(unvisited_edges, frontier, ["next_currency"], "inner")
            .groupBy("currency")
            .agg(
                expr(f"{hops} AS hops"),
                expr("min(next_currency) AS next_currency"),
                expr("min_by(step_rate * next_rate, next_currency) AS rate"),
            )
        )
        next_level = materialize(next_level, "routes")
        if next_level.isEmpty():
            return union_tables(levels)
        levels.append(next_level)


def fill_missing_rates(rates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Fill missing or invalid `rates` from each currency's shortest conversion path, if any."""
    existing_rates = rates.select("currency", finite("rate").alias("given"))
    joined_df = existing_rates.join(
        find_shortest_conversion_paths(quotes), "currency", "full"
    )
    return materialize(
        joined_df.selectExpr("currency", "coalesce(given, rate) AS rate"), "rates"
    )
