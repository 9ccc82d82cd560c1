"""Ledger volume statistics and audit sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from outturn.operators.grouping import aggregate_fine_groups
from outturn.operators.joins import null_safe_join
from outturn.operators.ordering import first_per_group

# 2**14 registers give a standard error of 0.8% and near-exact counts for small groups.
_HLL_LG_CONFIG_K = 14

# The rank error of each quantile is at most 1/2000 of the group size.
_QUANTILE_ACCURACY = 2000


def estimate_distinct_counts(expenses: DataFrame) -> DataFrame:
    """Estimate distinct projects and entries (project and `id`) by month, by country and overall.

    HyperLogLog sketches are built once per country and month, then merged for the totals, so a
    project active in several months is counted only once.
    """
    entry_hash_expr = "nvl2(id, xxhash64(project_id, id), NULL)"
    monthly_sketches = (
        expenses.filter("date IS NOT NULL")
        .groupBy("country", "date")
        .agg(
            expr("count(*) AS row_count"),
            expr(
                f"hll_sketch_agg(xxhash64(project_id), {_HLL_LG_CONFIG_K}) AS projects"
            ),
            expr(f"hll_sketch_agg({entry_hash_expr}, {_HLL_LG_CONFIG_K}) AS entries"),
        )
    )
    rollup_df = monthly_sketches.rollup("country", "date").agg(
        expr("2 - bit_count(grouping_id()) AS depth"),
        expr("sum(row_count) AS row_count"),
        expr("hll_sketch_estimate(hll_union_agg(projects)) AS approx_projects"),
        expr("hll_sketch_estimate(hll_union_agg(entries)) AS approx_entries"),
    )
    return rollup_df.selectExpr("depth", "* EXCEPT (depth)")


def estimate_amount_quantiles(expenses: DataFrame) -> DataFrame:
    """Return exact min/max and approximate p50, p90 and p99 amounts per country and department."""
    quantiles_expr = (
        f"percentile_approx(amount_eur, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        expenses.groupBy("country", "department")
        .agg(
            expr("count(amount_eur) AS row_count"),
            expr("min(amount_eur) AS min_eur"),
            expr(f"{quantiles_expr}[0] AS p50_eur"),
            expr(f"{quantiles_expr}[1] AS p90_eur"),
            expr(f"{quantiles_expr}[2] AS p99_eur"),
            expr("max(amount_eur) AS max_eur"),
        )
        .filter("row_count > 0")
    )


def find_frequent_keys(
    df: DataFrame, keys: list[str], min_share: float = 0.005
) -> DataFrame:
    """Return keys that occur in more than `min_share` of the rows, with their exact `row_count`."""
    key_counts = df.groupBy(*keys).agg(expr("count(*) AS row_count"))
    return key_counts.filter(
        col("row_count") > df.selectExpr(f"count(*) * {min_share}").scalar()
    )


def sample_entries(
    expenses: DataFrame, samples_per_country: int = 100, seed: int = 0
) -> DataFrame:
    """Sample entries uniformly within each country, with a `weight` for extrapolating findings.

    Entries are ranked by a seeded hash of project and `id`, so the sample is deterministic
    regardless of row order, and duplicates do not increase an entry's selection probability.
    """
    entry_keys_df = expenses.filter("id IS NOT NULL").select(
        "project_id", "id", "country"
    )
    distinct_entries = aggregate_fine_groups(entry_keys_df, entry_keys_df.columns)
    stratum_sizes = distinct_entries.groupBy("country").agg(
        expr("count(*) AS stratum_entries")
    )
    sort_columns = [expr(f"xxhash64({seed}, project_id, id)"), "project_id", "id"]
    sample_df = first_per_group(
        distinct_entries, ["country"], sort_columns, samples_per_country, "draw"
    ).drop("draw")
    return null_safe_join(sample_df, stratum_sizes, ["country"]).selectExpr(
        "*",
        f"stratum_entries / least(stratum_entries, {samples_per_country}) AS weight",
    )
