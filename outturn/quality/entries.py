"""Ledger entry checks: ID gaps, duplicate postings, anomalous amounts and currency mismatches.

Each check takes silver expenses that include the source columns named in its docstring.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from outturn.functions.numbers import finite
from outturn.operators.id_masks import id_masks
from outturn.operators.joins import lookup_join
from outturn.operators.medians import with_group_median
from outturn.operators.ordering import with_preceding
from outturn.operators.sizing import measured


def find_id_gaps(expenses_df: DataFrame) -> DataFrame:
    """Find missing `id` ranges in each project's ledger, which suggest an incomplete delivery.

    IDs are encoded as bitmasks, and a gap ends where a run of set bits starts. The previous ID is
    the highest set bit below it in the same mask, or else the highest in the project's earlier
    masks.
    """
    max_id_template = "base + (length(bin({})) - 1)"
    preceding_max_agg = ("max", max_id_template.format("seen"))
    run_starts_df = (
        with_preceding(
            id_masks(expenses_df),
            ["project_id"],
            ["base"],
            before_mask=preceding_max_agg,
        )
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("bit_get(seen & ~shiftleft(seen, 1), bit) = 1")
        .selectExpr("*", "base + bit AS id", "seen & ~shiftleft(-1L, bit) AS lower")
        .selectExpr(
            "*",
            f"if(lower = 0, before_mask, {max_id_template.format('lower')}) AS previous_id",
        )
    )
    return run_starts_df.filter("previous_id + 1 < id").selectExpr(
        "project_id",
        "previous_id + 1 AS gap_start",
        "id - 1 AS gap_end",
        "try_subtract(id - 1, previous_id) AS missing_count",
    )


def find_duplicate_postings(expenses_df: DataFrame) -> DataFrame:
    """Find positive amounts posted to one budget line under multiple `id`s, with the EUR excess.

    A row repeated under the same ID is a redelivery, not a duplicate posting. Duplicates are
    rare, so a first pass finds candidates by shuffling only hashes and IDs.
    """
    posting_keys = ("project_id", "date", "department", "category", "amount_local")
    hashed_df = expenses_df.selectExpr(
        "*",
        f"if(amount_local > 0, xxhash64({', '.join(posting_keys)}), NULL) AS posting_hash",
    )
    candidates_df = (
        hashed_df.groupBy("posting_hash")
        .agg(expr("posting_hash IS NOT NULL AND min(id) < max(id) AS is_suspect"))
        .filter("is_suspect IS TRUE")
    )
    return (
        lookup_join(hashed_df, measured(candidates_df), ["posting_hash"], "left_semi")
        .groupBy(*posting_keys)
        .agg(
            expr("count(DISTINCT id) AS entry_count"),
            expr("min(id) AS first_id"),
            expr("max(id) AS last_id"),
            expr("max(amount_eur) * (count(DISTINCT id) - 1) AS excess_eur"),
        )
        .filter("entry_count > 1 AND date IS NOT NULL")
    )


def find_unmatched_reversals(expenses_df: DataFrame) -> DataFrame:
    """Find amounts with more reversal `id`s than posting `id`s, with the EUR excess.

    A reversal can occur in any month, but must match its posting's project, labels and amount.
    Unmatched reversals understate reported spending. Matching rows with a null ID count as one.
    Reversals are rare, so a semi join limits the aggregation to rows that share their keys.
    """
    join_keys = ("project_id", "department", "category", "reversed_local")
    abs_amounts_df = expenses_df.selectExpr("*", "abs(amount_local) AS reversed_local")
    reversals_df = measured(
        abs_amounts_df.filter("amount_local < 0").select(*join_keys).distinct()
    )
    return (
        lookup_join(abs_amounts_df, reversals_df, join_keys, "left_semi")
        .groupBy(*join_keys, "id")
        .agg(
            expr("bool_or(amount_local < 0) AS is_reversal"),
            expr("bool_or(amount_local > 0) AS is_posting"),
            expr("max(abs(amount_eur)) AS eur"),
        )
        .groupBy(*join_keys)
        .agg(
            expr("count_if(is_reversal) AS reversal_count"),
            expr("count_if(is_posting) AS posting_count"),
            expr(
                "max(eur) * (count_if(is_reversal) - count_if(is_posting)) AS unmatched_eur"
            ),
        )
        .filter("reversal_count > posting_count")
    )


def find_amount_outliers(
    expenses_df: DataFrame, factor: float = 10, min_rows: int = 10
) -> DataFrame:
    """Find entries, with their `id`, above `factor` times their project and category's median.

    The median is used because outliers would skew the mean. Groups with fewer than `min_rows`
    positive amounts have no reliable baseline and are skipped.
    """
    columns = ("project_id", "id", "date", "category", "amount_local")
    positive_df = measured(expenses_df.filter("amount_local > 0").select(*columns))
    return (
        with_group_median(positive_df, ["project_id", "category"], "amount_local")
        .filter(f"group_rows >= {min_rows} AND amount_local > {factor} * group_median")
        .selectExpr(
            *columns,
            "group_median AS median_local",
            "group_rows",
            "amount_local / group_median AS ratio",
        )
    )


def find_currency_mismatches(expenses_df: DataFrame) -> DataFrame:
    """Summarize rows whose `stated_currency` differs from the registry, by project and currency.

    Where the source provides its own conversion, `stated_eur`, it is summed over the same rows as
    the recomputed amount. This shows whether the amounts are wrong or only the currency code.
    """
    is_comparable = "stated_eur IS NOT NULL AND amount_eur IS NOT NULL"
    return (
        expenses_df.filter("stated_currency IS DISTINCT FROM original_currency")
        .withColumn("stated_eur", finite("stated_eur"))
        .groupBy("project_id", "stated_currency", "original_currency")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"count_if({is_comparable}) AS compared_rows"),
            expr(f"sum(stated_eur) FILTER (WHERE {is_comparable}) AS stated_eur"),
            expr(f"sum(amount_eur) FILTER (WHERE {is_comparable}) AS recomputed_eur"),
        )
    )
