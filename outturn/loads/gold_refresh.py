"""Refresh the gold table incrementally, without cleaning or joining the full history again."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from outturn.loads.upsert import already_applied
from outturn.operators.joins import CO_PARTITION_CONF, lookup_join
from outturn.operators.sieve import BloomFilter
from outturn.operators.sizing import get_scan_split_config, get_shuffle_partitions
from outturn.operators.skew import sampled
from outturn.plans.gold import (
    LINE_SORT_KEYS,
    join_budget_expenses,
    split_silver_tables,
    union_silver_tables,
)
from outturn.rates.conversion import AMOUNT_EUR_EXPR
from outturn.session import scoped_settings
from outturn.storage.scratch import materialize
from outturn.storage.stored_table import StoredTable

_PROJECT_MONTH_KEY = ("project_id", "date")

# Join buckets are assigned to tasks by hash, so each task needs several to balance the workload.
_BUCKETS_PER_TASK = 4

# A load adds up to one file per join bucket. Above this limit, rewritten partitions are compacted.
_MAX_FILES_PER_BUCKET = 4


@dataclass(frozen=True)
class GoldStore:
    """The `gold` table and the `silver` budget and expense rows it was joined from.

    Silver is retained because a new expense can match old, previously unmatched budget rows that
    are not in gold. Both tables are partitioned by month and project bucket; `project_buckets` must
    not change between loads. Gold's `computed_in` names the load that last computed a row.
    """

    gold: StoredTable
    silver: StoredTable
    project_buckets: int = 4

    def add_load(self, load: str, budget: DataFrame, expenses: DataFrame) -> None:
        """Store incoming silver rows and recompute gold for the affected project-months.

        Loads are idempotent and read or write no other partitions of either table. Each join
        bucket falls within one table partition, so gold is written without another shuffle.
        """
        if already_applied(self.gold, load):
            return
        project_bucket = f"pmod(xxhash64(project_id), {self.project_buckets})"
        partition_expr = expr(
            f"coalesce(left(string(date), 7), 'undated') || '.' || {project_bucket}"
        )
        is_initial_load = not self.silver.exists()
        incoming = union_silver_tables(budget, expenses.drop("amount_eur"))
        partitions = self.silver.put_filed(
            incoming, partition_expr, load, gather=True, order=LINE_SORT_KEYS
        )
        silver = self.silver.read_filed(partitions)
        unaffected = None
        num_files = 0
        if not is_initial_load:
            affected_keys = (
                self.silver.read_filed(partitions, load)
                .select(*_PROJECT_MONTH_KEY)
                .distinct()
            )
            affected_keys = materialize(affected_keys, "touched")
            bloom = BloomFilter(affected_keys, _PROJECT_MONTH_KEY)
            silver = lookup_join(
                bloom.maybe_listed(silver),
                affected_keys,
                _PROJECT_MONTH_KEY,
                "left_semi",
            )
            silver = materialize(silver, "silver")
            if self.gold.exists():
                existing = self.gold.read(partitions)
                unaffected = _filter_unaffected_rows(existing, affected_keys, bloom)
                num_files = len(existing.inputFiles())
        spark = self.gold.spark
        num_join_buckets = math.ceil(
            _BUCKETS_PER_TASK * get_shuffle_partitions(spark) / max(len(partitions), 1)
        )
        join_bucket = f"date, {project_bucket}, pmod(hash({', '.join(LINE_SORT_KEYS)}), {num_join_buckets})"
        sides = split_silver_tables(
            silver.selectExpr("*", AMOUNT_EUR_EXPR), budget.columns, expenses.columns
        )
        joined = join_budget_expenses(*sides, tuple(map(sampled, sides)), join_bucket)
        joined = joined.withColumn("computed_in", lit(load))
        result = joined if unaffected is None else joined.unionByName(unaffected)
        should_compact = num_files > _MAX_FILES_PER_BUCKET * num_join_buckets * len(
            partitions
        )
        with scoped_settings(spark, CO_PARTITION_CONF | get_scan_split_config(result)):
            self.gold.replace_parts(
                result, partition_expr, partitions, load, should_compact
            )


def _filter_unaffected_rows(
    gold: DataFrame, affected_keys: DataFrame, bloom: BloomFilter
) -> DataFrame:
    """Return rows outside the affected project-months. Only Bloom filter matches are shuffled."""
    false_positives = lookup_join(
        bloom.maybe_listed(gold), affected_keys, _PROJECT_MONTH_KEY, "left_anti"
    )
    return bloom.unlisted(gold).unionByName(false_positives.hint("rebalance", "date"))
