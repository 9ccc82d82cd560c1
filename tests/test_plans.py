"""Check that physical plans scale: shuffles, broadcasts, column pruning and predicate pushdown."""

import re

import pytest

from outturn.catalog import all_queries
from tests.odd_rows import REGISTRY, budget_row, expense_row
from tests.support import get_physical_plan, write_tables

QUERIES = all_queries()
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InMemoryTableScan",
)

# Maximum number of shuffles per query, regardless of partitioning scheme.
SHUFFLE_COUNTS = {
    "silver_expenses_filled": 0,
    "convert_with_status": 0,
    "rate_json_extract": 0,
    "budget_vs_actual": 1,
    "monthly_matrix": 1,
    "ytd_burn": 1,
    "year_end_outlook": 1,
    "late_postings": 1,
    "gold": 2,
    "dim_date": 2,
    "variance_rollup": 2,
    "top_overspends": 2,
    "spend_trends": 2,
    "overspend_streaks": 2,
    "gold_join_audit": 2,
}


@pytest.fixture
def plan_of(spark, sample_tables):
    return lambda name: get_physical_plan(QUERIES[name](spark, str(sample_tables)))


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_respects_shuffle_limit_and_avoids_forbidden_operators(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange \w+", plan)) <= SHUFFLE_COUNTS[name]
    assert "SinglePartition" not in plan
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


def test_scan_prunes_unused_columns(plan_of):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan_of("dim_date"))
    assert scans and not [
        scan for scan in scans if re.search("amount|budget_eur|received", scan)
    ]


def test_period_filter_is_pushed_down_and_scans_one_quarter(spark, data_root):
    period_df = QUERIES["period_slice"](spark, str(data_root / "sf0.001"))
    assert "EqualTo(month,07)" in get_physical_plan(period_df)
    assert all("2025-Q3" in file for file in period_df.inputFiles())


def count_rows_read_and_shuffled(spark, job_group: str) -> tuple[int, int]:
    """Sum a job group's input and shuffle rows. Spark may already have evicted skipped stages."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    store = context.statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [store.lastStageAttempt(stage_id) for stage_id in retained_stage_ids]
    return sum(s.inputRecords() for s in stages), sum(
        s.shuffleWriteRecords() for s in stages
    )


@pytest.mark.parametrize("name, shuffles", [("gold", 2), ("expense_anomaly_scores", 6)])
def test_sampling_does_not_trigger_extra_joins(as_if_large, tmp_path, name, shuffles):
    ledger = [expense_row(row_id=n, department=str(n % 2000)) for n in range(100_000)]
    budget = [budget_row()]
    write_tables(
        tmp_path, project_registry=REGISTRY, expense_rows=ledger, budget_rows=budget
    )
    context = as_if_large.sparkContext
    context.setLocalProperty("spark.jobGroup.id", name)
    QUERIES[name](as_if_large, str(tmp_path)).write.format("noop").mode("append").save()
    context.setLocalProperty("spark.jobGroup.id", None)
    rows_read, rows_shuffled = count_rows_read_and_shuffled(as_if_large, name)
    assert (rows_read // len(ledger), rows_shuffled // len(ledger)) == (2, shuffles)


def test_no_broadcast_when_all_inputs_are_large(as_if_large, data_root):
    for name in ("gold", "historical_rate_conversion"):
        df = QUERIES[name](as_if_large, str(data_root / "sf0.001"))
        assert "Broadcast" not in get_physical_plan(df)


def is_shuffled_before_aggregation(plan: str, first_key: str) -> bool:
    """Return whether the partial and final aggregates led by `first_key` both follow the shuffle."""
    agg_pattern = rf"HashAggregate\(keys=\[{first_key}#.*\n\W*"
    return (
        re.search(rf"{agg_pattern}{agg_pattern}(Project .*\n\W*)?Exchange", plan)
        is not None
    )


def test_layer_row_counts_repartitions_before_aggregation(as_if_large, tmp_path):
    ledger = [expense_row(category=str(n)) for n in range(100)]
    write_tables(tmp_path, project_registry=REGISTRY, expense_rows=ledger)
    counts_df = QUERIES["layer_row_counts"](as_if_large, str(tmp_path))
    assert is_shuffled_before_aggregation(get_physical_plan(counts_df), "date")


def test_audit_sample_repartitions_before_deduplication(as_if_large, tmp_path):
    ledger = [expense_row(row_id=n) for n in range(100)]
    write_tables(tmp_path, project_registry=REGISTRY, expense_rows=ledger)
    sample_df = QUERIES["audit_sample"](as_if_large, str(tmp_path))
    assert is_shuffled_before_aggregation(get_physical_plan(sample_df), "project_id")


def test_gold_computes_eur_amounts_only_after_shuffle(plan_of):
    post_shuffle, _, pre_shuffle = plan_of("gold").partition(
        "Exchange hashpartitioning"
    )
    assert "AS amount_eur" in post_shuffle and "amount_eur" not in pre_shuffle
