"""Entry points that run each streaming job on the historical tables in an input directory.

History is replayed as several deliveries in arrival order. The job starts after each delivery
and stops once it has caught up, so every delivery after the first involves a restart.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from outturn.operators.rows import stack_tagged
from outturn.operators.sizing import fits_in_one_partition
from outturn.plans.books import Books
from outturn.session import run_concurrently
from outturn.streaming import alerts, gold, landing, ledger, monitors, rates
from outturn.streaming.replay import estimate_delivery_count, replay_files, replay_rows
from outturn.streaming.runtime import StreamJob


def stream_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each file once as it lands and return row counts and amount totals per file."""
    sources, job = _open(spark, data_dir)
    for landing_dir in replay_files(
        sources.landing_files, estimate_delivery_count(sources.landing_files)
    ):
        landing.ingest_as_files_land(
            job, landing_dir, sources.projects
        ).awaitTermination()
    amount_cols = {"budget": "budget_eur", "expenses": "amount_local"}
    bronze_dfs = {
        kind: job.table(f"bronze_{kind}").read().withColumnRenamed(amount_col, "amount")
        for kind, amount_col in amount_cols.items()
    }
    return (
        stack_tagged("kind", bronze_dfs)
        .groupBy("file_name", "kind", "project_id", "country")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(amount) AS amount_rows"),
            expr("coalesce(sum(amount), 0D) AS amount_total"),
        )
    )


def stream_silver_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and convert ledger rows as they arrive, appending each exactly once."""
    sources, job = _open(spark, data_dir)
    static_inputs = (sources.projects, sources.pinned_rates)
    for stream_df in _replay_ledger(sources):
        ledger.append_silver_expenses(job, stream_df, *static_inputs).awaitTermination()
    return job.table("silver_expenses").read()


def stream_ledger_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent ledger rows while keeping corrections."""
    sources, job = _open(spark, data_dir)
    # Each state partition opens its own RocksDB instance, so limit that overhead for small inputs.
    state_partitions = (
        spark.sparkContext.defaultParallelism
        if fits_in_one_partition(sources.expense_rows)
        else None
    )
    for stream_df in _replay_ledger(sources):
        ledger.drop_resent_rows(job, stream_df, state_partitions).awaitTermination()
    return job.table("postings").read()


def stream_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the budget and expense streams, regardless of which side arrives first."""
    sources, job = _open(spark, data_dir)
    num_deliveries = estimate_delivery_count(sources.expense_rows)
    replays = [
        lambda: replay_rows(sources.budget_rows, "received_at", num_deliveries),
        lambda: _replay_ledger(sources),
    ]
    for streams in zip(*run_concurrently(spark, replays), strict=True):
        gold.pair_as_rows_arrive(
            job, *streams, sources.projects, sources.pinned_rates
        ).awaitTermination()
    return job.table("gold").read()


def stream_budget_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each project's monthly spending versus budget."""
    sources, job = _open(spark, data_dir)
    static_inputs = (
        monitors.materialize_monthly_budgets(sources.budget()),
        sources.projects,
        sources.pinned_rates,
    )
    for stream_df in _replay_ledger(sources):
        monitors.monitor_spending(job, stream_df, *static_inputs).awaitTermination()
    return job.table("spending").read()


def stream_overspend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert when a project department's spending first exceeds its annual budget."""
    sources, job = _open(spark, data_dir)
    static_inputs = (sources.budget(), sources.projects, sources.pinned_rates)
    for stream_df in _replay_ledger(sources):
        alerts.alert_on_overspending(job, stream_df, *static_inputs).awaitTermination()
    alerts.flush_pending_alerts(job)
    return job.table("alerts").read()


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest valid EUR rate per currency and count subsequent failures."""
    sources, job = _open(spark, data_dir)
    history_df = sources.rate_responses
    for responses in replay_rows(
        history_df, "fetched_at", estimate_delivery_count(history_df)
    ):
        rates.track_latest_rates(job, responses).awaitTermination()
    return job.table("latest_rates").read()


def stream_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming ledger rows and data quality issues per arrival date and country."""
    sources, job = _open(spark, data_dir)
    for stream_df in _replay_ledger(sources):
        monitors.monitor_deliveries(job, stream_df, sources.projects).awaitTermination()
    return job.table("deliveries").read()


def _open(spark: SparkSession, data_dir: str) -> tuple[Books, StreamJob]:
    sources = Books(spark, data_dir, reused=True)
    return sources, StreamJob(spark, sources.out_dir)


def _replay_ledger(sources: Books) -> Iterator[DataFrame]:
    """Replay expense rows without the source's `currency` and `amount_eur`, which no job reads."""
    df = sources.expense_rows.drop("currency", "amount_eur")
    return replay_rows(df, "received_at", estimate_delivery_count(df))
