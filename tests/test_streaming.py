"""Tests that streaming results match batch results for any arrival order and after a crash."""

import random
import re
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from outturn import schemas
from outturn.plans.books import Books
from outturn.plans.projects import ProjectRegistry
from outturn.plans.silver import clean_budget
from outturn.storage.stored_table import StoredTable
from outturn.streaming import alerts, gold, landing, ledger, monitors, queries, replay
from outturn.streaming.rates import track_latest_rates
from outturn.streaming.runtime import StreamJob, read_inbox
from tests.delivered_files import SAMPLE_ENTRY, make_budget_csv, make_ledger_db
from tests.odd_rows import DEFAULT_RECEIVED_AT, parse_utc, budget_row, expense_row
from tests.support import (
    INPUT_TABLES,
    make_arrow_table,
    assert_same_rows,
    parts_used,
    get_physical_plan,
    run_reference_sql,
    table,
    collect_tuples,
    work_done,
    write_files,
    write_tables,
)


class StreamHarness:
    """Runs a streaming job against inbox folders that are populated one delivery at a time."""

    def __init__(self, spark, folder: Path, tables: Path):
        self.job = StreamJob(spark, str(folder / "job"))
        self.books = Books(spark, str(tables))
        self.static = (self.books.projects, self.books.pinned_rates)
        self._folder = folder
        self._waiting: dict[str, list[pa.Table]] = {}

    def stream(self, name: str, deliveries: list[pa.Table] | None = None):
        """Return a stream of input table `name`; by default its second half is delivered first."""
        if deliveries is None:
            rows = pq.read_table(self.books.path(name))
            deliveries = [rows[len(rows) // 2 :], rows[: len(rows) // 2]]
        self._waiting[name] = deliveries
        (self._folder / name).mkdir()
        return read_inbox(self.job.spark, str(self._folder / name), INPUT_TABLES[name])

    def deliver(self, index: int) -> None:
        """Write each stream's delivery at `index` to its inbox."""
        for name, deliveries in self._waiting.items():
            pq.write_table(deliveries[index], self._folder / name / f"{index}.parquet")

    def run(self, start_query: Callable[..., StreamingQuery], *args) -> None:
        """Run the job after each delivery, injecting a crash at the end of its second batch."""
        for index in range(max(map(len, self._waiting.values()))):
            self.deliver(index)
            if index == 1:
                crash_after_batch(start_query, self.job, *args)
            start_query(self.job, *args).awaitTermination()


class CrashingJob(StreamJob):
    """Fails after writing a batch's tables but before Spark commits the batch to the checkpoint."""

    def for_each_batch(self, stream_df, process_batch, mode="append"):
        def process_and_crash(batch_df, load_id):
            process_batch(batch_df, load_id)
            raise RuntimeError("crashed on purpose")

        return super().for_each_batch(stream_df, process_and_crash, mode)


def crash_after_batch(
    start_query: Callable[..., StreamingQuery], job: StreamJob, *args
) -> None:
    with pytest.raises(Exception, match="crashed on purpose"):
        start_query(CrashingJob(job.spark, job.folder), *args).awaitTermination()


@pytest.fixture
def feed(spark, tmp_path, odd_tables) -> StreamHarness:
    return StreamHarness(spark, tmp_path, odd_tables)


def test_gold(feed, odd_tables):
    streams = (feed.stream("budget_rows"), feed.stream("expense_rows"))
    feed.run(gold.pair_as_rows_arrive, *streams, *feed.static)
    assert_same_rows(
        feed.job.table("gold").read(), run_reference_sql(odd_tables, "stream_gold")
    )


def test_spending_monitor(feed, odd_tables):
    budgets = monitors.materialize_monthly_budgets(feed.books.budget())
    feed.run(
        monitors.monitor_spending, feed.stream("expense_rows"), budgets, *feed.static
    )
    assert_same_rows(
        feed.job.table("spending").read(),
        run_reference_sql(odd_tables, "stream_budget_monitor"),
    )


def test_delivery_monitor(feed, odd_tables):
    feed.run(
        monitors.monitor_deliveries, feed.stream("expense_rows"), feed.books.projects
    )
    actual_df = feed.job.table("deliveries").read()
    assert_same_rows(
        actual_df, run_reference_sql(odd_tables, "stream_delivery_quality")
    )


def test_latest_rates(feed, odd_tables):
    feed.run(track_latest_rates, feed.stream("rate_responses"))
    actual_df = feed.job.table("latest_rates").read()
    assert_same_rows(actual_df, run_reference_sql(odd_tables, "stream_latest_rates"))


def test_deduplicates_across_restarts_with_frozen_clock(feed, monkeypatch):
    monkeypatch.setattr(F, "current_timestamp", lambda: lit(DEFAULT_RECEIVED_AT))
    original = expense_row(department=None)
    corrected = expense_row(department=None, amount="11")
    resent = expense_row(
        department=None, received=DEFAULT_RECEIVED_AT + timedelta(days=900)
    )
    null_id_row = expense_row(row_id=None)
    deliveries = [
        [original, original, null_id_row],
        [resent, corrected, null_id_row],
        [corrected],
    ]
    tables = [make_arrow_table(schemas.EXPENSE_ROWS, rows) for rows in deliveries]
    feed.run(ledger.drop_resent_rows, feed.stream("expense_rows", tables))
    expected = [row[:7] for row in (original, corrected, null_id_row, null_id_row)]
    assert_same_rows(feed.job.table("postings").read(), expected)


def test_alerts_aggregate_same_timestamp_rows_across_batches(
    feed, spark, projects, rates
):
    def at_hour(offset):
        return DEFAULT_RECEIVED_AT + timedelta(hours=offset)

    deliveries = [
        [("Early", "101", 0), ("Undone", "150", 1), ("Split", "101", 1)],
        [("Undone", "-100", 1), ("Split", "9", 1), ("Early", "-50", 2)],
        [("Early", "500", 3), ("Exact", "100", 3), ("Last", "200", 4)],
    ]
    tables = [
        make_arrow_table(
            schemas.EXPENSE_ROWS,
            [
                expense_row(department=name, amount=amount, received=at_hour(n))
                for name, amount, n in rows
            ],
        )
        for rows in deliveries
    ]
    budget_rows = {
        budget_row(department=name) for rows in deliveries for name, _, _ in rows
    }
    budget_df = clean_budget(table(spark, schemas.BUDGET_ROWS, budget_rows), projects)
    stream = feed.stream("expense_rows", tables)
    feed.run(alerts.alert_on_overspending, stream, budget_df, projects, rates)
    for _ in range(2):
        alerts.flush_pending_alerts(feed.job)
    alerts_df = (
        feed.job.table("alerts").read().select("department", "alerted_at", "spent_eur")
    )
    assert_same_rows(
        alerts_df,
        [
            ("Early", at_hour(0), 101.0),
            ("Split", at_hour(1), 110.0),
            ("Last", at_hour(4), 200.0),
        ],
    )


def test_alerts_match_reference_for_unordered_ledger_in_many_batches(
    spark, odd_tables, tmp_path, monkeypatch
):
    path = write_tables(tmp_path, on_top_of=odd_tables) / "expense_rows.parquet"
    rows = pq.read_table(path)
    pq.write_table(
        rows.take(random.Random(0).sample(range(len(rows)), len(rows))), path
    )
    monkeypatch.setattr(replay, "BATCH_BYTES", path.stat().st_size // 7)
    monkeypatch.setattr(replay, "_MIN_FILE_ROWS", 100)
    alerts_df = queries.stream_overspend_alerts(spark, str(tmp_path))
    assert len({Path(file).parent for file in alerts_df.inputFiles()}) > 7
    assert_same_rows(alerts_df, run_reference_sql(tmp_path, "stream_overspend_alerts"))


def test_alerts_fail_on_out_of_order_batch(feed):
    inputs = (feed.stream("expense_rows"), feed.books.budget(), *feed.static)
    feed.deliver(0)
    alerts.alert_on_overspending(feed.job, *inputs).awaitTermination()
    feed.deliver(1)
    with pytest.raises(Exception, match="RowsOutOfOrder"):
        alerts.alert_on_overspending(feed.job, *inputs).awaitTermination()


@pytest.mark.parametrize(
    "name, own_parts",
    [
        ("silver_history", {"2024-Q1"}),
        ("spending", {"2024-Q1"}),
        ("balances", {"2024", "crossed"}),
    ],
)
def test_single_month_batch_accesses_only_affected_partitions(feed, name, own_parts):
    def make_stream(source: str, *late_rows: tuple):
        history = pq.read_table(feed.books.path(source))
        return feed.stream(
            source, [history, make_arrow_table(INPUT_TABLES[source], late_rows)]
        )

    expense_stream = make_stream(
        "expense_rows", expense_row(received=parse_utc("2030-01-01"))
    )
    start_query, *inputs = {
        "silver_history": lambda: (
            gold.pair_as_rows_arrive,
            make_stream("budget_rows"),
            expense_stream,
        ),
        "spending": lambda: (
            monitors.monitor_spending,
            expense_stream,
            monitors.materialize_monthly_budgets(feed.books.budget()),
        ),
        "balances": lambda: (
            alerts.alert_on_overspending,
            expense_stream,
            feed.books.budget(),
        ),
    }[name]()
    feed.deliver(0)
    start_query(feed.job, *inputs, *feed.static).awaitTermination()
    feed.deliver(1)
    with parts_used(feed.job.table(name)) as (read_partitions, written_partitions):
        start_query(feed.job, *inputs, *feed.static).awaitTermination()
    assert {
        key.partition("@")[0] for key in read_partitions | written_partitions
    } == own_parts


def test_landing_stream_matches_batch_ingest(spark, tmp_path):
    registry = [(project_id, "Testland", "EUR") for project_id in ("_C", ".D", "E")]
    projects = ProjectRegistry(
        table(spark, schemas.PROJECT_REGISTRY, registry),
        table(spark, schemas.PROJECT_ALIASES, []),
    )
    budget_csv = make_budget_csv(
        '1,2024,02,"Ops" ,Fuel,1,v1', "2,2024,02,Ops\rCare,Fuel,1,v1"
    )
    files = {
        "_C_budget.csv": budget_csv,
        ".D.db": make_ledger_db([SAMPLE_ENTRY]),
        "E.db": b"",
    }
    job = StreamJob(spark, str(tmp_path / "job"))
    folder = write_files(tmp_path / "landing", files)
    crash_after_batch(landing.ingest_as_files_land, job, folder, projects)
    landing.ingest_as_files_land(job, folder, projects).awaitTermination()
    audit_df = job.table("ingest_audit").read().select("file_name", "row_count")
    assert_same_rows(audit_df, [("_C_budget.csv", 2), (".D.db", 1), ("E.db", 0)])
    bronze_df = job.table("bronze_budget").read().select("department")
    assert_same_rows(bronze_df, [("Ops ",), ("Ops\rCare",)])


def test_landing_file_is_ingested_exactly_once(spark, projects, tmp_path):
    job = StreamJob(spark, str(tmp_path / "job"))
    folder = write_files(
        tmp_path / "landing é",
        {"T1.db": make_ledger_db([SAMPLE_ENTRY]), "T3.db": b"damaged"},
    )
    landing.ingest_as_files_land(job, folder, projects).awaitTermination()
    write_files(
        Path(folder),
        {
            "T2.db": make_ledger_db([SAMPLE_ENTRY] * 2),
            "old/T4.db": make_ledger_db([SAMPLE_ENTRY]),
        },
    )
    crash_after_batch(landing.ingest_as_files_land, job, folder, projects)
    landing.ingest_as_files_land(job, folder, projects).awaitTermination()
    row_counts_df = job.table("bronze_expenses").read().groupBy("file_name").count()
    assert dict(collect_tuples(row_counts_df)) == {"T1.db": 1, "T2.db": 2}
    audit_df = job.table("ingest_audit").read().select("file_name", "status")
    assert_same_rows(
        audit_df, [("T1.db", "loaded"), ("T2.db", "loaded"), ("T3.db", "unreadable")]
    )


def test_late_budget_does_not_rewrite_or_shuffle_full_history(as_if_large, tmp_path):
    project_ids = [f"P{i}" for i in range(20)]
    registry = [(project_id, "Testland", "EUR") for project_id in project_ids]
    feed = StreamHarness(
        as_if_large, tmp_path, write_tables(tmp_path / "in", project_registry=registry)
    )
    expense_rows = [
        expense_row(project_id, category=str(n))
        for project_id in project_ids
        for n in range(200)
    ]
    budget_rows = [budget_row("P3", category="7")]
    streams = [
        feed.stream(
            name, [make_arrow_table(INPUT_TABLES[name], rows) for rows in deliveries]
        )
        for name, deliveries in {
            "budget_rows": ([], budget_rows),
            "expense_rows": (expense_rows, []),
        }.items()
    ]
    for index in range(2):
        feed.deliver(index)
        with work_done(as_if_large) as metrics:
            gold.pair_as_rows_arrive(
                feed.job, *streams, *feed.static
            ).awaitTermination()
    gold_df = (
        feed.job.table("gold").read().select("project_id", "category", "amount_eur")
    )
    assert collect_tuples(gold_df) == [("P3", "7", 10.0)]
    assert (
        0 < metrics.rows_shuffled < len(expense_rows) / 4 and metrics.rows_written < 100
    )


def test_alerts_clean_batch_once_despite_department_skew(as_if_large, tmp_path):
    static_tables = {
        "project_registry": [("T1", "Testland", "EUR")],
        "budget_rows": [budget_row()],
    }
    feed = StreamHarness(
        as_if_large, tmp_path, write_tables(tmp_path / "in", **static_tables)
    )
    expense_rows = [
        expense_row(received=DEFAULT_RECEIVED_AT + timedelta(seconds=n))
        for n in range(4000)
    ]
    stream = feed.stream(
        "expense_rows", [make_arrow_table(schemas.EXPENSE_ROWS, expense_rows)]
    )
    feed.deliver(0)
    query = alerts.alert_on_overspending(
        feed.job, stream, feed.books.budget(), *feed.static
    )
    query.awaitTermination()
    # The batch is scanned twice: once to find its time range and once to clean it.
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        expense_rows
    )
    assert collect_tuples(feed.job.table("alerts").read().select("spent_eur")) == [
        (110.0,)
    ]


def test_postings_are_shuffled_once_and_duplicates_dropped_before_shuffle(feed):
    postings = [expense_row(row_id=n) for n in range(1000)]
    null_id_rows = [expense_row(row_id=None)] * 500
    delivery = make_arrow_table(
        schemas.EXPENSE_ROWS, [*postings, *null_id_rows, *postings[:1] * 30_000]
    )
    stream = feed.stream("expense_rows", [delivery])
    feed.deliver(0)
    with work_done(feed.job.spark) as metrics:
        ledger.drop_resent_rows(feed.job, stream).awaitTermination()
    assert len(postings) <= metrics.rows_shuffled < 1.1 * len(postings)
    assert_same_rows(
        feed.job.table("postings").read(), [row[:7] for row in postings + null_id_rows]
    )


def test_replay_splits_deliveries_without_buffering_rows(spark):
    expense_rows = [
        expense_row(row_id=n, received=DEFAULT_RECEIVED_AT + timedelta(days=n % 9))
        for n in range(90)
    ]
    with work_done(spark) as metrics:
        replay.replay_rows(
            table(spark, schemas.EXPENSE_ROWS, expense_rows), "received_at"
        )
    assert (metrics.rows_written, metrics.writers_memory) == (len(expense_rows), 0)


def assert_batches_are_not_sorted(spark, folder: Path, query_name: str) -> None:
    """Assert the query matches its reference SQL and joins projects without a project_id sort."""
    plans, original_write = [], StoredTable._write

    def capture_plan_and_write(stored, df, *partition_by):
        plans.append(get_physical_plan(df))
        return original_write(stored, df, *partition_by)

    expense_rows = [
        expense_row(row_id=n, received=DEFAULT_RECEIVED_AT + timedelta(days=n))
        for n in range(9)
    ]
    write_tables(
        folder, project_registry=[("T1", "Testland", "EUR")], expense_rows=expense_rows
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_write", capture_plan_and_write)
        assert_same_rows(
            getattr(queries, query_name)(spark, str(folder)),
            run_reference_sql(folder, query_name),
        )
    sorts = [
        re.findall(r"Sort \[.*project_id", plan) for plan in plans if "Join" in plan
    ]
    assert sorts == [[]] * replay.DELIVERIES


def test_deliveries_join_large_registry_without_sorting(as_if_large, tmp_path):
    assert_batches_are_not_sorted(as_if_large, tmp_path, "stream_delivery_quality")
