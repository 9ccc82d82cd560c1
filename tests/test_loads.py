"""Incremental loads are order-independent, idempotent and failure-safe, with minimal rewrites."""

from datetime import date

import pytest

from outturn import schemas
from outturn.loads.budgets import merge_budget_load
from outturn.loads.closing import close_months
from outturn.loads.dimensions import extend_dimensions
from outturn.loads.folder_sync import FolderSync
from outturn.loads.gold_refresh import GoldStore
from outturn.loads.ledger import merge_ledger_load
from outturn.plans.books import Books
from outturn.plans.silver import clean_budget, clean_expenses
from outturn.plans.star import CATEGORY
from outturn.quality.quarantine import (
    quarantine_rows,
    replay_quarantine,
    require_matching_row_counts,
)
from tests.delivered_files import SAMPLE_ENTRY, make_ledger_db
from tests.odd_rows import parse_utc, budget_row, expense_row
from tests.support import (
    assert_same_rows,
    inject_task_failure,
    parts_used,
    run_reference_sql,
    table,
    collect_tuples,
    work_done,
    write_files,
)

# Two loads with overlapping time ranges; the first is replayed after the second.
OUT_OF_ORDER_LOADS = [
    (f"load-{n}", f"pmod(hash(received_at, category), 2) = {n}") for n in (0, 1, 0)
]


@pytest.fixture
def books(spark, odd_tables, tmp_path) -> Books:
    return Books(spark, str(odd_tables), str(tmp_path))


@pytest.fixture
def expenses_of(spark, projects, rates):
    def build_expenses(*rows, keep=("id", "received_at")):
        return clean_expenses(
            table(spark, schemas.EXPENSE_ROWS, rows), projects, rates, keep
        )

    return build_expenses


def test_ledger_upsert_is_order_independent_and_idempotent(books, odd_tables):
    ledger = books.stored("ledger")
    unnumbered = books.stored("unnumbered")
    expenses_df = books.expenses("id", "received_at")
    for load_id, condition in OUT_OF_ORDER_LOADS:
        merge_ledger_load(ledger, unnumbered, load_id, expenses_df.filter(condition))
    assert_same_rows(ledger.read(), run_reference_sql(odd_tables, "ledger_upsert"))
    assert unnumbered.read().count() == expenses_df.filter("id IS NULL").count() > 0


def test_budget_upsert_handles_out_of_order_repeated_and_failed_loads(
    books, odd_tables
):
    budget_lines = books.stored("lines")
    budget_df = books.budget("version", "received_at")
    for load_id, condition in OUT_OF_ORDER_LOADS:
        merge_budget_load(budget_lines, load_id, budget_df.filter(condition))
    with pytest.raises(Exception, match="stopped midway"):
        merge_budget_load(budget_lines, "broken", inject_task_failure(budget_df))
    assert_same_rows(
        budget_lines.read(), run_reference_sql(odd_tables, "budget_upsert")
    )


def test_correction_reads_and_rewrites_only_affected_bucket(books, expenses_of, caplog):
    ledger = books.stored("ledger")
    unnumbered = books.stored("unnumbered")
    amounts = {n << 20: 10 for n in range(40)}
    entries = [expense_row(row_id=entry_id) for entry_id in amounts]
    merge_ledger_load(ledger, unnumbered, "a", expenses_of(*entries))
    correction_df = expenses_of(
        expense_row(row_id=0, amount=None, received=parse_utc("2024-11-01"))
    )
    with parts_used(ledger) as (read, written):
        for _ in range(2):
            merge_ledger_load(ledger, unnumbered, "b", correction_df)
    assert len(read) == 1 and written == read and len(ledger.parts()) > 10
    assert dict(collect_tuples(ledger.read().select("id", "amount_eur"))) == amounts | {
        0: None
    }
    assert "already has b; skipped" in caplog.text


def test_gold_refresh_joins_new_rows_to_existing_and_preserves_unaffected_rows(
    books, projects, expenses_of
):
    lines = [(f"T{n}", ("2024", month)) for n in range(1, 7) for month in ("04", "05")]
    budget_rows = [budget_row(project, period=month) for project, month in lines]
    budget_df = clean_budget(
        table(books.spark, schemas.BUDGET_ROWS, budget_rows), projects
    )
    new_row, *old_rows = [
        expense_row(project, period=month) for project, month in lines
    ]
    store = GoldStore(books.stored("gold"), books.stored("silver"))
    store.add_load("old", budget_df, expenses_of(*old_rows, keep=()))
    with parts_used(store.gold) as gold_io, parts_used(store.silver) as silver_io:
        for _ in range(2):
            store.add_load("new", budget_df.limit(0), expenses_of(new_row, keep=()))
    (affected_partition,) = {
        part.partition("@")[0] for part in set().union(*gold_io, *silver_io)
    }
    assert {part for part in store.gold.parts() if part.startswith("2024-04")} > {
        affected_partition
    }
    actual_df = store.gold.read().selectExpr("project_id", "month(date)", "computed_in")
    expected = [(project, int(month), "old") for project, (_, month) in lines[1:]]
    assert_same_rows(actual_df, [("T1", 4, "new"), *expected])


def test_surrogate_keys_are_stable_across_loads(books):
    members = books.stored("members")
    loads = {1: ["m", None], 2: [], 3: ["a", "m", None, ""]}
    for load_id in (1, 2, 3, 1):
        df = table(books.spark, "category string", zip(loads[load_id]))
        extend_dimensions(members, load_id, df, [CATEGORY])
    expected = [("m", 1, 1), (None, 2, 1), ("", 3, 3), ("a", 4, 3)]
    assert_same_rows(members.read().drop("dimension"), expected)


def test_correction_after_month_close_posts_adjustment(books, expenses_of):
    journal = books.stored("journal")
    january = date(2024, 1, 31)
    february = date(2024, 2, 29)
    march = date(2024, 3, 31)
    history = [
        ("01", "10", "2024-03-01"),
        ("01", "10", "2024-03-05"),
        ("02", "7", "2024-04-01"),
    ]
    rows = [
        expense_row(period=("2024", m), amount=a, received=parse_utc(day))
        for m, a, day in history
    ]
    close_months(journal, expenses_of(*rows), today=date(2024, 3, 1))
    with parts_used(journal) as (_, written):
        for _ in range(2):
            close_months(journal, expenses_of(*rows), today=date(2024, 5, 29))
    assert written == {"2024-03-31"}
    expected = [
        ("T1", january, january, False, 1, 10.0, 10.0),
        ("T1", january, march, True, 1, -10.0, 0.0),
        ("T1", february, march, True, 1, 7.0, 7.0),
    ]
    assert_same_rows(journal.read(), expected)


def test_sync_ingests_only_new_or_changed_files(books, projects, tmp_path):
    original_db = make_ledger_db([SAMPLE_ENTRY])
    updated_db = make_ledger_db([SAMPLE_ENTRY] * 2)
    job = FolderSync(books.spark, books.out_dir, projects)
    job.sync(
        write_files(tmp_path / "first", {f"T{n}.db": original_db for n in (1, 2, 3, 4)})
    )
    second_batch = {
        "T1.db": original_db,
        "T2.db": updated_db,
        "T3.db": b"damaged",
        "T5.db": original_db,
        "T6.db-wal": b"stray",
    }
    changes_df = job.sync(write_files(tmp_path / "second", second_batch))
    expected = ["unchanged", "replaced", "replaced", "removed", "added"]
    assert [change for _, change in sorted(collect_tuples(changes_df))] == expected
    ingested_df = books.layer("ingest_audit").read().select("file_name")
    assert_same_rows(ingested_df, [("T2.db",), ("T3.db",), ("T5.db",)])
    with parts_used(job.bronze("expenses")) as (read, written):
        assert {
            change for _, change in collect_tuples(job.sync(str(tmp_path / "second")))
        } == {"unchanged"}
    assert not read and not written
    counts_df = job.bronze("expenses").read().groupBy("file_name").count()
    assert dict(collect_tuples(counts_df)) == {"T1.db": 1, "T2.db": 2, "T5.db": 1}


def test_quarantine_replay_releases_repaired_rows_exactly_once(books, projects, rates):
    source_rows = [expense_row(name) for name in ("T1", "TWICE", " ti", "NOBODY", "T4")]
    source_df = table(
        books.spark,
        schemas.EXPENSE_ROWS,
        [*source_rows, expense_row("TWICE", amount="?")],
    )
    accepted, quarantine, outcomes = map(
        books.stored, ("accepted", "quarantine", "outcomes")
    )
    quarantine_rows(source_df, projects, rates, accepted, quarantine)
    updated_rates_df = table(
        books.spark, schemas.PINNED_RATES, [("NEW", 3.0), ("TWO", 2.0)]
    )
    for replay_id in ("first", "first", "second"):
        replay_quarantine(
            replay_id, projects, updated_rates_df, accepted, quarantine, outcomes
        )
        require_matching_row_counts(source_df, accepted, quarantine)
    first_replay_df = outcomes.read(["first"]).drop("id", "received_at")
    expected = [
        ("TWICE", "T1", "unknown_project", None, 10.0),
        ("TWICE", "T1", "unknown_project", "bad_amount", None),
        (" ti", "T1", "unknown_project", None, 10.0),
        ("NOBODY", None, "unknown_project", "unknown_project", None),
        ("T4", "T4", "no_rate", None, 30.0),
    ]
    assert_same_rows(first_replay_df, expected)
    assert quarantine.read().count() == outcomes.read(["second"]).count() == 2


def test_gold_refresh_does_not_shuffle_join_output_or_unaffected_rows(
    as_if_large, tmp_path
):
    lines_df = as_if_large.range(4000).selectExpr(
        "string(id) AS project_id",
        "DATE '2024-02-29' AS date",
        *(f"'made up' AS {column}" for column in ("country", "department", "category")),
    )
    budget_df = lines_df.selectExpr("*", "9D AS budget_eur")
    expenses_df = lines_df.selectExpr(
        "*", "3D AS amount_local", "2D AS rate", "6D AS amount_eur"
    )
    source_tables = Books(as_if_large, str(tmp_path), str(tmp_path))
    store = GoldStore(source_tables.stored("gold"), source_tables.stored("silver"))
    with work_done(as_if_large) as initial_metrics:
        store.add_load("old", budget_df, expenses_df)
    with work_done(as_if_large) as refresh_metrics:
        store.add_load(
            "new", budget_df.limit(0), expenses_df.filter("project_id = '7'")
        )
    # Each side is shuffled once for the partitioned write and once for the join.
    assert (
        initial_metrics.rows_shuffled // 4000 == 4
        and refresh_metrics.rows_shuffled < 100
    )
    counts_df = store.gold.read().groupBy("computed_in", "amount_eur").count()
    assert_same_rows(counts_df, [("old", 6.0, 3999), ("new", 6.0, 2)])
