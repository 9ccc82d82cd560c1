"""End-to-end tests for each CLI subcommand, using real directories and synthetic data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from outturn import schemas
from outturn.catalog import all_queries
from outturn.cli import main
from outturn.storage.csv_export import CsvExport
from outturn.storage.publishing import ParquetLayer
from outturn.storage.stored_table import StoredTable
from tests.delivered_files import SAMPLE_ENTRY, make_budget_csv, make_ledger_db
from tests.odd_rows import (
    PINNED_RATES,
    REGISTRY,
    DEFAULT_RECEIVED_AT,
    parse_utc,
    budget_row,
    expense_row,
    make_rate_payload,
)
from tests.support import make_arrow_table, collect_tuples, write_files, write_tables


@pytest.fixture
def outturn(spark, tmp_path):
    """Return a CLI runner that expands `{tables}`, `{landing}` and `{out}` to test directories."""
    files = {
        "T2_budget.csv": make_budget_csv("1,2024,02,Ops,Fuel,5,v1"),
        "T2.db": make_ledger_db([SAMPLE_ENTRY]),
    }
    folders = {
        "landing": write_files(tmp_path / "landing", files),
        "out": tmp_path / "out",
        "tables": write_tables(
            tmp_path / "tables",
            project_registry=REGISTRY,
            pinned_rates=PINNED_RATES,
            rate_responses=[(1, "TWO", DEFAULT_RECEIVED_AT, make_rate_payload(EUR=3))],
            budget_rows=[budget_row(amount=5.0)],
        ),
    }
    return lambda command: main([arg.format(**folders) for arg in command.split()])


def amounts(df) -> list[float]:
    return [amount for (amount,) in collect_tuples(df.select("amount_eur"))]


def test_star_and_remodel(outturn, spark, tmp_path):
    assert outturn("star --landing {landing} --tables {tables} --out {out}") == 0
    assert outturn("remodel --gold {out}/gold_df --out {out}/again") == 0
    for folder in ("out", "out/again"):
        assert amounts(CsvExport(spark, tmp_path / folder).read("fact_expenses")) == [
            30
        ]


def test_layers_and_revalue(outturn, spark, tmp_path):
    silver = ParquetLayer(spark, tmp_path / "out/silver_expenses")
    outturn(
        "layers --landing {landing} --tables {tables} --out {out} --run-id 1 --through silver"
    )
    assert amounts(silver.read()) == [30]
    outturn("revalue --layer {out}/silver_expenses --tables {tables} --rates pinned")
    assert amounts(silver.read()) == [20]


def test_watch(outturn, spark, tmp_path):
    assert outturn("watch --landing {landing} --tables {tables} --out {out}") == 0
    assert StoredTable(spark, tmp_path / "out/ingest_audit").read().count() == 2


@pytest.mark.parametrize(
    "job, stored, row_count",
    [
        ("silver", "silver_expenses", 2),
        ("dedup", "postings", 1),
        ("deliveries", "deliveries", 2),
        ("spending", "spending", 1),
        ("alerts", "alerts", 1),
    ],
)
def test_stream(outturn, spark, tmp_path, job, stored, row_count):
    inbox = Path(write_files(tmp_path / "inbox", {}))
    rows = [expense_row(), expense_row(received=parse_utc("2024-05-01"))]
    pq.write_table(make_arrow_table(schemas.EXPENSE_ROWS, rows), inbox / "rows.parquet")
    assert (
        outturn(f"stream {job} --inbox {inbox} --tables {{tables}} --out {{out}}") == 0
    )
    assert StoredTable(spark, tmp_path / "out" / stored).read().count() == row_count


def test_fetch_appends_to_saved_responses(spark, tmp_path):
    for name, rows in (("project_registry", REGISTRY[:2]), ("project_aliases", [])):
        schema = getattr(schemas, name.upper())
        pq.write_table(make_arrow_table(schema, rows), tmp_path / f"{name}.parquet")
    (tmp_path / "address").write_text(f"{tmp_path.as_uri()}/{{currency}}\n")
    for rate in (2, 3):
        (tmp_path / "TWO").write_text(make_rate_payload(EUR=rate))
        assert (
            main(["fetch", f"--tables={tmp_path}", f"--url-file={tmp_path}/address"])
            == 0
        )
    snapshot_df = all_queries()["rate_snapshot"](spark, str(tmp_path))
    assert dict(collect_tuples(snapshot_df.select("currency", "rate"))) == {
        "EUR": 1,
        "TWO": 3,
    }


def test_query(outturn, tmp_path):
    assert outturn("query silver_budget --tables {tables} --out {out}") == 0
    assert pq.read_table(tmp_path / "out/results/silver_budget")[
        "budget_eur"
    ].to_pylist() == [5]


def test_list_describes_every_query(outturn, capsys):
    assert outturn("list") == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[1] for line in lines] == list(all_queries())


def test_readme_mentions_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    jobs = [
        name
        for name, query in all_queries().items()
        if ".steps." not in query.__module__
    ]
    assert [name for name in jobs if f"`{name}`" not in readme] == []


def test_missing_input_logs_error_and_exits_nonzero(outturn, caplog):
    assert (
        outturn("star --landing {landing}/missing --tables {tables} --out {out}") == 1
    )
    assert "no delivery folder" in caplog.text
    assert outturn("query gold --tables {tables}/missing --out {out}") == 1
    assert "no table" in caplog.text
