"""Tests for reading delivery folders, input tables and the rate service, using synthetic files."""

import io
import sqlite3
import tempfile
import tracemalloc
from contextlib import closing
from pathlib import Path
from urllib.error import HTTPError

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outturn import schemas
from outturn.plans.bronze import SOURCE_KINDS, get_bronze_table, ingest_folder
from outturn.rates.responses import get_latest_rates
from outturn.sources import csv_file as csv_reader
from outturn.sources import folder as folder_source
from outturn.sources import ledger_db as ledger_reader
from outturn.sources import rate_service
from outturn.sources.archive import restore_folder
from outturn.sources.tables import read_table
from tests.delivered_files import (
    SAMPLE_ENTRY,
    EDGE_CASE_FILES,
    make_budget_csv,
    enable_wal_mode,
    make_ledger_db,
)
from tests.odd_rows import DEFAULT_RECEIVED_AT, budget_row, make_rate_payload
from tests.plain_reading import csv_rows
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    table,
    collect_tuples,
    write_files,
)


@pytest.fixture(scope="module")
def landing(tmp_path_factory) -> Path:
    return Path(
        write_files(
            tmp_path_factory.mktemp("files") / "délivré 100% #1", EDGE_CASE_FILES
        )
    )


@pytest.fixture(scope="module")
def delivery(spark, landing, projects):
    return ingest_folder(spark, str(landing), projects)


def read_in_slices(reader, path: Path, slice_bytes: int) -> tuple[int, list]:
    uri = f"file:{path}"
    slices = reader.plan_slices(uri, path.stat().st_size, slice_bytes)
    batches = [batch for bounds in slices for batch in reader.read_slice(uri, bounds)]
    return len(slices), [
        row for batch in batches for row in collect_tuples(pa.table(batch))
    ]


def test_audit_assigns_first_matching_status_to_each_file(delivery):
    audit = {
        row.file_name: (row.status, row.row_count) for row in delivery.audit().collect()
    }
    assert audit == {
        "T1_budget.csv": ("loaded", 5),
        "TI_budget.csv": ("loaded", 1),
        "T_budget2_budget.csv": ("loaded", 2),
        "T2_budget.csv": ("unreadable", 0),
        "T3_budget.csv": ("unreadable", 0),
        "T4_budget.csv": ("unreadable", 0),
        "T5_budget.csv": ("empty", 0),
        "T6_budget.csv": ("empty", 0),
        "50% é #1?_budget.csv": ("unknown_project", 0),
        "T1.db": ("loaded", 6),
        "TI.db": ("loaded", 1),
        "RENAMED.db": ("loaded", 1),
        "T2.db": ("unreadable", 0),
        "T3.db": ("unreadable", 0),
        "T4.db": ("unreadable", 0),
        "T5.db": ("empty", 0),
        "T6.db": ("empty", 0),
        "TWICE.db": ("unknown_project", 0),
    }


def test_columns_match_by_exact_name_and_unmatched_go_to_extras(delivery):
    row = delivery.rows("budget").filter("file_name = 'TI_budget.csv'").first()
    assert (row.id, row.year, row.budget_eur, row.version) == (8, "2024", None, None)
    assert (row.project_id, row.country) == ("TI", "Testland")
    assert row.extras == {"Budget_EUR": "7", "donor note": "x"}


def test_ingest_does_not_modify_landing_folder(delivery, landing):
    files = [path for path in landing.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(landing)): path.read_bytes() for path in files
    } == EDGE_CASE_FILES


def test_sliced_ingest_matches_unsliced_ingest(spark, landing, projects, delivery):
    sliced = ingest_folder(spark, str(landing), projects, slice_bytes=128)
    assert_same_rows(sliced.audit().drop("error"), delivery.audit().drop("error"))
    for kind in SOURCE_KINDS:
        assert_same_rows(sliced.rows(kind), delivery.rows(kind))


@pytest.mark.parametrize("slice_bytes", [1, 7, 50, 400])
def test_budget_csv_is_not_split_inside_quoted_field(tmp_path, slice_bytes):
    lines = [
        '1,2024,02,"a\n""b""\n\nc,",5" pipe,1,"v\r\n1"',
        "2,2024,02,Café,Fuel,1,v1",
        "",
    ] * 20
    path = tmp_path / "T1_budget.csv"
    path.write_bytes(b"\xef\xbb\xbf" + make_budget_csv(*lines))
    slice_count, rows = read_in_slices(csv_reader, path, slice_bytes)
    assert slice_count > 2
    assert [row[3] for row in rows] == ['a\n"b"\n\nc,', "Café"] * 20


@pytest.mark.parametrize(
    "columns, options",
    [
        ("id, part", ""),
        ("id INTEGER PRIMARY KEY, part", ""),
        ("id, part, PRIMARY KEY (part, id)", "WITHOUT ROWID"),
    ],
)
def test_ledger_is_split_evenly_regardless_of_primary_key(tmp_path, columns, options):
    entries = [(i**7, i % 3) for i in range(100)]
    path = tmp_path / "T1.db"
    path.write_bytes(make_ledger_db(entries, columns, options=options))
    slice_count, rows = read_in_slices(ledger_reader, path, slice_bytes=640)
    assert slice_count == 10
    assert sorted(tuple(map(int, row)) for row in rows) == entries


@pytest.mark.parametrize("slice_bytes", [1, 10_000])
def test_csv_preserves_bare_carriage_return_and_text_after_closing_quote(
    tmp_path, slice_bytes
):
    path = tmp_path / "T1_budget.csv"
    path.write_bytes(
        make_budget_csv('"Ops" ,Fuel', "Ops\rCare,Fuel", 'a\r"b,c', header="one,two")
    )
    _, rows = read_in_slices(csv_reader, path, slice_bytes)
    assert rows == [("Ops ", "Fuel"), ("Ops\rCare", "Fuel"), ('a\r"b', "c")]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*'a é,"\r\n\ufeff', '""', "\r\n", "x,y\n"])),
    st.integers(1, 40),
)
def test_csv_reader_matches_reference_parser(tmp_path_factory, tokens, slice_bytes):
    path = tmp_path_factory.getbasetemp() / "any.csv"
    path.write_bytes("".join(["one,two\n", *tokens]).encode())
    try:
        expected = [(*row, None)[:2] for row in csv_rows(path.read_bytes())[1:]]
    except ValueError:
        with pytest.raises(csv_reader.MalformedCsvError):
            read_in_slices(csv_reader, path, slice_bytes)
    else:
        assert read_in_slices(csv_reader, path, slice_bytes)[1] == expected


def test_regular_files_skip_per_cell_python_fallback(tmp_path, monkeypatch):
    monkeypatch.delattr(csv_reader, "_irregular_columns")
    monkeypatch.delattr(ledger_reader, "cell_text")
    files = {
        "csv": make_budget_csv('1,"a\n""b"""', header="x,y", end="\r\n"),
        "db": make_ledger_db([SAMPLE_ENTRY]),
    }
    write_files(tmp_path, files)
    assert read_in_slices(csv_reader, tmp_path / "csv", 100)[1] == [("1", 'a\n"b"')]
    assert read_in_slices(ledger_reader, tmp_path / "db", 100)[1] == [SAMPLE_ENTRY]


def test_counts_only_ingest_audits_without_storing_rows(
    spark, landing, projects, delivery
):
    counts_only_delivery = ingest_folder(
        spark, str(landing), projects, counts_only=True
    )
    assert counts_only_delivery.chunks.filter("size(rows) > 0").isEmpty()
    assert_same_rows(counts_only_delivery.audit(), delivery.audit())


def test_unmounted_ledger_is_read_in_bounded_memory(tmp_path, monkeypatch):
    path = tmp_path / "T1.db"
    temp_dir = Path(write_files(tmp_path / "copies", {}))
    path.write_bytes(
        enable_wal_mode(make_ledger_db((n, *SAMPLE_ENTRY[1:]) for n in range(500)))
    )
    with closing(sqlite3.connect(path)) as conn:
        conn.execute("CREATE TABLE scans AS SELECT zeroblob(40000000)")
    _, mounted_rows = read_in_slices(ledger_reader, path, 6400)
    monkeypatch.setattr(ledger_reader, "mounted_path", lambda uri: None)
    monkeypatch.setattr(tempfile, "tempdir", str(temp_dir))
    tracemalloc.start()
    slice_count, fetched_rows = read_in_slices(ledger_reader, path, 4)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        slice_count == 3 and len(fetched_rows) == 500 and fetched_rows == mounted_rows
    )
    assert peak_bytes < path.stat().st_size / 4
    assert not list(temp_dir.iterdir())


def test_reads_only_committed_wal_changes(tmp_path):
    live_dir = Path(
        write_files(tmp_path / "live", {"T1.db": make_ledger_db([(1,), (2,)], "id")})
    )
    with closing(sqlite3.connect(live_dir / "T1.db", isolation_level=None)) as conn:
        conn.executescript("""PRAGMA journal_mode = WAL; PRAGMA cache_size = 1;
               INSERT INTO expenses VALUES (3); DELETE FROM expenses WHERE id = 1;
               BEGIN; INSERT INTO expenses VALUES (zeroblob(1000000));""")
        files = {
            name: (live_dir / name).read_bytes() for name in ("T1.db", "T1.db-wal")
        }
    snapshot_dir = Path(write_files(tmp_path / "copied", files))
    assert read_in_slices(ledger_reader, snapshot_dir / "T1.db", 1) == (2, [(2,), (3,)])
    assert {path.name: path.read_bytes() for path in snapshot_dir.iterdir()} == files


def make_ledger_with_wal(folder: Path, changes: str) -> dict[str, bytes]:
    """Return the database and WAL files of a ledger seeded with id 1, after running `changes`."""
    write_files(folder, {"T1.db": make_ledger_db([(1,)], "id")})
    with closing(sqlite3.connect(folder / "T1.db", isolation_level=None)) as conn:
        conn.executescript(
            f"PRAGMA journal_mode = WAL; PRAGMA cache_size = 1; {changes}"
        )
        return {name: (folder / name).read_bytes() for name in ("T1.db", "T1.db-wal")}


@pytest.mark.parametrize(
    "changes, damaged, expected",
    [
        ("INSERT INTO expenses VALUES (2)", {}, [(1,), (2,)]),
        ("BEGIN; INSERT INTO expenses VALUES (zeroblob(1000000))", {}, [(1,)]),
        (
            "INSERT INTO expenses VALUES (2)",
            {"T1.db-wal": b"no side file" * 50},
            [(1,)],
        ),
    ],
)
def test_mounted_ledger_and_wal_are_read_in_place(
    tmp_path, monkeypatch, changes, damaged, expected
):
    files = make_ledger_with_wal(tmp_path / "live", changes) | damaged
    snapshot_dir = Path(write_files(tmp_path / "copied", files))
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path / "no room for copies"))
    assert read_in_slices(ledger_reader, snapshot_dir / "T1.db", 1)[1] == expected
    assert {path.name: path.read_bytes() for path in snapshot_dir.iterdir()} == files


@pytest.mark.parametrize("length", [0, 1, 20, 600])
def test_truncated_ledger_raises_and_preserves_wal(tmp_path, length):
    files = make_ledger_with_wal(tmp_path / "live", "INSERT INTO expenses VALUES (2)")
    files["T1.db"] = files["T1.db"][:length]
    snapshot_dir = Path(write_files(tmp_path / "copied", files))
    with pytest.raises(ledger_reader.DAMAGE):
        list(ledger_reader.read_slice(f"file:{snapshot_dir}/T1.db", None))
    assert {path.name: path.read_bytes() for path in snapshot_dir.iterdir()} == files


def test_storage_error_is_not_treated_as_corrupt_file(tmp_path):
    for reader in (csv_reader, ledger_reader):
        with pytest.raises(OSError):
            list(reader.read_slice(f"file:{tmp_path}/gone", None))


def test_large_file_listing_runs_in_spark_task(spark, landing, monkeypatch):
    driver_listing_df = folder_source.list_files(spark, str(landing))
    monkeypatch.setattr(folder_source, "_FILES_PER_BATCH", 4)
    task_listing_df = folder_source.list_files(spark, str(landing))
    assert task_listing_df.inputFiles() and not driver_listing_df.inputFiles()
    assert_same_rows(task_listing_df, driver_listing_df)


def test_missing_folder_fails_fast(spark, projects, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest_folder(spark, str(tmp_path / "missing"), projects)


def test_delivery_without_rows_is_logged_and_preserves_bronze(
    spark, projects, tmp_path, caplog
):
    for name, content in (
        ("good", make_ledger_db([SAMPLE_ENTRY])),
        ("bad", b"no database"),
    ):
        folder = write_files(tmp_path / name, {"T1.db": content})
        ingest_folder(spark, folder, projects, ["expenses"]).store(str(tmp_path))
    assert get_bronze_table(spark, str(tmp_path), "expenses").read().count() == 1
    assert "skipped 1 file(s) as unreadable" in caplog.text


def test_restore_folder_rejects_path_traversal(spark, tmp_path):
    archive_df = table(
        spark, schemas.LANDING_FILES, [("../escaped", DEFAULT_RECEIVED_AT, b"x")]
    )
    with pytest.raises(Exception, match="leads out of the folder"):
        restore_folder(archive_df, str(tmp_path / "restored"))
    assert not (tmp_path / "escaped").exists()


def test_missing_column_raises_schema_error(spark, tmp_path):
    arrow_table = make_arrow_table(schemas.BUDGET_ROWS, [budget_row()]).drop_columns(
        "budget_eur"
    )
    pq.write_table(arrow_table, tmp_path / "budget.parquet")
    with pytest.raises(schemas.SchemaError, match="budget_eur"):
        read_table(spark, str(tmp_path / "budget.parquet"), schemas.BUDGET_ROWS)


def test_each_currency_is_fetched_once(spark, tmp_path):
    (tmp_path / "TWO.json").write_text(make_rate_payload(EUR=2))
    currencies_df = table(spark, "currency string", [("TWO",), ("TWO",), ("NEW",)])
    responses_df = rate_service.fetch_responses(
        currencies_df, f"{tmp_path.as_uri()}/{{currency}}.json"
    )
    (tmp_path / "TWO.json").write_text(make_rate_payload(EUR=3))
    assert responses_df.schema.simpleString() == schemas.RATE_RESPONSES.simpleString()
    assert responses_df.count() == 2
    assert sorted(
        collect_tuples(get_latest_rates(responses_df).drop("target_currency"))
    ) == [
        ("EUR", 1.0, None),
        ("NEW", None, "no-response"),
        ("TWO", 2.0, None),
    ]


def test_fetch_payload_returns_http_error_body(monkeypatch):
    def raise_forbidden(url, timeout):
        raise HTTPError(url, 403, "Forbidden", None, io.BytesIO(b'{"result":"error"}'))

    monkeypatch.setattr(rate_service, "urlopen", raise_forbidden)
    assert (
        rate_service.fetch_payload("https://rates.invalid/TWO", 1)
        == '{"result":"error"}'
    )
