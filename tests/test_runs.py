"""End-to-end tests from landing files to published tables. Projects and amounts are synthetic."""

import csv
import logging
from dataclasses import replace
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from outturn import schemas
from outturn.plans import layered
from outturn.plans.gold import join_budget_expenses
from outturn.plans.gold_csv import read_gold_csv
from outturn.plans.layered import STAGES, MedallionRun, publish_from_parquet
from outturn.plans.projects import ProjectRegistry
from outturn.plans.publish import (
    publish_folder,
    count_published_rows,
    rebuild_star_from_gold_csv,
)
from outturn.plans.silver import (
    clean_budget,
    clean_expenses,
    revalue_layer,
    store_layer,
)
from outturn.plans.star import build_star_schema
from outturn.storage.publishing import ParquetLayer
from tests.delivered_files import HEADER, make_budget_csv, make_ledger_db
from tests.odd_rows import budget_row, expense_row
from tests.support import (
    assert_same_rows,
    get_compression_codecs,
    inject_task_failure,
    table,
    collect_tuples,
    write_files,
)

MONTHS = [
    (year, f"{month:02d}") for year in (2023, 2024, 2025) for month in range(1, 13)
]
BUDGET_LINES = list(
    product(MONTHS, [("Ops", "Fuel"), ("Ops", "Rent"), ("Care", "Drugs")])
)
GOLD_ROW_COUNT = 2 * len(BUDGET_LINES)


@pytest.fixture(scope="module")
def landing(tmp_path_factory) -> str:
    """Write three years of landing files for two projects, one budgeted under its alias.

    Expense amounts are null for the last six months.
    """
    budget = make_budget_csv(
        *[
            ",".join(map(str, (1, *month, *labels, 100, "v1", "ok")))
            for month, labels in BUDGET_LINES
        ],
        header=f"{HEADER},remark",
    )
    ledger = make_ledger_db(
        (n, *month, *labels, 30.0 if month < (2025, "07") else None, 1.0, "WRONG")
        for n, (month, labels) in enumerate(BUDGET_LINES)
    )
    files = {
        "TI_budget.csv": budget,
        "T2_budget.csv": budget,
        "T1.db": ledger,
        "T2.db": ledger,
    }
    return write_files(tmp_path_factory.mktemp("landing"), files)


def read_exported_csv(folder: Path) -> list[dict]:
    """Read an exported CSV table without Spark, as an external consumer would."""
    parts = sorted(folder.glob("*.csv"))
    return [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_publish_folder_builds_star_schema_and_rerun_overwrites_it(
    spark, landing, projects, rates, tmp_path
):
    publish_folder(spark, landing, str(tmp_path), projects, rates, keep_extras=True)
    assert {row["extras_x"] for row in read_exported_csv(tmp_path / "gold_df")} == {
        '{"remark":"ok"}'
    }
    rebuilt_export = rebuild_star_from_gold_csv(
        spark, str(tmp_path / "gold_df"), str(tmp_path / "again")
    )

    export = publish_folder(spark, landing, str(tmp_path), projects, rates)
    assert dict(collect_tuples(count_published_rows(export))) == {
        "gold_df": GOLD_ROW_COUNT,
        "dim_date": 36,
        "dim_department": 2,
        "dim_country": 1,
        "dim_category": 3,
        "dim_project": 2,
        "fact_expenses": GOLD_ROW_COUNT,
    }
    assert_same_rows(rebuilt_export.read("fact_expenses"), export.read("fact_expenses"))
    assert read_exported_csv(tmp_path / "dim_project") == [
        {"project_id": "T1", "project_id_numeric": "1"},
        {"project_id": "T2", "project_id_numeric": "2"},
    ]
    dates = {
        row["date_id"]: ",".join(row.values())
        for row in read_exported_csv(tmp_path / "dim_date")
    }
    assert (
        dates["20230430"]
        == "20230430,2023-04-30,2023,4,30,2023,202304,April,Sunday,2,true"
    )
    fact_rows = read_exported_csv(tmp_path / "fact_expenses")
    assert {row["date_id"] for row in fact_rows} == set(dates)
    amounts = {(row["project_id_numeric"], row["amount_eur"]) for row in fact_rows}
    assert amounts == {("1", "30.0"), ("2", "60.0"), ("1", ""), ("2", "")}


def test_star_rebuild_fails_on_invalid_date_before_overwriting(spark, tmp_path):
    header = "department,category,budget_eur,project_id,country,date"
    header += ",amount_local,original_currency,rate,amount_eur"
    gold_path = tmp_path / "gold.csv"
    out_dir = str(tmp_path / "star")
    gold_path.write_text(f"{header}\nOps,Fuel,1,T1,Testland,2024-02-29,2,EUR,1,2\n")
    export = rebuild_star_from_gold_csv(spark, str(gold_path), out_dir)
    gold_path.write_text(f"{header}\nOps,Fuel,1,T1,Testland,2024-02-30,2,EUR,1,2\n")
    with pytest.raises(Exception, match="not a date: 2024-02-30"):
        rebuild_star_from_gold_csv(spark, str(gold_path), out_dir)
    assert export.read("dim_date").columns == ["date_id", "date"]
    assert collect_tuples(export.read("fact_expenses")) == [
        (20240229, 1, 1, 1, 1, 1.0, 2.0)
    ]


def test_gold_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    columns = "department,category,budget_eur,project_id,country,date,amount_eur".split(
        ","
    )
    values = ['"a\nb"', "Fuel", "1", "T1", "Testland", "2024-02-29", "2"]
    files = {
        "plain.csv": make_budget_csv(",".join(values), header=",".join(columns)),
        "other.csv": make_budget_csv(
            ",".join(["x", *values[::-1]]),
            header=",".join(["Date", *columns[::-1]]),
            end="\r\n",
        ),
        "_SUCCESS": b"not a table",
    }
    gold_dir = write_files(tmp_path / "gold", files)
    out_dir = str(tmp_path / "star")
    export = rebuild_star_from_gold_csv(spark, gold_dir, out_dir)
    assert (
        collect_tuples(export.read("fact_expenses"))
        == [(20240229, 1, 1, 1, 1, 1.0, 2.0)] * 2
    )
    assert collect_tuples(export.read("dim_department")) == [("a\nb", 1)]
    write_files(
        tmp_path / "gold", {"short.csv": make_budget_csv(header=",".join(columns[1:]))}
    )
    with pytest.raises(
        schemas.SchemaError, match="short.csv: lacks required columns: department"
    ):
        rebuild_star_from_gold_csv(spark, gold_dir, out_dir)


def test_medallion_run_resumes_without_landing_dir(
    spark, landing, projects, rates, tmp_path, monkeypatch, caplog
):
    run = MedallionRun(spark, landing, str(tmp_path), projects, rates, "nightly")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped midway"
    ):
        patch.setattr(
            layered,
            "clean_expenses",
            lambda *args: inject_task_failure(clean_expenses(*args)),
        )
        run.run()
    assert not run.table("silver_expenses").exists()

    resumed_run = replace(run, landing_dir=str(tmp_path / "gone"))
    with caplog.at_level(logging.INFO, "outturn"):
        assert resumed_run.run(through="silver") == ["silver"]
        assert resumed_run.run() == ["model"]
        assert resumed_run.run() == []
    assert "cover the same projects" in caplog.text
    assert run.table("dim_month_calendar").read().count() == 36

    fact_rows = collect_tuples(run.table("fact_analysis").read())
    assert len(fact_rows) == 2 * GOLD_ROW_COUNT
    assert replace(run, run_id="again").run() == list(STAGES)
    assert_same_rows(run.table("fact_analysis").read(), fact_rows)


def test_publishes_layers_from_external_parquet(spark, projects, rates, tmp_path):
    line_key = {
        "project_id": "T2",
        "year": 2024,
        "month": 2,
        "department": "Ops",
        "category": "Fuel",
    }
    input_paths = [
        str(tmp_path / name) for name in ("budget.parquet", "expenses.parquet")
    ]
    for path, amount_column in zip(input_paths, ("budget_eur", "amount_local")):
        pq.write_table(pa.Table.from_pylist([{amount_column: 5, **line_key}]), path)
    output_paths = publish_from_parquet(
        spark, *input_paths, str(tmp_path / "out"), projects, rates
    )
    with pytest.raises(schemas.SchemaError, match="amount_local"):
        publish_from_parquet(
            spark,
            input_paths[0],
            input_paths[0],
            str(tmp_path / "out"),
            projects,
            rates,
        )
    fact_table = pq.read_table(
        output_paths["fact_analysis"], columns=["record_type", "amount_eur_final"]
    )
    assert_same_rows(fact_table, [("Budget", 5.0), ("Expense", 10.0)])


def test_silver_warns_on_invalid_periods_and_can_be_revalued(
    spark, projects, rates, tmp_path, caplog
):
    rows = [
        expense_row("T1"),
        expense_row("T2"),
        expense_row("T4", period=("2024", "13")),
    ]
    layer = ParquetLayer(spark, str(tmp_path / "silver"))
    store_layer(
        clean_expenses(table(spark, schemas.EXPENSE_ROWS, rows), projects, rates), layer
    )
    assert "invalid period" in caplog.text
    for _ in range(2):
        revalue_layer(
            layer, table(spark, schemas.PINNED_RATES, [("NEW", 3.0), ("EUR", 9.0)])
        )
        amounts = dict(collect_tuples(layer.read().select("project_id", "amount_eur")))
        assert amounts == {"T1": 10.0, "T2": None, "T4": 30.0}


def test_gold_join_is_many_to_many_and_null_safe(spark, projects, rates):
    line_key = {"department": None, "period": ("2024", "13")}
    budget_df = table(
        spark, schemas.BUDGET_ROWS, [budget_row(**line_key)] * 2 + [budget_row()]
    )
    expenses_df = table(spark, schemas.EXPENSE_ROWS, [expense_row(**line_key)] * 3)
    gold_df = join_budget_expenses(
        clean_budget(budget_df, projects), clean_expenses(expenses_df, projects, rates)
    )
    assert (
        collect_tuples(gold_df)
        == [(None, "Fuel", 100, "T1", "Testland", None, 10, "EUR", 1, 10)] * 6
    )


def test_clean_expenses_reports_missing_column(spark, projects, rates):
    df = table(spark, schemas.EXPENSE_ROWS, []).drop("month")
    with pytest.raises(schemas.SchemaError, match="month"):
        clean_expenses(df, projects, rates)


def test_registry_rejects_duplicate_projects(projects):
    with pytest.raises(schemas.SchemaError, match="project_registry has 2 rows"):
        ProjectRegistry(
            projects.registry.union(projects.registry), projects.aliases
        ).validate()


@pytest.fixture
def reloaded_gold(spark, tmp_path):
    header = "department,category,budget_eur,project_id,country,date,amount_eur"
    (tmp_path / "gold.csv").write_text(
        f"{header}\nOps,Fuel,1,T1,Testland,2024-02-29,2\n"
    )
    return read_gold_csv(spark, str(tmp_path / "gold.csv"))


def test_parsed_gold_csv_is_stored_with_zstd(reloaded_gold):
    assert get_compression_codecs(reloaded_gold) == {"ZSTD"}


def test_star_schema_gold_copy_is_stored_with_zstd(reloaded_gold):
    assert get_compression_codecs(
        build_star_schema(reloaded_gold.drop("extras"))["gold_df"]
    ) == {"ZSTD"}
