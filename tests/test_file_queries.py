"""Test the queries over landing files against the reference parser."""

import json
from collections.abc import Iterator
from pathlib import Path

import pytest

from outturn.catalog import all_queries
from tests.odd_rows import DEFAULT_RECEIVED_AT
from tests.plain_reading import DECLARED_COLUMNS, ParsedFile, read_landing_files
from tests.support import (
    assert_same_rows,
    run_sql,
    running_ahead,
    run_reference_sql,
    collect_tuples,
    write_tables,
)


class ExpectedResults:
    """Expected rows for each query. Public methods are named after the queries they verify."""

    def __init__(self, tables: Path, tmp_dir: Path):
        self._files = read_landing_files(tables)
        # Write the parsed rows as input tables so the library's reference SQL can query them.
        self._as_tables = write_tables(
            tmp_dir,
            budget_rows=[
                (row[7], index, *row[1:7], DEFAULT_RECEIVED_AT)
                for index, row in enumerate(self.bronze_budget())
            ],
            expense_rows=[
                (row[8], index, *row[1:5], repr(row[5]), *row[6:8], DEFAULT_RECEIVED_AT)
                for index, row in enumerate(self.bronze_expenses())
            ],
            project_registry=collect_tuples(run_sql(tables, "FROM project_registry")),
            project_aliases=collect_tuples(run_sql(tables, "FROM project_aliases")),
            pinned_rates=collect_tuples(
                run_reference_sql(tables, "rate_snapshot").select(["currency", "rate"])
            ),
        )

    def bronze_budget(self):
        return [row for file in self._loaded("budget") for row in file.bronze_rows()]

    def bronze_expenses(self):
        return [row for file in self._loaded("expenses") for row in file.bronze_rows()]

    def scan_budget_csv(self):
        return self._scanned("budget")

    def scan_sqlite_expenses(self):
        return self._scanned("expenses")

    def budget_schema_drift(self):
        return self._column_usage("budget")

    def ledger_schema_drift(self):
        return self._column_usage("expenses")

    def ingest_audit(self):
        return [
            (f.name, f.kind, f.project_id, f.status, len(f.records))
            for f in self._files
        ]

    def stream_landing_folder(self):
        for file in [*self._loaded("budget"), *self._loaded("expenses")]:
            amounts = [row[5] for row in file.typed_rows() if row[5] is not None]
            aggregates = (len(file.records), len(amounts), float(sum(amounts)))
            yield (file.name, file.kind, file.project_id, file.country, *aggregates)

    def folder_to_star(self):
        label_exprs = (
            "nullif(project_id, ''), nullif(country, ''), nullif(department, '')"
        )
        select_sql = f"SELECT date, {label_exprs}, nullif(category, ''), budget_eur, amount_eur FROM stated"
        return run_reference_sql(self._as_tables, "gold", select_sql)

    def extra_columns_to_star(self):
        """Yield fact rows with their extra columns, using the row index as a surrogate ID."""
        records = [
            [r for file in self._loaded(kind) for r in file.records]
            for kind in DECLARED_COLUMNS
        ]
        gold_columns = run_reference_sql(self._as_tables, "gold").column_names
        extra_columns = [
            {name for file in self._loaded(kind) for name in file.header}
            - {*DECLARED_COLUMNS[kind], *gold_columns}
            for kind in DECLARED_COLUMNS
        ]
        key_exprs = ", ".join(
            f"dense_rank() OVER (ORDER BY nullif({column}, '') NULLS LAST)"
            for column in ("department", "country", "category", "project_id")
        )
        select_sql = f"""SELECT strftime(date, '%Y%m%d')::INT, {key_exprs}, budget_eur, amount_eur,
                            id_x, id_y
                     FROM stated"""
        for *fact, id_x, id_y in collect_tuples(
            run_reference_sql(self._as_tables, "budget_actual_join", select_sql)
        ):
            extras = {
                name
                + suffix
                * (name in extra_columns[0] & extra_columns[1]): record.get(name)
                for record, columns, suffix in zip(
                    (records[0][id_x], records[1][id_y]), extra_columns, ("_x", "_y")
                )
                for name in columns
            }
            non_empty_pairs = [
                f"{n}={extras[n]}"
                for n in sorted(extras)
                if extras[n] not in (None, "")
            ]
            yield (*fact, "|".join(non_empty_pairs) or None)

    def layered_run_with_restart(self):
        select_sql = """SELECT record_type, project_id, year_month_key, strftime(date, '%b'),
                           count(*), sum(amount_eur_final)
                    FROM stated GROUP BY ALL"""
        return run_reference_sql(self._as_tables, "fact_analysis", select_sql)

    def _loaded(self, kind: str) -> list[ParsedFile]:
        return [file for file in self._files if file.kind == kind and file.records]

    def _scanned(self, kind: str) -> Iterator[tuple]:
        for file in self._loaded(kind):
            extra_columns = [
                name for name in file.header if name not in DECLARED_COLUMNS[kind]
            ]
            for row, record in zip(file.typed_rows(), file.records, strict=True):
                extras = {
                    n: None if record.get(n) is None else str(record[n])
                    for n in extra_columns
                }
                extras_json = json.dumps(
                    extras, separators=(",", ":"), ensure_ascii=False
                )
                yield (*row, file.name, extras_json)

    def _column_usage(self, kind: str) -> Iterator[tuple]:
        files = self._loaded(kind)
        records = [record for file in files for record in file.records]
        for name in {
            *DECLARED_COLUMNS[kind],
            *(name for file in files for name in file.header),
        }:
            non_null_count = sum(record.get(name) is not None for record in records)
            file_count = sum(name in file.header for file in files)
            yield (
                name,
                name in DECLARED_COLUMNS[kind],
                file_count,
                non_null_count,
                len(records) - non_null_count,
            )


FILE_QUERIES = [name for name in vars(ExpectedResults) if not name.startswith("_")]
SESSION_BY_DATASET = {
    "odd_tables": "as_if_large",
    "empty_tables": "spark",
    "sample_tables": "spark",
}


@pytest.fixture(scope="module", params=SESSION_BY_DATASET)
def file_run(request, tmp_path_factory):
    folder = request.getfixturevalue(request.param)
    spark = request.getfixturevalue(SESSION_BY_DATASET[request.param])
    with running_ahead(request, all_queries(), spark, folder) as futures:
        yield ExpectedResults(folder, tmp_path_factory.mktemp("parsed")), futures


@pytest.mark.parametrize("name", FILE_QUERIES)
def test_query_matches_reference_implementation(file_run, name):
    expected, futures = file_run
    assert_same_rows(futures[name].result(), getattr(expected, name)())
