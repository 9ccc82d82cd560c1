"""Valid and deliberately corrupted input files for tests. All data is synthetic."""

import sqlite3
from collections.abc import Iterable
from contextlib import closing

HEADER = "id,year,month,department,category,budget_eur,version"
LEDGER_COLUMNS = """id INTEGER, year INTEGER, month TEXT, department TEXT, category TEXT,
                    amount_local REAL, amount_eur REAL, currency TEXT"""
SAMPLE_ENTRY = (1, 2024, "02", "Ops", "Fuel", 10.0, None, "EUR")


def make_budget_csv(*lines: str, header: str = HEADER, end: str = "\n") -> bytes:
    return "".join(line + end for line in (header, *lines)).encode()


def make_ledger_db(
    rows: Iterable[tuple],
    columns: str = LEDGER_COLUMNS,
    name: str = "expenses",
    options: str = "",
) -> bytes:
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.execute(f"CREATE TABLE {name} ({columns}) {options}")
        for row in rows:
            conn.execute(
                f"INSERT INTO {name} VALUES ({', '.join('?' * len(row))})", row
            )
        conn.commit()
        return conn.serialize()


def enable_wal_mode(db_bytes: bytes) -> bytes:
    return db_bytes[:18] + b"\x02\x02" + db_bytes[20:]


def corrupt_last_page(db_bytes: bytes) -> bytes:
    return db_bytes[:-4096] + b"\xff" * 4096


EDGE_CASE_FILES = {
    "T1_budget.csv": b"\xef\xbb\xbf"
    + make_budget_csv(
        "1,2024,02,Ops,Fuel, 45.10 ,v1",
        "",
        '2,2024,2,"two\r\nlines","a,""b""\\",1e999,""',
        "9223372036854775808,2024,13,NA, Fuel ,.75",
        '1.0,2024,02,,5" pipe,15d,v1',
        f"4,2024,02,Ops,{'long ' * 40_000},1,v1",
        end="\r\n",
    ),
    "TI_budget.csv": make_budget_csv(
        "7,Fuel,Ops,02,2024,8,x,ignored",
        header="Budget_EUR,category,department,month,year,id,donor note,year",
    ),
    "T_budget2_budget.csv": make_budget_csv(
        "1,2024,02,Ops,Fuel,3,v1", "1,2024,02,Ops,Fuel,3,v1"
    )[:-1],
    "T2_budget.csv": make_budget_csv(
        *["1,2024,02,Ops,Fuel,3,v1"] * 600, "1,2,3,4,5,6,7,8"
    ),
    "T3_budget.csv": make_budget_csv('1,2024,02,"Ops,Fuel,3,v1'),
    "T4_budget.csv": make_budget_csv("1,2024,02,Ops,Fuel,3,v1")
    + "2,2024,02,Café".encode("latin-1"),
    "T5_budget.csv": make_budget_csv("", ""),
    "T6_budget.csv": b"",
    "50% é #1?_budget.csv": b"",
    "T1_budget.CSV": make_budget_csv("1,2024,02,Ops,Fuel,3,v1"),
    "year=2024/T1_budget.csv": make_budget_csv("1,2024,02,Ops,Fuel,3,v1"),
    "T1.db": enable_wal_mode(
        make_ledger_db(
            [
                SAMPLE_ENTRY,
                SAMPLE_ENTRY,
                (2**40, "FY25", 3, "NA", " Fuel ", " 45.10 ", float("inf"), ""),
                ("x", 2024, "2", "two\r\nlines", 'a,"b"\\', 0.1 + 0.2, "87,5", None),
                (1.5, 2024, "02", "", '5" pipe', 1e-7, 1e22, "EUR"),
                (None, 2024, "02", None, '5" pipe', "15d", None, "EUR"),
            ]
        )
    ),
    "TI.db": make_ledger_db(
        [(5, "V-1", "Fuel", "Ops", "02", 2024, 3.0)],
        "id INTEGER PRIMARY KEY, voucher, category, department, month, year, Amount_Local",
        options="WITHOUT ROWID",
    ),
    "RENAMED.db": make_ledger_db([SAMPLE_ENTRY]),
    "T2.db": corrupt_last_page(make_ledger_db([SAMPLE_ENTRY] * 2000)),
    "T3.db": make_ledger_db([SAMPLE_ENTRY], name="spending"),
    "T4.db": b"this is no database" * 40,
    "T5.db": make_ledger_db([]),
    "T6.db": b"",
    "TWICE.db": make_ledger_db([SAMPLE_ENTRY]),
}
