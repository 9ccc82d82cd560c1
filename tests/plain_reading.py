"""Simple, unoptimized reference parser for archived deliveries, used to verify the Spark jobs."""

import math
import re
import sqlite3
from contextlib import closing
from dataclasses import dataclass, field
from pathlib import Path

from tests.support import run_sql, collect_tuples

DECLARED_COLUMNS = {
    "budget": "id year month department category budget_eur version".split(),
    "expenses": "id year month department category amount_local amount_eur currency".split(),
}

DECIMAL_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
_CSV_FIELD_PATTERN = re.compile(
    r'(?:"(?P<quoted>(?:[^"]|"")*+)"|(?!"))(?P<plain>[^,\n]*?)(?P<end>,|\r?\n)'
)


@dataclass
class ParsedFile:
    name: str
    kind: str
    project_id: str
    country: str | None
    currency: str | None
    status: str = "unknown_project"
    header: list[str] = field(default_factory=list)
    records: list[dict] = field(default_factory=list)

    def typed_rows(self) -> list[tuple]:
        """Return the declared columns of each record, with numeric columns cast to numbers."""
        columns = DECLARED_COLUMNS[self.kind]
        return [
            tuple(_cast_cell(name, record.get(name)) for name in columns)
            for record in self.records
        ]

    def bronze_rows(self) -> list[tuple]:
        metadata = (self.project_id, self.country, self.currency)[
            : 2 if self.kind == "budget" else 3
        ]
        return [row + metadata for row in self.typed_rows()]


def read_landing_files(tables_dir: Path) -> list[ParsedFile]:
    """Parse every budget file and ledger in the `landing_files` table under `tables_dir`."""
    aliases = dict(collect_tuples(run_sql(tables_dir, "FROM project_aliases")))
    registry = {
        key: attributes
        for key, *attributes in collect_tuples(
            run_sql(tables_dir, "FROM project_registry")
        )
    }
    files = []
    for name, content in collect_tuples(
        run_sql(tables_dir, "SELECT file_path, content FROM landing_files")
    ):
        if "/" in name or not name.endswith(("_budget.csv", ".db")):
            continue
        kind = "expenses" if name.endswith(".db") else "budget"
        project_id = (
            name[:-3] if kind == "expenses" else name[:-4].replace("_budget", "")
        )
        attributes = registry.get(aliases.get(project_id, project_id), (None, None))
        files.append(ParsedFile(name, kind, project_id, *attributes))
        if attributes[0] is not None:
            _parse_into(files[-1], content)
    return files


def _parse_into(file: ParsedFile, content: bytes) -> None:
    read_rows = csv_rows if file.kind == "budget" else _read_ledger_rows
    try:
        file.header, *rows = (read_rows(content) if content else []) or [[]]
    except (ValueError, sqlite3.DatabaseError):
        file.status = "unreadable"
        return
    # Reverse the pairs so the first occurrence of a duplicate column name takes precedence.
    file.records = [
        dict(reversed(list(zip(file.header, row, strict=False)))) for row in rows
    ]
    file.status = "loaded" if rows else "empty"


def csv_rows(content: bytes) -> list[list]:
    text = content.decode("utf-8-sig") + "\n"
    rows, row, position = [], [], 0
    while position < len(text):
        match = _CSV_FIELD_PATTERN.match(text, position)
        if match is None:
            raise ValueError("unclosed quote")
        position = match.end()
        row.append((match["quoted"] or "").replace('""', '"') + match["plain"] or None)
        if match["end"] != ",":
            if len(row) > 1 or match["plain"] or match["quoted"] is not None:
                rows.append(row)
            row = []
    if any(len(row) > len(rows[0]) for row in rows):
        raise ValueError("overlong row")
    return rows


def _read_ledger_rows(content: bytes) -> list:
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.deserialize(content[:18] + b"\x01\x01" + content[20:])
        cursor = conn.execute("SELECT * FROM expenses")
        return [[column[0] for column in cursor.description], *cursor.fetchall()]


def _cast_cell(column: str, value):
    if value is None:
        return None
    text = str(value)
    if column == "id":
        return (
            int(text)
            if re.fullmatch("-?[0-9]+", text) and abs(int(text)) < 2**63
            else None
        )
    if column in ("budget_eur", "amount_local", "amount_eur"):
        return (
            float(text)
            if DECIMAL_PATTERN.fullmatch(text) and math.isfinite(float(text))
            else None
        )
    return text
