"""Look up built-in queries and their reference SQL by name.

A package with a `queries` module keeps its reference SQL in its `sql` directory. The statements
are written for DuckDB and favour readability over scalability; the tests compare each query's
result with that of its statement. A statement may select from any other by file name.
"""

import inspect
import re
from collections.abc import Callable, Iterator
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "rates",
    "reports",
    "quality",
    "loads",
    "streaming",
    "models",
    "steps",
)

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all `queries` modules. Each takes a session and input path."""
    modules = [import_module(f"outturn.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_statement(name: str) -> bool:
    """Return whether `name` has reference SQL. Estimates, models and file parsing have none."""
    return name in _load_statements()


def build_statement(name: str) -> str:
    """Return the reference SQL for `name`, with its dependencies prepended as CTEs."""
    *dependencies, _ = dict.fromkeys(_in_dependency_order(name))
    if not dependencies:
        return _load_statements()[name]
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})" for cte in [*dependencies, name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    sql_dirs = [resources.files("outturn") / package / "sql" for package in PACKAGES]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def _in_dependency_order(name: str) -> Iterator[str]:
    for table in _TABLE_NAME.findall(_load_statements()[name]):
        if table in _load_statements():
            yield from _in_dependency_order(table)
    yield name
