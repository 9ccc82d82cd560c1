"""Input table schemas and validation checks."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a table is missing a required column or has a duplicate key."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BUDGET_ROWS = _build_schema(
    project_id=StringType(),
    id=LongType(),
    year=StringType(),
    month=StringType(),
    department=StringType(),
    category=StringType(),
    budget_eur=DoubleType(),
    version=StringType(),
    received_at=TimestampType(),
)
EXPENSE_ROWS = _build_schema(
    project_id=StringType(),
    id=LongType(),
    year=StringType(),
    month=StringType(),
    department=StringType(),
    category=StringType(),
    amount_local=StringType(),
    amount_eur=DoubleType(),
    currency=StringType(),
    received_at=TimestampType(),
)
LANDING_FILES = _build_schema(
    file_path=StringType(), modified_at=TimestampType(), content=BinaryType()
)
PROJECT_REGISTRY = _build_schema(
    project_id=StringType(), country=StringType(), currency=StringType()
)
PROJECT_ALIASES = _build_schema(alias_id=StringType(), project_id=StringType())
PINNED_RATES = _build_schema(currency=StringType(), rate=DoubleType())
RATE_RESPONSES = _build_schema(
    response_id=LongType(),
    base_currency=StringType(),
    fetched_at=TimestampType(),
    payload=StringType(),
)


def require_columns(
    table: str, available: Iterable[str], required: Iterable[str]
) -> None:
    """Fail fast if `table` is missing any of the `required` columns."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise SchemaError(f"{table} lacks required columns: {', '.join(missing)}")


def require_unique(table: str, rows: DataFrame, key: str) -> None:
    """Fail if a lookup table has duplicate keys, which would silently fan out a join."""
    duplicate = rows.groupBy(key).count().filter("count > 1").first()
    if duplicate is not None:
        raise SchemaError(
            f"{table} has {duplicate['count']} rows for {key} {duplicate[key]!r}"
        )
