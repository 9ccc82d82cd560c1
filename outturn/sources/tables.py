"""Read the Parquet input tables with their declared schemas."""

import pyarrow.dataset
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from outturn.schemas import require_columns
from outturn.sources.locations import mounted_path
from outturn.storage.files import SharedPath


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with `schema`, failing if any declared column is missing.

    Without this check, Spark would fill a missing column with nulls, silently blanking every
    amount or period.
    """
    table_path = SharedPath(spark, path)
    if not table_path.exists():
        raise FileNotFoundError(f"no table at {path}")
    require_columns(path, _read_column_names(spark, table_path.uri), schema.names)
    return spark.read.schema(schema).parquet(path)


def _read_column_names(spark: SparkSession, uri: str) -> list[str]:
    """Read column names from a Parquet footer, with Arrow for local paths or else a Spark job."""
    local_path = mounted_path(uri)
    if local_path is None:
        return spark.read.parquet(uri).columns
    return pyarrow.dataset.dataset(local_path, partitioning="hive").schema.names
