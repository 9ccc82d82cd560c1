"""Corpus operator helpers for batching texts in Python tasks, building row keys and cleaning up."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outturn.session import scoped_settings, register_pickle_by_value
from outturn.storage.scratch import short_lived

SLICE_BYTES = 1 << 20


def text_bytes(name: str = "text") -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(name).cast("binary"), lit(b""))


def row_key(*extra_fields: str) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids. Sorts by id, nulls last."""
    fields = ", ".join(
        [
            "doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash",
            *extra_fields,
        ]
    )
    return expr(f"struct({fields})")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def sample_rows(df: DataFrame, size: int) -> DataFrame:
    """Sample approximately `size` rows across all partitions."""
    return df.sample(min(1.0, size / max(df.count(), 1)), seed=0)


def spans_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size exceeds `limit` by at most one item."""
    batch_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    bounds = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(*span) for span in pairwise(bounds))


def iter_text_batches(
    arrays: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole texts in batches of about `limit` bytes to bound a task's memory usage."""
    for texts in arrays:
        for span in spans_by_size(pc.binary_length(texts).to_numpy(), limit):
            yield texts[span].to_pylist()


def derive_columns(
    df: DataFrame,
    source: Column,
    schema_ddl: str,
    compute: Callable[[Iterator[pa.Array]], Iterator[Iterable[Sequence]]],
) -> DataFrame:
    """Add the columns declared in `schema_ddl`, computed from `source` by an Arrow UDF.

    `compute` takes the Arrow arrays of one partition and yields the new columns for consecutive
    row batches of any length. Only `source` leaves the JVM, and no shuffle is needed.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def compute_structs(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(arrays):
            typed = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_fields)
            ]
            yield pa.StructArray.from_arrays(typed, fields=arrow_fields)
        # Workers are reused, and NumPy in the next task cannot use memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()

    register_pickle_by_value()
    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF twice.
    struct_udf = arrow_udf(compute_structs, schema).asNondeterministic()
    name = unique_column_name(df, "_derived")
    return flatten_struct(df.withColumn(name, struct_udf(source)), name)


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting columns of the same name."""
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def join_results(docs: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Inner join the documents to `results`, which must be unique by `key`.

    Uses a shuffle hash join with the narrow results as the build side to avoid sorting the texts.
    """
    key_col = unique_column_name(docs, "_key")
    struct_col = unique_column_name(docs, "_found")
    value_cols = [column for column in results.columns if column != "key"]
    packed = results.select(
        col("key").alias(key_col), struct(*value_cols).alias(struct_col)
    )
    joined = docs.withColumn(key_col, key).join(packed.hint("shuffle_hash"), key_col)
    return flatten_struct(joined.drop(key_col), struct_col)


@contextmanager
def working_steps(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each job in the block, and its scratch tables on exit."""
    eager_cleanup = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with scoped_settings(spark, eager_cleanup), short_lived(spark):
        yield
