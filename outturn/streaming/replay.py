"""Replay historical data as a stream, for backfills or to test a job before deployment."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from outturn.operators.sizing import get_source_size_bytes
from outturn.sources.archive import restore_folder
from outturn.storage.files import SharedPath
from outturn.storage.scratch import HIGH_COMPRESSION_CODEC, new_scratch_path
from outturn.streaming.runtime import BATCH_BYTES, read_inbox

DELIVERIES = 3

_MIN_FILE_ROWS = 50_000

# Writing all deliveries in one pass forces each task to sort its whole input split. Up to this
# many deliveries are written in separate passes instead, so tasks do not buffer any rows.
_MAX_PASSES = 6


def estimate_delivery_count(df: DataFrame) -> int:
    """Estimate how many deliveries split a stored table into at most about `BATCH_BYTES` each."""
    return max(DELIVERIES, get_source_size_bytes(df) // BATCH_BYTES + 1)


def replay_rows(
    rows: DataFrame, arrival: str, num_deliveries: int = DELIVERIES
) -> Iterator[DataFrame]:
    """Replay `rows` into a new inbox directory, yielding its stream after each delivery.

    Deliveries are roughly equal in size and ordered by the timestamp column `arrival`. Each is
    read as one batch, so batches never overlap in time.
    """
    spark = rows.sparkSession
    staging_dir = SharedPath(spark, new_scratch_path(spark, "waiting"))
    inbox_dir = SharedPath(spark, new_scratch_path(spark, "inbox"))
    # Write enough files per delivery to use every core.
    rows_per_file = rows.count() // (
        num_deliveries * spark.sparkContext.defaultParallelism
    )
    options = {
        "maxRecordsPerFile": max(rows_per_file, _MIN_FILE_ROWS),
        "compression": HIGH_COMPRESSION_CODEC,
    }
    indexed_df = _with_delivery_index(rows, arrival, num_deliveries)
    if num_deliveries > _MAX_PASSES:
        indexed_df.write.partitionBy("delivery").options(**options).parquet(
            staging_dir.uri
        )
    else:
        for index in range(num_deliveries):
            delivery_df = indexed_df.filter(f"delivery = {index}").drop("delivery")
            delivery_df.write.options(**options).parquet(
                f"{staging_dir.uri}/delivery={index}"
            )
    inbox_dir.make_folder()
    stream_df = read_inbox(spark, inbox_dir.uri, rows.schema, batch_bytes=None)

    def publish_delivery(index: int) -> DataFrame:
        delivery_dir = staging_dir / f"delivery={index}"
        if delivery_dir.exists():
            delivery_dir.move_to(inbox_dir / f"delivery-{index}")
        return stream_df

    return map(publish_delivery, range(num_deliveries))


def replay_files(
    archive_df: DataFrame, num_deliveries: int = DELIVERIES
) -> Iterator[str]:
    """Restore archived files to a new directory in arrival order, yielding its path per delivery."""
    landing_dir = new_scratch_path(archive_df.sparkSession, "landing")
    indexed_df = _with_delivery_index(archive_df, "modified_at", num_deliveries)
    for index in range(num_deliveries):
        restore_folder(indexed_df.filter(f"delivery = {index}"), landing_dir)
        yield landing_dir


def _with_delivery_index(
    rows: DataFrame, arrival: str, num_deliveries: int
) -> DataFrame:
    epoch_expr = f"unix_seconds({arrival})"
    probabilities = [index / num_deliveries for index in range(1, num_deliveries)]
    relative_error = min(0.01, 0.1 / num_deliveries)
    boundaries = rows.selectExpr(f"{epoch_expr} AS instant").approxQuantile(
        "instant", probabilities, relative_error
    )
    return rows.withColumn(
        "delivery", expr(_build_bucket_index_sql(epoch_expr, boundaries))
    )


def _build_bucket_index_sql(
    value_expr: str, boundaries: Sequence[float], before: int = 0
) -> str:
    """Build a SQL binary search that counts the ascending `boundaries` below `value_expr`."""
    if not boundaries:
        return str(before)
    mid = len(boundaries) // 2
    upper_sql = _build_bucket_index_sql(
        value_expr, boundaries[mid + 1 :], before + mid + 1
    )
    lower_sql = _build_bucket_index_sql(value_expr, boundaries[:mid], before)
    return f"if({value_expr} > {int(boundaries[mid])}, {upper_sql}, {lower_sql})"
