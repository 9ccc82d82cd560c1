"""Shared streaming utilities: file source, output tables, checkpoints and triggers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from outturn.storage.scratch import create_empty_df, short_lived
from outturn.storage.stored_table import StoredTable

# A backlog is processed in batches of about this size to bound shuffle volume.
BATCH_BYTES = 64 * 1024**3

_FILE_SOURCE_OPTIONS = {
    "recursiveFileLookup": "true",
    # By default Spark skips files a week older than the newest, but copied files keep their mtime.
    "maxFileAge": "36500d",
}

# Keep state that grows with the data in RocksDB rather than on the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    schema: StructType,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Recursively read Parquet files under `inbox_dir` as a stream with the given `schema`.

    A backlog is split into batches at file boundaries. Pass `batch_bytes=None` to read it as one
    batch, as required by jobs whose batches must not overlap in time.
    """
    reader = spark.readStream.schema(schema).options(**_FILE_SOURCE_OPTIONS)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(inbox_dir)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's trigger and the `folder` that holds its tables and checkpoint.

    By default the job processes all available data and stops, like a scheduled batch job. Pass
    `trigger={"processingTime": "1 minute"}` to keep it running.
    """

    spark: SparkSession
    folder: str
    trigger: Mapping = field(default_factory=lambda: {"availableNow": True})

    def table(self, name: str) -> StoredTable:
        """Return the stored table `name` in the job's directory."""
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def output(
        self,
        name: str,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> StoredTable:
        """Return the table `name`, creating it with the output schema of `transform` if missing."""
        table = self.table(name)
        if not table.exists():
            table.create_if_missing(
                transform(create_empty_df(self.spark, stream_df.schema)).schema
            )
        return table

    def for_each_batch(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `batch_fn` with each batch and its load ID. A restart may replay the last batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived(self.spark):
                batch_fn(batch_df, f"batch-{batch_id}")

        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**self.trigger)
        )
        return writer.start(checkpointLocation=f"{self.folder}/progress")
