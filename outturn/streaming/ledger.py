"""Streaming jobs that clean and deduplicate incoming ledger rows."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from outturn.operators.sizing import get_shuffle_partitions
from outturn.plans.projects import ProjectRegistry
from outturn.plans.silver import clean_expenses
from outturn.session import scoped_settings, register_pickle_by_value
from outturn.streaming.runtime import ROCKSDB_STATE_SETTINGS, StreamJob

# Deduplication key: rows are the same posting if their raw values match in all of these columns.
POSTING_COLUMNS = (
    "project_id",
    "id",
    "year",
    "month",
    "department",
    "category",
    "amount_local",
)


def append_silver_expenses(
    job: StreamJob, expense_rows: DataFrame, projects: ProjectRegistry, rates: DataFrame
) -> StreamingQuery:
    """Append cleaned, EUR-converted rows to `silver_expenses`, keeping `id` and `received_at`."""

    def clean(df: DataFrame) -> DataFrame:
        silver_df = clean_expenses(df, projects, rates, ["id", "received_at"])
        return silver_df.selectExpr("id", "received_at", "* EXCEPT (id, received_at)")

    table = job.output("silver_expenses", expense_rows, clean)
    return job.for_each_batch(
        expense_rows, lambda batch_df, load: table.put(clean(batch_df), load)
    )


def drop_resent_rows(
    job: StreamJob, expense_rows: DataFrame, state_partitions: int | None = None
) -> StreamingQuery:
    """Deduplicate the stream, appending the first occurrence of each posting to `postings`.

    Corrections differ in at least one column and are kept. Rows with a null id cannot be identified
    and are all kept. Duplicates may arrive years later, so the state holds one entry per posting
    and never expires; a batch costs one lookup per posting regardless of history size.
    `state_partitions` defaults to the session's shuffle partitions and is fixed on the first run.

    `dropDuplicates` sends all duplicates of a posting to one task, so each Arrow batch is
    deduplicated first. Rows are shuffled only once, to their state partition; rows with a null id
    are not shuffled.
    """
    register_pickle_by_value()
    postings = expense_rows.select(*POSTING_COLUMNS)
    with_id_df = postings.filter("id IS NOT NULL").mapInArrow(
        _deduplicate_batches, postings.schema
    )
    deduplicated_df = with_id_df.dropDuplicates().union(postings.filter("id IS NULL"))
    table = job.output("postings", deduplicated_df, lambda df: df)
    num_partitions = str(state_partitions or get_shuffle_partitions(job.spark))
    with scoped_settings(
        job.spark,
        {**ROCKSDB_STATE_SETTINGS, "spark.sql.shuffle.partitions": num_partitions},
    ):
        return job.for_each_batch(deduplicated_df, table.put)


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
