"""Incremental file ingestion from the landing directory."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from outturn.operators.joins import lookup_join
from outturn.plans.bronze import SOURCE_KINDS, Delivery, ingest_files
from outturn.plans.projects import ProjectRegistry
from outturn.session import run_concurrently
from outturn.sources.folder import filter_delivery_files, list_files, require_folder
from outturn.storage.scratch import materialize
from outturn.streaming.runtime import StreamJob


def ingest_as_files_land(
    job: StreamJob, landing_dir: str, projects: ProjectRegistry
) -> StreamingQuery:
    """Ingest new files into `bronze_budget` or `bronze_expenses` and log them in `ingest_audit`.

    Spark's file source skips zero-byte files and names that begin with '_' or '.'. The stream
    therefore only triggers and numbers the batches. Each batch uses the batch job's file listing to
    find files missing from the audit. A file must be complete when it appears and is never re-read.
    """
    require_folder(job.spark, landing_dir)
    audit = job.table("ingest_audit")
    bronze = {kind: job.table(f"bronze_{kind}") for kind in SOURCE_KINDS}
    if not audit.exists():
        empty_delivery = Delivery.empty(job.spark)
        for kind, table in bronze.items():
            table.create_if_missing(empty_delivery.rows(kind).schema)
        audit.create_if_missing(empty_delivery.audit().schema)

    def process_batch(_: DataFrame, load: str) -> None:
        # A retried batch reprocesses its own files and overwrites its previous output.
        ingested_files = audit.read(set(audit.parts()) - {load}).select("file_name")
        all_files = filter_delivery_files(list_files(job.spark, landing_dir))
        new_files = lookup_join(
            all_files, ingested_files, ["file_name"], "left_anti"
        ).select("path", "size")
        new_files = materialize(new_files, "landed")
        if load in audit.parts() or not new_files.isEmpty():
            delivery = ingest_files(new_files, projects)
            writes = [
                partial(bronze[kind].put, delivery.rows(kind), load)
                for kind in SOURCE_KINDS
            ]
            run_concurrently(
                job.spark, [*writes, partial(audit.put, delivery.audit(), load)]
            )

    trigger_source = job.spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return job.for_each_batch(trigger_source.load(), process_batch)
