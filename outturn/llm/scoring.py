"""Score documents with count-based language models that are too large for one machine.

A model represents a text as a sequence of events, each a 64-bit key. The most frequent keys are
broadcast with their log probabilities and summed map-side. The rest are looked up with a join,
which the frequent keys would otherwise skew. This avoids both pruning the model and shuffling text.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from outturn.llm.tasks import (
    derive_columns,
    iter_text_batches,
    text_bytes,
    working_steps,
)
from outturn.llm.words import segment_sums
from outturn.session import run_concurrently, register_pickle_by_value
from outturn.storage.scratch import materialize

# The concatenated keys of a batch of texts, and the offsets delimiting each text's keys.
Events = tuple[np.ndarray, np.ndarray]

_MAX_BUFFERED_KEYS = 2_000_000


class LanguageModel(Protocol):
    """The interface a model must implement for scoring."""

    events: Callable[[Sequence[bytes]], Events]
    counts: DataFrame

    def log10(self, keys: DataFrame) -> DataFrame:
        """Return each distinct `key`'s `log10` probability and whether it is `known`."""


def count_events(
    docs: DataFrame, extract_events: Callable[[Sequence[bytes]], Events]
) -> DataFrame:
    """Count occurrences (`n`) of each `key` in all texts, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[tuple[np.ndarray, np.ndarray]] = []
        for texts in iter_text_batches((batch[0] for batch in batches), 2 << 20):
            buffer.append(np.unique(extract_events(texts)[0], return_counts=True))
            if sum(len(keys) for keys, _ in buffer) > _MAX_BUFFERED_KEYS:
                yield _merge_counts(buffer)
                buffer.clear()
        if buffer:
            yield _merge_counts(buffer)

    register_pickle_by_value()
    partial_counts = docs.select(text_bytes()).mapInArrow(
        count_partition, "key long, n long"
    )
    return partial_counts.groupBy("key").agg(expr("sum(n) AS n"))


def score_documents(
    docs: DataFrame,
    models: Mapping[str, LanguageModel],
    max_broadcast_keys: int = 1_000_000,
) -> DataFrame:
    """Return each row's `doc_id` and a struct `n_events, n_known, log10` named after each model.

    `log10` is the log probability of the whole text including its end marker, so empty and null
    texts are scored too. Each broadcast key takes 16 bytes; the number of broadcast keys does not
    affect the result.
    """
    spark = docs.sparkSession
    names = list(models)
    extractors = [model.events for model in models.values()]
    with working_steps(spark):
        tasks = [
            partial(_collect_frequent_keys, model, max_broadcast_keys)
            for model in models.values()
        ]
        frequent_keys = spark.sparkContext.broadcast(run_concurrently(spark, tasks))

        def sum_frequent(arrays: Iterator[pa.Array]) -> Iterator[list]:
            tables = [
                (pd.Index(keys), np.append(log10, 0))
                for keys, log10 in frequent_keys.value
            ]
            for texts in iter_text_batches(arrays):
                yield [
                    _partial_sums(extract(texts), *table)
                    for extract, table in zip(extractors, tables)
                ]

        sums_type = "struct<n_events long, log10 double, rare array<long>>"
        schema = ", ".join(f"_{index} {sums_type}" for index in range(len(names)))
        partial_scores = derive_columns(
            docs.select("doc_id", "text"), text_bytes(), schema, sum_frequent
        )
        partial_scores = partial_scores.drop("text").withColumn(
            "row", monotonically_increasing_id()
        )
        partial_scores = materialize(partial_scores, "scores")
        frequent_keys.unpersist()
        rare_scores = [
            _sum_rare(partial_scores, index, model)
            for index, model in enumerate(models.values())
        ]
        joined = reduce(
            lambda acc, df: acc.join(df, "row", "left"), rare_scores, partial_scores
        )
        totals = [
            expr(f"""struct(
                _{index}.n_events AS n_events,
                _{index}.n_events - coalesce(unknown_{index}, 0) AS n_known,
                _{index}.log10 + double(coalesce(rest_{index}, 0)) AS log10)""").alias(
                name
            )
            for index, name in enumerate(names)
        ]
        return materialize(joined.select("doc_id", *totals), "scores", lasting=True)


def _merge_counts(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    codes, unique_keys = pd.factorize(keys)
    return pa.record_batch(
        {"key": unique_keys, "n": np.bincount(codes, counts).astype(np.int64)}
    )


def _collect_frequent_keys(
    model: LanguageModel, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to `limit` keys and their log10, taking whole log2 count buckets, highest first."""
    counts = model.counts.withColumn("digits", expr("int(log2(n))"))
    min_digits = 64
    for digits, num_keys in sorted(
        counts.groupBy("digits").count().collect(), reverse=True
    ):
        if num_keys > limit:
            break
        min_digits, limit = digits, limit - num_keys
    table = model.log10(counts.where(f"digits >= {min_digits}").select("key")).toArrow()
    return table["key"].to_numpy(), table["log10"].to_numpy()


def _partial_sums(
    events: Events, frequent_keys: pd.Index, log10: np.ndarray
) -> pa.StructArray:
    keys, bounds = events
    positions = frequent_keys.get_indexer(keys)
    rare_indices = np.flatnonzero(positions < 0)
    rare_keys = pa.ListArray.from_arrays(
        np.searchsorted(rare_indices, bounds), keys[rare_indices]
    )
    columns = [np.diff(bounds), segment_sums(log10[positions], bounds), rare_keys]
    return pa.StructArray.from_arrays(columns, ["n_events", "log10", "rare"])


def _sum_rare(partial_scores: DataFrame, index: int, model: LanguageModel) -> DataFrame:
    """Sum each row's rare-key log probabilities in 1e-10 fixed point to be order-independent."""
    rare_keys = partial_scores.selectExpr("row", f"explode(_{index}.rare) AS key")
    log_probs = materialize(model.log10(rare_keys.select("key").distinct()), "rare")
    return (
        rare_keys.join(log_probs.hint("shuffle_hash"), "key")
        .groupBy("row")
        .agg(
            expr(f"sum(bigint(rint(log10 * 1e10))) / 1e10 AS rest_{index}"),
            expr(f"count_if(NOT known) AS unknown_{index}"),
        )
    )
