"""Train a toxicity classifier on labelled documents and score a corpus with it."""

import pickle
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from outturn.llm.subword_bags import SubwordModel, fit
from outturn.llm.tasks import (
    derive_columns,
    iter_text_batches,
    text_bytes,
    unique_column_name,
)
from outturn.session import register_pickle_by_value

DEFAULT_THRESHOLD = 0.3


def train(
    docs: DataFrame, labels: DataFrame, max_docs: int = 3000, max_bytes: int = 16 << 20
) -> SubwordModel:
    """Fit a model in a single task on full texts labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    The sample is capped at `max_docs` texts and `max_bytes`, half per class, so that rare toxic
    texts stay represented. Sampling by id hash makes it deterministic. Null labels and ids are
    ignored, and conflicting labels resolve to 1. Without labels, every score is low.
    """
    register_pickle_by_value()
    valid_labels = labels.selectExpr(
        "doc_id", "try_cast(toxic AS int) AS toxic"
    ).filter("toxic IN (0, 1)")
    window_template = "OVER (PARTITION BY toxic ORDER BY {} ROWS UNBOUNDED PRECEDING)"
    candidates = (
        valid_labels.groupBy("doc_id")
        .agg(expr("max(toxic) AS toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("lot", xxhash64("doc_id"))
    )
    clean, toxic = (
        candidates.filter(f"toxic = {label}").orderBy("lot").limit(max_docs // 2)
        for label in (0, 1)
    )
    window = window_template.format("lot, text")
    sample = (
        docs.select("doc_id", text_bytes().alias("text"))
        .join(broadcast(clean.union(toxic)), "doc_id")
        .filter(f"length(text) <= {max_bytes // 2}")
        .selectExpr(
            "*", f"count(*) {window} AS docs", f"sum(length(text)) {window} AS bytes"
        )
        .filter(f"docs <= {max_docs // 2} AND bytes <= {max_bytes // 2}")
        .select("lot", "text", "toxic")
    )
    model_rows = sample.repartition(1).mapInArrow(_fit_sample, "model binary").collect()
    return (
        SubwordModel(*pickle.loads(model_rows[0].model)) if model_rows else fit([], [])
    )


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted(row for batch in batches for row in zip(*batch.to_pydict().values()))
    model = fit([text for _, text, _ in rows], [label for _, _, label in rows])
    yield pa.record_batch({"model": [pickle.dumps(tuple(model))]})


def score(docs: DataFrame, model: SubwordModel, output_col: str = "score") -> DataFrame:
    """Add a column with the probability that the full text is toxic, based on the text alone.

    A null or empty text gets the same score as a text with no informative n-grams.
    """

    def score_batches(arrays: Iterator[pa.Array]) -> Iterator[tuple]:
        return ((model.probabilities(texts),) for texts in iter_text_batches(arrays))

    return derive_columns(docs, text_bytes(), f"{output_col} double", score_batches)


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    score_col = unique_column_name(docs, "_score")
    return (
        score(docs, model, score_col).filter(col(score_col) < threshold).drop(score_col)
    )
