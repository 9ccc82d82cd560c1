"""Evaluate the toxicity classifier on held-out texts. The insults are synthetic test data."""

import random

import numpy as np
import pytest

from outturn.llm import queries, toxicity
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import assert_same_rows, table, collect_tuples

INSULTS = ["blockhead", "numbskull", "Dummköpfchen"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_labelled_rows(seeds: range, insults: list[str]) -> list[tuple]:
    """Generate (doc_id, text) rows, appending two insults to every fourth text."""
    return [
        (
            seed,
            " ".join(
                [
                    make_random_text(seed, 60),
                    *random.Random(seed).choices(insults, k=2 * (seed % 4 == 0)),
                ]
            ),
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def training(spark):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 0),
        (1000, 0),
        (1001, 0),
        (77_777, 1),
    ]
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [*((n, int(n % 4 == 0)) for n in range(400)), *edge_case_labels],
    )
    return (
        documents(
            spark, [*make_labelled_rows(range(400), INSULTS), *make_edge_case_rows()]
        ),
        labels_df,
    )


@pytest.fixture(scope="module")
def model(training):
    return toxicity.train(*training)


@pytest.mark.parametrize(
    "insults", [INSULTS, ["blockheadd", "NUMBSKUL!", "dummkööpfchen"]]
)
def test_drops_unseen_toxic_texts_including_misspellings(spark, model, insults):
    rows = make_labelled_rows(range(2000, 2100), insults)
    filtered_df = toxicity.drop_toxic(documents(spark, rows), model)
    assert_same_rows(
        filtered_df.select("doc_id", "text"), [row for row in rows if row[0] % 4]
    )
    assert_preserves_columns(filtered_df)


def test_edge_case_rows_get_low_scores(spark, model):
    scores = collect_tuples(
        toxicity.score(documents(spark, make_edge_case_rows()), model).select("score")
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 < score < 0.3 for (score,) in scores
    )


def test_detects_toxicity_at_end_of_long_text(model):
    text = make_random_text(1, 100_000)
    clean_score, toxic_score = model.probabilities(
        [text.encode(), (text + " blockhead" * 3000).encode()]
    )
    assert clean_score < 0.3 < toxic_score


def test_training_on_bounded_sample_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    baseline_model, repartitioned_model = (
        toxicity.train(df, labels_df, max_docs=100, max_bytes=20_000)
        for df in (docs_df, docs_df.repartition(3, "text"))
    )
    assert len(baseline_model.grams) and all(
        map(np.array_equal, baseline_model, repartitioned_model)
    )


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    model = toxicity.train(empty_df, table(spark, LABELS_SCHEMA, []))
    assert toxicity.score(empty_df, model).collect() == []
    assert model.probabilities([b"blockhead", b""]).max() < 0.3


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).where("held_out")
    results = (
        scored_df.join(queries.read(spark, folder, "labels"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    true_positives = (results.predicted & results.toxic).sum()
    assert (
        true_positives > 0.9 * results.toxic.sum()
        and true_positives > 0.9 * results.predicted.sum()
    )
