"""Test that source mixing meets its targets, preserves inclusion probabilities and is deterministic."""

import random

import numpy as np
import pytest

from outturn.llm import cube, queries
from outturn.llm.mixing import cyclic_weights, mix, plan_mix
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, table, collect_tuples

SOURCE_COLUMN_DDL = ", source string"


def reference_source_targets(sizes: dict, weights: dict) -> dict:
    capped: dict = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            w for source, w in weights.items() if source not in capped
        )
        targets = {
            source: capped.get(source, remaining_budget * w / uncapped_weight)
            for source, w in weights.items()
        }
        newly_capped = {
            source: 3 * size
            for source, size in sizes.items()
            if targets[source] > 3 * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.array([300, 80, 80, 0, 5, 5, 5, 5])
    multiplicities = np.array([1, 2, 1, 1, 1, 3, 1, 1])
    initial_probs = rng.random(len(sizes))
    trials = np.tile(initial_probs, (3000, 1))
    for probs in trials:
        cube.run_flight_phase(probs, sizes, multiplicities, rng)
        assert np.isin(probs, (0, 1)).sum() >= len(sizes) - 2
    for constraint in (sizes * multiplicities, multiplicities):
        assert np.allclose(trials @ constraint, initial_probs @ constraint)
    assert np.allclose(np.mean(trials, axis=0), initial_probs, atol=0.04)


def test_plan_approximates_source_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 20 + ["B", "a", "é", None] * 3 + ["tiny"]
    rows = [
        (i, "w " * rng.randrange(100), rng.choice(sources)) for i in range(2000, 3500)
    ]
    rows += [(*row, "odd") for row in make_edge_case_rows(long_words=90)] + [
        (1, "", "blank")
    ]
    docs = documents(spark, rows, SOURCE_COLUMN_DDL)
    weights = dict(
        zip(["B", "a", "blank", "hot", "odd", "tiny", "é", None], [1, 2, 3] * 3)
    )
    assert dict(collect_tuples(cyclic_weights(docs))) == weights

    plan_df = plan_mix(docs, cyclic_weights(docs), cell_size=40)
    plan_rows = plan_df.collect()
    assert len(plan_rows) == len(rows)
    assert all(row.size == len(split_words(row.text)) for row in plan_rows)
    sizes = {
        source: sum(row.size for row in plan_rows if row.source == source)
        for source in weights
    }
    for source, target in reference_source_targets(sizes, weights).items():
        source_rows = [row for row in plan_rows if row.source == source]
        rate = target / sizes[source] if sizes[source] else 1
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(
            abs(row.copies - rate) < 1 and row.copies <= 3 for row in source_rows
        )
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 60
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) <= 3
        )
    assert_preserves_columns(plan_df)

    repartitioned_plan_df = plan_mix(
        docs.repartition(3, "text"), cyclic_weights(docs), cell_size=40
    )
    assert_same_rows(repartitioned_plan_df, [tuple(row) for row in plan_rows])


def test_mix_upsamples_and_drops_rows_as_planned(spark):
    long_text = "w " * 200_000
    rows = [(1, long_text, "a", 7), (2, long_text, "b", 8), (3, long_text, None, 9)]
    docs = documents(spark, rows, f"{SOURCE_COLUMN_DDL}, copies int")
    mixed_df = mix(
        docs, table(spark, "source string, weight double", [("a", 2.0), ("b", None)])
    )
    assert mixed_df.columns == docs.columns
    assert collect_tuples(mixed_df.select("doc_id", "copies")) == [(1, 7)] * 3


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], SOURCE_COLUMN_DDL)
    assert mix(docs, cyclic_weights(docs)).collect() == []


def test_query_preserves_total_word_count(spark, sample_tables):
    result_pdf = queries.balanced_mix(spark, str(sample_tables)).toArrow().to_pandas()
    source_totals = (
        result_pdf.groupby(["source_size", "target"]).taken.sum().reset_index()
    )
    assert source_totals.target.sum() == pytest.approx(result_pdf["size"].sum())
    assert np.allclose(source_totals.taken, source_totals.target, rtol=0.05)
