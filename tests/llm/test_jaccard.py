"""Test that the prefix-tree similarity join matches a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from outturn.llm import queries
from outturn.llm.jaccard import drop_near_duplicates, similarity_classes
from outturn.llm.prefix_tree import PrefixTree
from outturn.llm.tiles import join_within_buckets
from tests.llm.corpus import (
    ascii_lower,
    assert_preserves_columns,
    documents,
    make_edge_case_rows,
    make_random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def cluster_by_brute_force(
    rows: list[tuple], n: int, threshold_percent: int
) -> list[tuple]:
    tokenized = [split_words(ascii_lower(text)) for _, text in rows]
    shingles = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))}
        for w in tokenized
    ]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a] += 1
            degrees[b] += 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles[i]), component_ids[i], degrees[i])
        for i, row in enumerate(rows)
    ]


def make_near_duplicates(seed: int) -> list[str]:
    """Generate texts through successive small edits so many pairs fall near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for length, n_variants, vocab_size in [
        (400, 90, 5000),
        (40, 60, 5000),
        (12, 60, 2),
        (900, 20, 9),
    ]:
        variants = [split_words(make_random_text(length, length, vocab_size))]
        for _ in range(n_variants):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 80)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 2)] = rng.choices(
                    words, k=rng.randint(1, 2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@given(st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1), st.integers(1, 10))
def test_prefix_tree_does_not_prune_similar_pairs(sets, threshold_tenths):
    paths = [np.array(sorted(items)) for items in sets]
    set_ids = np.arange(len(sets))
    tree = PrefixTree(
        paths, np.array([len(items) for items in sets]), set_ids[::2].tolist()
    )
    actual = [
        (a, b)
        for a, probes in tree.matches(set_ids, Fraction(threshold_tenths, 10))
        for b in probes
    ]
    assert sorted(actual) == [
        (a, b)
        for a in set_ids[::2]
        for b in set_ids
        if 10 * len(sets[a] & sets[b]) >= threshold_tenths * len(sets[a] | sets[b])
    ]


@pytest.mark.parametrize("n, percent, tile_size", [(3, 90, 12_000), (5, 80, 800_000)])
def test_link_counts_and_components_match_brute_force(spark, n, percent, tile_size):
    boundary_texts = [
        make_random_text(77, n_shingles + n - 1)
        for n_shingles in (100, percent, percent - 1)
    ]
    texts = [
        *make_near_duplicates(n),
        *boundary_texts,
        "ONE TWO",
        *["a hot copy"] * 100,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    components_df = similarity_classes(
        documents(spark, rows), n, percent / 100, tile_size
    )
    assert_same_rows(
        components_df.select(*RESULT_COLUMNS), cluster_by_brute_force(rows, n, percent)
    )
    assert_preserves_columns(components_df)


def test_components_match_brute_force_when_skewed_buckets_skip_tiles(spark):
    base = make_random_text(5, 150)
    texts = [
        *make_near_duplicates(9),
        *(f"{base} {make_random_text(n, n % 50)}" for n in range(300)),
    ]
    rows = list(enumerate(texts))
    components_df = similarity_classes(
        documents(spark, rows), 3, 0.9, 4000, count_links=False
    )
    assert_same_rows(
        components_df.select(*RESULT_COLUMNS[:3]),
        [row[:3] for row in cluster_by_brute_force(rows, 3, 90)],
    )


def test_connected_bucket_needs_about_two_tile_assignments_per_node(spark):
    nodes_df = spark.range(20_000).selectExpr(
        "id AS node", "100 size", "7L home", "true resident"
    )
    assignment_counts = []

    def link_all(tiles_df):
        assignment_counts.append(tiles_df.selectExpr("sum(size(seats))").first()[0])
        return tiles_df.selectExpr("home", "node", "0L AS root")

    join_within_buckets(nodes_df, link_all, tile_size=100_000, every_pair=False)
    assert sum(assignment_counts) < 2.2 * 20_000


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = make_random_text(1, 200)
    other_text = make_random_text(2, 200)
    expected = [
        (3, text + " more"),
        (5, other_text),
        (6, None),
        (7, None),
        (8, ""),
        (None, make_random_text(3, 9)),
    ]
    docs = documents(
        spark, [*expected, (4, text), (None, text), (5, other_text), (6, None)]
    )
    result_df = drop_near_duplicates(docs)
    assert result_df.columns == docs.columns
    assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        similarity_classes(documents(spark, [])).select(*RESULT_COLUMNS).collect() == []
    )


def test_query_matches_brute_force_on_sample_documents(spark, sample_tables):
    rows = collect_tuples(
        queries.read(spark, str(sample_tables), "documents").select("doc_id", "text")
    )
    result_df = queries.jaccard_components(spark, str(sample_tables))
    assert_same_rows(result_df, cluster_by_brute_force(rows, 3, 90))
