"""Test that deduplication removes exactly the words in repeated windows, with no sketch false negatives."""

import hashlib

import numpy as np
import pytest

from outturn.llm import count_min, queries
from outturn.llm.substrings import deduplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    make_random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (key := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(key)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduped_text))
    return results


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    keys = np.random.default_rng(0).integers(0, 2**64, 60_000, np.uint64)
    partitions = [
        keys[:30_000],
        np.concatenate([keys[29_000:], keys[-500:], keys[-500:]]),
    ]
    duplicates = np.concatenate([keys[29_000:30_000], keys[-500:]]).astype(np.uint32)
    for shards in zip(
        *(count_min.build_sketch(partition, 3) for partition in partitions)
    ):
        addresses = np.concatenate(shards)
        is_candidate = count_min.estimate_repeated(addresses)
        is_duplicate = np.isin(addresses, duplicates)
        assert (
            is_candidate[is_duplicate].all()
            and is_candidate[~is_duplicate].mean() < 0.03
        )


@pytest.mark.parametrize(
    "window, bundle_bytes", [(20, 10_000), (3, 1 << 20), (1, 1 << 20)]
)
def test_substring_dedup_matches_reference(spark, window, bundle_bytes):
    passage = make_random_text(0, 55)
    texts = [
        f"{make_random_text(seed, seed)} {passage}\n{make_random_text(-seed - 99, 7)}"
        for seed in range(1, 40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "la " * 500,
        make_random_text(5, 19),
        make_random_text(6, 30_000, 2),
        *[make_random_text(7, 20)] * 30,
    ]
    duplicate_row = (500, make_random_text(8, 70))
    rows = [*zip(range(60, -100, -1), texts), duplicate_row, duplicate_row]
    rows += [(None, passage), (2**62, passage.upper())]
    result_df = deduplicate_substrings(documents(spark, rows), window, bundle_bytes)
    actual = collect_tuples(result_df.select("doc_id", "n_words", "n_removed", "text"))
    actual = [(*row[:3], " ".join(split_words(row[3]))) for row in actual]
    assert_same_rows(actual, reference_substring_dedup(rows, window))


def test_preserves_bytes_outside_removed_spans(spark):
    rows = [
        (1, " a  b\tc\n"),
        (2, "\nx\n\na b c  y\r\n"),
        (3, "z a b c "),
        (4, None),
        (5, " "),
    ]
    result_df = deduplicate_substrings(documents(spark, rows), window=3)
    expected = {1: " a  b\tc\n", 2: "\nx\n\ny\r\n", 3: "z ", 4: None, 5: " "}
    assert dict(collect_tuples(result_df.select("doc_id", "text"))) == expected
    assert_preserves_columns(result_df)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_documents(spark, sample_tables):
    rows = collect_tuples(
        queries.read(spark, str(sample_tables), "documents").select("doc_id", "text")
    )
    expected = [
        (*id_and_counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *id_and_counts, deduped_text in reference_substring_dedup(rows, 20)
    ]
    assert_same_rows(queries.repeated_passages(spark, str(sample_tables)), expected)
