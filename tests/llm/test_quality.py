"""Test quality metrics against a reference implementation, plus rule ordering and short-circuiting."""

import time
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from outturn.llm import queries
from outturn.llm.quality import DEFAULT_RULES, TextMetrics, apply_rules, order_rules
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_rows,
    make_random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(st.text("aé#  \n\r\x1c 🙂"))
def test_metrics_match_reference(text):
    metrics = TextMetrics(text.encode())
    assert tuple(
        getattr(metrics, name) for name in COUNT_COLUMNS
    ) == reference_quality_counts(text)


def test_computes_metrics_and_applies_rules_to_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    result_df = apply_rules(docs, order_rules(docs), COUNT_COLUMNS)
    expected = [
        (i, *reference_quality_counts(text), len(split_words(text)) >= 50)
        for i, text in make_edge_case_rows()
    ]
    assert_same_rows(result_df.select("doc_id", *COUNT_COLUMNS, "kept"), expected)
    assert_preserves_columns(result_df)


def test_low_quality_text_is_rejected_by_expected_rule(spark):
    clean_text = make_random_text(1, 120)
    text_by_rule = {
        None: clean_text,
        "too_short": make_random_text(1, 49),
        "repeated_phrases": "buy it now " * 40,
        "repeated_lines": clean_text + ("\n" + "z" * 200) * 3,
        "symbols": clean_text.replace(" ", " | "),
        "word_length": clean_text.replace("w", "w" * 20),
        "few_letters": clean_text.replace("w", "2024"),
        "shouting": clean_text.upper(),
    }
    result_df = apply_rules(
        documents(spark, enumerate(text_by_rule.values())), DEFAULT_RULES
    )
    assert dict(collect_tuples(result_df.select("rejected_by", "text"))) == text_by_rule


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rules = {
        "slow": lambda metrics: time.sleep(0.01) or metrics.n_words < 80,
        "useless": lambda metrics: False,
        "cheap": lambda metrics: len(metrics.text) < 100,
    }
    docs = documents(spark, [(n, "w " * n) for n in range(100)])
    assert list(order_rules(docs, rules)) == ["cheap", "slow", "useless"]


def test_rules_short_circuit_after_first_rejection(spark):
    rules = {
        "empty": lambda metrics: not metrics.n_words,
        "ratio": lambda metrics: 1 / metrics.n_words > 1,
    }
    result_df = apply_rules(documents(spark, [(1, ""), (2, "w")]), rules)
    assert collect_tuples(result_df.select("rejected_by")) == [("empty",), (None,)]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert list(order_rules(docs)) == list(DEFAULT_RULES)
    assert apply_rules(docs, DEFAULT_RULES).collect() == []


def test_query_matches_labels_on_sample_documents(spark, sample_tables):
    labels_df = queries.read(spark, str(sample_tables), "labels")
    rows = (
        queries.quality_verdicts(spark, str(sample_tables))
        .join(labels_df, "doc_id")
        .collect()
    )
    assert not any(row.kept and row.base_failed for row in rows)
    label_matches = [row.kept == row.quality for row in rows if not row.base_failed]
    assert sum(label_matches) > 0.99 * len(label_matches)
