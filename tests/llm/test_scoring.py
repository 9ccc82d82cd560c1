"""Test unigram and PPM scores against dictionary-based reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from outturn.llm import queries
from outturn.llm.ppm import PpmModel
from outturn.llm.scoring import score_documents
from outturn.llm.unigram import UnigramModel
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    make_random_text,
    split_words,
)
from tests.support import table, collect_tuples

TRAINING_ROWS = [
    *enumerate(make_random_text(seed, 80, 40) for seed in range(30)),
    (None, "abracadabra"),
    (1, None),
]


def symbols(text: str | None, order: int) -> list[tuple[bytes, int]]:
    padded = b"\xff" * order + ascii_lower(text).encode() + b"\xff"
    return [
        (padded[pos - order : pos], padded[pos]) for pos in range(order, len(padded))
    ]


def fit_reference_ppm(texts: list, order: int):
    counts_by_context = defaultdict(Counter)
    for context, symbol in (ngram for text in texts for ngram in symbols(text, order)):
        for backoff in range(order + 1):
            counts_by_context[context[backoff:]][symbol] += 1

    def compute_probability(context: bytes, symbol: int) -> float:
        prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            counts = {
                s: n
                for s, n in counts_by_context[context[backoff:]].items()
                if s not in excluded
            }
            if counts:
                prob *= counts.get(symbol, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
            if symbol in counts:
                return prob
            excluded |= set(counts)
        return prob / (256 - len(excluded))

    def compute_log10_likelihood(text: str | None) -> float:
        ngram_counts = Counter(symbols(text, order))
        return sum(
            count * math.log10(compute_probability(*ngram))
            for ngram, count in ngram_counts.items()
        )

    return compute_log10_likelihood


def fit_reference_unigram(texts: list):
    def tokenize(text):
        return [*split_words(ascii_lower(text)), None]

    counts = Counter(token for text in texts for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    return lambda text: (
        len(tokenize(text)),
        sum(token in counts for token in tokenize(text)),
        sum(math.log10((counts[token] + 1) / denominator) for token in tokenize(text)),
    )


@pytest.fixture(scope="module")
def models(spark) -> dict:
    docs = documents(spark, TRAINING_ROWS)
    return {"words": UnigramModel.train(docs), "ppm": PpmModel.train(docs, order=3)}


@pytest.mark.parametrize("broadcast_keys", [0, 30, 1_000_000])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, models, broadcast_keys
):
    texts = [text for _, text in TRAINING_ROWS]
    unigram = fit_reference_unigram(texts)
    ppm = fit_reference_ppm(texts, 3)
    rows = [*TRAINING_ROWS, *make_edge_case_rows(long_words=10_000)]
    scored_df = score_documents(documents(spark, rows), models, broadcast_keys)
    actual = collect_tuples(
        scored_df.selectExpr("coalesce(doc_id, -1)", "ppm.log10", "words.*")
    )
    expected = [(-1 if i is None else i, ppm(text), *unigram(text)) for i, text in rows]
    for actual_row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert actual_row == pytest.approx(expected_row, rel=1e-9)


@pytest.mark.parametrize("context", [b"bra", b"?ra", b"??a", b"???"])
def test_symbol_probabilities_sum_to_one(spark, models, context):
    keys = [
        (int.from_bytes(b"\x01" + context + bytes([symbol])),) for symbol in range(256)
    ]
    log_probs = collect_tuples(
        models["ppm"].log10(table(spark, "key long", keys)).select("log10")
    )
    assert sum(10**log_prob for (log_prob,) in log_probs) == pytest.approx(1)


def test_handles_untrained_models_and_empty_input(spark):
    empty_df = documents(spark, [])
    untrained_models = {
        "words": UnigramModel.train(empty_df),
        "ppm": PpmModel.train(empty_df),
    }
    assert score_documents(empty_df, untrained_models).collect() == []
    (row,) = score_documents(documents(spark, [(1, "ab")]), untrained_models).collect()
    assert tuple(row.words) == (2, 0, 0.0)
    assert row.ppm.log10 == pytest.approx(3 * math.log10(1 / 256))


def test_query_holds_out_one_seventh_of_documents_from_training(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        collect_tuples(
            queries.read(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    held_out_ids = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    training_texts = [text for i, text in texts.items() if i not in held_out_ids]
    unigram = fit_reference_unigram(training_texts)
    ppm = fit_reference_ppm(training_texts, 4)
    rows = queries.ppm_scores(spark, data_dir).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert {row.train_tokens for row in rows} == {
        sum(unigram(text)[0] for text in training_texts)
    }
    for row in rows:
        expected = (*unigram(texts[row.doc_id]), ppm(texts[row.doc_id]))
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            expected
        )
