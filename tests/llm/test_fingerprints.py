"""Test that fingerprint decoding (peeling) recovers the exact paragraph diff between two versions."""

from collections import Counter

import pytest

from outturn.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    paragraph_digests,
    with_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_preserves_columns, documents
from tests.support import table, collect_tuples


def make_numbered_paragraphs(*bounds: int) -> str:
    return "\n".join(f"paragraph {n}" for n in range(*bounds))


def count_paragraphs(text: str | None) -> Counter:
    return Counter(
        filter(None, (line.strip(" \t\v\f\r") for line in (text or "").split("\n")))
    )


def test_recovers_diffs_of_any_size(spark):
    pairs = [
        (make_numbered_paragraphs(size), make_numbered_paragraphs(size // 3, size + 2))
        for size in [*range(60), 20_000]
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    pairs += [("a\na\na\nb", "b\n\n a \n")] * 2
    docs = documents(spark, [(None, *pair) for pair in pairs], ", later string")
    diff_df = compare_versions(docs, {"change": "later"})
    rows = diff_df.collect()
    assert len(rows) == len(pairs)
    for row in rows:
        old, new = count_paragraphs(row.text), count_paragraphs(row.later)
        union_size = (old | new).total()
        assert row.change.likeness == (
            (old & new).total() / union_size if union_size else 1
        )
        assert (row.fingerprint == row.change.fingerprint) == (old == new)
        old_digests, new_digests = (
            set(paragraph_digests((t or "").encode())) for t in (row.text, row.later)
        )
        assert row.change.removed == sorted(old_digests - new_digests)
        assert row.change.added == sorted(new_digests - old_digests)
    assert_preserves_columns(diff_df)


def test_stored_fingerprints_recover_small_diff_in_long_text(spark):
    texts = [
        make_numbered_paragraphs(5000),
        make_numbered_paragraphs(1, 5002),
        make_numbered_paragraphs(2500),
    ]
    fingerprints_df = with_fingerprint(documents(spark, enumerate(texts)))
    old, similar, dissimilar = [row.fingerprint for row in fingerprints_df.collect()]
    assert len(old) == 512
    pairs_df = table(
        spark,
        "a string, b string",
        [(old, new) for new in (similar, dissimilar, None, similar[:64])],
    )
    decoded, *undecodable = (
        compare_fingerprints(pairs_df, "a", "b").drop("a", "b").collect()
    )
    assert decoded.likeness == pytest.approx(4999 / 5002)
    assert (
        decoded.removed == paragraph_digests(b"paragraph 0") and len(decoded.added) == 2
    )
    assert [tuple(row) for row in undecodable] == [(None, None, None)] * 3


@pytest.mark.parametrize("stop", [". ", "! ", "。"])
def test_small_edit_to_single_line_text_produces_small_diff(spark, stop):
    old = make_numbered_paragraphs(200).replace("\n", stop)
    docs = documents(
        spark, [(1, old, old.replace("paragraph 77", "new"))], ", later string"
    )
    (row,) = compare_versions(docs, {"change": "later"}).collect()
    assert row.change.likeness == pytest.approx(199 / 201)
    assert row.change.removed == paragraph_digests(f"paragraph 77{stop}".encode())


def test_duplicate_short_paragraphs_get_distinct_digests(spark):
    text = "\n".join([str(n) for n in range(1000)] * 8)
    assert len(set(paragraph_digests(text.encode()))) == 8000
    docs = documents(spark, [(1, text, "7")], ", later string")
    (row,) = compare_versions(docs, {"change": "later"}).collect()
    assert (len(row.change.removed), row.change.added) == (7999, [])


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        collect_tuples(with_fingerprint(docs))
        == collect_tuples(compare_versions(docs, {"same": "text"}))
        == []
    )
