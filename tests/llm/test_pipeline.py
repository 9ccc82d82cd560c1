"""Test that each stage processes the previous stage's output. All text, including the insult, is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from outturn.storage.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    split_words,
)
from tests.support import table

EXTRA_COLUMNS_DDL = (
    ", lang string, source string, n_chars long, n_words string, size string"
)
PASSAGE = make_random_text(9000, 60)


def write_tables(spark, folder, rows, labels) -> str:
    doc_rows = [
        (i, text, None, "ab"[(i or 0) % 2], len(text or ""), "n", "s")
        for i, text in rows
    ]
    documents(spark, doc_rows, EXTRA_COLUMNS_DDL).coalesce(2).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory) -> dict[str, list]:
    rows = [
        (n, make_random_text(n + 10, 100) + " blockhead" * 3 * (n % 10 == 0))
        for n in range(300)
    ]
    rows += [(400, rows[1][1]), (401, rows[2][1] + " more"), *make_edge_case_rows()]
    rows += [
        (402 + n, f"{make_random_text(500 + n, 100)}\n{PASSAGE}") for n in range(2)
    ] + [(404, PASSAGE)]
    labels = [(n, int(n % 10 == 0)) for n in range(200)]
    folder = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name)
        stage_outputs[name] = docs.collect()
    return stage_outputs


def count_dropped_ids(input_rows: list, output_rows: list) -> dict:
    return Counter(row.doc_id for row in input_rows) - Counter(
        row.doc_id for row in output_rows
    )


def test_all_stages_except_last_preserve_columns(after):
    for rows in list(after.values())[:-1]:
        assert list(rows[0].asDict()) == list(after["input"][0].asDict())
        passthrough_values = {
            (row.n_words, row.size, row.others, row.key) for row in rows
        }
        assert passthrough_values == {("n", "s", "mine", "mine")}


def test_removes_toxic_documents(after):
    assert set(count_dropped_ids(after["input"], after["toxicity"])) == set(
        range(0, 300, 10)
    )


def test_removes_exact_and_near_duplicates(after):
    assert count_dropped_ids(after["toxicity"], after["near_duplicates"]) == {
        400: 1,
        401: 1,
        999: 1,
    }


def test_substring_dedup_keeps_only_first_occurrence(after):
    assert count_dropped_ids(after["near_duplicates"], after["substring_dedup"]) == {
        404: 1
    }
    (changed_row,) = set(after["substring_dedup"]) - set(after["near_duplicates"])
    assert (changed_row.doc_id, changed_row.text) == (
        403,
        make_random_text(501, 100) + "\n",
    )
    assert changed_row.n_chars == len(changed_row.text)


def test_source_mix_allocates_one_third_of_words_to_first_source(after):
    def count_words(stage: str, source: str) -> int:
        return sum(
            len(split_words(row.text)) for row in after[stage] if row.source == source
        )

    total = count_words("substring_dedup", "a") + count_words("substring_dedup", "b")
    assert count_words("source_mix", "a") == pytest.approx(total / 3, rel=0.01)


def test_every_mixed_row_is_encoded(after):
    encoded = after["bpe_encoding"]
    assert not count_dropped_ids(after["source_mix"], encoded)
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in encoded)


def test_empty_input_writes_empty_output(spark, tmp_path):
    corpus_pipeline.main([write_tables(spark, tmp_path, [], []), f"{tmp_path}/encoded"])
    assert spark.read.parquet(f"{tmp_path}/encoded").select("token_ids").collect() == []
