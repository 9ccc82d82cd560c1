"""Queries that run the corpus operators on a folder of tables and return one row per input row."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    replace,
    sha2,
    trim,
)

from outturn.llm import bpe, mixing, quality, toxicity
from outturn.llm.jaccard import similarity_classes
from outturn.llm.main_text import extract_main_text, train_weights
from outturn.llm.ppm import PpmModel
from outturn.llm.scoring import score_documents
from outturn.llm.substrings import deduplicate_substrings
from outturn.llm.tasks import working_steps
from outturn.llm.unigram import UnigramModel
from outturn.operators.sizing import repartition_if_small
from outturn.session import run_concurrently

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from `folder` with all its columns."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def load_default_ranks(tokenizer_folder: str | None = None) -> bpe.Ranks:
    """Load the multilingual vocabulary from the given folder, defaulting to TOKENIZER_DIR."""
    return bpe.read_ranks(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = repartition_if_small(read(spark, folder, "documents"), "doc_id")
    return bpe.encode_and_decode(docs, load_default_ranks()).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    components = similarity_classes(
        read(spark, folder, "documents"), n=3, threshold=0.9
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def ppm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log10 probability under PPM and unigram models trained on a 6/7 split."""
    docs = read(spark, folder, "documents")
    held_out = _in_test_fold(7)
    train_docs = docs.filter(~held_out)
    with working_steps(spark):
        train_tasks = [
            lambda: UnigramModel.train(train_docs),
            lambda: PpmModel.train(train_docs),
        ]
        unigram, ppm = run_concurrently(spark, train_tasks)
    return score_documents(docs, {"words": unigram, "ppm": ppm}).select(
        "doc_id",
        held_out.alias("held_out"),
        col("words.n_events").alias("n_tokens"),
        col("words.n_known").alias("n_known"),
        lit(unigram.total).cast("long").alias("train_tokens"),
        col("words.log10").alias("base_score"),
        col("ppm.log10").alias("score"),
    )


def balanced_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 1, 2, 3."""
    docs = read(spark, folder, "documents")
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs)).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the quality rules."""
    docs = read(spark, folder, "documents")
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.apply_rules(
        docs, quality.order_rules(docs), metric_names
    ).selectExpr(
        "doc_id",
        *metric_names,
        "n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed",
        "kept",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read(spark, folder, "pages")
    extracted = extract_main_text(
        repartition_if_small(pages, "page_id"), train_weights(pages)
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage and hash the remaining text."""
    text = coalesce("text", lit(""))
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    digest = sha2(trim(regexp_replace(text, "  +", " ")), 256)
    deduplicated = deduplicate_substrings(
        read(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 3/4 of the labels."""
    docs = read(spark, folder, "documents")
    held_out = _in_test_fold(4)
    model = toxicity.train(docs, read(spark, folder, "labels").filter(~held_out))
    predicted = (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int")
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _in_test_fold(num_folds: int) -> Column:
    """Return whether a row is held out of training. Always false for a null id."""
    return expr(f"crc32(string(doc_id)) % {num_folds} <=> 2")
