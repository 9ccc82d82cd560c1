"""Filter, deduplicate, mix and tokenize raw documents into a training corpus.

Every stage takes the session, the previous stage's output and the input tables directory. All but
the last preserve the input columns, and each result is materialized as Parquet before the next
stage reads it. See each stage's operator for how it handles null ids and texts, duplicate rows,
extra columns and empty tables.

    spark-submit --py-files outturn.zip corpus_pipeline.py TABLES_FOLDER OUTPUT_PATH
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from outturn.llm import bpe, mixing, toxicity
from outturn.llm.jaccard import drop_near_duplicates
from outturn.llm.queries import load_default_ranks, read
from outturn.llm.substrings import deduplicate_substrings
from outturn.llm.tasks import working_steps
from outturn.session import build_session
from outturn.storage.publishing import ParquetLayer
from outturn.storage.scratch import materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the `labels` table and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence, and update `n_chars`.

    Documents with every word removed are dropped; those that had no words to begin with are kept.
    """
    metadata = struct("*").dropFields("text").alias("others")
    deduped_df = deduplicate_substrings(
        docs.select("doc_id", "text", metadata), window=20
    )
    columns = {name: col("others")[name] for name in docs.columns}
    columns["text"] = col("text")
    columns["n_chars"] = expr("if(n_removed = 0, others.n_chars, length(text))")
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return retained_df.select(*[column.alias(name) for name, column in columns.items()])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that word counts per source follow the cyclic weights 1, 2, 3."""
    return mixing.mix(docs, mixing.cyclic_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as `token_ids`; `round_trip` flags whether they decode to its text."""
    return bpe.encode_and_decode(docs, load_default_ranks()).selectExpr(
        "doc_id",
        "source",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded = binary(coalesce(text, '')) AS round_trip",
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the encoded corpus."""
    docs = read(spark, sf_dir, "documents")
    with working_steps(spark):
        for stage_number, (name, stage) in enumerate(STAGES, start=1):
            docs = materialize(
                stage(spark, docs, sf_dir), name, lasting=stage_number == len(STAGES)
            )
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and publish its result as Parquet."""
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="path of the encoded corpus")
    args = parser.parse_args(argv)
    spark = build_session()
    ParquetLayer(spark, args.out).replace(run(spark, args.tables))


if __name__ == "__main__":
    main()
