"""Fuzzy matching of strings within edit distance 1, without pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from outturn.operators.sizing import repartition_if_small

# Characters hashed per position. Text outside a block is hashed once per block, which keeps hashing
# cheap for labels with thousands of characters while still covering every character.
_BLOCK = 64


def with_edit_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each row into one row per `edit_key` of `text_col`, about two per character.

    Each key represents the string with a wildcard either replacing one character or inserted at
    one position. Two strings share a key if and only if they are equal or differ by one insertion,
    deletion or substitution, so all strings with the same key are within edit distance 1 of each
    other. Keys are 128-bit hashes; characters are Unicode code points.
    """
    num_positions = f"length({text_col}) + 1 - _replaced"
    block_length = f"{_BLOCK} - 1 + _replaced"
    outside_args = (
        f"left({text_col}, _start), substr({text_col}, _start + {block_length} + 1)"
    )
    blocks = (
        repartition_if_small(df, text_col)
        .withColumn(
            "_replaced", expr(f"explode(sequence(0, least(length({text_col}), 1)))")
        )
        .withColumn(
            "_start", expr(f"explode(sequence(0, {num_positions} - 1, {_BLOCK}))")
        )
        .selectExpr(
            "*",
            f"substr({text_col}, _start + 1, {block_length}) AS _block",
            f"least({num_positions} - _start, {_BLOCK}) AS _offsets",
            f"xxhash64(1, {outside_args}) AS _outside_high",
            f"xxhash64(2, {outside_args}) AS _outside_low",
        )
    )
    block_args = "_start + _offset, left(_block, _offset), substr(_block, _offset + _replaced + 1)"
    key = f"struct(xxhash64(_outside_high, {block_args}), xxhash64(_outside_low, {block_args}))"
    wildcards = blocks.withColumn("_offset", expr("explode(sequence(0, _offsets - 1))"))
    return wildcards.selectExpr(*df.columns, f"{key} AS edit_key")
