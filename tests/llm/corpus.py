"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key _key _found _derived _row _score _copy bundle others a.b".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One two",
    "  Élan vital ÉLAN 漢字 🙂\x00\x1c\x85 end\r\n\r\nend\n",
    "x" * 40 + " " + "x" * 20 + "y" + "x" * 19,
]


def make_random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate seeded random text with 12 words per line."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=n_words)
    words = (
        "w" + str(n).translate(str.maketrans("0123456789", "abcdefghij"))
        for n in word_ids
    )
    return "".join(word + " \n"[i % 12 == 11] for i, word in enumerate(words)).rstrip()


def make_edge_case_rows(first_id: int = 1000, long_words: int = 30_000) -> list[tuple]:
    """Return rows with edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    texts = [*EDGE_CASE_TEXTS, make_random_text(-1, long_words)]
    duplicate_row = (first_id - 1, make_random_text(-2, 60))
    null_id_rows = [(None, make_random_text(-3, 60)), (None, None)]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id - 1, make_random_text(-4, 60)),
        *null_id_rows,
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, any extra columns, and `CONFLICTING_COLUMNS`."""
    docs = table(spark, "doc_id long, text string" + extra_columns_ddl, rows)
    return docs.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def assert_preserves_columns(df: DataFrame) -> None:
    distinct_rows = (
        df.select(*[f"`{name}`" for name in CONFLICTING_COLUMNS]).distinct().collect()
    )
    assert [set(row) for row in distinct_rows] == [{"mine"}]


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
