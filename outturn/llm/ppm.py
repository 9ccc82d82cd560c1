"""Prediction by partial matching (PPM): a byte-level language model pretrained on a whole corpus.

The model is a trie of byte contexts, stored as Spark tables so that it scales with the corpus. A
byte string is encoded as one integer: a 1 bit followed by the bytes, oldest first. A context's
parent is the context without its oldest byte. A *gram* is a context plus the next symbol.

A symbol is predicted by the longest context in which it was observed. Each longer context first
emits an escape, whose count is the number of symbols it could have predicted (method C). Symbols
already ruled out by a longer context are excluded from the shorter one. The empty context backs off
to a uniform distribution over the remaining bytes, so every text has a nonzero probability.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from outturn.llm.scoring import Events, count_events
from outturn.llm.words import offsets
from outturn.storage.scratch import materialize

# This byte never occurs in UTF-8. It pads the start of a text and is predicted as its end marker.
_BOUNDARY_BYTE = b"\xff"
_MAX_ORDER = 6


@dataclass(frozen=True)
class PpmModel:
    """A trie of all contexts of up to `order` bytes, with ASCII letters lowercased.

    `grams` holds each gram's `key`, context `depth` and count `n`. `contexts` holds each context's
    `total` count, its number of distinct `symbols`, and their count in the parent, `in_parent`.
    """

    order: int
    grams: DataFrame
    contexts: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4) -> "PpmModel":
        """Train on every byte of every text. An empty corpus gives a uniform distribution."""
        if not 0 <= order <= _MAX_ORDER:
            raise ValueError(f"order must be between 0 and {_MAX_ORDER}, not {order}")
        grams = (
            count_events(docs, partial(_longest_grams, order=order))
            .selectExpr("key", "n", f"explode(sequence(0, {order})) AS depth")
            .groupBy("depth", expr(f"{_key_suffix_sql('key', 'depth + 1')} AS key"))
            .agg(expr("sum(n) AS n"))
        )
        grams = materialize(grams, "grams", lasting=True)
        parents = grams.selectExpr("key AS shorter", "n AS in_parent")
        agg_exprs = (
            "sum(n) AS total",
            "count(*) AS symbols",
            "sum(in_parent) AS in_parent",
        )
        contexts = (
            grams.withColumn("shorter", expr(_key_suffix_sql("key", "depth")))
            .join(parents, "shorter", "left")
            .groupBy(expr("shiftright(key, 8) AS context"))
            .agg(*map(expr, agg_exprs))
        )
        return cls(order, grams, materialize(contexts, "contexts", lasting=True))

    @property
    def events(self) -> Callable[[Sequence[bytes]], Events]:
        """A function that encodes texts as events: each symbol with its longest context."""
        return partial(_longest_grams, order=self.order)

    @property
    def counts(self) -> DataFrame:
        """Counts of the events seen in training."""
        return self.grams.filter(f"depth = {self.order}").select("key", "n")

    def log10(self, keys: DataFrame) -> DataFrame:
        """Return each distinct `key`'s log10 probability, backing off until its symbol is found."""
        context = expr("shiftright(gram, 8)")
        key_counts = keys.join(self.counts, "key", "left")
        known_scores = (
            key_counts.filter("n IS NOT NULL")
            .join(self.contexts, expr("context = shiftright(key, 8)"))
            .selectExpr("key", "log10(n / (total + symbols)) AS log10", "true AS known")
        )
        step_sql = "struct(depth, n, total, symbols, in_parent)"
        backoff_paths = (
            key_counts.filter("n IS NULL")
            .selectExpr("key", f"explode(sequence(0, {self.order})) AS depth")
            .withColumn("gram", expr(_key_suffix_sql("key", "depth + 1")))
            .join(self.grams.selectExpr("key AS gram", "n"), "gram", "left")
            .join(self.contexts, col("context") == context, "left")
            .groupBy("key")
            .agg(expr(f"collect_list(if(total > 0, {step_sql}, NULL)) AS path"))
        )
        return known_scores.union(
            backoff_paths.selectExpr("key", _ESCAPE_BACKOFF_SQL, "false")
        )


# A context's symbols are a superset of its child's, so exclusions depend only on the direct child.
_ESCAPE_BACKOFF_SQL = """
aggregate(
    sort_array(path, false),
    struct(0D AS log10, false AS found, 0L AS excluded, 0L AS excluded_count),
    (so_far, here) -> if(so_far.found, so_far, struct(
        so_far.log10 + if(here.symbols = so_far.excluded, 0, log10(
            coalesce(here.n, here.symbols - so_far.excluded)
            / (here.total - so_far.excluded_count + here.symbols - so_far.excluded))) AS log10,
        here.n IS NOT NULL AS found,
        here.symbols AS excluded,
        coalesce(here.in_parent, 0) AS excluded_count)),
    walk -> walk.log10 - if(walk.found, 0, log10(256 - walk.excluded)))
"""


def _key_suffix_sql(key: str, num_bytes: str) -> str:
    marker = f"shiftleft(1L, 8 * ({num_bytes}))"
    return f"({key} & ({marker} - 1) | {marker})"


def _longest_grams(texts: Sequence[bytes], order: int) -> Events:
    bounds = offsets([len(text) + 1 for text in texts])
    keys = np.empty(bounds[-1], np.int64)
    for text, start in zip(texts, bounds.tolist()):
        padded = _BOUNDARY_BYTE * 7 + text.lower() + _BOUNDARY_BYTE
        count = len(text) + 1
        keys[start : start + count] = np.ndarray(count, ">i8", padded, strides=(1,))
    marker = 1 << 8 * (order + 1)
    keys &= marker - 1
    keys |= marker
    return keys, bounds
