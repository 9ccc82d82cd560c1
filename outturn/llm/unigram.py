"""A unigram model with add-one smoothing, used as a baseline for language model scores."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from outturn.llm.scoring import Events, count_events
from outturn.llm.words import Words
from outturn.storage.scratch import materialize

_END_TOKEN = 0


@dataclass(frozen=True)
class UnigramModel:
    """Token `counts` keyed by 64-bit hash, with the `total` and `distinct` number of tokens."""

    counts: DataFrame
    total: int
    distinct: int

    @classmethod
    def train(cls, docs: DataFrame) -> "UnigramModel":
        """Build a model by counting the tokens in all documents."""
        counts = materialize(count_events(docs, cls.events), "words", lasting=True)
        return cls(
            counts, *counts.selectExpr("coalesce(sum(n), 0)", "count(*)").first()
        )

    @staticmethod
    def events(texts: Sequence[bytes]) -> Events:
        """Tokenize each text into hashes of its ASCII-lowercased words, plus an end token."""
        words = Words([text.lower() for text in texts])
        keys = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
        return keys, words.bounds + np.arange(len(words.bounds))

    def log10(self, keys: DataFrame) -> DataFrame:
        """Return add-one smoothed log10 probabilities, treating all unknown tokens as one type."""
        probability = f"(coalesce(n, 0) + 1) / {self.total + self.distinct + 1}"
        joined = keys.join(self.counts, "key", "left")
        return joined.selectExpr(
            "key", f"log10({probability}) AS log10", "n IS NOT NULL AS known"
        )
