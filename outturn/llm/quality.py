"""Quality rules, applied as a cascade that short-circuits on a document's first rejection.

Each rule is first profiled on a sample, then the rules are ordered by rejections per second. The
order affects the cost and which rule a rejection is attributed to, but not whether a text is kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from string import ascii_letters, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from outturn.llm.tasks import derive_columns, iter_text_batches, sample_rows, text_bytes

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LETTERS = ascii_letters.encode() + bytes(range(0xC0, 0x100))


class TextMetrics:
    """Metrics for one UTF-8 text, computed lazily and cached."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        return self.text.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points in words."""
        return len(self.text) - self._count(_SPACES + _CONTINUATION_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        return self._count(_SYMBOLS)

    @cached_property
    def n_letters(self) -> int:
        """The number of ASCII letters plus all non-ASCII characters."""
        return self._count(_LETTERS)

    @cached_property
    def n_capitals(self) -> int:
        return self._count(ascii_uppercase.encode())

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_bytes(self) -> int:
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a trigram that occurs more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        is_repeated = (
            np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
        )
        return int(np.count_nonzero(np.convolve(is_repeated, (1, 1, 1))))

    def _count(self, alphabet: bytes) -> int:
        return len(self.text) - len(self.text.translate(None, alphabet))


# A rule returns True to reject a text.
Rules = Mapping[str, Callable[[TextMetrics], bool]]

DEFAULT_RULES: Rules = {
    "too_short": lambda text: text.n_words < 50,
    "repeated_phrases": lambda text: 2 * text.n_repeat_words > text.n_words,
    "repeated_lines": lambda text: text.dup_line_bytes > 0.3 * len(text.text),
    "symbols": lambda text: text.n_symbols > 0.1 * text.n_words,
    "word_length": lambda text: not 2 * text.n_words
    <= text.word_chars
    <= 15 * text.n_words,
    "few_letters": lambda text: text.n_letters < 0.6 * text.word_chars,
    "shouting": lambda text: text.n_capitals > 0.5 * text.n_letters,
}


def order_rules(
    docs: DataFrame, rules: Rules = DEFAULT_RULES, sample_size: int = 1000
) -> Rules:
    """Order rules by efficiency, profiled on about `sample_size` rows sampled from all partitions.

    Greedily picks the rule with the most rejections per second on the rows not yet rejected, so
    redundant rules rank lower. Empty input leaves the order unchanged.
    """

    def profile_text(text: bytes) -> tuple[list[bool], list[float]]:
        rejected, seconds = [], []
        for rule in rules.values():
            start = time.perf_counter()
            rejected.append(bool(rule(TextMetrics(text))))
            seconds.append(time.perf_counter() - start)
        return rejected, seconds

    def profile_batches(arrays: Iterator[pa.Array]) -> Iterator[Iterable]:
        return (zip(*map(profile_text, texts)) for texts in iter_text_batches(arrays))

    sample = sample_rows(docs.select("text"), sample_size)
    profiled = derive_columns(
        sample,
        text_bytes(),
        "rejected array<boolean>, seconds array<double>",
        profile_batches,
    )
    remaining_rows = profiled.drop("text").collect()
    pending, ordered = dict(enumerate(rules)), {}

    def score_rule(rule_index: int) -> tuple[float, float]:
        cost = sum(row.seconds[rule_index] for row in remaining_rows)
        return (
            sum(row.rejected[rule_index] for row in remaining_rows) / (cost or 1),
            -cost,
        )

    while pending:
        best_index = max(pending, key=score_rule)
        name = pending.pop(best_index)
        ordered[name] = rules[name]
        remaining_rows = [row for row in remaining_rows if not row.rejected[best_index]]
    return ordered


def apply_rules(
    docs: DataFrame, rules: Rules, metric_names: Sequence[str] = ()
) -> DataFrame:
    """Add `kept`, `rejected_by` (the first rejecting rule) and the `TextMetrics` in `metric_names`.

    Rules after the first rejection are skipped. All metrics are 0 for a null or empty text.
    """

    def evaluate_text(text: bytes) -> tuple:
        metrics = TextMetrics(text)
        rejected_by = next(
            (name for name, rule in rules.items() if rule(metrics)), None
        )
        return *(getattr(metrics, name) for name in metric_names), rejected_by

    def evaluate_batches(arrays: Iterator[pa.Array]) -> Iterator[Iterable]:
        return (zip(*map(evaluate_text, texts)) for texts in iter_text_batches(arrays))

    schema = ", ".join(
        [*(f"{name} long" for name in metric_names), "rejected_by string"]
    )
    return derive_columns(docs, text_bytes(), schema, evaluate_batches).withColumn(
        "kept", isnull("rejected_by")
    )
