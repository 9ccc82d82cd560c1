"""Bloom filter for pruning rows that cannot match a large table before they are shuffled.

The table's keys are stored in a size-bounded Bloom filter, which is broadcast. There are no false
negatives, but there are false positives, at a rate that grows with the number of keys, so an exact
join must follow.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from outturn.storage.scratch import materialize

# Filter size in 64-bit words. The false positive rate is about 5% at ten million keys.
_WORDS = 1 << 20

# Offsets of the three bit indexes within a key's hash. A shift uses only the low six bits of each.
_BIT_OFFSETS = (40, 46, 52)


class BloomFilter:
    """A Bloom filter over the `keys` columns of `build_df`. Matching is null-safe."""

    def __init__(self, build_df: DataFrame, keys: Sequence[str]):
        dtypes = dict(build_df.dtypes)
        cast_keys = ", ".join(f"try_cast({key} AS {dtypes[key]})" for key in keys)
        hash_expr = f"xxhash64({cast_keys})"
        word_index = f"pmod({hash_expr}, {_WORDS})"
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {offset})))"
            for offset in _BIT_OFFSETS
        )
        words_df = build_df.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({mask}) AS _bits")
        )
        self._words = broadcast(materialize(words_df, "sieve"))
        self._has_bits = expr(f"{word_index} = _word AND (_bits | {mask}) = _bits")

    def maybe_listed(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter, including false positives."""
        return df.join(self._words, self._has_bits, "left_semi")

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely absent (the complement of `maybe_listed`)."""
        return df.join(self._words, self._has_bits, "left_anti")
