"""Word n-gram (shingle) sets, sorted in a corpus-wide order with rare n-grams first."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outturn.llm.tasks import iter_text_batches, text_bytes
from outturn.llm.words import Words, offsets, concat_ranges, window_hashes
from outturn.session import register_pickle_by_value

_CELL_BITS = 20
_SEGMENTS = 128


class GramSet(NamedTuple):
    """A text's distinct n-gram hashes, sorted ascending by `commonness` and then by hash."""

    grams: np.ndarray
    commonness: np.ndarray


def compute_frequency_levels(docs: DataFrame, n: int) -> np.ndarray:
    """Estimate corpus frequency levels of words (row 0) and n-grams (row 1) in a 4 MB hash table.

    Any fixed order produces the same links, but a good one produces fewer candidates. An n-gram's
    level measures how far its counter exceeds the hash collision noise, so boilerplate sorts last.
    Among the remaining n-grams, those made of rare words sort first.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _CELL_BITS), np.float32)
        for texts in iter_text_batches(batch[0] for batch in batches):
            word_hashes, starts, _ = _padded_words(texts, n)
            for row, hashes in zip(
                counts, (word_hashes, window_hashes(word_hashes, n)[starts])
            ):
                np.add.at(row, _cell_indices(hashes), np.float32(1))
        if counts.any():
            segments = [part.tobytes() for part in counts.reshape(_SEGMENTS, -1)]
            yield pa.record_batch({"segment": range(_SEGMENTS), "counts": segments})

    def sum_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            parts = np.frombuffer(b"".join(batch["counts"].to_pylist()), np.float32)
            total += parts.reshape(len(batch), -1).sum(axis=0, dtype=np.float64)
        yield pa.record_batch(
            {"segment": batch["segment"][:1], "counts": [total.tobytes()]}
        )

    register_pickle_by_value()
    schema = "segment long, counts binary"
    partial_counts = docs.select(text_bytes()).mapInArrow(count_partition, schema)
    counts = np.zeros((_SEGMENTS, (2 << _CELL_BITS) // _SEGMENTS))
    for row in (
        partial_counts.groupBy("segment").applyInArrow(sum_segment, schema).collect()
    ):
        counts[row.segment] = np.frombuffer(row.counts)
    word_counts, gram_counts = counts.reshape(2, -1)
    noise = np.median(gram_counts)
    excess = np.maximum(gram_counts - noise - 4 * np.sqrt(noise + 1), 0)
    return np.ceil([4 * np.log2(word_counts + 1), np.log2(excess + 1)]).astype(
        np.uint16
    )


def build_ordered_sets(
    texts: Sequence[bytes], n: int, levels: np.ndarray
) -> Iterator[GramSet]:
    """Yield each text's distinct n-gram hashes in the corpus-wide order.

    ASCII letters are lowercased. A text with fewer than `n` words has one n-gram, or none if it
    has no words.
    """
    word_hashes, starts, bounds = _padded_words(texts, n)
    grams = window_hashes(word_hashes, n)[starts]
    prefix_sums = offsets(levels[0][_cell_indices(word_hashes)])
    word_levels = (prefix_sums[starts + n] - prefix_sums[starts]) * 4 // n
    frequency_scores = levels[1][_cell_indices(grams)] << 10 | word_levels.astype(
        np.uint16
    )
    for start, end in pairwise(bounds.tolist()):
        hash_order = np.argsort(grams[start:end]) + start
        order = hash_order[np.argsort(frequency_scores[hash_order], kind="stable")]
        sorted_grams = grams[order]
        is_first = np.ones(end - start, bool)
        is_first[1:] = sorted_grams[1:] != sorted_grams[:-1]
        yield GramSet(sorted_grams[is_first], frequency_scores[order[is_first]])


def _padded_words(
    texts: Sequence[bytes], n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes (short texts zero-padded), n-gram starts and per-text n-gram offsets."""
    words = Words([text.lower() for text in texts])
    padded_counts = np.where(words.counts > 0, np.maximum(words.counts, n), 0)
    hashes = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], padded_counts - words.counts), 0
    )
    gram_counts = np.maximum(padded_counts - n + 1, 0)
    return (
        hashes,
        concat_ranges(offsets(padded_counts)[:-1], gram_counts),
        offsets(gram_counts),
    )


def _cell_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _CELL_BITS)).view(np.int64)
