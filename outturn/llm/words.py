"""Vectorized tokenization and 64-bit hashing of words and word windows for batches of texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and return.
"""

from collections.abc import Sequence

import numpy as np
import xxhash

_LANE_BYTES = 8
_PADDING = b" " * _LANE_BYTES

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class Words:
    """Word offsets of `texts` within `data`. Text i has words `bounds[i]` to `bounds[i + 1]`."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([_PADDING, *texts, _PADDING])
        codes = np.frombuffer(self.data, np.uint8)
        is_whitespace = (codes == 32) | (codes - 9 < 5)
        transitions = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = transitions[0::2] + 1
        self.ends = transitions[1::2] + 1
        self.text_starts = offsets([len(text) + 1 for text in texts]) + _LANE_BYTES + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Hash each word by its length and first and last 8 bytes, or with xxHash if over 16."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        excess_bits = (np.maximum(_LANE_BYTES - lengths, 0) * 8).view(np.uint64)
        hashes = _mix(lanes[self.starts] << excess_bits)
        hashes += lanes[self.ends - _LANE_BYTES] >> excess_bits
        hashes += lengths.view(np.uint64) * MULTIPLIERS[0]
        long_indices = np.flatnonzero(lengths > 2 * _LANE_BYTES)
        spans = zip(
            self.starts[long_indices].tolist(), self.ends[long_indices].tolist()
        )
        long_hashes = [
            xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in spans
        ]
        hashes[long_indices] = np.array(long_hashes, np.uint64)
        return _mix(hashes)


def window_hashes(
    hashes: np.ndarray, size: int, multiplier: int = MULTIPLIERS[0]
) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of `size` values by recursive doubling."""
    if size == 1:
        return hashes
    if size % 2:
        return (
            window_hashes(hashes, size - 1, multiplier)[:-1] * multiplier
            + hashes[size - 1 :]
        )
    half = size // 2
    half_hashes = window_hashes(hashes, half, multiplier)
    return half_hashes[:-half] * pow(multiplier, half, 1 << 64) + half_hashes[half:]


def offsets(counts: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers beginning at `starts[i]`."""
    bounds = offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`, which `bounds` must fully cover. Empty segments sum to 0."""
    is_nonempty = np.diff(bounds) > 0
    sums = np.zeros(len(is_nonempty), np.result_type(values, np.int64))
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def _mix(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in zip((30, 27), MULTIPLIERS[1:]):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values
