"""Jaccard similarity join for one tile, using vectorized probing of a trie of indexed sets."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

from outturn.llm.words import offsets

# Probes are batched so that each batch's membership table has at most this many cells.
_TABLE_CELLS = 16 << 20


@dataclass
class _Node:
    """A trie node with its incoming edge's tokens, the sets ending here, and subtree bounds."""

    edge: np.ndarray
    longest_rest: int
    least_size: int
    ending: list[int] = field(default_factory=list)
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie over a subset of `sets`, which are ascending arrays of small integers.

    `sizes` holds the full set sizes, since tokens unique to one set may be omitted from `sets`.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, indexed_ids: Sequence[int]
    ):
        self._sets, self._sizes = sets, sizes
        self._lengths = np.array([len(tokens) for tokens in sets])
        self._universe = 1 + max(
            (int(tokens[-1]) for tokens in sets if len(tokens)), default=0
        )
        self._root = self._build(
            sorted(indexed_ids, key=lambda i: sets[i].astype(">u4").tobytes())
        )

    def matches(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed set ids with the probes whose Jaccard similarity is at least `threshold`."""
        batch_size = max(1, _TABLE_CELLS // self._universe)
        for start in range(0, len(probes), batch_size):
            yield from self._walk(probes[start : start + batch_size], threshold)

    def _build(self, sorted_ids: list[int]) -> _Node:
        roots: list[_Node] = []
        stack = [(roots, sorted_ids, 0)]
        while stack:
            siblings, set_ids, depth = stack.pop()
            first = self._sets[set_ids[0]]
            last = self._sets[set_ids[-1]]
            min_length = min(len(first), len(last))
            mismatches = np.flatnonzero(
                first[depth:min_length] != last[depth:min_length]
            )
            split_depth = depth + mismatches[0] if len(mismatches) else min_length
            max_suffix_length = self._lengths[set_ids].max() - split_depth
            node = _Node(
                first[depth:split_depth], max_suffix_length, self._sizes[set_ids].min()
            )
            siblings.append(node)
            for token, branch in groupby(
                set_ids, lambda i: self._sets[i][split_depth:][:1].tolist()
            ):
                if token:
                    stack.append((node.children, list(branch), split_depth))
                else:
                    node.ending.extend(branch)
        return roots[0]

    def _walk(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the trie, computing each edge's overlap once for all sets in its subtree.

        A probe is pruned when its current overlap plus the maximum possible remaining overlap is
        below what even the subtree's smallest set requires.
        """
        lengths = self._lengths[probes]
        sizes = self._sizes[probes]
        probe_indices = np.arange(len(probes))
        tokens = np.concatenate([self._sets[probe] for probe in probes])
        token_probes = np.repeat(probe_indices, lengths)
        has_token = np.zeros((self._universe, len(probes)), np.uint8)
        has_token[tokens, token_probes] = 1
        token_keys = token_probes * self._universe + tokens
        ends = offsets(lengths)[1:]
        size_factor = threshold.numerator
        overlap_factor = threshold.numerator + threshold.denominator

        stack = [(self._root, probe_indices, np.zeros_like(lengths), lengths)]
        while stack:
            node, active, overlap, remaining = stack.pop()
            max_overlap = overlap + np.minimum(
                remaining, len(node.edge) + node.longest_rest
            )
            can_match = (
                max_overlap * overlap_factor
                >= (sizes[active] + node.least_size) * size_factor
            )
            active, overlap, remaining = (
                active[can_match],
                overlap[can_match],
                remaining[can_match],
            )
            if not len(active):
                continue
            overlap += has_token[node.edge].sum(axis=0, dtype=np.int32)[active]
            for set_id in node.ending:
                is_match = (
                    overlap * overlap_factor
                    >= (sizes[active] + self._sizes[set_id]) * size_factor
                )
                yield set_id, probes[active[is_match]]
            if node.children and len(node.edge):
                positions = np.searchsorted(
                    token_keys, active * self._universe + node.edge[-1], "right"
                )
                remaining = ends[active] - positions
            stack.extend((child, active, overlap, remaining) for child in node.children)
