"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[int]:
    """Return the sorted source-side nodes of a minimum cut, choosing the smallest set on ties.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an
    edge from the node to the sink. `edges` are undirected `(node, node, capacity)` tuples.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    while True:
        parents, path_ends = _find_augmenting_paths(excess, residual)
        if not path_ends:
            return sorted(parents)
        for end in path_ends:
            path, start = [], end
            while parents[start] is not None:
                path.append((parents[start], start))
                start = parents[start]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow


def _find_augmenting_paths(
    excess: list[int], residual: list[dict[int, int]]
) -> tuple[dict[int, int | None], list[int]]:
    """Run a BFS on the residual graph from all nodes with excess to nodes with a deficit."""
    frontier = [node for node, amount in enumerate(excess) if amount > 0]
    parents: dict[int, int | None] = dict.fromkeys(frontier)
    path_ends: list[int] = []
    for node in frontier:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents:
                parents[neighbour] = node
                (path_ends if excess[neighbour] < 0 else frontier).append(neighbour)
    return parents, path_ends
