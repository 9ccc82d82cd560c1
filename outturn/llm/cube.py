"""The cube method of balanced sampling (Deville and Tillé), balancing word and document totals.

Each sampling unit is a document, with its word count in `sizes` and its multiplicity in `weights`.
"""

from itertools import product

import numpy as np

_TOLERANCE = 1e-9


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, weights: np.ndarray, rng: np.random.Generator
) -> None:
    """Round inclusion probabilities to 0 or 1 in place until at most two remain fractional.

    Each step moves the undecided units along a direction that preserves both expected totals, until
    one reaches 0 or 1. The step's sign is drawn so that each unit's expectation is unchanged. The
    first undecided unit moves the most, so the remaining units tend to be at the end of the array.
    """
    while len(undecided := _fractional_indices(probs)) > 2:
        direction = _null_vector(sizes[undecided]) / weights[undecided]
        active = undecided[direction != 0]
        delta = direction[direction != 0]
        p = probs[active]
        forward = (((delta > 0) - p) / delta).min()
        backward = ((p - (delta < 0)) / delta).min()
        p += delta * (
            forward if rng.random() * (forward + backward) < backward else -backward
        )
        p[p < _TOLERANCE], p[p > 1 - _TOLERANCE] = 0, 1
        probs[active] = p


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, weights: np.ndarray
) -> None:
    """Round the remaining `probs` in place, minimizing the error in words, then in documents."""
    undecided = _fractional_indices(probs)

    def compute_errors(choice: tuple[int, ...]) -> tuple[float, float]:
        doc_deltas = (choice - probs[undecided]) * weights[undecided]
        return abs(doc_deltas @ sizes[undecided]), abs(doc_deltas.sum())

    probs[undecided] = min(product((0, 1), repeat=len(undecided)), key=compute_errors)


def _fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _null_vector(sizes: np.ndarray) -> np.ndarray:
    """Return a direction with 1 for the first unit and the minimum-norm correction for the rest.

    If the other units all have the same size, they cannot offset a different size, so two of them
    get +1 and -1 instead.
    """
    others = sizes[1:]
    direction = np.zeros(len(sizes))
    deviations = others - others.mean()
    sum_squares = deviations @ deviations
    if sum_squares:
        direction[0] = 1
        direction[1:] = -1 / len(others) - deviations * (
            (sizes[0] - others.mean()) / sum_squares
        )
    else:
        direction[1:3] = 1, -1
    return direction
