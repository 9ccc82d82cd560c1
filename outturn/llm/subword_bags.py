"""A text classifier that feeds the mean of a text's character n-gram embeddings to a softmax.

The embeddings and softmax layer are trained jointly. An out-of-vocabulary word, such as a new
misspelling, still shares n-grams, and therefore embeddings, with words seen in training.

An adaptive group lasso keeps the embeddings of uninformative n-grams at zero: the more evenly an
n-gram occurs in both classes, the higher its penalty. Without it, averaging would dilute the few
informative words of a long text, and the model would overfit small samples.
"""

from collections.abc import Iterable, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from outturn.llm.words import MULTIPLIERS, segment_sums

_GRAM_LENGTHS = range(3, 6)
_MULTIPLIER = MULTIPLIERS[0]

# Zero vectors added to every bag, so that very short texts cannot produce an extreme mean.
_PADDING = 200

# Lower bound on an n-gram's relative frequency in a bag when computing its penalty. An n-gram seen
# only in long texts could otherwise get an embedding that dominates any short text.
_MIN_SHARE = 1 / 500

_TEXT_BATCH_SIZE = 200
_SMOOTHING_TEXTS = 4
_ROUNDS = 3
_NEW_GRAMS_PER_ROUND = 400
_STEPS_PER_ROUND = 120
_LEARNING_RATE = 0.05
_RIDGE = 1e-5


class SubwordModel(NamedTuple):
    """The nonzero `embeddings`, their n-gram hashes (`grams`), and the softmax layer."""

    grams: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of class 1 for each full text.

        The logits are linear in the embeddings, so the weights are applied before averaging, and
        each distinct word is split into n-grams only once.
        """
        log_odds = np.append(
            self.embeddings @ (self.weights[:, 1] - self.weights[:, 0]), 0
        )
        tokens = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = tokens.values.view(pa.binary()).dictionary_encode()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        grams, word_indices = _hash_subwords(vocabulary)
        token_ids = words.indices.to_numpy()
        bounds = tokens.offsets.to_numpy()
        sums, counts = (
            segment_sums(
                np.bincount(word_indices, values, len(vocabulary))[token_ids], bounds
            )
            for values in (log_odds[pd.Index(self.grams).get_indexer(grams)], None)
        )
        margins = sums / (counts + _PADDING) + self.bias[1] - self.bias[0]
        return np.exp(-np.logaddexp(0, -margins))


def fit(
    texts: Sequence[bytes],
    labels: Sequence[int],
    dimensions: int = 8,
    penalty: float = 0.03,
) -> SubwordModel:
    """Train on texts labelled 0 or 1. Deterministic for the same rows in the same order.

    Only an active set of embeddings is updated. Each round adds the n-grams whose gradient most
    exceeds their penalty; all other embeddings would stay at zero anyway.
    """
    bags = _SubwordBags(texts)
    targets = np.eye(2, dtype=np.float32)[np.array(labels, int)]
    norms = bags.penalty_norms()
    penalties = penalty * norms / np.maximum(bags.log_ratios(targets) ** 2, 1e-3)
    rng = np.random.default_rng(0)
    weights = _normalize_weights(rng.standard_normal((dimensions, 2), np.float32))
    bias = np.log(targets.sum(axis=0) + np.float32([1, 0.1]))
    active = np.zeros(0, np.int64)
    embeddings = np.zeros((0, dimensions), np.float32)
    errors = _softmax(np.tile(bias, (len(texts), 1))) - targets
    for _ in range(_ROUNDS):
        scores = np.abs(bags.weighted_sum(errors[:, 1])) / penalties
        scores[active] = 0
        candidates = np.flatnonzero(scores > 1)
        added = candidates[
            np.argsort(-scores[candidates], kind="stable")[:_NEW_GRAMS_PER_ROUND]
        ]
        active = np.concatenate([active, added])
        new_embeddings = rng.standard_normal((len(added), dimensions), np.float32)
        embeddings = np.vstack([embeddings, new_embeddings])
        freqs = bags.columns(active)
        errors = _run_proximal_adam(
            freqs, targets, embeddings, weights, bias, penalties[active], norms[active]
        )
        is_nonzero = embeddings.any(axis=1)
        active = active[is_nonzero]
        embeddings = embeddings[is_nonzero]
    return SubwordModel(bags.grams[active], embeddings, weights, bias)


def _run_proximal_adam(
    freqs: np.ndarray,
    targets: np.ndarray,
    embeddings: np.ndarray,
    weights: np.ndarray,
    bias: np.ndarray,
    penalties: np.ndarray,
    norms: np.ndarray,
) -> np.ndarray:
    """Run proximal Adam in place on embeddings, weights and bias; return the last prediction errors.

    Each embedding has a group lasso term weighted by `penalties` and a small ridge term scaled by
    `norms`.
    """
    # Scale embeddings by their n-gram's typical relative frequency so one step size suits all.
    scales = (freqs**2).sum(axis=0) / freqs.sum(axis=0)
    freqs = freqs / scales
    embeddings *= scales[:, None]
    lasso = (penalties / scales)[:, None]
    ridge = _RIDGE * (norms / scales)[:, None] ** 2
    parameters = (weights, bias, embeddings)
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param[..., :1]) for param in parameters]
    for step in range(1, _STEPS_PER_ROUND + 1):
        hidden = freqs @ embeddings
        errors = _softmax(hidden @ weights + bias) - targets
        gradients = (
            hidden.T @ errors,
            errors.sum(axis=0),
            (errors.T @ freqs).T @ weights.T,
        )
        for param, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.05 * ((gradient**2).mean(axis=-1, keepdims=True) - v)
            rate = _LEARNING_RATE / (np.sqrt(v / (1 - 0.95**step)) + 1e-3)
            param -= rate * m / (1 - 0.9**step)
        lengths = np.linalg.norm(embeddings, axis=1, keepdims=True)
        embeddings *= np.maximum(1 - rate * lasso / np.maximum(lengths, 1e-20), 0)
        embeddings /= 1 + rate * ridge
        weights[:] = _normalize_weights(weights)
    embeddings /= scales[:, None]
    return errors


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    """Centre and normalize the softmax weights so they cannot grow to offset the embedding penalty."""
    centred = weights - weights.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred[:, 1] - centred[:, 0])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _hash_subwords(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and word index of every n-gram of the lowercased, space-padded words."""
    padded = b" ".join([b"", *words, b""]).decode(errors="replace").lower()
    codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    is_word_char = codes != 32
    char_to_word = np.cumsum(~is_word_char, dtype=np.int32) - 1
    hashes = (codes[:-1] * _MULTIPLIER + codes[1:]) * _MULTIPLIER
    within_word = np.ones(len(hashes), bool)
    grams, word_indices = [], []
    for length in _GRAM_LENGTHS:
        hashes = (hashes[:-1] + codes[length - 1 :]) * _MULTIPLIER
        within_word = within_word[:-1] & is_word_char[length - 2 : -1]
        grams.append(hashes[within_word])
        word_indices.append(char_to_word[: len(within_word)][within_word])
    return np.concatenate(grams), np.concatenate(word_indices)


class _SubwordBags:
    """An n-gram vocabulary (`grams`) and the sparse relative n-gram frequencies of each text."""

    def __init__(self, texts: Sequence[bytes]):
        self.grams = np.zeros(0, np.uint64)
        self._bags: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batched(texts, _TEXT_BATCH_SIZE):
            gram_counts = [
                np.unique(_hash_subwords(text.split())[0], return_counts=True)
                for text in batch
            ]
            gram_arrays = [self.grams, *(grams for grams, _ in gram_counts)]
            indices, self.grams = pd.factorize(np.concatenate(gram_arrays))
            spans = pairwise(np.cumsum([len(grams) for grams in gram_arrays]))
            for (start, end), (_, counts) in zip(spans, gram_counts):
                freqs = counts / (counts.sum() + _PADDING)
                self._bags.append(
                    (indices[start:end].astype(np.int32), freqs.astype(np.float32))
                )

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Sum each n-gram's frequencies across texts, with one weight per text."""
        return self._total(
            freqs * weight for (_, freqs), weight in zip(self._bags, weights)
        )

    def penalty_norms(self) -> np.ndarray:
        """Return the L2 norm of each n-gram's nonzero frequencies, each floored at `_MIN_SHARE`."""
        return np.sqrt(
            self._total(np.maximum(freqs, _MIN_SHARE) ** 2 for _, freqs in self._bags)
        )

    def log_ratios(self, targets: np.ndarray) -> np.ndarray:
        """Return each n-gram's log-likelihood ratio of class 1 to class 0, smoothed towards 0."""
        priors = (targets.sum(axis=0) + 1) / (len(targets) + 2)
        rates = [
            self._total(class_mask) / prior
            for class_mask, prior in zip(targets.T, priors)
        ]
        return np.log((rates[1] + _SMOOTHING_TEXTS) / (rates[0] + _SMOOTHING_TEXTS))

    def columns(self, selected: np.ndarray) -> np.ndarray:
        """Return a dense frequency matrix of the `selected` n-grams, with one row per text."""
        gram_to_column = np.full(len(self.grams), len(selected), np.int32)
        gram_to_column[selected] = np.arange(len(selected))
        matrix = np.zeros((len(self._bags), len(selected) + 1), np.float32)
        for row, (indices, freqs) in zip(matrix, self._bags):
            row[gram_to_column[indices]] = freqs
        return matrix[:, :-1]

    def _total(self, values: Iterable[np.ndarray]) -> np.ndarray:
        total = np.zeros(len(self.grams), np.float32)
        for (indices, _), bag_values in zip(self._bags, values):
            np.add.at(total, indices, bag_values)
        return total
