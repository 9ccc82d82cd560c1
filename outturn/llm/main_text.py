"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A linear classifier scores each text block with its log-odds of being content, which becomes its
source or sink capacity. Consecutive and sibling blocks are connected by edges whose capacity is
higher the closer they are in the element tree. The cut therefore keeps a short line or a link
inside an article, and drops a long line inside a menu.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, struct

from outturn.llm.block_features import extract_features
from outturn.llm.html_blocks import Block, Element, parse
from outturn.llm.min_cut import source_side
from outturn.llm.tasks import derive_columns, iter_text_batches, sample_rows, text_bytes

# Hand-tuned weights: the log-odds of content per unit of each block feature.
DEFAULT_WEIGHTS = {
    "block": -2.7,
    "length": 0.6,
    "links": -4.3,
    "furniture": -20.0,
    "in_article": 1.5,
    "outside_article": -1.5,
    "in_body": 3.7,
    "title": 5.2,
    "notice": -3.5,
    "in_thread": -6.0,
}

_CAPACITY_UNITS = 100
_PRIOR_STRENGTH = 0.05
_NEWTON_STEPS = 100


def train_weights(
    pages: DataFrame, article: str | None = None, sample_size: int = 500
) -> dict[str, float]:
    """Fit the block classifier to about `sample_size` pages, starting from `DEFAULT_WEIGHTS`.

    `article` names a column of ground-truth content, one block per line. Without it, labels come
    from each page's own article markup. The defaults act as a prior, so features absent from the
    sample keep their weights. Pages without HTML or a known article yield no training examples.
    """

    def build_examples(arrays: Iterator[pa.StructArray]) -> Iterator[tuple]:
        for batch in arrays:
            yield (
                list(
                    map(
                        _build_training_examples,
                        *(column.to_pylist() for column in batch.flatten())
                    )
                ),
            )

    ground_truth = lit(None).cast("binary") if article is None else text_bytes(article)
    sample = sample_rows(
        pages.select(text_bytes("html").alias("a"), ground_truth.alias("b")),
        sample_size,
    )
    examples = derive_columns(
        sample, struct("a", "b"), "examples array<array<double>>", build_examples
    )
    example_counts = sorted(
        examples.select(explode("examples")).groupBy("col").count().collect()
    )
    if not example_counts:
        return dict(DEFAULT_WEIGHTS)
    rows, counts = map(np.array, zip(*example_counts))
    return dict(
        zip(
            DEFAULT_WEIGHTS,
            _fit_logistic_regression(
                rows[:, 1:], rows[:, 0], counts / counts.sum()
            ).tolist(),
        )
    )


def extract_main_text(
    pages: DataFrame,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
    smoothness: float = 1.0,
) -> DataFrame:
    """Add a `text` column with all content blocks of `html`, one per line in page order.

    Character references are decoded, and whitespace within a block is collapsed. Malformed markup
    is parsed on a best-effort basis. The text is empty if the page is null, empty or has no
    content. `smoothness` is the penalty for giving two adjacent paragraphs different labels.
    """

    def extract_page(html: bytes) -> str:
        elements, blocks = parse(html.decode(errors="replace"))
        scores = [
            round(
                _CAPACITY_UNITS
                * sum(weights[name] * value for name, value in features.items())
            )
            for features in extract_features(elements, blocks)
        ]
        content_indices = source_side(scores, _build_edges(blocks, smoothness))
        return "\n".join(blocks[index].text for index in content_indices)

    def extract_batches(arrays: Iterator[pa.Array]) -> Iterator[tuple]:
        return (
            ([extract_page(html) for html in batch],)
            for batch in iter_text_batches(arrays)
        )

    return derive_columns(pages, text_bytes("html"), "text string", extract_batches)


def _build_training_examples(html: bytes, article: bytes | None) -> list[list[float]]:
    """Return `[label, *features]` per block, rounded to reduce the number of distinct rows."""
    elements, blocks = parse(html.decode(errors="replace"))
    feature_rows = list(extract_features(elements, blocks))
    if article:
        lines = set(article.decode(errors="replace").split("\n"))
        labels = [block.text in lines for block in blocks]
    elif article is None and any(row["in_article"] for row in feature_rows):
        labels = [
            (row["in_article"] or row["title"])
            and not (row["furniture"] or row["in_thread"])
            for row in feature_rows
        ]
    else:
        return []
    return [
        [float(label), *(round(float(row[name]), 1) for name in DEFAULT_WEIGHTS)]
        for label, row in zip(labels, feature_rows)
    ]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression using Newton steps with a fixed upper bound on the Hessian."""
    weights = prior = np.array(list(DEFAULT_WEIGHTS.values()))
    hessian_bound = (
        features.T * sample_weights
    ) @ features / 4 + _PRIOR_STRENGTH * np.eye(len(prior))
    for _ in range(_NEWTON_STEPS):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        gradient = features.T @ (sample_weights * errors) + _PRIOR_STRENGTH * (
            weights - prior
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return weights


def _build_edges(
    blocks: Sequence[Block], smoothness: float
) -> Iterator[tuple[int, int, int]]:
    """Connect each block to its predecessor and, if the tags match, a non-adjacent last sibling."""
    max_capacity = _CAPACITY_UNITS * smoothness
    last_child: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, round(
                max_capacity / max(block.distance - 1, 1) ** 2
            )
        sibling = last_child.get(block.element.parent, index - 1)
        if sibling < index - 1 and blocks[sibling].element.tag == block.element.tag:
            yield sibling, index, round(max_capacity / 2)
        last_child[block.element.parent] = index
