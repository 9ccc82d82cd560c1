"""Subtractable document fingerprints: invertible Bloom lookup tables (IBLTs) of paragraphs.

Each paragraph's digest is added to three cells. Subtracting two tables cancels all paragraphs
common to both versions. The difference is decoded by peeling: a digest is recovered from a pure
cell (one holding a single digest) and removed, which may make other cells pure. If peeling stalls,
the difference exceeds the table's capacity, and both tables are rebuilt at a larger width.

A paragraph is a non-blank line, stripped of surrounding whitespace. Lines over 500 bytes are split
into sentences; otherwise any edit to a text without line breaks would make it entirely different.
Duplicates are counted and order is ignored. A null text has no paragraphs, and two such texts are
considered identical.
"""

import base64
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from xxhash import xxh3_64_intdigest, xxh3_128_intdigest

from outturn.llm.tasks import derive_columns, iter_text_batches, text_bytes

_MAX_PARAGRAPH_BYTES = 500
_SENTENCE_END = re.compile(r"([.!?]\s|。|！|？)".encode())

_TABLE_ROWS = 3
_GROWTH_FACTOR = 4

# Each cell is a 128-bit sum. Inserting a digest adds 1 to the low 32 bits, the digest to the next
# 64 bits and a checksum to the high 32 bits.
_CELL_BYTES = 16
_CELL_MODULUS = 1 << 128
_LOW_32, _LOW_64 = (1 << 32) - 1, (1 << 64) - 1

_DIFFERENCE_SCHEMA = "likeness double, removed array<long>, added array<long>"
_VERSION_BATCH_SIZE = 256


class _Difference(NamedTuple):
    likeness: float | None
    removed: list[int] | None
    added: list[int] | None


def with_fingerprint(docs: DataFrame, width: int = 8) -> DataFrame:
    """Add `fingerprint`. Each unit of `width` uses 64 characters and can decode about 2 changes."""

    def compute_fingerprints(arrays: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in iter_text_batches(arrays):
            yield (
                [
                    _encode(_build_table(paragraph_digests(text), width))
                    for text in texts
                ],
            )

    return derive_columns(
        docs, text_bytes(), "fingerprint string", compute_fingerprints
    )


def compare_fingerprints(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Compare two columns of stored fingerprints without reading the original texts.

    Adds the `removed` and `added` digests, and `likeness`, the Jaccard similarity of the
    paragraphs. All three are null if the fingerprints are too small to decode the difference,
    their widths differ, or either is null.
    """

    def compare(old: str | None, new: str | None) -> _Difference:
        comparable = old and new and len(old) == len(new)
        diff = comparable and _subtract(_decode(old), _decode(new))
        return diff or _Difference(None, None, None)

    def compute_diffs(arrays: Iterator[pa.StructArray]) -> Iterator[Iterable]:
        for pairs in filter(len, arrays):
            yield zip(
                *map(compare, *(column.to_pylist() for column in pairs.flatten()))
            )

    pair = struct(col(old_col).alias("old"), col(new_col).alias("new"))
    return derive_columns(df, pair, _DIFFERENCE_SCHEMA, compute_diffs)


def compare_versions(
    docs: DataFrame, versions: Mapping[str, str], width: int = 8
) -> DataFrame:
    """Add the `fingerprint` of `text`, and compare it with the texts in other columns.

    `versions` maps output column names to text column names. Each output column is a struct of the
    version's `fingerprint` and the three results of `compare_fingerprints`. These are never null,
    because the tables grow until the difference can be decoded.
    """

    def compare(text: bytes, *others: bytes) -> tuple:
        digests = paragraph_digests(text)
        table = _build_table(digests, width)
        return _encode(table), *(
            _compare_with_version(digests, table, other) for other in others
        )

    def compute_diffs(arrays: Iterator[pa.StructArray]) -> Iterator[Iterable]:
        for batch in arrays:
            for start in range(0, len(batch), _VERSION_BATCH_SIZE):
                columns = batch.slice(start, _VERSION_BATCH_SIZE).flatten()
                yield zip(*map(compare, *(texts.to_pylist() for texts in columns)))

    columns = enumerate(["text", *versions.values()])
    texts = struct(
        *[text_bytes(column).alias(f"_{index}") for index, column in columns]
    )
    fields = [
        f"{name} struct<fingerprint string, {_DIFFERENCE_SCHEMA}>" for name in versions
    ]
    return derive_columns(
        docs, texts, ", ".join(["fingerprint string", *fields]), compute_diffs
    )


def paragraph_digests(text: bytes) -> list[int]:
    """Return a 63-bit digest per paragraph, with a distinct digest for each repeated occurrence.

    Digests are deduplicated, since duplicates cannot be peeled at any table size. The occurrence
    index is hashed with the text; using it as a seed makes paragraphs of up to three bytes collide.
    """
    paragraph_counts = Counter(filter(None, _split_paragraphs(text)))
    digests = (
        xxh3_64_intdigest(b"%b\n%d" % (paragraph, occurrence)) >> 1
        for paragraph, count in paragraph_counts.items()
        for occurrence in range(count)
    )
    return list(dict.fromkeys(digests))


def _split_paragraphs(text: bytes) -> Iterator[bytes]:
    for line in map(bytes.strip, text.split(b"\n")):
        if len(line) <= _MAX_PARAGRAPH_BYTES:
            yield line
        else:
            yield from map(bytes.strip, _SENTENCE_END.sub(rb"\1\n", line).split(b"\n"))


def _compare_with_version(
    digests: Sequence[int], table: list[int], other_text: bytes
) -> tuple:
    width = len(table) // _TABLE_ROWS
    other_digests = paragraph_digests(other_text)
    other_table = _build_table(other_digests, width)
    diff = _subtract(table, other_table)
    while diff is None:
        width = max(_GROWTH_FACTOR * width, abs(len(digests) - len(other_digests)))
        diff = _subtract(
            _build_table(digests, width), _build_table(other_digests, width)
        )
    return _encode(other_table), *diff


def _hash_to_cells(digest: int, width: int) -> tuple[int, tuple[int, int, int]]:
    """Return a digest's packed entry and its cell in each row. The hash is seeded with `width`."""
    hashed = xxh3_128_intdigest(digest.to_bytes(8), width)
    cells = (
        (hashed >> 32 & _LOW_32) % width,
        (hashed >> 64 & _LOW_32) % width + width,
        (hashed >> 96) % width + 2 * width,
    )
    return (hashed & _LOW_32) << 96 | digest << 32 | 1, cells


def _build_table(digests: Iterable[int], width: int) -> list[int]:
    table = [0] * (_TABLE_ROWS * width)
    for digest in digests:
        entry, cells = _hash_to_cells(digest, width)
        for cell in cells:
            table[cell] += entry
    return table


def _subtract(old: Sequence[int], new: Sequence[int]) -> _Difference | None:
    """Decode the difference of two tables by peeling. Return None if undecodable cells remain."""
    width = len(old) // _TABLE_ROWS
    table = [a - b for a, b in zip(old, new)]
    digests_by_sign: dict[int, list[int]] = {1: [], -1: []}
    pending = list(range(len(table)))
    for cell in pending:
        sign = (table[cell] + 1 & _LOW_32) - 1
        if sign not in digests_by_sign:
            continue
        value = sign * table[cell] % _CELL_MODULUS
        digest = value >> 32 & _LOW_64
        entry, cells = _hash_to_cells(digest, width)
        if entry == value and cell in cells:
            digests_by_sign[sign].append(digest)
            pending.extend(cells)
            for index in cells:
                table[index] -= sign * entry
    if any(value % _CELL_MODULUS for value in table):
        return None
    removed = sorted(digests_by_sign[1])
    added = sorted(digests_by_sign[-1])
    n_old = sum(old[:width]) & _LOW_32
    n_union = n_old + len(added)
    return _Difference(
        (n_old - len(removed)) / n_union if n_union else 1.0, removed, added
    )


def _encode(table: Sequence[int]) -> str:
    cells = [(value % _CELL_MODULUS).to_bytes(_CELL_BYTES) for value in table]
    return base64.b64encode(b"".join(cells)).decode()


def _decode(fingerprint: str) -> list[int]:
    data = base64.b64decode(fingerprint)
    return [
        int.from_bytes(data[i : i + _CELL_BYTES])
        for i in range(0, len(data), _CELL_BYTES)
    ]
