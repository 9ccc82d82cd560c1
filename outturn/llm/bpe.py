"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark partition.

The distinct words in a batch of texts are expanded to one row per token position. A recursive query
joins those rows to the merge table and merges each word's leftmost lowest-rank pair until no merge
applies. An ordered aggregation decodes ids back into bytes. There is no shuffle, and only the
vocabulary is sent to the tasks.

Null or empty text produces no tokens. Strings that look like special tokens are ordinary text.
"""

import base64
import heapq
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from outturn.llm.tasks import (
    derive_columns,
    iter_text_batches,
    spans_by_size,
    text_bytes,
)
from outturn.llm.words import offsets

Ranks = dict[bytes, int]

# The published pre-tokenization pattern that byte-level rank files expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# In UTF-8, non-ASCII whitespace starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_SLICE_BYTES = 2 << 20
_WORD_CACHE_SIZE = 250_000
_WORDS_PER_QUERY = 10_000
_IDS_PER_QUERY = 100_000

# The query runs one iteration per merge, so its cost is quadratic in word length.
_MAX_QUERY_WORD_LENGTH = 256

_MERGE_TABLE_SQL = """
CREATE TABLE merges AS
SELECT head.id::BIGINT << 32 | tail.id AS pair, whole.id::BIGINT << 32 AS priority
FROM (SELECT *, unnest(range(1, length(piece))) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.piece = substring(whole.piece, 1, cut)
JOIN vocabulary AS tail ON tail.piece = substring(whole.piece, cut + 1)
"""

# Each row holds the token spanning bytes `start` to `stop`, plus the next token's id. A merge drops
# the pair's left row, replaces its right row with the merged token and updates the preceding row's
# `next_id`. Rank and position are packed into one integer, whose minimum selects the pair to merge.
_APPLY_MERGES_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, start, start + 1 AS stop, id, next_id, false AS settled FROM word_bytes
    UNION ALL
    SELECT word,
           if(start = seam, pair_start, start),
           stop,
           if(start = seam, rank, id),
           if(stop = pair_start, rank, next_id),
           rank IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT word,
               (min(priority | start) >> 32)::INTEGER AS rank,
               (min(priority | start) & 4294967295)::INTEGER AS pair_start,
               (min(priority | stop) & 4294967295)::INTEGER AS seam
        FROM tokens JOIN merges ON pair = (id * 4294967296 | next_id)
        WHERE NOT settled
        GROUP BY word
    ) USING (word)
    WHERE NOT settled AND start IS DISTINCT FROM pair_start
)
SELECT word, id FROM tokens WHERE settled ORDER BY start
"""

_DECODE_SQL = """
SELECT text, string_agg(piece, '' ORDER BY position) AS pieces, count(*) AS known
FROM text_ids JOIN vocabulary USING (id)
GROUP BY text
"""


def read_ranks(path: str | Path) -> Ranks:
    """Read a rank file, which has a base64 token and its rank on each line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Add `token_ids`, the BPE encoding of the full `text`."""

    def encode_partition(arrays: Iterator[pa.Array]) -> Iterator[tuple]:
        with _Codec(ranks) as codec:
            yield from ((ids,) for ids in codec.encode(arrays))

    return derive_columns(docs, text_bytes(), "token_ids array<int>", encode_partition)


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `token_ids` into `decoded` bytes (empty for a null array). Fails on unknown ids."""

    def decode_partition(arrays: Iterator[pa.Array]) -> Iterator[tuple]:
        with _Codec(ranks) as codec:
            for ids in arrays:
                for span in spans_by_size(
                    ids.value_lengths().to_numpy(), _IDS_PER_QUERY
                ):
                    yield (codec.decode(ids[span]),)

    ids = expr("coalesce(cast(token_ids AS array<int>), array())")
    return derive_columns(df, ids, "decoded binary", decode_partition)


def encode_and_decode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode and then decode in a single Python task, for verifying that encoding is lossless."""

    def round_trip(arrays: Iterator[pa.Array]) -> Iterator[tuple]:
        with _Codec(ranks) as codec:
            yield from ((ids, codec.decode(ids)) for ids in codec.encode(arrays))

    return derive_columns(
        docs, text_bytes(), "token_ids array<int>, decoded binary", round_trip
    )


class _Codec:
    """Per-task BPE codec backed by in-memory DuckDB. Token bytes are stored as Latin-1 strings."""

    def __init__(self, ranks: Ranks):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._forget()
        self._duck = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        # The queries put the smaller join side last; DuckDB does not know an Arrow input's size.
        self._duck.execute(
            "SET disabled_optimizers = 'join_order,build_side_probe_side'"
        )
        pieces = [token.decode("latin-1") for token in ranks]
        vocabulary = pa.table(
            {"id": pa.array(ranks.values(), pa.int32()), "piece": pieces}
        )
        self._duck.from_arrow(vocabulary).create("vocabulary")

    def __enter__(self) -> "_Codec":
        return self

    def __exit__(self, *_) -> None:
        self._duck.close()

    def encode(self, arrays: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, in batches small enough to decode in one query."""
        self._duck.execute(_MERGE_TABLE_SQL)
        for texts in iter_text_batches(arrays, _SLICE_BYTES):
            phrases, bounds = _split_phrases(texts)
            phrase_ids = self._encode_phrases(phrases.dictionary)
            for span in spans_by_size(np.diff(bounds), _IDS_PER_QUERY // 4):
                span_bounds = bounds[span.start : span.stop + 1]
                yield _concatenate(
                    phrase_ids,
                    phrases.indices[span_bounds[0] : span_bounds[-1]],
                    span_bounds - span_bounds[0],
                )

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of token ids into bytes."""
        flat_ids = ids.flatten()
        positions = np.arange(len(flat_ids), dtype=np.int32)
        text_indices = np.repeat(
            np.arange(len(ids), dtype=np.int32), ids.value_lengths()
        )
        text_ids = pa.table(
            {"text": text_indices, "position": positions, "id": flat_ids}
        )
        self._duck.register("text_ids", text_ids)
        decoded = [b""] * len(ids)
        unknown_count = len(flat_ids)
        for text_index, pieces, known_count in self._duck.execute(
            _DECODE_SQL
        ).fetchall():
            decoded[text_index] = pieces.encode("latin-1")
            unknown_count -= known_count
        if unknown_count:
            raise ValueError(f"{unknown_count} token ids are not in the vocabulary")
        return decoded

    def _encode_phrases(self, phrases: pa.Array) -> pa.ListArray:
        texts = [phrase.decode(errors="replace") for phrase in phrases.to_numpy(False)]
        matches = chain.from_iterable(map(regex.compile(SPLIT_PATTERN).findall, texts))
        raw_words = pa.array(list(matches), pa.string())
        bounds = np.searchsorted(
            offsets(pc.utf8_length(raw_words)), offsets(list(map(len, texts)))
        )
        words = raw_words.cast(pa.binary()).dictionary_encode()
        return _concatenate(
            self._recall_or_encode(words.dictionary), words.indices, bounds
        )

    def _recall_or_encode(self, words: pa.Array) -> pa.ListArray:
        if len(self._seen) > len(self._ranks) + _WORD_CACHE_SIZE:
            self._forget()
        uncached_words = words.filter(pc.invert(pc.is_in(words, self._seen)))
        encoded = [
            self._encode_words(uncached_words[start : start + _WORDS_PER_QUERY])
            for start in range(0, len(uncached_words), _WORDS_PER_QUERY)
        ]
        self._seen = pa.concat_arrays([self._seen, uncached_words])
        self._seen_ids = pa.concat_arrays([self._seen_ids, *encoded])
        return self._seen_ids.take(pc.index_in(words, self._seen))

    def _forget(self) -> None:
        """Reset the word cache to the vocabulary. Words that are already tokens bypass merging."""
        self._seen = pa.array(self._ranks, pa.binary())
        ids = pa.array(self._ranks.values(), pa.int32())
        self._seen_ids = pa.ListArray.from_arrays(np.arange(len(ids) + 1), ids)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_too_long = pc.binary_length(words).to_numpy() > _MAX_QUERY_WORD_LENGTH
        results = [self._contract(words, np.flatnonzero(~is_too_long))]
        for word_index in np.flatnonzero(is_too_long):
            ids = _merge_with_heap(words[word_index].as_py(), self._ranks)
            results.append((np.full(len(ids), word_index), np.array(ids, np.int32)))
        word_indices, ids = map(np.concatenate, zip(*results))
        bounds = offsets(np.bincount(word_indices, minlength=len(words)))
        return pa.ListArray.from_arrays(
            bounds, ids[np.argsort(word_indices, kind="stable")]
        )

    def _contract(
        self, words: pa.Array, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to the words at `indices`; return each token's word index and id in order."""
        words = words.take(indices)
        lengths = pc.binary_length(words).to_numpy()
        ids = self._byte_ids[np.frombuffer(b"".join(words.to_numpy(False)), np.uint8)]
        next_ids = np.roll(ids, -1)
        next_ids[np.cumsum(lengths) - 1] = -1
        word_bytes = {
            "word": np.repeat(indices.astype(np.int32), lengths),
            "start": np.arange(len(ids), dtype=np.int32),
            "id": ids,
            "next_id": next_ids,
        }
        self._duck.register("word_bytes", pa.table(word_bytes))
        tokens = self._duck.execute(_APPLY_MERGES_SQL).fetchnumpy()
        return tokens["word"], tokens["id"]


def _split_phrases(texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into phrases at guaranteed word boundaries: a space followed by non-whitespace.

    Phrases are dictionary-encoded so that the split pattern only runs on distinct values. Also
    returns the index of each text's first phrase.
    """
    data = b"".join(texts)
    byte_values = np.frombuffer(data, np.uint8)
    is_non_space = np.arange(256) > 32
    is_non_space[list(_UNICODE_SPACE_LEAD_BYTES)] = False
    spaces = np.flatnonzero(byte_values[:-1] == 32)
    text_starts = offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[is_non_space[byte_values[spaces + 1]]]] = is_boundary[
        text_starts
    ] = True
    phrase_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(phrase_offsets), pa.py_buffer(data)]
    phrases = pa.Array.from_buffers(pa.large_binary(), len(phrase_offsets) - 1, buffers)
    return phrases.dictionary_encode(), np.searchsorted(phrase_offsets, text_starts)


def _concatenate(
    lists: pa.ListArray, indices: pa.Array, bounds: np.ndarray
) -> pa.ListArray:
    """Select the lists at `indices` and concatenate each group between consecutive `bounds`."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(bounds), selected.values)


def _merge_with_heap(word: bytes, ranks: Ranks) -> list[int]:
    """Apply the query's merge rule in O(n log n), for very long words (e.g. 1 MB of one letter)."""
    size = len(word)
    stop_by_start = {start: start + 1 for start in range(size)}
    start_by_stop = {start + 1: start for start in range(size)}
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int | None, stop: int | None) -> None:
        if start is not None and stop is not None and word[start:stop] in ranks:
            heapq.heappush(heap, (ranks[word[start:stop]], start, stop))

    for start in range(size - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, stop = heapq.heappop(heap)
        boundary = stop_by_start.get(start)
        if stop_by_start.get(boundary) == stop:
            del stop_by_start[boundary], start_by_stop[boundary]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_candidate(start_by_stop.get(start), stop)
            push_candidate(start, stop_by_start.get(stop))
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]
