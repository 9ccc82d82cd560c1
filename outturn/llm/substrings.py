"""Remove passages that occurred earlier in the corpus, using a count-min sketch as a prefilter.

Documents are hash-partitioned into buckets of a few megabytes (the `bundle` column), and word
windows are hash-partitioned into shards.

1. Each bucket sketches its windows. Each shard merges its part of all sketches and reports the
   candidate duplicates back to every bucket. This costs about four bytes per window.
2. Only the candidates are grouped exactly, by 128-bit fingerprint, to find their first occurrences.
   Each bucket sends a distinct window only once, so no passage becomes a hot key.
3. Each bucket removes the words covered by later occurrences.

Nothing is broadcast or collected. Every bucket sends a message to every shard, so beyond about
170 GB of text both grow in size as well as in number to keep per-message overhead from dominating.
At 100 TB a bucket holds 100 MB, and a task needs about 15 times its bucket size in memory.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, struct
from pyspark.sql.types import StructType

from outturn.llm import count_min
from outturn.llm.tasks import text_bytes, working_steps
from outturn.llm.words import (
    MULTIPLIERS,
    Words,
    offsets,
    concat_ranges,
    segment_sums,
    window_hashes,
)
from outturn.operators.sizing import get_shuffle_partitions
from outturn.session import register_pickle_by_value
from outturn.storage.scratch import materialize

_BUCKET_BYTES = 4 << 20
_MIN_TEXT_PER_MESSAGE = 100
_MAX_ID = 2**63 - 1
_OCCURRENCE_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8"), ("word", "<u4")]
)
_MESSAGE_SCHEMA = "bundle int, shard int, payload binary"


def deduplicate_substrings(
    docs: DataFrame, window: int = 20, bucket_bytes: int = _BUCKET_BYTES
) -> DataFrame:
    """Remove from `text` every sequence of `window` consecutive words that also occurs earlier.

    An earlier occurrence starts in a smaller `doc_id` or earlier in the same text. Windows are
    compared on the original input. Adds `n_words` (the input word count) and `n_removed`. Words are
    removed with their trailing whitespace, and all other bytes are preserved.

    Null texts and texts shorter than one window are unchanged. Null ids sort last. Rows with the
    same id are ordered by a hash of their text, so one of a set of duplicate rows keeps its words.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    spark = docs.sparkSession
    total_bytes = docs.select(F.sum(octet_length("text"))).first()[0] or 0
    target_buckets = max(
        get_shuffle_partitions(spark), math.ceil(total_bytes / bucket_bytes)
    )
    num_buckets = min(
        target_buckets, math.isqrt(total_bytes // _MIN_TEXT_PER_MESSAGE) + 1
    )
    buckets = _assign_buckets(docs, num_buckets)

    def sketch_bucket(rows: pa.Table) -> pa.Table:
        bucket = _DocumentBucket(rows)
        _, keys = bucket.windows(window, MULTIPLIERS[:1])
        return bucket.to_shards(payload=count_min.build_sketch(keys, num_buckets))

    def find_candidates(rows: pa.Table, estimates: pa.Table) -> pa.Table:
        return _DocumentBucket(rows).suspects(window, estimates)

    def remove_duplicates(rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        return _DocumentBucket(rows).without(
            _concat_payloads(duplicates["payload"], np.uint32)[0], window
        )

    register_pickle_by_value()
    with working_steps(spark):
        sketches = (
            buckets.drop("others")
            .groupBy("bundle")
            .applyInArrow(sketch_bucket, _MESSAGE_SCHEMA)
        )
        merged = sketches.groupBy("shard").applyInArrow(
            _estimate_repeats, _MESSAGE_SCHEMA
        )
        estimates = materialize(merged, "estimates", lasting=True)
    duplicates = (
        buckets.groupBy("bundle")
        .cogroup(estimates.groupBy("bundle"))
        .applyInArrow(find_candidates, f"{_MESSAGE_SCHEMA}, known_repeats binary")
        .groupBy("shard")
        .applyInArrow(_find_later_occurrences, _MESSAGE_SCHEMA)
    )
    output_schema = StructType.fromDDL("text binary, n_words long, n_removed long")
    deduplicated = (
        buckets.groupBy("bundle")
        .cogroup(duplicates.groupBy("bundle"))
        .applyInArrow(remove_duplicates, output_schema.add(buckets.schema["others"]))
    )
    columns = {name: col("others")[name] for name in docs.columns}
    columns |= {name: col(name) for name in ("n_words", "n_removed")}
    columns["text"] = expr("if(others.text, string(text), NULL)")
    return deduplicated.select(
        *[column.alias(name) for name, column in columns.items()]
    )


def _assign_buckets(docs: DataFrame, num_buckets: int) -> DataFrame:
    """Bucket by ranges of the `tie` hash, so the bucket count does not affect how equal ids sort.

    The `others` struct passes the input columns through, with `text` replaced by a not-null flag.
    """
    passthrough = struct("*").withField("text", col("text").isNotNull())
    return docs.select(
        expr(f"coalesce(bigint(doc_id), {_MAX_ID}L) AS doc_id"),
        expr("shiftrightunsigned(xxhash64(doc_id, text), 1) AS tie"),
        text_bytes().alias("text"),
        passthrough.alias("others"),
    ).withColumn(
        "bundle", expr(f"int(shiftright(shiftright(tie, 32) * {num_buckets}, 31))")
    )


class _DocumentBucket:
    """The documents in one bucket, in an order that is deterministic across passes and retries."""

    def __init__(self, rows: pa.Table):
        sort_keys = [("doc_id", "ascending"), ("tie", "ascending")]
        self._rows = rows.take(pc.sort_indices(rows, sort_keys))
        self._words = Words(self._rows["text"].to_pylist())

    def windows(
        self, window: int, multipliers: Sequence[int]
    ) -> tuple[np.ndarray, ...]:
        """Return each window's starting word index and its hash for each multiplier."""
        starts = concat_ranges(
            self._words.bounds[:-1], np.maximum(self._words.counts - window + 1, 0)
        )
        hashes = self._words.hashes()
        return starts, *(
            window_hashes(hashes, window, multiplier)[starts]
            for multiplier in multipliers
        )

    def to_shards(self, **columns: Sequence[np.ndarray]) -> pa.Table:
        """Build one message per shard from columns that each hold one array per shard."""
        shard_ids = np.arange(len(columns["payload"]), dtype=np.int32)
        serialized = {
            name: [part.tobytes() for part in parts] for name, parts in columns.items()
        }
        bucket_ids = pa.repeat(self._rows["bundle"][0], len(shard_ids))
        return pa.table({"bundle": bucket_ids, "shard": shard_ids, **serialized})

    def suspects(self, window: int, estimates: pa.Table) -> pa.Table:
        """Return the bucket's first occurrence of each candidate duplicate window.

        Later occurrences in the bucket are confirmed duplicates and are only passed through.
        """
        starts, high, low = self.windows(window, MULTIPLIERS[:2])
        sketch_keys = count_min.sort_and_cap_keys(high)
        num_shards = len(estimates)
        masks = estimates.sort_by("shard")["payload"].to_pylist()
        candidate_keys = [
            keys[
                np.unpackbits(np.frombuffer(mask, np.uint8), count=len(keys)).view(bool)
            ]
            for keys, mask in zip(
                count_min.split_by_shard(sketch_keys, sketch_keys, num_shards), masks
            )
        ]
        indices = np.flatnonzero(pd.Index(high).isin(np.concatenate(candidate_keys)))
        doc_indices = (
            np.searchsorted(self._words.bounds, starts[indices], side="right") - 1
        )
        occurrences = np.empty(len(indices), _OCCURRENCE_DTYPE)
        occurrences["high"], occurrences["low"], occurrences["word"] = (
            high[indices],
            low[indices],
            starts[indices],
        )
        occurrences["doc_id"] = self._rows["doc_id"].to_numpy()[doc_indices]
        first, later = _split_first_and_later(occurrences)
        return self.to_shards(
            payload=count_min.split_by_shard(
                occurrences[first], occurrences["high"][first], num_shards
            ),
            known_repeats=np.array_split(
                np.sort(occurrences["word"][later]), num_shards
            ),
        )

    def without(self, duplicate_starts: np.ndarray, window: int) -> pa.Table:
        """Return the documents with the windows at the word indices `duplicate_starts` removed."""
        words = self._words
        deltas = np.zeros(len(words.starts) + 1, np.int32)
        deltas[duplicate_starts] += 1
        deltas[duplicate_starts + window] -= 1
        is_removed = np.cumsum(deltas[:-1], dtype=np.int32) > 0
        n_removed = segment_sums(is_removed, words.bounds)
        texts = self._rows["text"].to_pylist()
        for doc in np.flatnonzero(n_removed):
            span, text = slice(*words.bounds[doc : doc + 2]), texts[doc]
            transitions = (
                words.starts[span][np.diff(is_removed[span], prepend=False)]
                - words.text_starts[doc]
            )
            bounds = [0, *transitions.tolist(), len(text)]
            texts[doc] = b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
        counts = {"n_words": words.counts, "n_removed": n_removed}
        return pa.table({"text": texts, **counts, "others": self._rows["others"]})


def _estimate_repeats(sketches: pa.Table) -> pa.Table:
    """Return a bitmask per bucket marking the sketch addresses estimated to be repeated."""
    addresses, bounds = _concat_payloads(sketches["payload"], np.uint32)
    is_repeated = count_min.estimate_repeated(addresses)
    return _build_replies(
        sketches, [np.packbits(is_repeated[a:b]).tobytes() for a, b in pairwise(bounds)]
    )


def _find_later_occurrences(suspects: pa.Table) -> pa.Table:
    """Return, per bucket, the starting word indices of windows that occur earlier in the corpus."""
    suspects = suspects.sort_by("bundle")
    occurrences, bounds = _concat_payloads(suspects["payload"], _OCCURRENCE_DTYPE)
    doc_order = np.argsort(occurrences["doc_id"], kind="stable")
    is_later = np.zeros(len(occurrences), bool)
    is_later[doc_order[_split_first_and_later(occurrences[doc_order])[1]]] = True
    new_repeats = [
        occurrences["word"][a:b][is_later[a:b]].tobytes() for a, b in pairwise(bounds)
    ]
    known_repeats = suspects["known_repeats"].to_pylist()
    return _build_replies(
        suspects, [new + known for new, known in zip(new_repeats, known_repeats)]
    )


def _split_first_and_later(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of first occurrences and of later ones, both in fingerprint order."""
    order = np.lexsort((occurrences["low"], occurrences["high"]))
    high = occurrences["high"][order]
    low = occurrences["low"][order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    return order[is_first], order[~is_first]


def _concat_payloads(
    payloads: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize all payloads into one array and return it with the per-message offsets."""
    values = np.frombuffer(b"".join(payloads.to_pylist()), dtype)
    return values, offsets(pc.binary_length(payloads).to_numpy()) // values.itemsize


def _build_replies(messages: pa.Table, payloads: list[bytes]) -> pa.Table:
    return messages.select(["bundle", "shard"]).append_column(
        "payload", pa.array(payloads)
    )
