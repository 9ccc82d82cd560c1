"""A count-min sketch, sharded so that its width can scale with the corpus.

The high 32 bits of a 64-bit key select the shard. The low 32 bits are the shard-local key, which is
hashed to one cell per row. Each partition's sketch is transferred in sparse form, as the local keys
it counted. Counts saturate at two, since the sketch only detects possible duplicates.
"""

import numpy as np

_CELLS_PER_KEY = 3

# One odd 32-bit multiplier per row of the sketch.
_ROW_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def sort_and_cap_keys(keys: np.ndarray) -> np.ndarray:
    """Sort the keys in ascending order, keeping at most two occurrences of each."""
    sorted_keys = np.sort(keys)
    keep_mask = np.ones(len(sorted_keys), bool)
    keep_mask[2:] = sorted_keys[2:] != sorted_keys[:-2]
    return sorted_keys[keep_mask]


def split_by_shard(
    values: np.ndarray, sorted_keys: np.ndarray, num_shards: int
) -> list[np.ndarray]:
    """Split `values`, which is aligned with `sorted_keys`, into one array per shard."""
    shard_ids = ((sorted_keys >> 32) * num_shards) >> 32
    return np.split(
        values, np.searchsorted(shard_ids, np.arange(1, num_shards, dtype=np.uint64))
    )


def build_sketch(keys: np.ndarray, num_shards: int) -> list[np.ndarray]:
    """Build a partition's sketch as one array per shard, in `sort_and_cap_keys(keys)` order."""
    capped_keys = sort_and_cap_keys(keys)
    return split_by_shard(capped_keys.astype(np.uint32), capped_keys, num_shards)


def estimate_repeated(local_keys: np.ndarray) -> np.ndarray:
    """Merge a shard's `local_keys` from all partitions and flag estimated counts above one.

    Collisions only increase counts, so there are no false negatives. The false positive rate is
    about 1%.
    """
    bits = min(max(_CELLS_PER_KEY * len(local_keys), 1).bit_length(), 32)
    is_repeated = np.ones(len(local_keys), bool)
    for multiplier in _ROW_MULTIPLIERS:
        cells = (local_keys * multiplier) >> (32 - bits)
        is_repeated &= (np.bincount(cells) > 1)[cells]
    return is_repeated
