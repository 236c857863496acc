"""A minimal perfect hash function that maps n known keys to slots 0 to n - 1, with constant-time lookups.

Keys are hashed into small buckets, and each bucket stores a pilot: the seed that maps its keys to free
slots (Belazzougui et al., "Hash, displace, and compress", 2009). This uses 16 bits per key. Unknown keys also
map to a slot, so each slot must store a fingerprint of its key.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from roomreel.llm import arrays

PILOT_DTYPE = np.dtype("<i4")
_KEYS_PER_BUCKET = 2


def bucket_count(key_count: int) -> int:
    return key_count // _KEYS_PER_BUCKET + 1


def compute_buckets(hashes: np.ndarray, key_count: int) -> np.ndarray:
    return (hashes % bucket_count(key_count)).astype(np.int64)


def compute_slots(
    hashes: np.ndarray, pilots: np.ndarray | int, key_count: int
) -> np.ndarray:
    """Return the slot for each hash, given its bucket's pilot. A negative pilot encodes the slot directly."""
    return np.where(
        pilots < 0,
        ~pilots,
        (arrays.rehash(hashes, pilots) % key_count).astype(np.int64),
    )


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket. `hashes` must be distinct, uniformly distributed, unsigned 64-bit integers."""
    key_count = len(hashes)
    if len(arrays.value_counts(hashes)[0]) < key_count:
        raise ValueError("the keys of a perfect hash must be distinct")
    buckets = compute_buckets(hashes, key_count)
    sizes = np.bincount(buckets, minlength=bucket_count(key_count))
    hashes_by_bucket = hashes[np.argsort(buckets)]
    offsets = arrays.lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    occupied = np.zeros(key_count, bool)
    slot_keys = np.zeros(key_count, np.uint64)

    # Place large buckets first, while most slots are free. Each pilot is tried on all same-size buckets at once.
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        for pilot in count():
            if not len(pending):
                break
            bucket_keys = hashes_by_bucket[offsets[pending, None] + np.arange(size)]
            slots = compute_slots(bucket_keys, pilot, key_count)
            all_free = ~occupied[slots].any(axis=1)
            slot_keys[slots[all_free]] = bucket_keys[all_free]
            placed = all_free & (slot_keys[slots] == bucket_keys).all(axis=1)
            pilots[pending[placed]], occupied[slots[placed]] = pilot, True
            pending = pending[~placed]
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
