"""An LSH forest over MinHash signatures (Bawa et al., "LSH Forest", 2005).

Each set has one label per tree: a path of `DEPTH` bytes, each derived from a separate MinHash value. Sets with
Jaccard similarity s share a d-byte prefix with probability at least s**d. A label is an integer with the tree index
in its high bits, so a sorted array of labels is a forest of prefix tries, and each subtree is a contiguous range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from roomreel.llm import arrays
from roomreel.llm.shingles import ShingleSets

DEPTH = 7
MAX_TREES = 128

_MATCH_BATCH_SIZE = 1 << 19


def compute_labels(sets: ShingleSets, num_trees: int) -> np.ndarray:
    """Return a label matrix with one row per set and one column per tree."""
    shingles = (sets.hashes >> 32).astype(np.uint32)
    permuted = np.empty_like(shingles)
    multipliers = (
        arrays.rehash(np.arange(num_trees * DEPTH, dtype=np.uint64), 1) | 1
    ).astype(np.uint32)
    minhashes = [
        np.minimum.reduceat(np.multiply(shingles, m, out=permuted), sets.offsets[:-1])
        for m in multipliers
    ]
    path_bytes = (
        (arrays.mix64(np.array(minhashes, np.uint64)) >> 56)
        .view(np.int64)
        .reshape(DEPTH, num_trees, -1)
    )
    labels = np.arange(num_trees)[:, None]
    for level_bytes in path_bytes:
        labels = labels << 8 | level_bytes
    return labels.T


def suffix_bits(depth: int) -> int:
    """Return the number of label bits after a prefix of `depth` bytes."""
    return 8 * (DEPTH - depth)


def recall(similarity: float, depth: int, num_trees: int) -> float:
    """Return the probability that two sets with this similarity share a `depth`-byte prefix in at least one tree."""
    return 1 - (1 - similarity**depth) ** num_trees


def iter_candidate_pairs(
    query_labels: np.ndarray, index_labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Match progressively shorter prefixes across all trees at once. Both arguments come from `compute_labels`.

    Yields (depth, query rows, index rows) for the pairs whose longest prefix match has exactly that depth.
    """
    num_trees = index_labels.shape[1]
    sort_order = np.argsort(index_labels, axis=None)
    tries = index_labels.ravel()[sort_order]
    index_ids = sort_order // num_trees
    paths = query_labels.ravel()
    query_ids = np.tile(np.arange(len(paths)) // num_trees, 2)
    matched = np.zeros((len(query_labels), len(index_labels)), bool)
    low = high = np.searchsorted(tries, paths)
    for depth in range(DEPTH, 0, -1):
        mask = (1 << suffix_bits(depth)) - 1
        next_low = np.searchsorted(tries, paths & ~mask)
        next_high = np.searchsorted(tries, paths | mask, "right")
        starts = np.concatenate([next_low, high])
        counts = np.concatenate([low - next_low, next_high - high])
        prev_matched = matched.copy()
        for batch in arrays.slice_by_weight(counts, _MATCH_BATCH_SIZE):
            matched[
                np.repeat(query_ids[batch], counts[batch]),
                index_ids[arrays.expand_ranges(starts[batch], counts[batch])],
            ] = True
        yield depth, *np.nonzero(matched & ~prev_matched)
        low, high = next_low, next_high
