"""Word shingle sets and exact Jaccard similarity for candidate pairs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from roomreel.llm import arrays
from roomreel.llm.text import Texts, ngram_hashes

# Batch sizes for bitset intersections, in shingles and in 64-bit cells.
_SHINGLE_BATCH_SIZE = 1 << 15
_CELL_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle `hashes` of each text, delimited by `offsets`. No set is empty."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, shingle_size: int) -> ShingleSets:
        """Build shingle sets from whitespace-delimited, ASCII-lowercased words.

        A text with fewer than `shingle_size` words produces a single shingle.
        """
        words = Texts.of(column).lower().words()
        padded_offsets = arrays.lengths_to_offsets(
            np.maximum(words.counts, shingle_size)
        )
        word_hashes = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes[arrays.expand_ranges(padded_offsets[:-1], words.counts)] = (
            words.hashes()
        )
        counts = np.diff(padded_offsets) - shingle_size + 1
        hashes = arrays.rehash(
            ngram_hashes(word_hashes, shingle_size)[
                arrays.expand_ranges(padded_offsets[:-1], counts)
            ],
            1,
        )
        offsets = arrays.lengths_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_indices = arrays.run_starts(hashes, arrays.parent_indices(counts))
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 128-bit digest of each set as two 64-bit halves."""
        return tuple(
            arrays.segment_sums(half, self.offsets).view(np.int64)
            for half in (self.hashes, arrays.mix64(self.hashes))
        )

    def consensus(self) -> np.ndarray:
        """Return the shingles that occur in more than half of the sets."""
        shingles, doc_freqs = arrays.value_counts(self.hashes)
        return shingles[2 * doc_freqs > len(self.sizes)]

    def similarities_to(self, shingles: np.ndarray) -> np.ndarray:
        overlaps = arrays.segment_sums(np.isin(self.hashes, shingles), self.offsets)
        return overlaps / (self.sizes + len(shingles) - overlaps)

    def similar(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return `(left, right, similarity)` for the pairs whose Jaccard similarity is at least `threshold`."""

        def jaccard(overlaps: np.ndarray) -> np.ndarray:
            return overlaps / (self.sizes[left] + self.sizes[right] - overlaps)

        # Prune candidates: the number of shingles a set shares with any other set is an upper bound on its overlaps.
        shared_counts = np.bincount(self._shared[0], minlength=len(self.sizes))
        is_candidate = (
            jaccard(np.minimum(shared_counts[left], shared_counts[right])) >= threshold
        )
        left, right = left[is_candidate], right[is_candidate]
        similarity = jaccard(self._overlaps(left, right))
        return (
            left[similarity >= threshold],
            right[similarity >= threshold],
            similarity[similarity >= threshold],
        )

    @cached_property
    def _shared(self) -> tuple[np.ndarray, np.ndarray]:
        """Set indices and dense shingle ids for the shingles that occur in multiple sets, sorted by shingle id."""
        sort_order = np.argsort(self.hashes)
        doc_freqs = np.diff(
            arrays.run_starts(self.hashes[sort_order]), append=len(sort_order)
        )
        shared_indices = sort_order[np.repeat(doc_freqs > 1, doc_freqs)]
        return arrays.parent_indices(self.sizes)[shared_indices], arrays.parent_indices(
            doc_freqs[doc_freqs > 1]
        )

    def _overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlaps = np.zeros(len(left), np.int64)
        set_indices, shingle_ids = self._shared
        for first_id in range(
            0, shingle_ids[-1] + 1 if len(left) else 0, _SHINGLE_BATCH_SIZE
        ):
            batch_slice = slice(
                *np.searchsorted(
                    shingle_ids, [first_id, first_id + _SHINGLE_BATCH_SIZE]
                )
            )
            cells, bits = np.divmod(shingle_ids[batch_slice] - first_id, 64)
            bitsets = np.zeros((len(self.sizes), cells[-1] + 1), np.uint64)
            np.bitwise_or.at(
                bitsets,
                (set_indices[batch_slice], cells),
                np.uint64(1) << bits.astype(np.uint64),
            )
            step = _CELL_BATCH_SIZE // bitsets.shape[1]
            for pair_slice in (
                slice(start, start + step) for start in range(0, len(left), step)
            ):
                intersection = bitsets[left[pair_slice]] & bitsets[right[pair_slice]]
                overlaps[pair_slice] += np.bitwise_count(intersection).sum(
                    axis=1, dtype=np.int64
                )
        return overlaps
