"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models", 2007).

A count is quantised to a level on a logarithmic scale, and the filter is given the events (key, 1) to
(key, level). A lookup probes level after level until one is absent. It never finds too low a level, and the
chance of one that is too high falls exponentially with the error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from roomreel.llm import arrays

_CELL_BITS = 64
# All bits of an event are stored in one cell, so each probe needs a single memory read.
_BITS_SET_PER_EVENT = 5
# When few keys remain, probe several levels per pass, for roughly this many probes in total.
_PROBES_PER_PASS = 4096


@dataclass(frozen=True)
class FrequencyCode:
    """Encodes counts into Bloom filter cells. Ten bits per event gives a false positive rate of about 2%."""

    base: float = 1.5
    bits_per_event: int = 10

    def __post_init__(self):
        if self.base < 1.2 or self.bits_per_event < 1:
            raise ValueError("base must be at least 1.2, and bits_per_event at least 1")

    @cached_property
    def _lowest_counts(self) -> np.ndarray:
        """The minimum count for each level."""
        powers = np.ceil(
            self.base
            ** np.arange(math.ceil(math.log(2**63, self.base)) + 1, dtype=float)
        )
        return np.unique([0, *powers])

    def levels_of(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._lowest_counts, counts, "right") - 1

    def counts_of(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range."""
        return ((self._lowest_counts[:-1] + self._lowest_counts[1:] - 1) / 2)[levels]

    def fill(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter sized for the given distinct keys and their counts, and return its cells."""
        levels = self.levels_of(counts)
        cells = np.zeros(
            int(levels.sum()) * self.bits_per_event // _CELL_BITS + 1, np.uint64
        )
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(cells, *_hash_events(keys, level, len(cells)))
        return cells

    def probe(
        self, filters: Sequence[np.ndarray], keys_by_filter: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return each key's level in its filter, or 0 if absent. Each pass probes all filters in one batch."""
        keys = np.concatenate(keys_by_filter)
        key_counts = [len(filter_keys) for filter_keys in keys_by_filter]
        cell_counts = np.repeat([len(cells) for cells in filters], key_counts)
        levels = np.zeros(len(keys), np.uint8)
        active = np.arange(len(keys))
        current_level = 0
        max_level = len(self._lowest_counts) - 2
        while len(active) and current_level < max_level:
            probe_levels = (
                np.arange(
                    current_level,
                    min(current_level + _PROBES_PER_PASS // len(active) + 1, max_level),
                )
                + 1
            )
            cell_indices, masks = _hash_events(
                keys[active], probe_levels[:, None], cell_counts[active]
            )
            bounds = pairwise(
                np.searchsorted(active, arrays.lengths_to_offsets(key_counts)).tolist()
            )
            cell_values = np.concatenate(
                [
                    cells[cell_indices[:, start:end]]
                    for cells, (start, end) in zip(filters, bounds)
                ],
                1,
            )
            hits = cell_values & masks == masks
            for previous_hits, level_hits in pairwise(hits):
                level_hits &= previous_hits
            levels[active] += hits.sum(axis=0, dtype=np.uint8)
            current_level = probe_levels[-1]
            active = active[hits[-1]]
        return levels


def _hash_events(
    keys: np.ndarray, levels: np.ndarray | int, cell_count: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bitmask for each (key, level) event."""
    hashes = arrays.rehash(keys, levels)
    masks = np.zeros_like(hashes)
    for i in range(_BITS_SET_PER_EVENT):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return arrays.scale_hashes(hashes, cell_count), masks
