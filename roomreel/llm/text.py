"""Represent the words and lines in a batch of texts as UTF-8 byte spans."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from roomreel.llm import arrays

# Lookup tables for two definitions of "word", flagging the bytes allowed in one. Non-ASCII bytes are always allowed.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Column type for ranges of words or lines within a text, zero-based and end-exclusive.
RUNS_TYPE = "array<struct<first: long, end: long>>"

# Spans are hashed one 8-byte lane at a time.
_LANE_BYTES = 8
_LANE_MASKS = np.array([256**size - 1 for size in range(_LANE_BYTES + 1)], np.uint64)


def to_bytes_list(column: pa.Array) -> list[bytes]:
    """Convert a string or binary array to a list of bytes. Nulls become empty bytes."""
    return [
        text or b""
        for text in column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


@dataclass(frozen=True)
class Texts:
    """Texts concatenated in `data`, each followed by a newline so that no word or line crosses a text boundary."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        texts = to_bytes_list(column)
        return cls(
            b"\n".join([*texts, b" " * _LANE_BYTES]),
            arrays.lengths_to_offsets([len(text) + 1 for text in texts]),
        )

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    @cached_property
    def line_feeds(self) -> np.ndarray:
        return np.flatnonzero(self.codes == ord("\n"))

    def lower(self) -> Texts:
        """Return a copy with only the ASCII letters lowercased."""
        return replace(self, data=self.data.lower())

    def flags(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask over `data` by mapping each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def words(self, word_bytes: bytes = NON_SPACE) -> Spans:
        """Return word spans: the maximal runs of bytes flagged in `word_bytes`."""
        boundaries = np.flatnonzero(np.diff(self.flags(word_bytes), prepend=False))
        return Spans(self, boundaries[0::2].copy(), boundaries[1::2].copy())

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
        """Return the texts with the given byte ranges of `data` removed."""
        keep_mask = np.ones(self.offsets[-1], bool)
        keep_mask[arrays.expand_ranges(starts, ends - starts)] = False
        keep_mask[self.offsets[1:] - 1] = False
        offsets = arrays.lengths_to_offsets(
            arrays.segment_sums(keep_mask, self.offsets)
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.codes[: len(keep_mask)][keep_mask]),
        ]
        return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Spans:
    """Sorted, disjoint and non-empty byte ranges of `texts.data`."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first span."""
        return np.searchsorted(self.starts, self.texts.offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each span belongs to."""
        return arrays.parent_indices(self.counts)

    def lines(self) -> tuple[Spans, np.ndarray]:
        """Return the lines that contain spans, trimmed to their first and last span, and the span count per line."""
        line_ends = np.searchsorted(self.starts, self.texts.line_feeds)
        span_counts = np.diff(line_ends, prepend=0)
        line_ends = line_ends[span_counts > 0]
        span_counts = span_counts[span_counts > 0]
        return (
            Spans(
                self.texts,
                self.starts[line_ends - span_counts],
                self.ends[line_ends - 1],
            ),
            span_counts,
        )

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Convert span index ranges to one `RUNS_TYPE` value per text, merging overlapping or adjacent ranges."""
        # Leave a gap after each text so that its last run is not merged with the next text's first.
        text_starts = self.offsets + np.arange(len(self.offsets))
        starts, ends = arrays.merge_ranges(
            starts + self.owners[starts], ends + self.owners[starts]
        )
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        runs = arrays.to_struct_array(
            first=starts - text_starts[text_indices],
            end=ends - text_starts[text_indices],
        )
        return arrays.to_list_array(runs, text_indices, len(self.counts))

    def ranges(self, runs: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text `RUNS_TYPE` values back to span index ranges."""
        base_offsets = np.repeat(self.offsets[:-1], runs.value_lengths().fill_null(0))
        flat_runs = runs.flatten()
        return (
            flat_runs.field("first").to_numpy() + base_offsets,
            flat_runs.field("end").to_numpy() + base_offsets,
        )

    def strings(self) -> pa.LargeBinaryArray:
        """Return the bytes of each span."""
        bounds = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.texts.data)]
        gaps_and_spans = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return gaps_and_spans.take(np.arange(1, 2 * len(self), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        data = self.texts.data
        lanes = np.ndarray(len(data) - _LANE_BYTES + 1, "<u8", data, strides=(1,))

        def hash_lanes(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            lane = lanes[starts] & _LANE_MASKS[np.minimum(bytes_left, _LANE_BYTES)]
            return arrays.rehash(arrays.mix64(lane), bytes_left)

        hashes = hash_lanes(self.starts, self.lengths)
        long_spans = np.flatnonzero(self.lengths > _LANE_BYTES)
        extra_lanes = (self.lengths[long_spans] - 1) // _LANE_BYTES
        span_indices = np.repeat(long_spans, extra_lanes)
        lane_offsets = arrays.expand_ranges(1, extra_lanes) * _LANE_BYTES
        extra_hashes = hash_lanes(
            self.starts[span_indices] + lane_offsets,
            self.lengths[span_indices] - lane_offsets,
        )
        hashes[long_spans] += arrays.segment_sums(
            extra_hashes, arrays.lengths_to_offsets(extra_lanes)
        )
        return hashes


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of `n` consecutive hashes, indexed by start position. Windows may cross text boundaries."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for offset in range(1, n):
        combined *= arrays.GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_ngrams]
    return combined
