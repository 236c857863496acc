"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Pieces of equal length are interchangeable, so bin packing runs on the histogram of lengths. The resulting plan
matches what a single machine would compute for the whole corpus, and its size depends only on the capacity.
Each piece then looks up its placement in the plan by its global rank.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    least,
    lit,
    struct,
    transform,
)

from roomreel.llm import arrays, tasks
from roomreel.llm.corpus import select_texts, unpack_row
from roomreel.llm.prefix_sums import prefix_sums
from roomreel.llm.tokens import CHUNK_BYTES, ID_DTYPE, Encoder


def split_into_pieces(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize each document and split it into pieces of `capacity` tokens. The last piece may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`. A null or
    empty text yields one piece containing only the end token. Rows are split independently, including those with
    null or duplicate ids. Columns other than `doc_id` and `text` are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    piece_bytes = capacity * ID_DTYPE.itemsize

    def encode_and_split(chunk: pa.RecordBatch) -> tasks.Columns:
        encoded = broadcast_encoder.value.encode(chunk["text"])
        lengths = np.array([len(ids) for ids in encoded]) // ID_DTYPE.itemsize
        piece_counts = -(-lengths // capacity)
        doc_indices = arrays.parent_indices(piece_counts)
        piece_indices = arrays.expand_ranges(0, piece_counts)
        return {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": np.minimum(
                lengths[doc_indices] - piece_indices * capacity, capacity
            ),
            "ids": [
                ids[start : start + piece_bytes]
                for ids in encoded
                for start in range(0, len(ids), piece_bytes)
            ],
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return tasks.map_texts(select_texts(docs), encode_and_split, schema, CHUNK_BYTES)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Pack `pieces` by `length`, adding each row's `sequence_id` and its `offset` within that sequence.

    Pieces of equal length are assigned in `order`, and duplicate rows are placed separately. Empty input gives
    empty output. The two new columns replace any with the same name. A length outside [1, `capacity`] is an error.
    """
    spark = pieces.sparkSession
    ranked = prefix_sums(pieces, col("length"), ["length", *order]).rows
    histogram = dict(ranked.groupBy(least("size", lit(capacity + 1))).count().collect())
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    placements = sorted(plan_packing(histogram, capacity))
    plan = spark.sparkContext.broadcast(
        np.array(placements, np.int64).reshape(-1, len(Placement._fields))
    )

    @arrow_udf("sequence_id long, offset long")
    def look_up_placement(rank: pa.Array) -> pa.Array:
        ranks = rank.to_numpy()
        entry = Placement(
            *plan.value[np.searchsorted(plan.value[:, 0], ranks, "right") - 1].T
        )
        sequence, slot = np.divmod(ranks - entry.first_rank, entry.per_sequence)
        return arrays.to_struct_array(
            sequence_id=entry.first_sequence + sequence,
            offset=entry.offset + slot * entry.length,
        )

    assigned = ranked.withColumn("place", look_up_placement("position")).select(
        "row", "place.*"
    )
    return unpack_row(assigned, "sequence_id", "offset")


def pack_documents(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Return one row per training sequence: `sequence_id`, token `ids`, and `pieces` with the document boundaries."""
    assigned = assign_pieces_to_sequences(
        split_into_pieces(docs, encoder, capacity), capacity
    )
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        assigned.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


class Placement(NamedTuple):
    """Assigns pieces of `length`, from `first_rank` on, to consecutive sequences: `per_sequence` each, at `offset`."""

    first_rank: int
    length: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute a bin-packing plan from a histogram of piece lengths, with pieces ranked by ascending length.

    A sequence holds at most two pieces longer than a third of `capacity`. Those are paired first: the longest
    remaining piece with the longest that fits alongside it. The rest are packed using best-fit decreasing.

    Sequences with the same layout are handled as one run. Each length splits only a few runs, and filling a gap
    at least halves it, so there are O(capacity log capacity) placements for any number of pieces.
    """
    packer = _Packer(histogram, capacity)
    packer.match([length for length in sorted(histogram) if 3 * length > capacity])
    for length in sorted(histogram, reverse=True):
        packer.best_fit(length)
    return packer.placements


class _SequenceRun(NamedTuple):
    """A run of `count` consecutive sequences starting at `first`, each with `gap` tokens of remaining capacity."""

    gap: int
    first: int
    count: int


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        lengths = sorted(histogram)
        self.capacity = capacity
        self.waiting = dict(histogram)
        self.next_rank = dict(
            zip(
                lengths,
                arrays.lengths_to_offsets(
                    [histogram[length] for length in lengths]
                ).tolist(),
            )
        )
        self.sequences = 0
        self.open_runs: list[_SequenceRun] = []
        self.placements: list[Placement] = []

    def match(self, lengths: list[int]) -> None:
        while lengths := [length for length in lengths if self.waiting[length]]:
            longest = lengths[-1]
            candidates = lengths if self.waiting[longest] > 1 else lengths[:-1]
            num_fitting = bisect_right(candidates, self.capacity - longest)
            group = [longest, candidates[num_fitting - 1]] if num_fitting else [longest]
            run = self._new_run(
                min(self.waiting[length] // group.count(length) for length in group)
            )
            for length in group:
                run = self._fill(run, length, 1)
            self._keep_open(run)

    def best_fit(self, length: int) -> None:
        while remaining := self.waiting[length]:
            best_index = bisect_left(self.open_runs, (length,))
            if best_index < len(self.open_runs):
                run = self.open_runs.pop(best_index)
            else:
                run = self._new_run(max(remaining // (self.capacity // length), 1))
            # The best-fit gap for one piece remains the best fit for the next, as long as it still has room.
            per_sequence = min(run.gap // length, remaining)
            num_used = min(run.count, remaining // per_sequence)
            self._keep_open(
                _SequenceRun(run.gap, run.first + num_used, run.count - num_used)
            )
            self._keep_open(
                self._fill(run._replace(count=num_used), length, per_sequence)
            )

    def _new_run(self, count: int) -> _SequenceRun:
        self.sequences += count
        return _SequenceRun(self.capacity, self.sequences - count, count)

    def _fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        offset = self.capacity - run.gap
        self.placements.append(
            Placement(self.next_rank[length], length, run.first, per_sequence, offset)
        )
        self.next_rank[length] += run.count * per_sequence
        self.waiting[length] -= run.count * per_sequence
        return run._replace(gap=run.gap - length * per_sequence)

    def _keep_open(self, run: _SequenceRun) -> None:
        if run.gap and run.count:
            insort(self.open_runs, run)
