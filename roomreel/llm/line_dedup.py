"""Line-level deduplication: delete runs of lines that occurred earlier in the corpus.

A window is a minimal run that meets the length threshold. Winnowing selects the minimum line hash in each window
as a fingerprint (Schleimer et al., 2003). Two occurrences of a qualifying run have the same windows, so they are
guaranteed to share a fingerprint at the same offset. Positions are joined on fingerprint and extended left and
right to the bounds of each window that selected them. Positions with equal extensions are a match, and
overlapping matches are merged into the longest repeated run.

Each position is compared only with its earliest match, so the cost is linear in the number of occurrences, even
for a run shared by a third of the corpus.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, inline, struct

from roomreel.llm import arrays, tasks
from roomreel.llm.corpus import join_texts, row_key
from roomreel.llm.text import RUNS_TYPE, Spans, Texts
from roomreel.operators.joins import join_skewed
from roomreel.sources import scratch

_FINGERPRINTS_SCHEMA = (
    "key struct<doc_id: long, text: long>, fingerprint long, "
    "extensions array<struct<left: long, right: long, first: long, end: long>>"
)
_RESULT_SCHEMA = (
    f"doc_id long, text string, runs {RUNS_TYPE}, n_lines long, n_deleted_lines long"
)


def delete_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, the deleted `runs`, `n_lines` and `n_deleted_lines` per row.

    A run of at least `min_lines` lines or `min_words` words is deleted if it also starts at an earlier position:
    in a document with a smaller id, or earlier in the same document. The first occurrence of every line is kept.
    Lines are compared by a 64-bit hash, ignoring leading and trailing whitespace. Blank lines are not counted and
    are deleted only inside a run. Each line is deleted together with its line feed.

    Null and empty texts are unchanged, and long texts are searched in full. Null ids sort first. Duplicate rows
    count as one document, but each gets an output row. Empty input gives empty output. Other columns are ignored.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    keyed = docs.select(row_key().alias("key"), "text")
    fingerprints = scratch.materialize(
        tasks.map_texts(
            keyed, partial(_winnow, min_lines, min_words), _FINGERPRINTS_SCHEMA
        )
    )

    shared_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(col("count") > 1)
        .select("fingerprint")
    )
    extended = join_skewed(
        fingerprints, shared_fingerprints, "fingerprint", "left_semi"
    ).select("*", inline("extensions"))
    join_keys = ["fingerprint", "left", "right"]
    position = struct("key", "first")
    matches = extended.groupBy(*join_keys).agg(
        F.min(position).alias("earliest"), count("*").alias("count")
    )
    duplicates = join_skewed(
        extended, matches.filter(col("count") > 1), join_keys
    ).filter(position > col("earliest"))
    duplicate_ranges = duplicates.groupBy("key").agg(
        collect_set(struct("first", "end")).alias("repeats")
    )

    annotated = join_texts(keyed, scratch.materialize(duplicate_ranges), "left").select(
        "key.doc_id", "text", "repeats"
    )
    return tasks.map_texts(annotated, _delete_runs_in_chunk, _RESULT_SCHEMA)


def _find_minimal_windows(
    lines: Spans, word_counts: np.ndarray, min_lines: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of the distinct shortest runs that meet either threshold, starting or ending at each line."""
    offsets = arrays.lengths_to_offsets(word_counts)
    indices = np.arange(len(lines))
    ends = np.minimum(
        indices + min_lines, np.searchsorted(offsets, offsets[:-1] + min_words)
    )
    starts = np.maximum(
        indices - min_lines + 1,
        np.searchsorted(offsets, offsets[1:] - min_words, "right") - 1,
    )
    forward = ends <= lines.offsets[lines.owners + 1]
    backward = starts >= lines.offsets[lines.owners]
    backward[backward] = ends[starts[backward]] != indices[backward] + 1
    return np.concatenate([indices[forward], starts[backward]]), np.concatenate(
        [ends[forward], indices[backward] + 1]
    )


def _winnow(min_lines: int, min_words: int, chunk: pa.RecordBatch) -> tasks.Columns:
    """Return one row per fingerprint line, with hashes of the lines on either side in each window that selected it."""
    lines, word_counts = Texts.of(chunk["text"]).words().lines()
    hashes = lines.hashes()
    starts, ends = _find_minimal_windows(lines, word_counts, min_lines, min_words)
    argmins = starts
    for step in range(1, (ends - starts).max(initial=0)):
        candidates = np.minimum(starts + step, ends - 1)
        argmins = np.where(hashes[candidates] <= hashes[argmins], candidates, argmins)
    sort_order = np.argsort(argmins)
    starts = starts[sort_order]
    ends = ends[sort_order]
    argmins = argmins[sort_order]

    def hash_line_ranges(range_starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        rehashed = arrays.rehash(
            hashes[arrays.expand_ranges(range_starts, counts)],
            arrays.expand_ranges(1, counts),
        )
        return arrays.segment_sums(rehashed, arrays.lengths_to_offsets(counts)).view(
            np.int64
        )

    doc_offsets = lines.offsets[lines.owners[argmins]]
    extensions = arrays.to_struct_array(
        left=hash_line_ranges(starts, argmins - starts),
        right=hash_line_ranges(argmins + 1, ends - argmins - 1),
        first=starts - doc_offsets,
        end=ends - doc_offsets,
    )
    selected_lines, window_counts = arrays.value_counts(argmins)
    return {
        "key": chunk["key"].take(lines.owners[selected_lines]),
        "fingerprint": hashes[selected_lines].view(np.int64),
        "extensions": arrays.to_list_array(
            extensions, arrays.parent_indices(window_counts), len(selected_lines)
        ),
    }


def _delete_runs_in_chunk(chunk: pa.RecordBatch) -> tasks.Columns:
    texts = Texts.of(chunk["text"])
    lines, _ = texts.words().lines()
    runs = lines.runs(*lines.ranges(chunk["repeats"]))
    starts, ends = lines.ranges(runs)
    line_starts = np.concatenate([[0], texts.line_feeds + 1])
    byte_starts = line_starts[np.searchsorted(texts.line_feeds, lines.starts[starts])]
    byte_ends = line_starts[
        np.searchsorted(texts.line_feeds, lines.starts[ends - 1]) + 1
    ]
    return {
        "doc_id": chunk["doc_id"],
        "text": pc.if_else(
            chunk["text"].is_valid(), texts.without(byte_starts, byte_ends), None
        ),
        "runs": runs,
        "n_lines": lines.counts,
        "n_deleted_lines": arrays.segment_sums(ends - starts, runs.offsets.to_numpy()),
    }
