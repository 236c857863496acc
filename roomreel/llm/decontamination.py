"""Detect and remove benchmark contamination in a training corpus.

Words are sequences of letters, digits and non-ASCII characters, with A-Z lowercased. A window is a word n-gram
from a benchmark item; an item shorter than the window size forms a single window. The window hashes are
broadcast, each document n-gram is looked up in them, and every hash match is verified word by word. The corpus
is read once and never shuffled.

A benchmark with more than `max_broadcast_bytes` of text is split into chunks of that size, with one scan per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    sort_array,
    struct,
)

from roomreel.llm import arrays, tasks
from roomreel.llm.corpus import row_key
from roomreel.llm.text import ALPHANUMERIC, RUNS_TYPE, Spans, Texts, ngram_hashes
from roomreel.operators.joins import join_skewed, union_all
from roomreel.sources import scratch

WINDOW_WORDS = 10
# On a worker, the window index takes about eight times as much memory as the raw text.
MAX_BROADCAST_BYTES = 32 << 20

_LEAKS_SCHEMA = f"n_words long, n_hit long, runs {RUNS_TYPE}, item_ids array<string>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (matched word count), `runs` (matched spans) and `item_ids` for each row.

    `benchmark` must have `item_id` and `text`. `item_ids` holds the distinct matched item ids as sorted strings.

    Null texts have no words, and long texts are scanned in full. Items without words never match, and items with
    null ids are matched but omitted from `item_ids`. Rows with null or duplicate ids each get a result. An empty
    corpus returns no rows, and an empty benchmark produces no matches. Other columns are ignored.
    """
    return _scan_for_leaks(docs, benchmark, window, max_broadcast_bytes).select(
        "row.doc_id", "leaks.*"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove the contaminated documents, or only the matched spans, that `find_leaks` reports.

    Clean rows and all columns other than `text` pass through unchanged, regardless of column names.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    scanned = _scan_for_leaks(docs, benchmark, window, max_broadcast_bytes)
    if remove == "documents":
        return scanned.filter(col("leaks.n_hit") == 0).select("row.*")
    cleaned_text = tasks.make_text_udf(docs.sparkSession, _remove_word_runs, "string")(
        "row.text", "leaks.runs"
    )
    return scanned.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _scan_for_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return each input row as a `row` struct, with its benchmark matches in `leaks`."""
    if window < 1:
        raise ValueError("window must be at least 1")
    spark = docs.sparkSession
    keyed_docs = docs.select(struct("*").alias("row"), row_key().alias("key"))
    null_runs = lit(None).cast(RUNS_TYPE)

    def scan(index: Broadcast[BenchmarkWindows], known_runs: Column) -> Column:
        scan_udf = tasks.make_text_udf(
            spark, lambda texts, runs: index.value.scan(texts, runs), _LEAKS_SCHEMA
        )
        return scan_udf("row.text", known_runs).alias("leaks")

    indexes = (
        BenchmarkWindows(*chunk, window)
        for chunk in _split_benchmark(benchmark, max_broadcast_bytes)
    )
    broadcasts = map(spark.sparkContext.broadcast, indexes)
    current_index, prior_hits = next(broadcasts), []
    for next_index in broadcasts:
        hits = keyed_docs.select("key", scan(current_index, null_runs)).filter(
            col("leaks.n_hit") > 0
        )
        prior_hits.append(scratch.materialize(hits))
        current_index.destroy()
        current_index = next_index
    if not prior_hits:
        return keyed_docs.select("row", scan(current_index, null_runs))

    agg_exprs = (
        flatten(collect_set(f"leaks.{name}")).alias(name)
        for name in ("runs", "item_ids")
    )
    with_prior_hits = join_skewed(
        keyed_docs, union_all(prior_hits).groupBy("key").agg(*agg_exprs), "key", "left"
    )
    all_item_ids = sort_array(
        array_union("leaks.item_ids", coalesce("item_ids", array()))
    )
    scanned = with_prior_hits.select(
        "row", "item_ids", scan(current_index, col("runs"))
    )
    return scanned.select(
        "row", col("leaks").withField("item_ids", all_item_ids).alias("leaks")
    )


def _split_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield one or more (ids, texts) chunks of at most `max_bytes`. An oversized item gets its own chunk."""
    items = benchmark.filter(col("text") != "").select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    item_ids, texts, size = [], [], 0
    for item_id, text in items.toLocalIterator():
        if texts and size + len(text) > max_bytes:
            yield pa.array(item_ids, pa.string()), pa.array(texts, pa.binary())
            item_ids, texts, size = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        size += len(text)
    yield pa.array(item_ids, pa.string()), pa.array(texts, pa.binary())


class BenchmarkWindows:
    """Index of the windows in a benchmark chunk, with one hash set per window size."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        self._item_ids = item_ids.drop_null().unique().sort()
        item_indices = pc.index_in(item_ids, self._item_ids).fill_null(-1).to_numpy()
        words = _words(texts)
        self._words = words.strings()
        hashes = words.hashes()
        word_ids = self._words.dictionary_encode().indices.to_numpy()
        sizes = np.minimum(words.counts, window)
        self._sets = []
        for size in np.unique(sizes[sizes > 0]):
            starts = arrays.expand_ranges(
                words.offsets[:-1][sizes == size],
                words.counts[sizes == size] - size + 1,
            )
            window_hashes = ngram_hashes(hashes, size)[starts]
            self._sets.append(
                _WindowSet(
                    size,
                    window_hashes,
                    starts,
                    item_indices[words.owners[starts]],
                    word_ids,
                )
            )

    def scan(self, texts: pa.Array, known_runs: pa.ListArray) -> pa.StructArray:
        """Find the benchmark matches in each text, merging the matched spans with `known_runs`."""
        words = _words(texts)
        hashes, strings = words.hashes(), None
        ranges = [words.ranges(known_runs)]
        occurrences = [np.zeros((2, 0), np.int64)]
        for window_set in self._sets:
            starts, window_indices = window_set.look_up(
                ngram_hashes(hashes, window_set.size)
            )
            if not len(starts):
                continue
            strings = words.strings() if strings is None else strings
            verified = (
                words.owners[starts] == words.owners[starts + window_set.size - 1]
            )
            for offset in range(window_set.size):
                equal = pc.equal(
                    strings.take(starts + offset),
                    self._words.take(window_set.starts[window_indices] + offset),
                )
                verified &= equal.to_numpy(zero_copy_only=False)
            ranges.append((starts[verified], starts[verified] + window_set.size))
            occurrences.append(
                window_set.items_of(
                    words.owners[starts[verified]], window_indices[verified]
                )
            )

        runs = words.runs(*np.concatenate(ranges, axis=1))
        starts, ends = words.ranges(runs)
        text_indices, item_indices = np.unique(
            np.concatenate(occurrences, axis=1), axis=1
        )
        return arrays.to_struct_array(
            n_words=words.counts,
            n_hit=arrays.segment_sums(ends - starts, runs.offsets.to_numpy()),
            runs=runs,
            item_ids=arrays.to_list_array(
                self._item_ids.take(item_indices[item_indices >= 0]),
                text_indices[item_indices >= 0],
                len(texts),
            ),
        )


class _WindowSet:
    """Distinct windows of `size` words, sorted by hash, with their start positions and the items containing them."""

    def __init__(
        self,
        size: int,
        hashes: np.ndarray,
        starts: np.ndarray,
        item_indices: np.ndarray,
        word_ids: np.ndarray,
    ):
        order = np.argsort(hashes)
        starts = starts[order]
        distinct = arrays.run_starts(
            *(word_ids[starts + offset] for offset in range(size))
        )
        self.size = int(size)
        self.starts = starts[distinct]
        self._hashes = hashes[order[distinct]]
        self._items = item_indices[order]
        self._item_offsets = np.append(distinct, len(starts))
        # Almost all lookups miss, so prefilter on the leading hash bits to skip the binary search.
        self._occupied = np.zeros(8 * len(distinct) + (1 << 18), bool)
        self._occupied[arrays.scale_hashes(self._hashes, len(self._occupied))] = True

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in `hashes` and the window index of every hash match."""
        candidates = np.flatnonzero(
            self._occupied[arrays.scale_hashes(hashes, len(self._occupied))]
        )
        lower_bounds = np.searchsorted(self._hashes, hashes[candidates])
        counts = (
            np.searchsorted(self._hashes, hashes[candidates], "right") - lower_bounds
        )
        return np.repeat(candidates, counts), arrays.expand_ranges(lower_bounds, counts)

    def items_of(
        self, text_indices: np.ndarray, window_indices: np.ndarray
    ) -> np.ndarray:
        """Expand (text, window) index pairs into (text, item) index pairs."""
        text_indices, window_indices = np.unique([text_indices, window_indices], axis=1)
        starts = self._item_offsets[window_indices]
        counts = self._item_offsets[window_indices + 1] - starts
        return np.array(
            [
                np.repeat(text_indices, counts),
                self._items[arrays.expand_ranges(starts, counts)],
            ]
        )


def _words(column: pa.Array) -> Spans:
    return Texts.of(column).lower().words(ALPHANUMERIC)


def _remove_word_runs(column: pa.Array, runs: pa.ListArray) -> pa.Array:
    texts = Texts.of(column)
    words = texts.words(ALPHANUMERIC)
    starts, ends = words.ranges(runs)
    return pc.if_else(
        column.is_valid(),
        texts.without(words.starts[starts], words.ends[ends - 1]),
        None,
    )
