"""An n-gram language model whose counts live in a log-frequency Bloom filter.

Tokens are the words between white space, with A-Z in lower case, and one end token per text. Every n-gram of
the training texts is counted, under a 63-bit hash. The hashes are dealt into shards, more for more text, and each
shard is a filter that is sized to its own counts. The error rate is therefore the same for any corpus.

A model within a stated size is broadcast, and scoring then shuffles nothing. A larger one stays where it is and
the probes travel to it. Both ways give the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
)

from roomreel.llm import arrays, tasks
from roomreel.llm.corpus import select_texts
from roomreel.llm.frequency_filter import FrequencyCode
from roomreel.llm.text import Texts, to_bytes_list, ngram_hashes
from roomreel.operators.joins import disable_broadcast, union_all
from roomreel.session import get_shuffle_partitions
from roomreel.sources import scratch

# Maximum model size to broadcast. Every Python worker holds a copy.
MAX_BROADCAST_BYTES = 192 << 20

# Token keys are odd. All other keys (higher-order n-grams and the start marker) are even.
_START = np.uint64(0x5BD1E9955BD1E994)
_END = np.uint64(0xC2B2AE3D27D4EB4F)
_TEXT_BYTES_PER_SHARD = 8 << 20
# N-grams are pre-aggregated over this many bytes of text before being shuffled.
_CHUNK_BYTES = 2 << 20
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_LOOKUP_RESULT_DTYPE = np.dtype([("level", "u1"), ("exact_count", "<i8")])


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `shards` has one row per non-empty shard, with its `shard` id and the `_Shard` fields."""

    shards: DataFrame
    size_in_bytes: int
    scorer: Scorer

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        prior_weight: float = 10_000.0,
        code: FrequencyCode = FrequencyCode(),
    ) -> LanguageModel:
        """Train a model by counting all n-grams of up to `order` tokens in `docs`. Rows are not deduplicated."""
        if order < 1 or prior_weight <= 0:
            raise ValueError("order must be at least 1, and prior_weight positive")
        texts = select_texts(docs).select("text")
        shard_count = (
            texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // _TEXT_BYTES_PER_SHARD + 1
        count_ngrams = partial(_count_ngrams, order, shard_count)
        partial_counts = tasks.map_texts(
            texts, count_ngrams, "shard int, keys binary, counts binary", _CHUNK_BYTES
        )
        schema = "shard int, cells binary, token_keys binary, token_counts binary, tokens long, vocabulary long"
        shards = scratch.save(
            tasks.stream_groups(
                partial_counts, "shard", partial(_build_shard, code), schema
            ),
            tokens=F.sum("tokens"),
            vocabulary=F.sum("vocabulary"),
            size=F.sum(sum(octet_length(field) for field in _Shard._fields)),
        )
        num_tokens, vocab_size, size = (
            shards.measures[name] or 0 for name in ("tokens", "vocabulary", "size")
        )
        scorer = Scorer(order, prior_weight, code, shard_count, num_tokens, vocab_size)
        return cls(shards.rows.select("shard", *_Shard._fields), size, scorer)

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities per row.

        `score` uses the n-gram model. `base_score` uses only the exact unigram counts, with add-0.5 smoothing.

        A null or empty text consists of just the end token, and long texts are not truncated. Rows with null or
        duplicate ids are each scored. Empty input gives empty output, and a model trained on empty input scores
        everything 0. Other columns are ignored.
        """
        if self.size_in_bytes <= max_broadcast_bytes:
            return self._score_by_broadcast(select_texts(docs))
        return self._score_by_shuffle(select_texts(docs))

    def _score_by_broadcast(self, texts: DataFrame) -> DataFrame:
        scorer = self.scorer
        sc = texts.sparkSession.sparkContext
        broadcasts = {
            shard_id: sc.broadcast(_Shard(*fields))
            for shard_id, *fields in self.shards.toLocalIterator()
        }

        def score_chunk(chunk: pa.RecordBatch) -> tasks.Columns:
            ngrams = _NGrams(chunk["text"], scorer.order)
            shard_ids, keys = zip(*ngrams.by_shard(scorer.shard_count))
            shards = [
                broadcasts[shard_id].value if shard_id in broadcasts else _Shard()
                for shard_id in shard_ids
            ]
            results = _look_up_counts(shards, keys, scorer.code)
            return {"doc_id": chunk["doc_id"]} | scorer.score(ngrams, results)

        return tasks.map_texts(texts, score_chunk, _SCORES_SCHEMA)

    def _score_by_shuffle(self, texts: DataFrame) -> DataFrame:
        """Score with one lookup per text block and shard, deduplicating n-grams so frequent ones are not hot keys.

        When the input is larger than the training corpus, shards are replicated and lookups salted across replicas.
        """
        scorer = self.scorer

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tasks.Columns]:
            for batch in batches:
                for block_id, block_texts in zip(
                    batch["block"].to_pylist(), batch["text"]
                ):
                    shard_ids, keys = zip(
                        *_NGrams(block_texts.values, scorer.order).by_shard(
                            scorer.shard_count
                        )
                    )
                    yield {
                        "block": [block_id] * len(keys),
                        "shard": shard_ids,
                        "keys": [arr.tobytes() for arr in keys],
                    }

        def probe_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
            shard = _Shard()
            for batch in batches:
                if batch["cells"][0].is_valid:
                    shard, batch = (
                        _Shard(*(batch[field][0].as_py() for field in _Shard._fields)),
                        batch[1:],
                    )
                key_buffers = to_bytes_list(batch["keys"])
                results = _look_up_counts(
                    [shard],
                    [np.frombuffer(b"".join(key_buffers), np.uint64)],
                    scorer.code,
                )
                bounds = pairwise(
                    arrays.lengths_to_offsets([len(keys) // 8 for keys in key_buffers])
                )
                result_buffers = [results[start:end].tobytes() for start, end in bounds]
                yield {
                    "block": batch["block"],
                    "shard": batch["shard"],
                    "answers": result_buffers,
                }

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
            for batch in batches:
                for doc_ids, block_texts, result_buffers in zip(
                    batch["doc_id"], batch["text"], batch["answers"]
                ):
                    results = np.frombuffer(
                        b"".join(result_buffers.as_py()), _LOOKUP_RESULT_DTYPE
                    )
                    yield {"doc_id": doc_ids.values} | scorer.score(
                        _NGrams(block_texts.values, scorer.order), results
                    )

        packed = tasks.map_texts(
            texts,
            _collapse_to_row,
            "doc_id array<long>, text array<string>",
            _CHUNK_BYTES,
        )
        saved = scratch.save(
            packed.withColumn("block", monotonically_increasing_id()), blocks=count("*")
        )
        blocks = saved.rows
        num_replicas = max(
            saved.measures["blocks"]
            * _CHUNK_BYTES
            // (scorer.shard_count * _TEXT_BYTES_PER_SHARD),
            1,
        )
        num_replicas = min(num_replicas, get_shuffle_partitions(texts.sparkSession))
        requests = tasks.map_partitions(
            blocks.drop("doc_id"), build_requests, "block long, shard int, keys binary"
        )
        salted = union_all(
            [
                self.shards.withColumn(
                    "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
                ),
                requests.withColumn("copy", pmod(F.hash("block"), lit(num_replicas))),
            ]
        ).withColumn("venue", col("shard").cast("long") * num_replicas + col("copy"))
        # A shard row has a null `block`, so it sorts before its lookup requests.
        responses = tasks.stream_groups(
            salted,
            "venue",
            probe_shard,
            "block long, shard int, answers binary",
            ["block"],
        )
        in_shard_order = sort_array(collect_list(struct("shard", "answers")))["answers"]
        joined = blocks.join(
            disable_broadcast(
                responses.groupBy("block").agg(in_shard_order.alias("answers"))
            ),
            "block",
        )
        return tasks.map_partitions(joined, score_blocks, _SCORES_SCHEMA)


@dataclass(frozen=True)
class Scorer:
    """Model parameters, without the shards. `tokens` and `vocabulary` count total and distinct training tokens.

    N-gram probabilities are smoothed with a Dirichlet prior of `prior_weight` pseudo-counts, distributed according
    to the next lower order: (count + weight * lower-order probability) / (context count + weight).
    """

    order: int
    prior_weight: float
    code: FrequencyCode
    shard_count: int
    tokens: int
    vocabulary: int

    def score(self, ngrams: _NGrams, answers: np.ndarray) -> dict[str, np.ndarray]:
        """Score a batch of texts from the shard lookup results for its n-grams."""
        levels = answers["level"]
        indices = ngrams.places()
        exact_counts = answers["exact_count"][indices[0]]
        total = self.tokens + (self.vocabulary + 1) / 2

        counts = self.code.counts_of(levels[indices[0]])
        probs = np.minimum((counts + 0.5) / total, 1)
        for size in range(2, self.order + 1):
            ends = ngrams.ends(size)
            context = counts[ends - 1]
            # An n-gram cannot be more frequent than its parts. This cap corrects many Bloom filter false positives.
            counts[ends] = np.minimum(
                self.code.counts_of(levels[indices[size - 1]]),
                np.minimum(context, counts[ends]),
            )
            probs[ends] = (counts[ends] + self.prior_weight * probs[ends]) / (
                context + self.prior_weight
            )

        def sum_over_tokens(values: np.ndarray) -> np.ndarray:
            values[ngrams.offsets[:-1]] = 0
            return arrays.segment_sums(values, ngrams.offsets)

        return {
            "n_tokens": np.diff(ngrams.offsets) - 1,
            "n_known": sum_over_tokens(exact_counts > 0),
            "base_score": sum_over_tokens(np.log10((exact_counts + 0.5) / total)),
            "score": sum_over_tokens(np.log10(probs)),
        }


class _NGrams:
    """The n-grams of a batch of texts. `offsets` points to each text's start marker, which precedes its tokens."""

    def __init__(self, column: pa.Array, order: int):
        words = Texts.of(column).lower().words()
        self.offsets = arrays.lengths_to_offsets(words.counts + 2)
        self._positions = arrays.expand_ranges(0, words.counts + 2)
        token_keys = np.full(self.offsets[-1], _END)
        token_keys[self.offsets[:-1]] = _START
        token_keys[arrays.expand_ranges(self.offsets[:-1] + 1, words.counts)] = (
            words.hashes() | 1
        )
        higher_order = (
            ngram_hashes(token_keys, size)[self.ends(size) - size + 1]
            for size in range(2, order + 1)
        )
        self._keys = [
            token_keys,
            *(arrays.mix64(hashes) << 1 for hashes in higher_order),
        ]
        self.distinct, self.counts = arrays.value_counts(np.concatenate(self._keys))

    def ends(self, size: int) -> np.ndarray:
        """Return the index of the last token of each n-gram of length `size`."""
        return np.flatnonzero(self._positions >= size - 1)

    def places(self) -> list[np.ndarray]:
        """Return each n-gram's index into `distinct`, as one array per n-gram length starting at 1."""
        keys = np.concatenate(self._keys)
        indices = np.empty(len(keys), np.int64)
        indices[np.argsort(keys)] = arrays.parent_indices(self.counts)
        return np.split(
            indices,
            np.cumsum([len(ngram_keys) for ngram_keys in self._keys[:-1]], dtype=int),
        )

    def shard_slices(self, shard_count: int) -> list[tuple[int, slice]]:
        """Partition `distinct` by shard and return a (shard id, slice) pair for each non-empty partition."""
        shard_ids = arrays.scale_hashes(self.distinct, shard_count)
        return [
            (int(shard_ids[key_slice.start]), key_slice)
            for key_slice in arrays.run_slices(shard_ids)
        ]

    def by_shard(self, shard_count: int) -> list[tuple[int, np.ndarray]]:
        return [
            (shard_id, self.distinct[key_slice])
            for shard_id, key_slice in self.shard_slices(shard_count)
        ]


class _Shard(NamedTuple):
    """A shard's Bloom filter cells, plus its sorted unigram keys and their exact counts."""

    cells: bytes = bytes(8)
    token_keys: bytes = b""
    token_counts: bytes = b""

    def exact_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the exact count for each key, or 0 if it is not a known token."""
        result = np.zeros(len(keys), np.int64)
        if len(known_keys := np.frombuffer(self.token_keys, np.uint64)):
            counts = np.frombuffer(
                self.token_counts, f"u{len(self.token_counts) // len(known_keys)}"
            )
            token_indices = np.flatnonzero(keys & 1)
            positions = np.minimum(
                np.searchsorted(known_keys, keys[token_indices]), len(known_keys) - 1
            )
            result[token_indices] = np.where(
                known_keys[positions] == keys[token_indices], counts[positions], 0
            )
        return result


def _look_up_counts(
    shards: Sequence[_Shard], keys_by_shard: Sequence[np.ndarray], code: FrequencyCode
) -> np.ndarray:
    """Look up each key in its shard and return one `_LOOKUP_RESULT_DTYPE` record per key."""
    results = np.empty(sum(map(len, keys_by_shard)), _LOOKUP_RESULT_DTYPE)
    results["level"] = code.probe(
        [np.frombuffer(shard.cells, np.uint64) for shard in shards], keys_by_shard
    )
    results["exact_count"] = np.concatenate(
        list(map(_Shard.exact_counts, shards, keys_by_shard))
    )
    return results


def _count_ngrams(order: int, shard_count: int, chunk: pa.RecordBatch) -> tasks.Columns:
    ngrams = _NGrams(chunk["text"], order)
    shard_ids, key_slices = zip(*ngrams.shard_slices(shard_count))
    return {
        "shard": shard_ids,
        "keys": [ngrams.distinct[key_slice].tobytes() for key_slice in key_slices],
        "counts": [
            ngrams.counts[key_slice].astype(np.uint32).tobytes()
            for key_slice in key_slices
        ],
    }


def _build_shard(
    code: FrequencyCode, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    """Build a shard, merging partial counts per batch so memory scales with distinct keys, not their frequency."""
    keys = np.zeros(0, np.uint64)
    counts = np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate(
            [keys, np.frombuffer(b"".join(to_bytes_list(batch["keys"])), np.uint64)]
        )
        counts = np.concatenate(
            [counts, np.frombuffer(b"".join(to_bytes_list(batch["counts"])), np.uint32)]
        )
        sort_order = np.argsort(keys)
        starts = arrays.run_starts(keys[sort_order])
        keys = keys[sort_order[starts]]
        counts = np.add.reduceat(counts[sort_order], starts)
        shard_id = batch["shard"][:1]
    token_indices = np.flatnonzero(keys & 1)
    yield {
        "shard": shard_id,
        "cells": [code.fill(keys, counts).tobytes()],
        "token_keys": [keys[token_indices].tobytes()],
        "token_counts": [
            counts[token_indices].astype(np.min_scalar_type(counts.max())).tobytes()
        ],
        "tokens": [int(counts[token_indices].sum())],
        "vocabulary": [len(token_indices)],
    }


def _collapse_to_row(chunk: pa.RecordBatch) -> tasks.Columns:
    return {
        name: pa.ListArray.from_arrays([0, len(chunk)], chunk[name])
        for name in chunk.column_names
    }
