"""Term counting and selection.

A term is a lowercase `word`, a `stem*` that matches any word with that prefix, or a `stem+` that matches only when
at least two distinct words in a text share the prefix. Counts are over distinct words, so repeats have no effect.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roomreel.llm import arrays, tasks
from roomreel.llm.text import ALPHANUMERIC, Texts

# Truncating a word to a prefix matches its inflected forms in any language that inflects with suffixes.
STEM_LENGTHS = (3, 4, 5, 6)

# Term selection: the minimum toxic text count, the weight of clean texts, and the minimum toxic-minus-clean score.
_LEAST_SUPPORT = 3
_CLEAN_WEIGHT = 4
_LEAST_EVIDENCE = 4

# Non-ASCII punctuation to trim from both ends of a word.
_UNICODE_PUNCTUATION = "«»‹›“”„‘’‚…–—¿¡"


class TermCounts(NamedTuple):
    """A sparse matrix sorted by text: term `vocabulary[terms[i]]` has count `counts[i]` in text `texts[i]`."""

    vocabulary: pa.Array
    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def kind_of(term: str) -> str:
    return {"*": "stems", "+": "repeated stems"}.get(term[-1:], "words")


def count_terms(column: pa.Array, vocabulary: pa.Array | None = None) -> TermCounts:
    """Count the terms in each full text, restricted to `vocabulary` if given."""
    words = Texts.of(column).lower().words(ALPHANUMERIC)
    encoded = words.strings().dictionary_encode()
    distinct_words = pc.utf8_trim(
        pc.utf8_lower(encoded.dictionary.cast(pa.string())), _UNICODE_PUNCTUATION
    )
    forms = pa.concat_arrays(
        [
            distinct_words,
            *(_extract_stems(distinct_words, length) for length in STEM_LENGTHS),
        ]
    )
    search_terms = (
        forms.drop_null()
        if vocabulary is None
        else pc.replace_substring(vocabulary, "+", "*")
    ).unique()
    term_lookup = (
        pc.index_in(forms, search_terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)
    )

    word_ids = encoded.indices.to_numpy()
    match_positions = np.flatnonzero((term_lookup >= 0).any(axis=0)[word_ids])
    text_ids, word_ids, _ = _count_pairs(
        words.owners[match_positions], word_ids[match_positions]
    )
    matches = term_lookup[:, word_ids]
    text_ids, term_ids, counts = _count_pairs(
        np.broadcast_to(text_ids, matches.shape)[matches >= 0], matches[matches >= 0]
    )

    repeated = np.flatnonzero(counts > 1)
    stem_ids, stem_offsets = np.unique(term_ids[repeated], return_inverse=True)
    all_terms = pa.concat_arrays(
        [search_terms, pc.replace_substring(search_terms.take(stem_ids), "*", "+")]
    )
    text_ids = np.insert(text_ids, repeated, text_ids[repeated])
    term_ids = np.insert(term_ids, repeated, len(search_terms) + stem_offsets)
    counts = np.insert(counts, repeated, counts[repeated] - 1)
    if vocabulary is None:
        return TermCounts(all_terms, text_ids, term_ids, counts)
    term_ids = pc.index_in(all_terms, vocabulary).fill_null(-1).to_numpy()[term_ids]
    return TermCounts(
        vocabulary,
        text_ids[term_ids >= 0],
        term_ids[term_ids >= 0],
        counts[term_ids >= 0],
    )


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = arrays.value_counts(left << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return up to `max_terms` terms that occur mainly in toxic texts, most discriminative first.

    `examples` has `text` and `target`, its toxicity probability. Texts are weighted by log-scaled term count.
    """

    def compute_term_weights(batch: pa.RecordBatch) -> tasks.Columns:
        vocabulary, text_ids, term_ids, counts = count_terms(batch["text"])
        toxic_probs = batch["target"].to_numpy()[text_ids]
        log_counts = np.log2(1 + counts)
        weights = {
            "support": toxic_probs,
            "toxic": toxic_probs * log_counts,
            "clean": (1 - toxic_probs) * log_counts,
        }
        sums = {
            name: np.bincount(term_ids, values, len(vocabulary))
            for name, values in weights.items()
        }
        return {"term": vocabulary} | sums

    schema = "term string, support double, toxic double, clean double"
    totals = (
        tasks.map_texts(examples, compute_term_weights, schema, 4 * tasks.CHUNK_BYTES)
        .groupBy("term")
        .agg(
            *(
                F.round(F.sum(name), 4).alias(name)
                for name in ("support", "toxic", "clean")
            )
        )
    )
    evidence = col("toxic") - _CLEAN_WEIGHT * col("clean")
    candidates = totals.filter(
        (F.round("support") >= _LEAST_SUPPORT) & (evidence >= _LEAST_EVIDENCE)
    )
    return [
        row.term
        for row in candidates.orderBy(evidence.desc(), F.length("term").desc(), "term")
        .limit(max_terms)
        .collect()
    ]
