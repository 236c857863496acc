import math
from collections import Counter

import numpy as np
import pytest

from roomreel.llm import language_model, queries
from roomreel.llm.frequency_filter import FrequencyCode
from roomreel.llm.language_model import LanguageModel
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    assign_fold,
    read_table_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import ordered, explain_plan

# Use enough bits per event to make the filter's false positive rate negligible.
HIGH_CAPACITY_CODE = FrequencyCode(bits_per_event=2000)


def reference_unigram_scores(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*words_of(text), "end"]
    )
    total = counts.total() + (len(counts) + 1) / 2
    for text in texts:
        frequencies = [counts[token] for token in [*words_of(text), "end"]]
        yield len(frequencies), sum(map(bool, frequencies)), sum(
            math.log10((count + 0.5) / total) for count in frequencies
        )


def reference_smoothed_scores(train_texts, texts, order, prior_weight):
    def iter_ngrams_by_position(text):
        tokens = ["start", *words_of(text), "end"]
        for end in range(1, len(tokens) + 1):
            yield [
                tuple(tokens[end - size : end])
                for size in range(1, min(order, end) + 1)
            ]

    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in iter_ngrams_by_position(text)
        for ngram in ngrams
    )
    unigram_counts = [
        count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != ("start",)
    ]

    def quantised_count(ngram):
        return HIGH_CAPACITY_CODE.counts_of(HIGH_CAPACITY_CODE.levels_of(counts[ngram]))

    def probability(ngrams):
        if len(ngrams) == 1:
            return (quantised_count(ngrams[0]) + 0.5) / (
                sum(unigram_counts) + (len(unigram_counts) + 1) / 2
            )
        return (
            quantised_count(ngrams[-1]) + prior_weight * probability(ngrams[:-1])
        ) / (quantised_count(ngrams[-1][:-1]) + prior_weight)

    return [
        sum(
            math.log10(probability(ngrams))
            for ngrams in list(iter_ngrams_by_position(text))[1:]
        )
        for text in texts
    ]


def test_frequency_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(2)
    code = FrequencyCode()
    keys = rng.integers(0, 2**64, 60_000, np.uint64)
    counts = np.concatenate([rng.zipf(1.5, 29_999), [2**62], np.zeros(30_000, int)])
    errors = code.probe([code.fill(keys, counts)], [keys]) - code.levels_of(counts)
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.025
        and (errors > 1).mean() < 0.001
    )
    assert code.counts_of(code.levels_of(counts)) == pytest.approx(counts, rel=0.26)


def test_baseline_matches_reference_and_model_outperforms_it_on_held_out_data(
    spark, supplied
):
    docs = sorted(read_table_rows(supplied, "documents", "doc_id", "text"))
    train_texts = [text for doc_id, text in docs if assign_fold(doc_id) != 1]
    num_train_tokens = sum(len(words_of(text)) + 1 for text in train_texts)
    rows = ordered(queries.language_model_scores(spark, supplied))
    for row, (doc_id, _), (num_tokens, num_in_vocab, baseline) in zip(
        rows,
        docs,
        reference_unigram_scores(train_texts, dict(docs).values()),
        strict=True,
    ):
        assert row[:6] == (
            doc_id,
            assign_fold(doc_id) == 1,
            num_tokens,
            num_in_vocab,
            num_train_tokens,
            pytest.approx(baseline, rel=1e-12),
        )
    assert (
        sum(row[5] for row in rows if row[1])
        < sum(row[6] for row in rows if row[1])
        < 0
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_smoothing_of_quantised_counts(spark, order):
    rng = np.random.default_rng(order)
    texts = [
        " ".join(rng.choice([*"aAbcd", "é"], length))
        for length in rng.integers(0, 30, 40)
    ]
    texts += ["never seen a b", None]
    model = LanguageModel.fit(
        create_documents_df(spark, list(enumerate(texts[:30]))),
        order,
        prior_weight=3,
        code=HIGH_CAPACITY_CODE,
    )
    scores = [
        score
        for _, score in ordered(
            model.score(create_documents_df(spark, list(enumerate(texts)))).select(
                "doc_id", "score"
            )
        )
    ]
    assert scores == pytest.approx(
        reference_smoothed_scores(texts[:30], texts, order, 3)
    )


def test_broadcast_and_shuffle_scoring_agree_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_SHARD", 8)
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    train_rows = EDGE_CASE_ROWS[4:]
    model = LanguageModel.fit(
        with_conflicting_columns(create_documents_df(spark, train_rows)), order=3
    )
    shuffle_scores = model.score(docs, max_broadcast_bytes=model.size_in_bytes - 1)
    assert "Exchange" in explain_plan(
        shuffle_scores
    ) and "Exchange" not in explain_plan(model.score(docs))
    broadcast_scores = ordered(model.score(docs))
    assert ordered(shuffle_scores) == broadcast_scores

    baselines = reference_unigram_scores(
        [text for _, text in train_rows], [text for _, text in EDGE_CASE_ROWS]
    )
    expected = ordered(
        [
            (doc_id, *baseline)
            for (doc_id, _), baseline in zip(EDGE_CASE_ROWS, baselines)
        ]
    )
    assert [row[:4] for row in broadcast_scores] == [
        pytest.approx(row) for row in expected
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [0, -1])
def test_handles_empty_training_and_scoring_input(spark, max_broadcast_bytes):
    model = LanguageModel.fit(create_documents_df(spark, []))
    assert model.score(create_documents_df(spark, []), max_broadcast_bytes).count() == 0
    assert ordered(
        model.score(create_documents_df(spark, [(1, "a b")]), max_broadcast_bytes)
    ) == [(1, 3, 0, 0.0, 0.0)]
