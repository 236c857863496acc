import numpy as np
import pyarrow as pa
import pytest

from roomreel.llm import queries
from roomreel.llm.quality import (
    RATIO_FEATURES,
    SIZE_FEATURES,
    QuadraticDiscriminant,
    document_statistics,
    score_quality,
    text_statistics,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    assign_fold,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df, ordered, tuples

# Synthetic prose documents and a spam variant of each.
HIGH_QUALITY_DOCS = [(100 + i, random_text(i, 30 + i) + ".") for i in range(40)]
LOW_QUALITY_DOCS = [
    (200 + i, text.upper().replace(" ", "!! "))
    for i, (_, text) in enumerate(HIGH_QUALITY_DOCS)
]
LABELS = [
    (doc_id, int(doc_id < 200))
    for doc_id, _ in HIGH_QUALITY_DOCS[:30] + LOW_QUALITY_DOCS[:30]
]


def labels(spark, rows):
    return create_df(spark, "doc_id bigint, label int", rows)


def test_held_out_accuracy_meets_threshold(spark, supplied):
    true_labels = dict(read_table_rows(supplied, "labels", "doc_id", "quality"))
    rows = ordered(queries.quality_scores(spark, supplied))
    assert [row[0] for row in rows] == sorted(
        doc_id for (doc_id,) in read_table_rows(supplied, "documents", "doc_id")
    )
    assert all(
        held_out == (assign_fold(doc_id) == 0) and prediction == (score >= 0.3)
        for doc_id, held_out, score, prediction in rows
    )
    assert (
        np.mean(
            [
                prediction == true_labels[doc_id]
                for doc_id, held_out, _, prediction in rows
                if held_out and doc_id in true_labels
            ]
        )
        >= 0.97
    )


def test_text_statistics_match_hand_computed_values():
    (features,) = text_statistics(pa.array(["No no, 42 #tag.\nno no\nno no"]))
    sizes = np.expm1(features[: len(SIZE_FEATURES)])
    ratios = np.sin(features[len(SIZE_FEATURES) :]) ** 2
    assert dict(zip(SIZE_FEATURES, sizes)) == pytest.approx(
        {
            "words": 8,
            "word_length": 2.5,
            "word_length_spread": 1,
            "words_per_line": 8 / 3,
        }
    )
    assert dict(zip(RATIO_FEATURES, ratios)) == pytest.approx(
        {
            "capitals": 1 / 20,
            "digits": 2 / 20,
            "punctuation": 2 / 20,
            "symbols": 1 / 20,
            "short_words": 7 / 8,
        }
        | {
            "words_opening_with_symbol": 1 / 8,
            "stuttered_words": 3 / 8,
            "repeated_words": 4 / 8,
        }
        | {"commonest_word": 4 / 8, "finished_lines": 1 / 3, "repeated_lines": 1 / 3}
    )


def test_log_odds_match_explicit_inversion_of_shrunk_covariances(spark):
    model = QuadraticDiscriminant.fit(
        document_statistics(
            create_documents_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)
        ),
        labels(spark, LABELS),
        0.3,
        0.2,
    )
    features = text_statistics(
        pa.array([text for _, text in LOW_QUALITY_DOCS + HIGH_QUALITY_DOCS])
    )
    samples_by_class = features[:30], features[40:70]
    pooled_covariance = (
        sum(np.cov(samples.T, bias=True) for samples in samples_by_class) / 2
    )
    log_densities = []
    for samples in samples_by_class:
        shrinkage_target = np.diag(np.maximum(np.diag(pooled_covariance), 1e-4))
        covariance = (
            0.8 * (0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_covariance)
            + 0.2 * shrinkage_target
        )
        centred = features - samples.mean(axis=0)
        squared_distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        log_densities.append(
            -(squared_distances + np.linalg.slogdet(covariance)[1]) / 2
        )
    assert model.log_odds(features) == pytest.approx(
        log_densities[1] - log_densities[0], rel=1e-6
    )


def test_text_statistics_do_not_truncate_long_text():
    clean, noisy = text_statistics(pa.array([LONG_TEXT, LONG_TEXT + " ###"]))
    assert (
        clean[len(SIZE_FEATURES) + RATIO_FEATURES.index("symbols")]
        == 0
        < noisy[len(SIZE_FEATURES) + RATIO_FEATURES.index("symbols")]
    )


def test_scores_edge_cases_and_ignores_invalid_labels(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_ROWS
        )
    )
    scores = ordered(score_quality(docs, labels(spark, LABELS)))
    dirty_labels = [
        *LABELS,
        LABELS[0],
        (None, 0),
        (135, None),
        (136, 0),
        (136, 1),
        (137, 9),
        (999, 0),
    ]
    assert [
        score for _, score in ordered(score_quality(docs, labels(spark, dirty_labels)))
    ] == pytest.approx([score for _, score in scores])
    scores_by_id = dict(scores)
    assert (
        len(scores) == docs.count()
        and all(0 <= score <= 1 for _, score in scores)
        and scores_by_id[1] == scores_by_id[2]
    )
    assert all(
        (scores_by_id[doc_id] > 0.5) == (doc_id < 200)
        for doc_id, _ in HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS
    )


@pytest.mark.parametrize("given, prior", [([], 0.5), ([(100, 1), (101, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, given, prior):
    scores = tuples(
        score_quality(
            create_documents_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS),
            labels(spark, given),
        )
    )
    assert [score for _, score in scores] == pytest.approx([prior] * 80)


def test_empty_input_returns_no_rows(spark):
    assert (
        score_quality(create_documents_df(spark, []), labels(spark, LABELS)).count()
        == 0
    )
