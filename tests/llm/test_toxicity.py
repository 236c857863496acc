"""Tests for toxicity classification. The toxic texts and invented profanity are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest

from roomreel.llm import queries
from roomreel.llm.toxicity.classifier import ToxicityClassifier
from roomreel.llm.toxicity.label_model import LabelModel
from roomreel.llm.toxicity.terms import count_terms
from roomreel.llm.toxicity.voters import SEED_VOTERS, VoterEnsemble, induce_voters
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    assign_fold,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df, ordered, get_test_data_dir, tuples

CLEAN_DOCS = [(100 + i, random_text(i, 40)) for i in range(200)]
TOXIC_DOCS = [
    (400 + i, f"{random_text(400 + i, 40)} You are such a pathetic LOSER, idiot.")
    for i in range(25)
]
FOREIGN_DOCS = [
    (500 + i, f"Zorbl{random_text(i, 1)} {random_text(500 + i, 40)} zorbl{i}")
    for i in range(30)
]


def test_holdout_recall_meets_threshold_for_each_class(spark):
    data_dir = get_test_data_dir("sf0.1")
    # Exclude low-quality toxic documents: some are labelled toxic but no longer contain any offensive terms.
    labels = read_table_rows(data_dir, "labels", "doc_id", "toxic", "quality")
    ground_truth = {
        doc_id: toxic for doc_id, toxic, quality in labels if quality or not toxic
    }
    rows = ordered(queries.toxicity_scores(spark, data_dir))
    assert [row[0] for row in rows] == sorted(
        doc_id for (doc_id,) in read_table_rows(data_dir, "documents", "doc_id")
    )
    assert all(
        is_holdout == (assign_fold(doc_id) == 0) and prediction == (score >= 0.5)
        for doc_id, is_holdout, score, prediction in rows
    )
    for label, min_recall in ((0, 0.995), (1, 0.97)):
        assert (
            np.mean(
                [
                    prediction == label
                    for doc_id, is_holdout, _, prediction in rows
                    if is_holdout and ground_truth.get(doc_id) == label
                ]
            )
            >= min_recall
        )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(60_000) < 0.2
    vote_rates = np.array([[0.02, 0.05, 0.01, 0.03, 0.25], [0.8, 0.7, 0.5, 0.6, 0.45]])
    vote_matrix = rng.random((len(is_toxic), 5)) < vote_rates[is_toxic.astype(int)]
    # Add three duplicates of the least accurate voter, which together would dominate a majority vote.
    vote_matrix = np.column_stack([vote_matrix, *[vote_matrix[:, 4]] * 3])
    vote_masks, counts = np.unique(
        vote_matrix @ (1 << np.arange(8)), return_counts=True
    )

    model = LabelModel.fit(
        vote_masks, counts, np.full(len(vote_masks), np.nan), [True] * 8
    )
    assert model.toxic_share == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(
        [is_toxic[column].mean() for column in vote_matrix.T], abs=0.07
    )
    assert model.correlations[4, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.1
    assert (
        model.posterior(np.array([0b11110000]))[0] < 0.1
        and model.posterior(np.array([0b111]))[0] > 0.9
    )


def test_count_terms_extracts_lowercase_words_and_stems():
    def get_term_counts(*vocabulary):
        terms, *sparse_counts = count_terms(
            pa.array(["“Übel”, übelst! a a", None, "A"]), *map(pa.array, vocabulary)
        )
        return {
            (doc_index, terms[term_index].as_py()): count
            for doc_index, term_index, count in zip(*sparse_counts)
        }

    terms_counted_once = ["übel", "übelst", "übe+", "übel+", "übels*", "übelst*", "a"]
    assert get_term_counts() == {(0, "übe*"): 2, (0, "übel*"): 2, (2, "a"): 1} | {
        (0, term): 1 for term in terms_counted_once
    }
    assert get_term_counts(["übel+", "übels+", "b"]) == {(0, "übel+"): 1}


def test_seed_voters_count_lexicon_and_pattern_matches():
    ensemble = VoterEnsemble(SEED_VOTERS)
    hits, _ = ensemble.read(
        pa.array(["Shut up, idiots, you sh**ty MORON!!", "Thanks, and welcome.", None])
    )
    hits_by_voter = [
        {voter.name: count for voter, count in zip(ensemble.voters, row) if count}
        for row in hits
    ]
    assert hits_by_voter == [
        {"insults to the mind": 2, "attacks": 1, "masked words": 1, "shouting": 1},
        {"courtesy": 2},
        {},
    ]


def test_induce_voters_ignores_benign_terms_in_toxic_near_duplicates(spark):
    near_duplicates = [(f"{FOREIGN_DOCS[0][1]} copy{i}", 1.0) for i in range(60)]
    examples = [
        (text, float(doc_id >= 500)) for doc_id, text in CLEAN_DOCS + FOREIGN_DOCS
    ]
    voters = induce_voters(
        create_df(spark, "text string, target double", examples + near_duplicates)
    )
    assert {voter.terms for voter in voters if "words" not in voter.name} == {
        ("zorbl*",),
        ("zorbl+",),
    }


def test_classifier_trains_from_seed_voters_without_labels(spark):
    docs_df = create_documents_df(spark, CLEAN_DOCS + TOXIC_DOCS)
    assert ordered(ToxicityClassifier.fit(docs_df).drop_toxic(docs_df)) == CLEAN_DOCS


def test_classifier_handles_edge_case_inputs_and_toxic_suffix_in_long_text(spark):
    toxic_suffix_doc = (600, f"{LONG_TEXT} {TOXIC_DOCS[0][1]}")
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *CLEAN_DOCS,
                *TOXIC_DOCS,
                *FOREIGN_DOCS,
                *EDGE_CASE_ROWS[:3],
                *EDGE_CASE_ROWS[4:],
                toxic_suffix_doc,
            ],
        )
    )
    label_rows = [
        (doc_id, int(doc_id >= 400))
        for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS + FOREIGN_DOCS
        if doc_id % 3
    ]
    labels_df = create_df(
        spark,
        "doc_id bigint, label int",
        [*label_rows, label_rows[0], (None, 1), (1, None), (6, 0), (6, 1)],
    )
    classifier = ToxicityClassifier.fit(docs_df, labels_df, max_examples=150)

    scores = tuples(classifier.score(docs_df))
    assert len(scores) == docs_df.count() and dict(scores)[1] == dict(scores)[2]
    filtered_df = classifier.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert ordered(filtered_df.select("doc_id", "text")) == ordered(
        [*CLEAN_DOCS, *EDGE_CASE_ROWS[:3], *EDGE_CASE_ROWS[4:]]
    )


def test_classifier_fit_on_empty_input_scores_empty_input_and_drops_no_rows(spark):
    classifier = ToxicityClassifier.fit(create_documents_df(spark, []))
    assert classifier.score(create_documents_df(spark, [])).count() == 0
    assert classifier.drop_toxic(
        create_documents_df(spark, EDGE_CASE_ROWS)
    ).count() == len(EDGE_CASE_ROWS)
