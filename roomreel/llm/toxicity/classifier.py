"""Logistic regression on term counts and voter hits, trained on the label model's posterior labels."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from roomreel.llm import arrays, tasks
from roomreel.llm.corpus import binary_labels, select_texts
from roomreel.llm.toxicity.label_model import LabelModel
from roomreel.llm.toxicity.terms import select_discriminative_terms
from roomreel.llm.toxicity.voters import (
    SEED_VOTERS,
    VoterEnsemble,
    Voter,
    induce_voters,
)
from roomreel.operators.joins import join_skewed
from roomreel.sources import scratch

THRESHOLD = 0.5

_MAX_LEARNED_TERMS = 2_000
_NEWTON_STEPS = 30
_GRADIENT_TOLERANCE = 1e-7


@dataclass(frozen=True)
class ToxicityClassifier:
    """Toxicity model. `weights` holds the bias, then one weight per voter and per vocabulary term in `panel`."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        voters: Sequence[Voter] = SEED_VOTERS,
        max_examples: int = 10_000,
        l2_penalty: float = 0.1,
    ) -> ToxicityClassifier:
        """Train on `docs` and optional `labels` (doc_id, label), which may cover any subset of the documents.

        Lexicons are induced from at most `max_examples` labelled texts and added to `voters`. The label model is
        fitted to the votes on all documents. The L2-regularised regression is fitted to those labelled texts plus
        a sample of the rest, up to twice `max_examples` in total.

        Null and conflicting labels are ignored, and training texts are deduplicated. A classifier trained on no
        documents flags nothing as toxic.
        """
        spark = docs.sparkSession
        texts = select_texts(docs).withColumn("text", _valid_utf8_text())
        raw_labels = (
            spark.createDataFrame([], "doc_id long, label int")
            if labels is None
            else labels
        )
        with scratch.cleared_afterwards(spark):
            known_labels = scratch.materialize(binary_labels(raw_labels))
            examples = scratch.materialize(
                _sample_examples(texts, known_labels, max_examples)
            )
            labelled = examples.filter(col("label").isNotNull()).withColumnRenamed(
                "label", "target"
            )
            label_ensemble = VoterEnsemble([*voters, *induce_voters(labelled)])
            label_model = _fit_label_model(label_ensemble, texts, known_labels)

            def add_target(batch: pa.RecordBatch) -> tasks.Columns:
                posterior = pa.array(
                    label_model.posterior(label_ensemble.votes(batch["text"]))
                )
                return {
                    "text": batch["text"],
                    "target": pc.coalesce(batch["label"], posterior),
                }

            # Materialize because two Python steps in one task would start a second, long-lived worker per core.
            training_df = scratch.materialize(
                tasks.map_texts(examples, add_target, "text string, target double")
            )
            ensemble = VoterEnsemble(
                label_ensemble.voters,
                select_discriminative_terms(training_df, _MAX_LEARNED_TERMS),
            )
            features, targets = _collect_training_data(
                ensemble, training_df, 2 * max_examples
            )
        return cls(
            ensemble,
            label_model,
            _fit_logistic(features, targets, l2_penalty, label_model.toxic_share),
        )

    def probabilities(self, column: pa.Array) -> pa.Array:
        return pa.array(
            arrays.logistic(_SparseFeatures.of(self.panel, column).times(self.weights))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, a toxicity probability that depends only on its text.

        Null text is scored as an empty string, and long text is not truncated. Rows with null or duplicate ids are
        scored individually. Empty input gives empty output, and other columns are ignored.
        """
        return docs.select("doc_id", self._score(docs).alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, preserving all input columns regardless of name."""
        return docs.filter(self._score(docs) < threshold)

    def _score(self, docs: DataFrame) -> Column:
        return tasks.make_text_udf(docs.sparkSession, self.probabilities, "double")(
            _valid_utf8_text()
        )


def _valid_utf8_text() -> Column:
    return make_valid_utf8("text")


def _sample_examples(texts: DataFrame, known_labels: DataFrame, size: int) -> DataFrame:
    """Sample distinct texts with a nullable `label`: up to `size` labelled ones, plus about `size` from all texts."""

    def in_hash_sample(column: str, df: DataFrame) -> Column:
        return pmod(xxhash64(column), lit(max(df.count(), 1))) < size

    sampled_labels = (
        known_labels.filter(in_hash_sample("doc_id", known_labels))
        .orderBy(F.hash("doc_id"), "doc_id")
        .limit(size)
    )
    sampled_texts = texts.join(broadcast(sampled_labels), "doc_id", "left").filter(
        col("label").isNotNull() | in_hash_sample("text", texts)
    )
    return sampled_texts.groupBy("text").agg(avg("label").alias("label"))


def _fit_label_model(
    ensemble: VoterEnsemble, texts: DataFrame, known_labels: DataFrame
) -> LabelModel:
    def compute_votes(batch: pa.RecordBatch) -> tasks.Columns:
        return {"doc_id": batch["doc_id"], "votes": ensemble.votes(batch["text"])}

    votes_df = join_skewed(
        tasks.map_texts(texts, compute_votes, "doc_id long, votes long"),
        known_labels,
        "doc_id",
        "left",
    )
    pattern_counts = (
        votes_df.groupBy("votes", "label").count().orderBy("votes", "label").toArrow()
    )
    votes, labels, counts = (column.to_numpy() for column in pattern_counts.columns)
    return LabelModel.fit(
        votes, counts, labels.astype(float), [voter.toxic for voter in ensemble.voters]
    )


@dataclass(frozen=True)
class _SparseFeatures:
    """A sparse feature matrix in COO format, with one row per text and entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, ensemble: VoterEnsemble, column: pa.Array) -> _SparseFeatures:
        """Build the features: a bias term, then log1p of each voter's hits and each term's count."""
        hits, term_counts = ensemble.read(column)
        dense = np.column_stack([np.ones(len(column)), np.log1p(hits)])
        dense_rows, dense_columns = np.nonzero(dense)
        rows = np.concatenate([dense_rows, term_counts.texts])
        columns = np.concatenate([dense_columns, dense.shape[1] + term_counts.terms])
        values = np.concatenate(
            [dense[dense_rows, dense_columns], np.log1p(term_counts.counts)]
        )
        row_order = np.argsort(rows, kind="stable")
        return cls(
            rows[row_order],
            columns[row_order],
            values[row_order],
            (len(column), cls.width(ensemble)),
        )

    @staticmethod
    def width(ensemble: VoterEnsemble) -> int:
        return 1 + len(ensemble.voters) + len(ensemble.vocabulary)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * residuals[self.rows], self.shape[1]
        )


def _collect_training_data(
    ensemble: VoterEnsemble, examples: DataFrame, max_rows: int
) -> tuple[_SparseFeatures, np.ndarray]:
    """Collect the features and targets of up to `max_rows` examples. No text is sent to the driver."""

    def extract_features(batch: pa.RecordBatch) -> tasks.Columns:
        features = _SparseFeatures.of(ensemble, batch["text"])
        entries = arrays.to_list_array(
            arrays.to_struct_array(place=features.columns, value=features.values),
            features.rows,
            len(batch),
        )
        return {"lot": batch["lot"], "target": batch["target"], "cells": entries}

    schema = "lot long, target double, cells array<struct<place: long, value: double>>"
    features_df = tasks.map_texts(
        examples.withColumn("lot", xxhash64("text")), extract_features, schema
    )
    table = features_df.orderBy("lot").limit(max_rows).toArrow()
    rows = arrays.parent_indices(pc.list_value_length(table["cells"]).to_numpy())
    columns, values = (
        field.to_numpy() for field in pc.list_flatten(table["cells"]).flatten()
    )
    return (
        _SparseFeatures(
            rows, columns, values, (len(table), _SparseFeatures.width(ensemble))
        ),
        table["target"].to_numpy(),
    )


def _fit_logistic(
    features: _SparseFeatures,
    targets: np.ndarray,
    l2_penalty: float,
    toxic_share: float,
) -> np.ndarray:
    """Minimise cross-entropy against the soft `targets` with Newton's method, initialised from the class prior."""
    prior = np.zeros(features.shape[1])
    prior[0] = np.log(toxic_share / (1 - toxic_share))

    def loss(weights: np.ndarray) -> float:
        log_odds = features.times(weights)
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum() + l2_penalty * (
            (weights - prior) ** 2
        ).sum() / 2

    weights = prior
    for _ in range(_NEWTON_STEPS):
        probs = arrays.logistic(features.times(weights))
        gradient = features.transposed_times(probs - targets) + l2_penalty * (
            weights - prior
        )
        if np.abs(gradient).max() < _GRADIENT_TOLERANCE:
            break

        def hessian_matvec(
            vector: np.ndarray, curvature: np.ndarray = probs * (1 - probs)
        ) -> np.ndarray:
            return (
                features.transposed_times(curvature * features.times(vector))
                + l2_penalty * vector
            )

        step = _solve_conjugate_gradient(hessian_matvec, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (squared_norm := residual @ residual) > 1e-6 * (rhs @ rhs):
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution
