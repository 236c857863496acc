"""A quality classifier using regularized quadratic discriminant analysis on document-level features.

Each class is a Gaussian whose covariance is shrunk towards the pooled covariance and a spherical one (Friedman,
"Regularized Discriminant Analysis", 1989). High-quality prose forms a tight cluster surrounded by many kinds of
low-quality text, which a quadratic decision boundary can separate and a linear one cannot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roomreel.llm import arrays, tasks
from roomreel.llm.corpus import binary_labels, select_texts
from roomreel.llm.text import ALPHANUMERIC, NON_SPACE, Spans, Texts
from roomreel.sources import scratch

# The `statistics` column holds log-transformed sizes, followed by arcsine-square-root-transformed ratios.
# Both transforms stabilize a feature's variance and bring its distribution closer to a Gaussian.
SIZE_FEATURES = ("words", "word_length", "word_length_spread", "words_per_line")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "words_opening_with_symbol",
    "stuttered_words",
    "repeated_words",
    "commonest_word",
    "finished_lines",
    "repeated_lines",
)
_NUM_FEATURES = len(SIZE_FEATURES) + len(RATIO_FEATURES)

_PUNCTUATION = b".,;:'\"()-?"
_BYTE_KINDS = {
    "capitals": bytes(bytes([byte]).isupper() for byte in range(256)),
    "digits": bytes(bytes([byte]).isdigit() for byte in range(256)),
    "punctuation": bytes(byte in _PUNCTUATION for byte in range(256)),
    "symbols": bytes(
        NON_SPACE[byte] and not ALPHANUMERIC[byte] and byte not in _PUNCTUATION
        for byte in range(256)
    ),
}
_SENTENCE_ENDS = list(b'.?!"')
_SHORT_WORD_BYTES = 3


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on `labels` (doc_id, label) and return `doc_id` and `score` for every row, reading each text once.

    The score is the probability of label 1 and depends only on the text. A null text is scored as empty, and
    long texts are not truncated. Rows with null or duplicate ids are each scored. Null or conflicting labels
    are ignored. Empty input gives empty output, and other columns are ignored.
    """
    features = scratch.materialize(document_statistics(docs))
    return QuadraticDiscriminant.fit(features, labels).score(features)


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `statistics` feature vector for every row."""

    def extract_features(chunk: pa.RecordBatch) -> tasks.Columns:
        return {
            "doc_id": chunk["doc_id"],
            "statistics": arrays.matrix_to_list_array(text_statistics(chunk["text"])),
        }

    return tasks.map_texts(
        select_texts(docs), extract_features, "doc_id long, statistics array<double>"
    )


def text_statistics(column: pa.Array) -> np.ndarray:
    """Return one row of transformed `SIZE_FEATURES` and `RATIO_FEATURES` per text, all zeros if it has no words."""
    texts = Texts.of(column)
    words = texts.lower().words()
    lines, _ = words.lines()
    hashes = words.hashes()

    def mean_per_text(spans: Spans, values: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(values, spans.offsets) / np.maximum(spans.counts, 1)

    repeats_previous = np.ones(len(words), bool)
    repeats_previous[arrays.run_starts(hashes, words.owners)] = False
    word_bytes = np.maximum(arrays.segment_sums(words.lengths, words.offsets), 1)
    mean_word_length = mean_per_text(words, words.lengths)
    features = {
        name: arrays.segment_sums(texts.flags(table), texts.offsets) / word_bytes
        for name, table in _BYTE_KINDS.items()
    }
    features["repeated_words"], features["commonest_word"] = _repetition_ratios(
        words, hashes
    )
    features["repeated_lines"], _ = _repetition_ratios(lines, lines.hashes())
    features |= {
        "words": words.counts,
        "word_length": mean_word_length,
        "word_length_spread": np.sqrt(
            mean_per_text(words, (words.lengths - mean_word_length[words.owners]) ** 2)
        ),
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "short_words": mean_per_text(words, words.lengths <= _SHORT_WORD_BYTES),
        "words_opening_with_symbol": mean_per_text(
            words, ~np.frombuffer(ALPHANUMERIC, bool)[texts.codes[words.starts]]
        ),
        "stuttered_words": mean_per_text(words, repeats_previous),
        "finished_lines": mean_per_text(
            lines, np.isin(texts.codes[lines.ends - 1], _SENTENCE_ENDS)
        ),
    }
    log_sizes = [np.log1p(features[name]) for name in SIZE_FEATURES]
    return np.column_stack(
        log_sizes + [np.arcsin(np.sqrt(features[name])) for name in RATIO_FEATURES]
    )


def _repetition_ratios(
    spans: Spans, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of spans that repeat any earlier span and that repeat the most frequent one."""
    text_count = len(spans.counts)
    index_bits = max(text_count.bit_length(), 1)
    keys, counts = arrays.value_counts(
        spans.owners.astype(np.uint64) << (64 - index_bits) | hashes >> index_bits
    )
    text_indices = (keys >> (64 - index_bits)).astype(np.int64)
    max_repeats = np.zeros(text_count, np.int64)
    np.maximum.at(max_repeats, text_indices, counts - 1)
    total = np.maximum(spans.counts, 1)
    return (
        spans.counts - np.bincount(text_indices, minlength=text_count)
    ) / total, max_repeats / total


@dataclass(frozen=True)
class Gaussian:
    """A Gaussian that stores its covariance as a lower Cholesky factor, so scoring never factorizes or inverts it."""

    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all Gaussians of this dimension."""
        whitened = (points - self.mean).T.copy()
        for row in range(len(whitened)):
            whitened[row] /= self.cholesky[row, row]
            whitened[row + 1 :] -= self.cholesky[row + 1 :, row, None] * whitened[row]
        squared_mahalanobis = sum(whitened**2)
        return -squared_mahalanobis / 2 - np.log(np.diag(self.cholesky)).sum()


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """A binary classifier with class-conditional densities for labels 0 and 1, and the prior log odds of label 1."""

    classes: tuple[Gaussian, Gaussian]
    prior_log_odds: float

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        labels: DataFrame,
        pooling: float = 0.5,
        sphericity: float = 0.02,
    ) -> QuadraticDiscriminant:
        """Train on all labeled rows of `features`. Only one small matrix per class is collected to the driver.

        `pooling` and `sphericity` are the shrinkage weights towards the pooled and spherical covariances.
        """
        if not (0 <= pooling <= 1 and 0 < sphericity <= 1):
            raise ValueError("pooling must lie in [0, 1] and sphericity in (0, 1]")
        examples = features.join(binary_labels(labels), "doc_id").select(
            "label", "statistics"
        )
        partial_moments = tasks.map_partitions(
            examples, _accumulate_moments, "cell int, total double"
        )
        moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
        for flat_index, total in partial_moments.groupBy("cell").sum("total").collect():
            moments.flat[flat_index] = total
        return cls.from_moments(moments, pooling, sphericity)

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, sphericity: float
    ) -> QuadraticDiscriminant:
        """Fit from per-label sums of outer products of (1, *features). If a class is empty, use only the prior."""
        counts = moments[:, 0, 0]
        num_features = moments.shape[1] - 1
        prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            return cls(
                (Gaussian(np.zeros(num_features), np.eye(num_features)),) * 2,
                prior_log_odds,
            )
        means = moments[:, 0, 1:] / counts[:, None]
        covariances = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        pooled = np.average(covariances, axis=0, weights=counts)
        # Scale the spherical target by each feature's pooled variance. The floor keeps constant features usable.
        variances = np.maximum(np.diag(pooled), 1e-4)
        classes = []
        for mean, covariance in zip(means, covariances):
            blended = (1 - pooling) * covariance + pooling * pooled
            shrunk = (1 - sphericity) * blended + sphericity * np.diag(variances)
            classes.append(Gaussian(mean, np.linalg.cholesky(shrunk)))
        return cls(tuple(classes), prior_log_odds)

    def log_odds(self, points: np.ndarray) -> np.ndarray:
        negative, positive = self.classes
        return self.prior_log_odds + (
            positive.log_density(points) - negative.log_density(points)
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability of label 1, for every row from `document_statistics`."""

        def score_batch(batch: pa.RecordBatch) -> tasks.Columns:
            log_odds = self.log_odds(
                arrays.list_array_to_matrix(batch["statistics"], _NUM_FEATURES)
            )
            return {"doc_id": batch["doc_id"], "score": arrays.logistic(log_odds)}

        return tasks.map_batches(features, score_batch, "doc_id long, score double")


def _accumulate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for batch in batches:
        points = np.column_stack(
            [
                np.ones(len(batch)),
                arrays.list_array_to_matrix(batch["statistics"], _NUM_FEATURES),
            ]
        )
        for label in (0, 1):
            class_points = points[batch["label"].to_numpy() == label]
            moments[label] += class_points.T @ class_points
    flat_indices = np.flatnonzero(moments)
    yield {"cell": flat_indices, "total": moments.flat[flat_indices]}
