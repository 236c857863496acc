"""Queries that run each operator with its default settings on the `documents` table in `sf_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, octet_length, sha2, size

from roomreel.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    packing,
    quality,
    sharding,
)
from roomreel.llm.corpus import in_fold, lower_ascii, read_corpus_table, select_texts
from roomreel.llm.jaccard_join import JaccardJoin
from roomreel.llm.language_model import LanguageModel
from roomreel.llm.token_store import TokenStore
from roomreel.llm.tokens import ID_DTYPE, Encoder
from roomreel.llm.toxicity.classifier import THRESHOLD as TOXICITY_THRESHOLD
from roomreel.llm.toxicity.classifier import ToxicityClassifier
from roomreel.sources import scratch

# Folds held out from training so that the classifiers and the language model can be evaluated on them.
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1

QUALITY_THRESHOLD = 0.3
SHARDS = 8
SEQUENCE_TOKENS = 4096


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for quality, predicting 1 when the score is at least 0.3."""
    scores = quality.score_quality(
        _read_documents(spark, sf_dir), read_training_labels(spark, sf_dir, "quality")
    )
    return _scores_to_predictions(scores, QUALITY_THRESHOLD)


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents, ordered by id, to eight shards of roughly equal byte size."""
    texts = select_texts(_read_documents(spark, sf_dir))
    digests = texts.select(
        "doc_id",
        sharding.stored_bytes().alias("size"),
        crc32("text").alias("text_crc32"),
    )
    return sharding.assign_shards(digests, SHARDS, col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, predicting 1 when the score is at least 0.5."""
    docs = _read_documents(spark, sf_dir)
    classifier = ToxicityClassifier.fit(
        docs, read_training_labels(spark, sf_dir, "toxic")
    )
    return _scores_to_predictions(classifier.score(docs), TOXICITY_THRESHOLD)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the tokenized documents into sequences of 4,096 tokens."""
    return build_sequence_layout(_read_documents(spark, sf_dir))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a bigram model trained on four fifths of the corpus."""
    docs = _read_documents(spark, sf_dir)
    is_held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    model = LanguageModel.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.scorer.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def texts_without_repeated_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every run of three lines or fifty words that occurred earlier in the corpus."""
    return line_dedup.delete_repeated_runs(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "text",
        "n_lines",
        "n_deleted_lines",
        size("runs").cast("long").alias("n_deleted_runs"),
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest `doc_id` in each group as kept."""
    digest = sha2(lower_ascii(col("text")), 256).alias("text_sha256")
    marked_df = exact_dedup.mark_exact_duplicates(
        select_texts(_read_documents(spark, sf_dir)),
        "largest",
        columns=["doc_id", digest],
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    leaks = decontamination.find_leaks(
        _read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links (Jaccard similarity >= 0.8 on five-word shingles)."""
    return JaccardJoin().classes(_read_documents(spark, sf_dir))


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all token ids to a store in the shared folder, and read every document back through its index."""
    folder = scratch.new_scratch_path(spark, "tokens")
    store = TokenStore.open(
        TokenStore.write(
            _read_documents(spark, sf_dir), Encoder.from_file(spark), folder
        ).folder
    )
    return store.read(store.keys(spark)).select(
        "doc_id",
        "start",
        (octet_length("ids") / ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def read_training_labels(spark: SparkSession, sf_dir: str, label_col: str) -> DataFrame:
    """Return `doc_id` and `label_col` (as `label`) for labelled documents outside the classifiers' test fold."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return labels.filter(~in_fold(CLASSIFIER_TEST_FOLD)).select(
        "doc_id", col(label_col).alias("label")
    )


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece with its position in a 4,096-token sequence, replacing its ids with a checksum."""
    pieces = packing.split_into_pieces(
        docs, Encoder.from_file(docs.sparkSession), SEQUENCE_TOKENS
    )
    return packing.assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents")


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(CLASSIFIER_TEST_FOLD).alias("held_out"), "score", predicted
    )
