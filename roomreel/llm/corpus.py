"""Corpus table loading and shared helpers for the `doc_id` and `text` columns."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from roomreel.session import configure
from roomreel.sources import files

NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `documents` (doc_id, text, ...), `labels` (doc_id, quality, toxic) or `benchmark` (item_id, text)."""
    return configure(spark).read.parquet(files.join(corpus_dir, f"{name}.parquet"))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def row_key() -> Column:
    """Build a (doc_id, text hash) key that disambiguates null or duplicate ids. Sorts by id, nulls first."""
    text_hash = xxhash64(coalesce("text", lit("")))
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text"))


def join_texts(texts: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Shuffle hash join on `key`. Avoids sorting `texts` or broadcasting `results`, which grows with the corpus."""
    return texts.join(results.hint("shuffle_hash"), "key", how)


def in_fold(fold: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, out of `NUM_FOLDS` folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping null ids, non-binary labels and ids with conflicting labels."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    label_bounds = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_bounds.filter(col("label") == col("highest")).select(
        "doc_id", col("label").cast("int")
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `result_cols`, which replace any fields of the same name.

    Operators nest the input columns in this struct to avoid name collisions with intermediate columns.
    """
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )
