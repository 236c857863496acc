"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the directory containing `labels` and
`benchmark`. The four filter stages return a subset of their input rows and preserve all columns, regardless of name.
All stages treat null text as empty, process long text without truncation and return an empty result for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roomreel.llm.corpus import read_corpus_table
from roomreel.llm.decontamination import decontaminate
from roomreel.llm.exact_dedup import drop_exact_duplicates
from roomreel.llm.jaccard_join import JaccardJoin
from roomreel.llm.queries import build_sequence_layout, read_training_labels
from roomreel.llm.toxicity.classifier import ToxicityClassifier
from roomreel.session import build_session
from roomreel.sources import files, scratch


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Each row is scored on its text, regardless of its id."""
    return ToxicityClassifier.fit(
        docs, read_training_labels(spark, sf_dir, "toxic")
    ).drop_toxic(docs)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep the row with the largest id (nulls last)."""
    return drop_exact_duplicates(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls first) in each connected component of near-duplicates."""
    return JaccardJoin().deduplicate(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Each row is checked on its own text."""
    return decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), remove="documents"
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates and rows with null ids, into 4,096-token sequences."""
    return build_sequence_layout(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in shared scratch storage for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_result = None
    for _, stage in STAGES:
        result = scratch.save_result(spark, partial(stage, spark, docs, sf_dir))
        if previous_result:
            previous_result.discard()
        docs, previous_result = result.rows, result
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like `run`, but checkpoint each stage to `<output>/<stage>` and skip stages that already have a checkpoint."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_dir = files.join(output, name)
        if not files.exists(spark, checkpoint_dir):
            with scratch.cleared_afterwards(spark), scratch.staging_folder(
                spark, beside=checkpoint_dir
            ) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir)
                files.move(spark, staging_dir, checkpoint_dir)
        docs = spark.read.parquet(checkpoint_dir)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder that holds documents, labels and benchmark as Parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    parsed = parser.parse_args()
    run_with_checkpoints(build_session("corpus pipeline"), parsed.input, parsed.output)
