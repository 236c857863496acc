"""Fuzzy matching of strings within edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    right,
    sequence,
    shiftright,
    substr,
    when,
    xxhash64,
)

from roomreel.operators.graph import links_within_groups
from roomreel.operators.joins import join_skewed
from roomreel.session import get_shuffle_partitions
from roomreel.sources.scratch import materialize


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) connecting rows in the same `block` whose non-empty `text` is within edit distance 1.

    Rows are identified by `node`. An edit inserts, deletes or substitutes one code point. Each text is expanded
    into one deletion variant per position. Texts with the same variant at the same position differ by a
    substitution, and a variant equal to a full text indicates a deletion. Both are found by equality, and matches
    are linked only to their minimum node, so the cost is linear in the block size. The edges form the same
    connected components as all matching pairs would.
    """
    texts = materialize(_filter_match_candidates(texts.select("node", "block", "text")))
    distinct_texts = texts.groupBy("block", "text").agg(F.min("node").alias("node"))
    deleted_pos = col("gap")
    # Position 0 leaves the text unchanged.
    variants = (
        distinct_texts.repartition(get_shuffle_partitions(texts.sparkSession), "node")
        .withColumn("gap", explode(sequence(lit(0), F.length("text"))))
        .withColumn(
            "text",
            concat(left("text", deleted_pos - 1), substr("text", deleted_pos + 1)),
        )
    )
    # Texts are distinct, so a window partition has at most one row per position and character, regardless of block size.
    window = Window.partitionBy("block", "text").orderBy("gap")
    deletion_match = F.min(when(deleted_pos == 0, col("node"))).over(window)
    substitution_match = F.min("node").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    edit_edges = variants.select(
        col("node").alias("a"), coalesce(deletion_match, substitution_match).alias("b")
    )
    return links_within_groups(texts).unionByName(edit_edges)


def _filter_match_candidates(texts: DataFrame) -> DataFrame:
    """Prefilter to the few rows that could have a match.

    A single edit leaves either the first or the second half of the shorter text unchanged. Halves are compared
    by hash; a collision only retains an extra candidate.
    """

    def hash_halves(length: Column) -> list[Column]:
        mid = shiftright(length, 1)
        return [
            xxhash64("block", length, half)
            for half in (left("text", mid), right("text", length - mid))
        ]

    length = F.length("text")
    hashed = texts.withColumn(
        "half",
        explode(array_distinct(array(*hash_halves(length), *hash_halves(length - 1)))),
    )
    shared_hashes = hashed.groupBy("half").count().filter(col("count") > 1)
    return (
        join_skewed(hashed, shared_hashes, "half", "left_semi").drop("half").distinct()
    )
