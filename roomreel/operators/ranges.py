"""Explode integer ranges of any length into one row per value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from roomreel.session import get_shuffle_partitions

_CHUNK_SIZE = 10_000


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row's inclusive range from `first` to `last` into `output_col`, dropping rows with an empty range.

    Ranges are split into chunks and repartitioned before they are exploded, so a very long range causes
    neither an oversized array nor a straggler task.
    """
    bounded = df.withColumns({"_first": first, "_last": last}).filter(
        col("_first") <= col("_last")
    )
    chunks = bounded.withColumn(
        "_first", explode(sequence("_first", "_last", lit(_CHUNK_SIZE)))
    )
    chunk_values = sequence(
        "_first", least(col("_first") + (_CHUNK_SIZE - 1), col("_last"))
    )
    repartitioned = chunks.repartition(get_shuffle_partitions(df.sparkSession))
    return repartitioned.withColumn(output_col, explode(chunk_values)).drop(
        "_first", "_last"
    )
