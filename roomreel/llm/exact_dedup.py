"""Sort-based exact deduplication that runs entirely in the JVM.

Normalised texts are range-partitioned on sampled boundaries. Spark's external sort makes duplicates adjacent within
a partition, and each text is compared in full with the previous one, so hash collisions cannot cause false matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    lag,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from roomreel.llm.corpus import lower_ascii, unpack_row
from roomreel.llm.splitters import Splitters
from roomreel.session import get_shuffle_partitions
from roomreel.sources import scratch

KeepStrategy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_KEEP_STRATEGIES = {
    "smallest": (asc_nulls_last, F.min),
    "largest": (desc_nulls_last, F.max),
}
_SPLITTER_BYTES = 24


def mark_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser = lower_ascii,
    columns: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Mark exact duplicates, returning `columns` plus `keep_id`, `group_size` and `kept` for every row.

    Rows with equal text after `normalise` form a group. Exactly one row per group is marked `kept`: the one with
    the smallest or largest `doc_id`, which is reported as `keep_id`.

    Null text is treated as empty, and texts are compared in full. A null id is kept only if its group has no
    non-null id. Identical rows all count towards `group_size`, and at most one is kept. Empty input returns no rows.
    The three new columns replace any existing columns of the same name.
    """
    return unpack_row(
        _mark_duplicates(docs, keep, normalise, columns),
        "keep_id",
        "group_size",
        "kept",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser = lower_ascii,
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, preserving all input columns regardless of name."""
    return _mark_duplicates(docs, keep, normalise, ["*"]).filter("kept").select("row.*")


def _mark_duplicates(
    docs: DataFrame,
    keep: KeepStrategy,
    normalise: Normaliser,
    columns: Sequence[Column | str],
) -> DataFrame:
    if keep not in _KEEP_STRATEGIES:
        raise ValueError(f"keep must be one of {', '.join(_KEEP_STRATEGIES)}")
    sort_order, agg_func = _KEEP_STRATEGIES[keep]
    content = normalise(coalesce("text", lit(""))).cast("binary")
    partitioned = _partition_by_range(
        docs.select(struct(*columns).alias("row"), "doc_id", content.alias("content"))
    )

    range_window = Window.partitionBy("range").orderBy("content", sort_order("doc_id"))
    run_window = Window.partitionBy("range", "run")
    runs = scratch.materialize(
        partitioned.withColumn(
            "leads", ~lag("content").over(range_window).eqNullSafe(col("content"))
        )
        .withColumn(
            "run",
            count_if("leads").over(
                range_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("content", when(col("leads") & col("at_splitter"), col("content")))
        .withColumns(
            {
                "run_id": agg_func("doc_id").over(run_window),
                "run_size": count("*").over(run_window),
            }
        )
    )

    # A partition boundary can split a group into runs. Merge them by comparing their first rows (two per boundary).
    group_window = Window.partitionBy("content")
    merged_runs = runs.filter(col("content").isNotNull()).select(
        "range",
        "run",
        agg_func("run_id").over(group_window).alias("keep_id"),
        F.sum("run_size").over(group_window).alias("group_size"),
    )
    return (
        runs.join(broadcast(merged_runs), ["range", "run"], "left")
        .withColumns(
            {
                "keep_id": coalesce("keep_id", "run_id"),
                "group_size": coalesce("group_size", "run_size"),
            }
        )
        .withColumn("kept", col("leads") & col("doc_id").eqNullSafe(col("keep_id")))
    )


def _partition_by_range(df: DataFrame) -> DataFrame:
    """Repartition to one partition per `range`, setting `at_splitter` on rows that may have duplicates in another.

    The partition key has a bounded size regardless of text length. It combines a text prefix, a hash of the full
    text (avoids skew from common prefixes) and a hash of the id (salts large duplicate groups).
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    prefix = F.hex(substring("content", 1, _SPLITTER_BYTES))
    keyed = df.withColumn(
        "text_key", concat(prefix, lit(" "), F.hex(xxhash64("content")), lit(" "))
    )
    keyed = keyed.withColumn("key", concat("text_key", F.hex(xxhash64("doc_id"))))

    splitters = Splitters.sample(keyed, "key", num_partitions)

    def matches_lower_bound(range_id: Column) -> Column:
        return splitters.lowest_key(range_id).startswith(col("text_key"))

    return (
        keyed.withColumn("range", splitters.range_of("key"))
        .withColumn(
            "at_splitter",
            matches_lower_bound(col("range")) | matches_lower_bound(col("range") + 1),
        )
        .drop("key", "text_key")
        .repartitionById(num_partitions, "range")
    )
