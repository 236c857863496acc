"""Compute ordered running totals over a whole table without moving it to a single partition or the driver."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from roomreel.llm import arrays, tasks
from roomreel.session import get_shuffle_partitions
from roomreel.sources import scratch


@dataclass(frozen=True)
class PrefixSums:
    """`rows` has each input `row` as a struct, its `size`, zero-based `position` and exclusive prefix sum `before`."""

    rows: DataFrame
    total: int


def prefix_sums(
    df: DataFrame, size: Column, order: Sequence[Column | str]
) -> PrefixSums:
    """Range-partition and sort `df`, compute running totals per partition, and add the preceding partitions' totals.

    Nulls sort first, and a null size counts as 0. Ties in `order` are broken by a hash of the row's columns, so
    the result does not depend on the partitioning. Any number of duplicate rows can be split across
    partitions. Only the totals, one row per shuffle partition, are collected and broadcast.
    """
    spark = df.sparkSession
    hashable_cols = (
        struct("*")[name]
        for name, dtype in df.dtypes
        if not re.search("map<|variant", dtype)
    )
    keyed = df.select(
        struct("*").alias("row"),
        coalesce(size.cast("long"), lit(0)).alias("size"),
        struct(*order, xxhash64(*hashable_cols), monotonically_increasing_id()).alias(
            "order"
        ),
    )
    # Materialize the input so that sampling for the range bounds does not compute it a second time.
    unsorted = scratch.save(keyed)
    sorted_df = unsorted.rows.repartitionByRange(
        get_shuffle_partitions(spark), "order"
    ).sortWithinPartitions("order")
    with_partition_id = sorted_df.select(
        "row", "size", spark_partition_id().alias("range")
    )
    schema = StructType(
        [*with_partition_id.schema, *StructType.fromDDL("position long, before long")]
    )
    local_sums = scratch.materialize(
        tasks.map_partitions(with_partition_id, _running_totals, schema)
    )
    unsorted.discard()

    totals = local_sums.groupBy("range").agg(
        count("*").alias("rows"), F.sum("size").alias("size")
    )
    totals = totals.toArrow().sort_by("range")
    row_offsets, size_offsets = (
        arrays.lengths_to_offsets(totals[name].to_numpy()) for name in ("rows", "size")
    )
    offsets = pa.table(
        {
            "range": totals["range"],
            "rows_before": row_offsets[:-1],
            "sizes_before": size_offsets[:-1],
        }
    )
    global_sums = local_sums.join(
        broadcast(spark.createDataFrame(offsets)), "range"
    ).select(
        "row",
        "size",
        (col("position") + col("rows_before")).alias("position"),
        (col("before") + col("sizes_before")).alias("before"),
    )
    return PrefixSums(global_sums, int(size_offsets[-1]))


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    position = total = 0
    for batch in batches:
        offsets = total + arrays.lengths_to_offsets(batch["size"].to_numpy())
        input_columns = dict(zip(batch.column_names, batch.columns))
        yield input_columns | {
            "position": position + np.arange(len(batch)),
            "before": offsets[:-1],
        }
        position = position + len(batch)
        total = offsets[-1]
