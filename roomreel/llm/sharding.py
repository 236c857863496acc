"""Split an ordered corpus into contiguous shards of roughly equal size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    least,
    lit,
    octet_length,
)

from roomreel.llm.corpus import unpack_row
from roomreel.llm.prefix_sums import prefix_sums


def stored_bytes() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null), plus one byte for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add each row's `size`, zero-based `shard` and zero-based `slot` within that shard to `docs`.

    Rows are sorted by `order_by`, and their cumulative size is split into equal ranges. Each row is assigned to the
    range containing its midpoint, so a shard's size differs from the mean by at most the largest row's size.
    `size` defaults to `stored_bytes()`. Every column is shuffled once, so pass only the columns you need.

    Null ids sort first. Tied and duplicate rows each get their own slot and may end up in different shards.
    A document is never split, so a very long one may leave an adjacent shard empty. Empty input gives empty output.
    The three new columns overwrite existing columns of the same name.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    sums = prefix_sums(docs, stored_bytes() if size is None else size, order_by)
    doubled_midpoint = (2 * col("before") + col("size")).cast("decimal(20,0)")
    shard_id = call_function(
        "div", doubled_midpoint * num_shards, lit(max(2 * sums.total, 1))
    )
    sharded_df = sums.rows.withColumn(
        "shard", least(shard_id, lit(num_shards - 1)).cast("int")
    )
    shard_starts = sharded_df.groupBy("shard").agg(F.min("position").alias("first"))
    with_slots_df = sharded_df.join(broadcast(shard_starts), "shard").withColumn(
        "slot", col("position") - col("first")
    )
    return unpack_row(with_slots_df, "size", "shard", "slot")


def write_shards(docs: DataFrame, folder: str, num_shards: int) -> None:
    """Write `docs` to a new `folder` as Parquet, partitioned by `shard`. Each shard is written by multiple tasks."""
    assign_shards(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(folder)
