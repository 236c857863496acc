"""Running aggregates within ordered groups of any size.

A window function processes each group in a single task. Here, oversized groups are range-partitioned into
slices by their sort order. The window runs on each slice separately, and its result is combined with the
aggregate of the preceding slices. The partition count scales with the row count to keep rows per task bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
)

from roomreel.operators.joins import join_skewed
from roomreel.session import get_shuffle_partitions, compute_partition_count
from roomreel.sources import scratch

# Spark config key for the row count above which a group is sliced.
SLICE_ROWS_SETTING = "spark.roomreel.sliceRows"
_DEFAULT_SLICE_ROWS = 100_000
# Slices are hash-partitioned across tasks, which balances the load only if there are more slices than tasks.
_SLICES_PER_TASK = 2

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order`, which must be unique within a group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    has_large_groups: bool
    tasks: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Compute the group sizes of `df` and slice the large groups. Null is treated as a regular key value."""
        spark = df.sparkSession
        slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))
        observation = Observation()
        sizes = (
            df.groupBy(*keys)
            .agg(count("*").alias("_rows"))
            .observe(observation, F.sum("_rows").alias("rows"))
        )
        large_groups = scratch.save(
            sizes.filter(col("_rows") > slice_rows), rows_in_all=F.sum("_rows")
        )
        large_row_count = large_groups.measures["rows_in_all"]
        num_partitions = compute_partition_count(spark, observation.get["rows"] or 0)
        if not large_row_count:
            unsliced = repartition_if_needed(df, num_partitions, *keys).withColumn(
                _SLICE, lit(0)
            )
            return cls(
                unsliced, keys, order, has_large_groups=False, tasks=num_partitions
            )

        def join_large_groups(how: str) -> DataFrame:
            return join_skewed(
                df, large_groups.rows.select(*keys), keys, how, nulls_match=True
            )

        # Range boundaries are sampled, so materialize the slices to give every consumer the same slice IDs.
        num_slices = min(
            large_row_count // slice_rows + 1, _SLICES_PER_TASK * num_partitions
        )
        range_partitioned = join_large_groups("left_semi").repartitionByRange(
            num_slices, *keys, *order
        )
        slices = scratch.materialize(
            range_partitioned.withColumn(_SLICE, spark_partition_id())
        )
        unsliced = join_large_groups("left_anti").withColumn(_SLICE, lit(-1))
        sliced = repartition_if_needed(
            unsliced.unionByName(slices), num_partitions, *keys, _SLICE
        )
        return cls(sliced, keys, order, has_large_groups=True, tasks=num_partitions)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def with_column(self, name: str, value: Column) -> OrderedGroups:
        return replace(self, sliced=self.sliced.withColumn(name, value))

    def with_sum_before(self, name: str, value: Column) -> OrderedGroups:
        """Add the running sum of `value` over the group's preceding rows (0 for the first row)."""
        summed = self._with_aggregate_before(
            name, value, F.sum, lambda a, b: coalesce(a + b, a, b)
        )
        return summed.with_column(name, coalesce(name, lit(0)))

    def with_max_before(self, name: str, value: Column) -> OrderedGroups:
        """Add the running maximum of `value` over the group's preceding rows (null for the first row)."""
        return self._with_aggregate_before(name, value, F.max, greatest)

    def with_row_number(self, name: str) -> OrderedGroups:
        """Add a 1-based, 64-bit row number within each group."""
        return self.with_sum_before(name, lit(1)).with_column(name, col(name) + 1)

    def _with_aggregate_before(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        row_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        df = self.sliced.withColumn(
            name, aggregate(value).over(_preceding_rows(row_window))
        )
        if not self.has_large_groups:
            return replace(self, sliced=df)

        slice_window = _preceding_rows(Window.partitionBy(*self.keys).orderBy(_SLICE))
        prefix_aggregates = (
            self.sliced.filter(col(_SLICE) >= 0)
            .groupBy(*self.keys, _SLICE)
            .agg(aggregate(value).alias("_carried"))
            .withColumn("_carried", aggregate(col("_carried")).over(slice_window))
        )
        # There is only one prefix aggregate per slice of a large group, so broadcast them to avoid shuffling the data.
        df = join_skewed(
            df,
            broadcast(prefix_aggregates),
            [*self.keys, _SLICE],
            "left",
            nulls_match=True,
        )
        return replace(
            self,
            sliced=df.withColumn(name, combine(col(name), col("_carried"))).drop(
                "_carried"
            ),
        )


def repartition_if_needed(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition by `keys` into `num_partitions` if that exceeds the session's shuffle partition count."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > get_shuffle_partitions(df.sparkSession)
        else df
    )


def _preceding_rows(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)
