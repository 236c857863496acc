"""Per-key time interval operators: coverage, overlap detection and sessionization.

An interval is a row with `start` and `end` timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    greatest,
    hour,
    least,
    lit,
    minute,
    timestamp_add,
    when,
)

from roomreel.functions.temporal import day_of, microseconds_between, sum_microseconds
from roomreel.operators.joins import join_skewed, disable_broadcast
from roomreel.operators.ordered import OrderedGroups, repartition_if_needed
from roomreel.operators.ranges import explode_range
from roomreel.sources.scratch import materialize


def covered_time(intervals: DataFrame, key: str, unique_id: str) -> DataFrame:
    """Return the total `microseconds` covered by the union of each key's intervals."""
    non_empty = intervals.filter(col("end") > col("start"))
    sweep = OrderedGroups.of(non_empty, [key], ["start", unique_id]).with_max_before(
        "covered_to", col("end")
    )
    newly_covered = greatest(
        microseconds_between(greatest("start", "covered_to"), "end"), lit(0)
    )
    return sweep.rows.groupBy(key).agg(
        sum_microseconds(newly_covered).alias("microseconds")
    )


def overlapping_pairs(intervals: DataFrame, key: str, unique_id: str) -> DataFrame:
    """Return each key's interval pairs with a positive overlap: key, `id_a` < `id_b` and `microseconds`.

    A sweep line numbers the intervals by start time. Those that start during interval n are numbered from
    n + 1 to the count of starts before n's end, and are fetched by an equi-join on that number. No other pairs
    are generated, so the cost scales with the output size rather than quadratically with a key's intervals.
    """
    non_empty = intervals.filter(col("end") > col("start"))
    events = non_empty.withColumn("opens", explode(lit([1, 0]))).withColumn(
        "at", when(col("opens") == 1, col("start")).otherwise(col("end"))
    )
    events = events.select(key, unique_id, "at", "opens")
    # Ends sort before starts at the same timestamp, so adjacent intervals do not count as overlapping.
    sweep = (
        OrderedGroups.of(events, [key], ["at", "opens", unique_id])
        .with_sum_before("starts", col("opens"))
        .with_sum_before("running", col("opens") * 2 - 1)
    )
    # An interval's start and end events are already in the same partition unless its group was sliced.
    colocated = (
        repartition_if_needed(sweep.rows, sweep.tasks, key, unique_id)
        if sweep.has_large_groups
        else sweep.rows
    )
    numbered = colocated.groupBy(key, unique_id).agg(
        F.min("at").alias("start"),
        F.max("at").alias("end"),
        (F.min("starts") + 1).alias("number"),
        F.max("starts").alias("last_partner"),
        F.max(col("running") * col("opens")).alias("running_at_start"),
    )
    numbered = materialize(
        numbered.filter(
            (col("last_partner") > col("number")) | (col("running_at_start") > 0)
        )
    )

    earlier = explode_range(
        numbered, "partner", col("number") + 1, col("last_partner")
    ).select(
        key,
        col("partner").alias("number"),
        col(unique_id).alias("other_id"),
        col("end").alias("other_end"),
    )
    return join_skewed(disable_broadcast(earlier), numbered, [key, "number"]).select(
        key,
        least(unique_id, "other_id").alias("id_a"),
        greatest(unique_id, "other_id").alias("id_b"),
        microseconds_between("start", least("end", "other_end")).alias("microseconds"),
    )


def sessionize(intervals: DataFrame, key: str, gap_minutes: int) -> DataFrame:
    """Merge each key's intervals that are at most `gap_minutes` apart into sessions, summing their `events` column.

    Intervals that start in the same `gap_minutes`-wide time bucket always merge, so they are pre-aggregated.
    The window then processes at most one row per key and time bucket, even for hot keys.
    """
    aggregations = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("events").alias("events"),
    ]
    buckets = intervals.groupBy(key, *_time_bucket("start", gap_minutes)).agg(
        *aggregations
    )

    window = Window.partitionBy(key).orderBy("start")
    latest_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = col("start") > timestamp_add(
        "MINUTE", lit(gap_minutes), latest_end
    )
    return (
        buckets.withColumn("_opens", is_new_session)
        .withColumn(
            "_session",
            count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(key, "_session")
        .agg(*aggregations)
        .drop("_session")
    )


def _time_bucket(timestamp_col: str, minutes: int) -> list[Column]:
    minute_of_day = hour(timestamp_col) * 60 + minute(timestamp_col)
    return [
        day_of(timestamp_col).alias("_day"),
        floor(minute_of_day / minutes).alias("_slot"),
    ]
