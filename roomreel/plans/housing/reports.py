"""Reports on rooms and their students.

Students are pre-aggregated by room, so each room contributes one row to the join regardless of its size.
Students with a null or unknown room are excluded from the room metrics.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_if,
    desc_nulls_first,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from roomreel.functions.temporal import age_in_years
from roomreel.operators.ranking import rank_counts
from roomreel.sources.dataset import Source, read_table, read_tables
from roomreel.sources.scratch import materialize

AS_OF = date(2026, 1, 1)


def compute_room_metrics(students: DataFrame, as_of: date) -> DataFrame:
    """Compute `students_count`, `average_age`, `age_difference` and `mixed` per room `id`. Supports streaming."""
    # Min and max differ exactly when there are multiple distinct values, which avoids a distinct count.
    is_mixed = coalesce(F.min("sex") != F.max("sex"), lit(False))
    return (
        students.filter(col("room").isNotNull())
        .withColumn("age", age_in_years("birthday", as_of))
        .groupBy(col("room").alias("id"))
        .agg(
            F.count("*").alias("students_count"),
            avg("age").alias("average_age"),
            (F.max("age") - F.min("age")).cast("double").alias("age_difference"),
            is_mixed.alias("mixed"),
        )
    )


def _get_rooms_with_metrics(
    spark: SparkSession, source: Source, how: str, as_of: date = AS_OF
) -> DataFrame:
    rooms, students = read_tables(spark, source, "rooms", "students")
    return rooms.join(compute_room_metrics(students, as_of), "id", how)


def room_student_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return every room with its student count, ordered by id."""
    rooms = _get_rooms_with_metrics(spark, source, "left")
    return (
        rooms.select("id", "name", "students_count")
        .fillna({"students_count": 0})
        .orderBy("id")
    )


def rooms_lowest_average_age(
    spark: SparkSession, source: Source, as_of: date = AS_OF, count: int = 5
) -> DataFrame:
    """Return the rooms with the lowest average student age, sorting nulls last and breaking ties by id."""
    rooms = _get_rooms_with_metrics(spark, source, "left", as_of).select(
        "id", "name", "average_age"
    )
    return rooms.orderBy(asc_nulls_last("average_age"), "id").limit(count)


def rooms_largest_age_difference(
    spark: SparkSession, source: Source, as_of: date = AS_OF, count: int = 5
) -> DataFrame:
    """Return the occupied rooms with the widest age range, breaking ties by id.

    Rooms where every birthday is null sort first, matching PostgreSQL's NULLS FIRST default for descending order.
    """
    rooms = _get_rooms_with_metrics(spark, source, "inner", as_of).select(
        "id", "name", "age_difference"
    )
    return rooms.orderBy(desc_nulls_first("age_difference"), "id").limit(count)


def rooms_with_mixed_sexes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rooms whose students have more than one distinct `sex` value, using exact comparison."""
    return (
        _get_rooms_with_metrics(spark, source, "inner")
        .filter("mixed")
        .select("id", "name")
    )


def preview_rooms(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """Return up to `count` arbitrary rooms to check that the table is readable."""
    return read_table(spark, source, "rooms").select("id", "name").limit(count)


def student_ages(
    spark: SparkSession,
    source: Source,
    days: Sequence[date] = (date(2023, 2, 28), AS_OF),
) -> DataFrame:
    """Return each student's age in whole years at the start of each date in `days`."""
    ages = (
        struct(lit(day).alias("as_of"), age_in_years("birthday", day).alias("age"))
        for day in days
    )
    return read_table(spark, source, "students").select("id", inline(array(*ages)))


def room_profile(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Return occupancy, counts by sex, exact age statistics and size rank for every room.

    The median is computed from a per-room age histogram, which stays small regardless of room size.
    """
    rooms, students = read_tables(spark, source, "rooms", "students")
    count_cols = ["students_count", "male_count", "female_count"]
    age_histogram = students.groupBy(
        col("room").alias("id"), age_in_years("birthday", as_of).alias("age")
    ).agg(
        F.count("*").alias("students_count"),
        count_if(col("sex") == "M").alias("male_count"),
        count_if(col("sex") == "F").alias("female_count"),
        F.count("birthday").alias("aged"),
    )

    room_window = Window.partitionBy("id").orderBy("age")
    midpoint = (
        F.sum("aged").over(
            room_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        / 2
    )
    cumulative_count = F.sum("aged").over(room_window)
    median_candidate = when(
        midpoint.between(cumulative_count - col("aged"), cumulative_count), col("age")
    )
    room_stats = (
        age_histogram.withColumn("middle_age", median_candidate)
        .groupBy("id")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            try_divide(F.sum(col("age") * col("aged")), F.sum("aged")).alias(
                "average_age"
            ),
            avg("middle_age").alias("median_age"),
        )
    )
    profiles = materialize(rooms.join(room_stats, "id", "left").fillna(0, count_cols))
    return rank_counts(profiles, "students_count").withColumnRenamed(
        "rank", "size_rank"
    )
