"""Inventory reports: idle copies, open and overlapping rentals, and utilisation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from roomreel.functions.temporal import (
    microseconds_to_hours,
    ceil_to_date,
    timestamp_literal,
)
from roomreel.operators.intervals import covered_time, overlapping_pairs
from roomreel.plans.rentals.building_blocks import (
    build_category_calendar,
    explode_by_category,
)
from roomreel.sources.dataset import Source, read_table, read_tables


def idle_copies(
    spark: SparkSession, source: Source, since: date = date(2025, 7, 1)
) -> DataFrame:
    """Return copies with no open rental that were last rented before `since` or never rented."""
    inventory, rental, film = read_tables(spark, source, "inventory", "rental", "film")
    rental_stats = rental.groupBy("inventory_id").agg(
        count("*").alias("rentals"),
        F.max("rental_date").alias("last_rented"),
        bool_or(col("return_date").isNull()).alias("is_out"),
    )
    return (
        inventory.join(rental_stats, "inventory_id", "left")
        .filter(
            col("rentals").isNull()
            | (~col("is_out") & (col("last_rented") < timestamp_literal(since)))
        )
        .join(film, "film_id", "left")
        .select("inventory_id", "film_id", "title", "rentals", "last_rented")
        .fillna({"rentals": 0})
    )


def overlapping_rentals(
    spark: SparkSession, source: Source, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Return pairs of overlapping rentals of the same copy. Open rentals are treated as ending at `as_of`."""
    intervals = read_table(spark, source, "rental").select(
        "rental_id",
        "inventory_id",
        col("rental_date").alias("start"),
        coalesce("return_date", timestamp_literal(as_of)).alias("end"),
    )
    return overlapping_pairs(intervals, "inventory_id", "rental_id").select(
        col("id_a").alias("rental_id_a"),
        col("id_b").alias("rental_id_b"),
        "inventory_id",
        microseconds_to_hours("microseconds").alias("overlap_hours"),
    )


def daily_open_rentals(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Count open rentals per category name at the start of each day.

    The count is a running sum of deltas: +1 at the rental time and -1 at the return time, both rounded up to
    midnight. Each rental therefore needs only two rows per category, regardless of its duration.
    """
    rental = read_table(spark, source, "rental")
    valid_rentals = rental.filter(
        col("rental_date") <= timestamp_literal(last_day)
    ).filter(col("return_date").isNull() | (col("return_date") > col("rental_date")))
    events = (
        struct(ceil_to_date(timestamp_col).alias("day"), lit(delta).alias("change"))
        for timestamp_col, delta in (("rental_date", 1), ("return_date", -1))
    )
    daily_deltas = (
        explode_by_category(valid_rentals, source)
        .select("category_name", inline(array(*events)))
        .filter(col("day") <= last_day)
        .groupBy("category_name", greatest("day", lit(first_day)).alias("calendar_day"))
        .agg(F.sum("change").alias("change"))
    )
    open_count = F.sum(coalesce("change", lit(0))).over(
        Window.partitionBy("category_name").orderBy("calendar_day")
    )
    return (
        build_category_calendar(spark, source, lit(first_day), lit(last_day))
        .join(daily_deltas, ["category_name", "calendar_day"], "left")
        .select("category_name", "calendar_day", open_count.alias("open_rentals"))
    )


def film_stock_utilisation(
    spark: SparkSession, source: Source, year: int = 2025
) -> DataFrame:
    """Compute rented hours and utilisation per film for `year`, counting overlapping time on a copy only once."""
    inventory, rental = read_tables(spark, source, "inventory", "rental")
    year_start = date(year, 1, 1)
    year_end = date(year + 1, 1, 1)
    intervals = (
        rental.filter(col("rental_date") < timestamp_literal(year_end))
        .filter(
            col("return_date").isNull()
            | (col("return_date") > timestamp_literal(year_start))
        )
        .select(
            "rental_id",
            "inventory_id",
            greatest("rental_date", timestamp_literal(year_start)).alias("start"),
            least("return_date", timestamp_literal(year_end)).alias("end"),
        )
    )
    return (
        inventory.join(
            covered_time(intervals, "inventory_id", "rental_id"), "inventory_id", "left"
        )
        .groupBy("film_id")
        .agg(
            count("*").alias("copies"),
            microseconds_to_hours(coalesce(F.sum("microseconds"), lit(0))).alias(
                "busy_hours"
            ),
        )
        .withColumn(
            "utilisation",
            col("busy_hours") / (col("copies") * (year_end - year_start).days * 24),
        )
    )
