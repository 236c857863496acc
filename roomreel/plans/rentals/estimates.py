"""Rental metrics computed from compact summaries: approximate distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from roomreel.functions.temporal import microseconds_to_hours, month_of
from roomreel.plans.rentals.building_blocks import (
    rental_duration_micros,
    explode_by_category,
)
from roomreel.sources import scratch
from roomreel.sources.dataset import Source, read_table, read_tables
from roomreel.sources.tables import publish

# HyperLogLog with 2^14 registers takes about 8 kB and has a standard error of 0.8%.
_SKETCH_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def approx_renters_per_category(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return rental counts and approximate distinct renters per category, by month ('YYYY-MM') and overall ('all').

    One HyperLogLog sketch per category and month is stored at `output`. Sketches can be merged over any
    range of months without rescanning the rentals, as is done for the 'all' rows.
    """
    monthly_sketches = (
        explode_by_category(read_table(spark, source, "rental"), source)
        .groupBy("category_name", month_of("rental_date").alias("month"))
        .agg(
            count("*").alias("rentals"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    monthly_sketches = publish(
        monthly_sketches, output or scratch.new_scratch_path(spark, "renter-sketches")
    )
    return (
        monthly_sketches.withColumn(
            "period", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
        .groupBy("category_name", "period")
        .agg(
            F.sum("rentals").alias("rentals"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("renters"),
        )
    )


def approx_rental_hours_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Count returned rentals per category and estimate their p50, p90 and p99 duration in hours."""
    returned = read_table(spark, source, "rental").filter(
        col("return_date").isNotNull()
    )
    quantiles = percentile_approx(
        "hours", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        explode_by_category(
            returned.select(
                "inventory_id",
                microseconds_to_hours(rental_duration_micros()).alias("hours"),
            ),
            source,
        )
        .groupBy("category_name")
        .agg(
            count("*").alias("returned"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_heavy_renters_and_films(
    spark: SparkSession, source: Source, one_in: int = 500
) -> DataFrame:
    """Return the customers and films that account for at least one in `one_in` rentals with matching inventory.

    Counts are exact. No sketch is needed because partial aggregation reduces each heavy hitter
    to one row per task.
    """
    rental, inventory = read_tables(spark, source, "rental", "inventory")
    ids = (
        rental.join(inventory, "inventory_id")
        .select("customer_id", "film_id")
        .toDF("customer", "film")
    )
    counts = scratch.save(
        ids.unpivot([], ["customer", "film"], "kind", "id")
        .groupBy("kind", "id")
        .agg(count("*").alias("rentals")),
        total=F.sum(when(col("kind") == "film", col("rentals"))),
    )
    total_rentals = lit(counts.measures["total"]).cast("bigint")
    return counts.rows.filter(col("rentals") * one_in >= total_rentals).withColumn(
        "total", total_rentals
    )
