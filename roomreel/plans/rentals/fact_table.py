"""Denormalised rental fact table that saves downstream reports from repeating the joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, lit

from roomreel.functions.money import money_or_zero
from roomreel.functions.temporal import microseconds_to_hours, month_of
from roomreel.operators.joins import join_skewed
from roomreel.plans.rentals.building_blocks import (
    get_customer_cities,
    get_film_categories,
    rental_duration_micros,
    payments_per_rental,
)
from roomreel.sources.dataset import Source, read_tables
from roomreel.sources.exports import check_safe_to_overwrite
from roomreel.sources.scratch import new_scratch_path


def build_rental_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per rental, enriched with film, categories, city, hours and payments where available."""
    rental, inventory, film, payment = read_tables(
        spark, source, "rental", "inventory", "film", "payment"
    )
    film_details = film.select("film_id", "title").join(
        get_film_categories(spark, source), "film_id", "left"
    )
    inventory_details = join_skewed(inventory, film_details, "film_id", "left")
    with_payments = rental.join(payments_per_rental(payment), "rental_id", "left")
    with_city = with_payments.join(
        get_customer_cities(spark, source), "customer_id", "left"
    )
    # Title is the widest column, so join it last to minimise shuffle volume.
    return with_city.join(inventory_details, "inventory_id", "left").select(
        "rental_id",
        "customer_id",
        "rental_date",
        "film_id",
        "title",
        coalesce("categories", array()).alias("categories"),
        "city",
        microseconds_to_hours(rental_duration_micros()).alias("hours"),
        coalesce("payments", lit(0)).alias("payments"),
        money_or_zero("paid").alias("paid"),
    )


def rental_fact_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the rental facts to `output`, partitioned by `rental_month`, and return the stored table.

    Uses dynamic partition overwrite: months present in `source` are replaced and all others are kept.
    """
    output = output or new_scratch_path(spark, "rental-facts")
    check_safe_to_overwrite(spark, output, "rental_month=*")
    facts = build_rental_facts(spark, source).withColumn(
        "rental_month", month_of("rental_date")
    )
    # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
    writer = facts.hint("rebalance", "rental_month").write.partitionBy("rental_month")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(output)
    return spark.read.schema(facts.schema).parquet(output).drop("rental_month")
