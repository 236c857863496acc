"""Film performance and similarity reports."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    try_divide,
)

from roomreel.functions.money import money_or_zero, money_sum
from roomreel.functions.temporal import microseconds_to_hours, sum_microseconds
from roomreel.operators.ranking import filter_top_ranks
from roomreel.operators.set_overlap import find_overlapping_sets
from roomreel.plans.rentals.building_blocks import (
    get_film_categories,
    rental_duration_micros,
    payments_per_rental,
    count_rentals_per_film,
)
from roomreel.sources.dataset import Source, read_table, read_tables
from roomreel.sources.scratch import materialize


def top_films_per_category(
    spark: SparkSession, source: Source, ranks: int = 3
) -> DataFrame:
    """Return the most rented films for each category name, including ties."""
    film = read_table(spark, source, "film")
    film_rentals = materialize(
        count_rentals_per_film(spark, source).join(
            get_film_categories(spark, source), "film_id"
        )
    )
    films_by_category = film_rentals.withColumn("category_name", explode("categories"))
    return (
        filter_top_ranks(films_by_category, "rentals", ranks, by=["category_name"])
        .join(film, "film_id")
        .select(
            "category_name",
            "film_id",
            "title",
            "rentals",
            col("rank").alias("film_rank"),
        )
    )


def film_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each film's copy, rental and distinct renter counts, average duration, revenue and last rental date."""
    film, inventory, rental, payment = read_tables(
        spark, source, "film", "inventory", "rental", "payment"
    )
    copy_counts = inventory.groupBy("film_id").agg(count("*").alias("copies"))
    total_hours = microseconds_to_hours(sum_microseconds(rental_duration_micros()))
    rental_stats = (
        rental.join(payments_per_rental(payment), "rental_id", "left")
        .join(inventory, "inventory_id")
        .groupBy("film_id")
        .agg(
            count("*").alias("rentals"),
            count_distinct("customer_id").alias("renters"),
            try_divide(total_hours, count("return_date")).alias("average_hours"),
            money_sum("paid").alias("revenue"),
            F.max("rental_date").alias("last_rented"),
        )
    )
    return (
        film.select("film_id", "title")
        .join(copy_counts, "film_id", "left")
        .join(rental_stats, "film_id", "left")
        .fillna(0, ["copies", "rentals", "renters"])
        .withColumn("revenue", money_or_zero("revenue"))
    )


def co_rented_films(
    spark: SparkSession, source: Source, min_customers: int = 5
) -> DataFrame:
    """Return film pairs with at least `min_customers` customers in common.

    `lift` is the ratio of observed shared customers to the number expected if the films were rented independently.
    """
    rental, inventory = read_tables(spark, source, "rental", "inventory")
    film_customers = materialize(
        rental.join(inventory, "inventory_id")
        .select(col("film_id").alias("set"), col("customer_id").alias("item"))
        .distinct()
    )
    customer_count = film_customers.select(count_distinct("item")).scalar()
    return find_overlapping_sets(
        film_customers, needed=lambda _size: lit(min_customers)
    ).select(
        col("set_a").alias("film_id_a"),
        col("set_b").alias("film_id_b"),
        col("shared").alias("shared_customers"),
        (
            col("shared").cast("double")
            * customer_count
            / (col("size_a").cast("double") * col("size_b"))
        ).alias("lift"),
    )


def similar_films_by_cast(
    spark: SparkSession,
    source: Source,
    min_actors: int = 3,
    min_similarity: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Return all film pairs whose casts meet both the `min_actors` overlap and `min_similarity` Jaccard thresholds."""

    def get_min_overlap(size: Column) -> Column:
        return ceil(size * min_similarity.numerator / min_similarity.denominator)

    film_actor = read_table(spark, source, "film_actor")
    film_casts = film_actor.select(
        col("film_id").alias("set"), col("actor_id").alias("item")
    ).distinct()
    pairs = find_overlapping_sets(
        film_casts,
        needed=lambda size: greatest(get_min_overlap(size), lit(min_actors)),
        widespread=32,
    )
    union_size = col("size_a") + col("size_b") - col("shared")
    return pairs.filter(col("shared") >= get_min_overlap(union_size)).select(
        col("set_a").alias("film_id_a"),
        col("set_b").alias("film_id_b"),
        col("shared").alias("shared_actors"),
        (col("shared") / union_size).alias("similarity"),
    )
