"""Transformations shared by the rental reports.

The extracts were taken at different times, so any foreign key may be orphaned. Facts are
pre-aggregated by their foreign key before a join wherever the report allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, sequence, sort_array

from roomreel.functions.money import money_sum
from roomreel.functions.temporal import microseconds_between
from roomreel.operators.joins import join_skewed
from roomreel.sources.dataset import Source, read_tables


def rental_duration_micros() -> Column:
    """Return the signed rental duration in microseconds, or null for open rentals."""
    return microseconds_between("rental_date", "return_date")


def get_category_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return `film_id`, `category_code` and `category_name` for each film's known codes, keeping duplicates."""
    film, category = read_tables(spark, source, "film", "category")
    film_codes = film.select(
        "film_id", explode("category_codes").alias("category_code")
    )
    return film_codes.join(
        category.select("category_code", col("name").alias("category_name")),
        "category_code",
    )


def get_film_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return `film_id` and `categories` (sorted, distinct names) for films with at least one known category."""
    category_names = sort_array(collect_set("category_name"))
    return (
        get_category_links(spark, source)
        .groupBy("film_id")
        .agg(category_names.alias("categories"))
    )


def get_inventory_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return `inventory_id` and `categories` for inventory items whose film has at least one known category."""
    (inventory,) = read_tables(spark, source, "inventory")
    return join_skewed(inventory, get_film_categories(spark, source), "film_id").select(
        "inventory_id", "categories"
    )


def explode_by_category(facts: DataFrame, source: Source) -> DataFrame:
    """Join `facts` to film categories on `inventory_id` and explode to one row per fact and `category_name`."""
    with_categories = join_skewed(
        facts, get_inventory_categories(facts.sparkSession, source), "inventory_id"
    )
    return with_categories.withColumn("category_name", explode("categories")).drop(
        "categories"
    )


def get_customer_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Return `customer_id` and `city` name for customers with a matching city."""
    customer, city = read_tables(spark, source, "rental_customer", "city")
    return customer.join(city, "city_id").select("customer_id", "city")


def deduplicate_payments(payment: DataFrame, *columns: str) -> DataFrame:
    """Return `payment_id` and `columns` with one row per payment. Duplicates in the feed are exact copies."""
    return payment.select("payment_id", *columns).distinct()


def payments_per_rental(payment: DataFrame) -> DataFrame:
    """Return the `payments` count and `paid` total per `rental_id`. `paid` is null if all amounts are null."""
    return (
        deduplicate_payments(
            payment.filter(col("rental_id").isNotNull()), "rental_id", "amount"
        )
        .groupBy("rental_id")
        .agg(count("*").alias("payments"), money_sum("amount").alias("paid"))
    )


def count_rentals_per_film(spark: SparkSession, source: Source) -> DataFrame:
    """Count `rentals` per `film_id` in the inventory, omitting films with no rentals."""
    rental, inventory = read_tables(spark, source, "rental", "inventory")
    rental_counts = rental.groupBy("inventory_id").agg(count("*").alias("rentals"))
    return (
        rental_counts.join(inventory, "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("rentals").alias("rentals"))
    )


def build_category_calendar(
    spark: SparkSession, source: Source, start_date: Column, end_date: Column
) -> DataFrame:
    """Build a date spine with one row per `category_name` and `calendar_day` in the inclusive date range."""
    (category,) = read_tables(spark, source, "category")
    category_names = category.select(col("name").alias("category_name")).distinct()
    return category_names.withColumn(
        "calendar_day", explode(sequence(start_date, end_date))
    )
