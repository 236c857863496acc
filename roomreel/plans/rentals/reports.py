"""The seven standard rental reports.

Categories and cities are grouped by name, so those sharing a name are merged, and a film is counted once per
category link. Top-ranked results include all ties, and null totals rank first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
)

from roomreel.functions.money import money_sum
from roomreel.functions.temporal import microseconds_to_hours, sum_microseconds
from roomreel.operators.joins import join_skewed
from roomreel.operators.ranking import leaders, filter_top_ranks
from roomreel.plans.rentals.building_blocks import (
    get_category_links,
    get_customer_cities,
    rental_duration_micros,
    payments_per_rental,
    count_rentals_per_film,
)
from roomreel.sources.dataset import Source, read_tables


def films_per_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count film links for each category name, ordered by count descending."""
    film, category = read_tables(spark, source, "film", "category")
    link_counts = (
        film.select(explode("category_codes").alias("category_code"))
        .groupBy("category_code")
        .count()
    )
    return (
        category.join(link_counts, "category_code", "left")
        .groupBy("name")
        .agg(coalesce(F.sum("count"), lit(0)).alias("film_count"))
        .orderBy(desc("film_count"), "name")
    )


def top_actors_by_rentals(
    spark: SparkSession, source: Source, ranks: int = 10
) -> DataFrame:
    """Return the top actors by rental count. A rental counts once per `film_actor` row of its film."""
    actor, film_actor, film = read_tables(spark, source, "actor", "film_actor", "film")
    film_rentals = count_rentals_per_film(spark, source).join(
        film, "film_id", "left_semi"
    )
    actor_rentals = (
        join_skewed(film_actor, film_rentals, "film_id")
        .groupBy("actor_id")
        .agg(F.sum("rentals").alias("rentals_count"))
    )
    all_actors = actor.join(actor_rentals, "actor_id", "left").fillna(
        {"rentals_count": 0}
    )
    return filter_top_ranks(all_actors, "rentals_count", ranks).select(
        "first_name", "last_name", "rentals_count"
    )


def top_category_by_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the category with the highest revenue, using deduplicated payments and including refunds."""
    payment, rental, inventory = read_tables(
        spark, source, "payment", "rental", "inventory"
    )
    total_paid = money_sum("paid").alias("paid")
    copy_revenue = (
        payments_per_rental(payment)
        .join(rental, "rental_id")
        .groupBy("inventory_id")
        .agg(total_paid)
    )
    film_revenue = (
        copy_revenue.join(inventory, "inventory_id").groupBy("film_id").agg(total_paid)
    )
    totals = (
        get_category_links(spark, source)
        .join(film_revenue, "film_id")
        .groupBy("category_name")
        .agg(total_paid)
    )
    return leaders(totals, "paid").toDF("name", "money_spent")


def films_not_in_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return films with no copies in inventory, ordered by film ID."""
    film, inventory = read_tables(spark, source, "film", "inventory")
    stocked_films = inventory.select("film_id").distinct()
    return (
        film.join(stocked_films, "film_id", "left_anti")
        .select("film_id", "title")
        .orderBy("film_id")
    )


def top_actors_in_children_films(
    spark: SparkSession, source: Source, category_name: str = "Children", ranks: int = 3
) -> DataFrame:
    """Return the top actors by distinct film count in a category, ordered by count descending, then by name."""
    actor, film_actor = read_tables(spark, source, "actor", "film_actor")
    category_films = get_category_links(spark, source).filter(
        col("category_name") == category_name
    )
    appearances = (
        film_actor.join(category_films, "film_id", "left_semi")
        .groupBy("actor_id")
        .agg(count_distinct("film_id").alias("appearance_number"))
    )
    return (
        filter_top_ranks(
            actor.join(appearances, "actor_id"), "appearance_number", ranks
        )
        .select("actor_id", "first_name", "last_name", "appearance_number", "rank")
        .withColumnRenamed("rank", "appearance_number_rank")
        .orderBy(desc("appearance_number"), "first_name", "last_name", "actor_id")
    )


def customer_activity_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Count active (1) and inactive (0) customers for each city name, ordered by inactive count descending."""
    city, customer = read_tables(spark, source, "city", "rental_customer")
    flags = {"active_customers": 1, "inactive_customers": 0}
    city_counts = customer.groupBy("city_id").agg(
        *(count_if(col("active") == flag).alias(name) for name, flag in flags.items())
    )
    return (
        city.join(city_counts, "city_id", "left")
        .groupBy("city")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in flags))
        .orderBy(desc("inactive_customers"), "city")
    )


def top_category_by_hours_per_city(
    spark: SparkSession, source: Source, starting_with: str = "A", containing: str = "-"
) -> DataFrame:
    """Return the top category by rental hours for each city matching the prefix or substring, ordered by city."""
    rental, inventory = read_tables(spark, source, "rental", "inventory")
    city_filter = col("city").startswith(starting_with) | col("city").contains(
        containing
    )
    # Join inventory to categories first to avoid shuffling rentals by film_id.
    inventory_categories = inventory.join(get_category_links(spark, source), "film_id")
    totals = (
        rental.join(
            get_customer_cities(spark, source).filter(city_filter), "customer_id"
        )
        .select("city", "inventory_id", rental_duration_micros().alias("microseconds"))
        .join(inventory_categories, "inventory_id")
        .groupBy("city", "category_name")
        .agg(sum_microseconds("microseconds").alias("microseconds"))
    )
    return (
        leaders(totals, "microseconds", by=["city"])
        .select(
            "city",
            "category_name",
            microseconds_to_hours("microseconds").alias("category_rental_hours"),
        )
        .orderBy("city", "category_name")
    )
