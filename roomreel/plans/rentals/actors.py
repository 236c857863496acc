"""Actor popularity by city and analysis of the co-star graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, desc_nulls_last, lit

from roomreel.operators import graph
from roomreel.operators.joins import join_salted, join_skewed
from roomreel.operators.ranking import top_n_per_group
from roomreel.operators.set_overlap import find_overlapping_sets
from roomreel.plans.rentals.building_blocks import (
    get_customer_cities,
    count_rentals_per_film,
)
from roomreel.sources.dataset import Source, read_table, read_tables
from roomreel.sources.scratch import materialize


def _read_film_actors(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_table(spark, source, "film_actor").select("actor_id", "film_id").distinct()
    )


def _read_valid_film_actors(spark: SparkSession, source: Source) -> DataFrame:
    return _read_film_actors(spark, source).join(
        read_table(spark, source, "actor"), "actor_id", "left_semi"
    )


def top_actors_per_city(
    spark: SparkSession, source: Source, count: int = 3
) -> DataFrame:
    """Return the top `count` actors by rentals for each customer city name, breaking ties by actor id."""
    rental, inventory, film, actor = read_tables(
        spark, source, "rental", "inventory", "film", "actor"
    )
    # Pre-aggregate by city and film so the join to actors does not fan out individual rentals.
    city_film_rentals = (
        rental.join(inventory, "inventory_id")
        .join(get_customer_cities(spark, source), "customer_id")
        .groupBy("city", "film_id")
        .agg(F.count("*").alias("rentals"))
    )
    film_actors = _read_valid_film_actors(spark, source).join(
        film, "film_id", "left_semi"
    )
    film_actor_rentals = join_salted(film_actors, city_film_rentals, "film_id")
    city_actor_rentals = film_actor_rentals.groupBy("city", "actor_id").agg(
        F.sum("rentals").alias("rentals")
    )
    return (
        top_n_per_group(
            city_actor_rentals, count, by=["city"], order=[desc("rentals"), "actor_id"]
        )
        .join(actor, "actor_id")
        .select("city", "position", "actor_id", "first_name", "last_name", "rentals")
    )


def frequent_costars(
    spark: SparkSession, source: Source, min_films: int = 2
) -> DataFrame:
    """Return actor pairs who share at least `min_films` films, with the total rentals of those films."""
    weighted_films = join_skewed(
        _read_film_actors(spark, source),
        count_rentals_per_film(spark, source),
        "film_id",
        "left",
    ).select(
        col("actor_id").alias("set"),
        col("film_id").alias("item"),
        coalesce("rentals", lit(0)).alias("weight"),
    )
    pairs = find_overlapping_sets(
        materialize(weighted_films), needed=lambda _size: lit(min_films), widespread=32
    )
    return pairs.drop("size_a", "size_b").toDF(
        "actor_id_a", "actor_id_b", "shared_films", "rentals"
    )


def actor_collaboration_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each actor's connected component in the co-star graph, labelled by its lowest actor id."""
    actors = read_table(spark, source, "actor").select(col("actor_id").alias("node"))
    edges = graph.links_within_groups(
        _read_valid_film_actors(spark, source).toDF("node", "group")
    )
    return graph.label_components(actors, edges).toDF(
        "actor_id", "group_id", "group_size"
    )


def actor_degrees_of_separation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each actor's shortest co-star path length from the actor with the most films, or null if unreachable."""
    memberships = materialize(
        _read_valid_film_actors(spark, source).toDF("node", "group")
    )
    actors = read_table(spark, source, "actor").select(col("actor_id").alias("node"))
    film_counts = actors.join(memberships.groupBy("node").count(), "node", "left")
    start_node = materialize(
        film_counts.orderBy(desc_nulls_last("count"), "node").limit(1).select("node")
    )
    return actors.join(
        graph.shortest_distances(memberships, start_node), "node", "left"
    ).select(
        col("node").alias("actor_id"),
        start_node.scalar().alias("centre_id"),
        col("distance").alias("degrees"),
    )


def actor_influence(
    spark: SparkSession, source: Source, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return each credited actor's film count and PageRank score over shared films."""
    memberships = _read_film_actors(spark, source).toDF("node", "group")
    return graph.pagerank(memberships, damping, tolerance).toDF(
        "actor_id", "films", "influence"
    )
