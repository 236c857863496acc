"""Customer segmentation by film category preference."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_arrays,
    map_from_entries,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import StructType

from roomreel.operators.joins import join_skewed
from roomreel.sources import scratch
from roomreel.sources.dataset import Source, read_tables
from roomreel.sources.tables import empty, publish


def segment_customers_by_taste(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    segments: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return each renting customer's `votes`, k-means `segment`, and `distance` from the segment centroid.

    A rental counts as one vote for each known category code of its film. A customer's feature vector is their
    share of votes per code. Each segment's size and centroid are written to a table at `output`.
    """
    rental, inventory, film, category = read_tables(
        spark, source, "rental", "inventory", "film", "category"
    )
    dimension = (row_number().over(Window.orderBy("category_code")) - 1).alias(
        "dimension"
    )
    codes = scratch.save(
        category.select("category_code", dimension), count=F.count("*")
    )
    features = scratch.save(
        _build_preference_features(rental, inventory.join(film, "film_id"), codes),
        customers=F.count("*"),
    )
    if not features.measures["customers"]:
        return empty(
            spark, "customer_id bigint, votes bigint, segment int, distance double"
        )
    vector_schema = StructType.fromDDL("customer_id bigint, votes bigint").add(
        "features", VectorUDT()
    )
    training_df = spark.read.schema(vector_schema).parquet(features.folder)
    k_means = KMeans(
        k=segments, seed=seed, maxIter=50, tol=0.002, predictionCol="segment"
    )
    vector = unwrap_udt("features")
    shares = map_from_arrays(vector["indices"], vector["values"]).alias("shares")
    clustered = k_means.fit(training_df).transform(training_df)
    assignments = scratch.materialize(
        clustered.select("customer_id", "votes", "segment", shares)
    )

    sizes = assignments.groupBy("segment").agg(F.count("*").alias("customers"))
    exploded = assignments.select(
        "customer_id", "votes", "segment", explode("shares").alias("dimension", "share")
    )
    totals = exploded.groupBy("segment", "dimension").agg(F.sum("share").alias("total"))
    centroids = scratch.materialize(
        totals.join(sizes, "segment")
        .withColumn("mean", col("total") / col("customers"))
        .withColumn(
            "squared_length",
            F.sum(col("mean") ** 2).over(Window.partitionBy("segment")),
        )
    )
    centroid_map = map_from_entries(
        sort_array(collect_list(struct("category_code", "mean")))
    ).alias("mean_taste")
    summary = (
        centroids.join(codes.rows, "dimension")
        .groupBy("segment", "customers")
        .agg(centroid_map)
    )
    publish(summary, output or scratch.new_scratch_path(spark, "segments"))

    # Categories a customer never rented contribute their squared mean to the squared distance. Round the
    # difference so that the square root does not amplify its floating-point error.
    unrented_sq_distance = greatest(
        F.max("squared_length") - F.sum(col("mean") ** 2), lit(0.0)
    )
    distance = sqrt(
        F.sum((col("share") - col("mean")) ** 2) + F.round(unrented_sq_distance, 15)
    )
    with_centroids = exploded.join(centroids, ["segment", "dimension"])
    return with_centroids.groupBy("customer_id", "votes", "segment").agg(
        distance.alias("distance")
    )


def _build_preference_features(
    rental: DataFrame, film_inventory: DataFrame, codes: scratch.SavedResult
) -> DataFrame:
    """Return `customer_id`, `votes` and `features`, the category shares in MLlib's sparse vector storage format."""
    exploded = film_inventory.select(
        "inventory_id", explode(array_distinct("category_codes")).alias("category_code")
    )
    dimensions = exploded.join(codes.rows, "category_code").select(
        "inventory_id", "dimension"
    )
    category_counts = sort_array(collect_list(struct("dimension", "count")))
    vector = struct(
        lit(0).cast("byte").alias("type"),
        lit(codes.measures["count"]).alias("size"),
        col("per_code.dimension").alias("indices"),
        transform("per_code.count", lambda count: count / col("votes")).alias("values"),
    )
    return (
        join_skewed(rental, dimensions, "inventory_id")
        .groupBy("customer_id", "dimension")
        .count()
        .groupBy("customer_id")
        .agg(F.sum("count").alias("votes"), category_counts.alias("per_code"))
        .select("customer_id", "votes", vector.alias("features"))
    )
