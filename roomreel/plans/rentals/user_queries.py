"""Run user-supplied SQL, written for the source database's normalised schema, against the rental extracts."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from roomreel.plans.batch import run_query_file
from roomreel.plans.sql_session import SqlSession
from roomreel.sources.dataset import RENTAL_SCHEMAS, Source, read_table
from roomreel.sources.scratch import new_scratch_path

EXAMPLE_QUERIES_FILE = (
    f"file://{Path(__file__).resolve().with_name('example_queries.sql')}"
)


def rental_sql(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> SqlSession:
    """Create a SQL session with views matching the source database's schema.

    The extracts denormalise `film_category` into films and `address` into customers, and the payment feed
    contains duplicates. The views restore both tables and deduplicate payments. `category_code` is used as
    `category_id`.
    """
    tables = {name: read_table(spark, source, name) for name in RENTAL_SCHEMAS}
    normalised = {
        "category": tables["category"].withColumn("category_id", col("category_code")),
        "film_category": tables["film"].select(
            "film_id", explode("category_codes").alias("category_id")
        ),
        "customer": tables["rental_customer"].drop("city_id"),
        # Keep one city per address so that conflicting rows in the extract cannot cause join fan-out.
        "address": tables["rental_customer"]
        .groupBy("address_id")
        .agg(F.min("city_id").alias("city_id")),
        "payment": tables["payment"].distinct(),
    }
    return SqlSession(spark, tables | normalised, as_of)


def run_rental_query_file(
    spark: SparkSession,
    source: Source,
    query_file: str = EXAMPLE_QUERIES_FILE,
    output: str | None = None,
    format_name: str = "json",
) -> DataFrame:
    """Run a file of named PostgreSQL queries and export each result. Returns one status row per query."""
    output = output or new_scratch_path(spark, "exports")
    return run_query_file(
        rental_sql(spark, source), query_file, output, format_name
    ).statuses()
