"""Customer rental summaries, cohort retention and referentially consistent sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    months_between,
    xxhash64,
)

from roomreel.functions.money import money_or_zero, money_sum
from roomreel.functions.temporal import month_of
from roomreel.operators.joins import join_skewed
from roomreel.operators.ordered import OrderedGroups
from roomreel.operators.ranking import top_n_per_group
from roomreel.plans.rentals.building_blocks import (
    payments_per_rental,
    explode_by_category,
)
from roomreel.sources import files
from roomreel.sources.dataset import Source, read_table, read_tables
from roomreel.sources.scratch import new_scratch_path


def customer_rental_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each customer's rentals, spending and most rented category, breaking ties by category name."""
    customer, rental, payment = read_tables(
        spark, source, "rental_customer", "rental", "payment"
    )
    rental_stats = (
        rental.join(payments_per_rental(payment), "rental_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("rentals"),
            count_if(col("return_date").isNull()).alias("open_rentals"),
            F.min("rental_date").alias("first_rental"),
            F.max("rental_date").alias("last_rental"),
            money_sum("paid").alias("paid"),
        )
    )
    category_counts = (
        explode_by_category(rental, source)
        .groupBy("customer_id", "category_name")
        .count()
    )
    top_categories = top_n_per_group(
        category_counts, 1, by=["customer_id"], order=[desc("count"), "category_name"]
    ).select("customer_id", col("category_name").alias("favourite_category"))
    return (
        customer.select("customer_id")
        .join(rental_stats, "customer_id", "left")
        .join(top_categories, "customer_id", "left")
        .fillna(0, ["rentals", "open_rentals"])
        .withColumn("paid", money_or_zero("paid"))
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly active customers and retention for each cohort, defined by month of first rental."""
    rental = read_table(spark, source, "rental")
    # Deduplicate first so the window processes one row per customer and month instead of every rental.
    active_months = rental.select(
        "customer_id", month_of("rental_date").alias("month")
    ).distinct()
    cohorts = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("customers"))
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
        "customers",
        (col("customers") / cohort_size).alias("retention"),
    )


def sample_customer_histories(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    seed: int = 0,
    one_in: int = 10,
) -> DataFrame:
    """Take a stratified sample of one in `one_in` customers per city, rounded up, with all their rentals and payments.

    Sampling is deterministic given the seed and ids. The three tables are written to the new directory `output`,
    which can then be used as a source. Returns each sampled customer's rental and payment counts from that output.
    """
    output = output or new_scratch_path(spark, "sample")
    customer, rental, payment = read_tables(
        spark, source, "rental_customer", "rental", "payment"
    )

    def write_and_reload(df: DataFrame, table_name: str) -> DataFrame:
        df.write.parquet(files.join(output, f"{table_name}.parquet"))
        return read_table(spark, output, table_name)

    hashed = customer.withColumn("lot", xxhash64(lit(seed), "customer_id"))
    ranked = (
        OrderedGroups.of(hashed, ["city_id"], ["lot", "customer_id"])
        .with_sum_before("ahead", lit(1))
        .rows
    )
    sampled = join_skewed(
        ranked, customer.groupBy("city_id").count(), "city_id"
    ).filter(col("ahead") * one_in < col("count"))
    customer = write_and_reload(sampled.select(*customer.columns), "rental_customer")
    rental = write_and_reload(
        join_skewed(rental, customer, "customer_id", "left_semi"), "rental"
    )
    payment = write_and_reload(
        join_skewed(payment, rental, "rental_id", "left_semi").distinct(), "payment"
    )

    activity_counts = (
        rental.join(payment.groupBy("rental_id").count(), "rental_id", "left")
        .groupBy("customer_id")
        .agg(count("*").alias("rentals"), F.sum("count").alias("payments"))
    )
    return (
        customer.select("customer_id", "city_id")
        .join(activity_counts, "customer_id", "left")
        .fillna(0)
    )
