"""Data quality checks for issues in the rental extracts that the reports would silently ignore."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when
from pyspark.sql.types import ArrayType

from roomreel.functions.money import money_or_zero, money_sum
from roomreel.operators.joins import union_all
from roomreel.plans.rentals.building_blocks import deduplicate_payments
from roomreel.sources.dataset import Source, read_table, read_tables

# Maps each foreign key to the key it references.
FOREIGN_KEYS = {
    "film.category_codes": "category.category_code",
    "film_actor.actor_id": "actor.actor_id",
    "film_actor.film_id": "film.film_id",
    "inventory.film_id": "film.film_id",
    "rental_customer.city_id": "city.city_id",
    "rental.customer_id": "rental_customer.customer_id",
    "rental.inventory_id": "inventory.inventory_id",
    "payment.rental_id": "rental.rental_id",
}


def rental_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check referential integrity by counting the total, null and orphaned values of each foreign key."""

    def read_key_values(table_column: str) -> DataFrame:
        table, column = table_column.split(".")
        df = read_table(spark, source, table)
        is_array = isinstance(df.schema[column].dataType, ArrayType)
        return df.select((explode(column) if is_array else col(column)).alias("value"))

    def audit_foreign_key(foreign_key: str, parent_key: str) -> DataFrame:
        is_null = col("value").isNull()
        is_orphan = ~is_null & col("found").isNull()
        conditions = {
            "checked": lit(True),
            "null_values": is_null,
            "dangling": is_orphan,
        }
        value_counts = read_key_values(foreign_key).groupBy("value").count()
        return (
            value_counts.join(
                read_key_values(parent_key).withColumn("found", lit(True)),
                "value",
                "left",
            )
            .agg(
                lit(foreign_key).alias("reference"),
                *(
                    F.sum(when(condition, col("count"))).alias(name)
                    for name, condition in conditions.items()
                ),
                count_if(is_orphan).alias("dangling_keys"),
            )
            .fillna(0)
        )

    return union_all(
        audit_foreign_key(foreign_key, parent_key)
        for foreign_key, parent_key in FOREIGN_KEYS.items()
    )


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return rental ids from either rentals or payments that fail reconciliation, with the first failed check."""
    rental, payment = read_tables(spark, source, "rental", "payment")
    payment_totals = (
        deduplicate_payments(
            payment.filter(col("rental_id").isNotNull()),
            "rental_id",
            "amount",
            "payment_date",
        )
        .groupBy("rental_id")
        .agg(
            count("*").alias("payments"),
            count("amount").alias("amounts"),
            money_sum("amount").alias("paid"),
            F.min("payment_date").alias("first_paid"),
        )
    )
    issue = (
        when(col("rental_date").isNull(), "unknown_rental")
        .when(col("payments").isNull(), "unpaid")
        .when(col("amounts") < col("payments"), "missing_amount")
        .when(col("paid") <= 0, "nothing_collected")
        .when(col("first_paid") < col("rental_date"), "paid_early")
    )
    return (
        rental.join(payment_totals, "rental_id", "full")
        .select(
            "rental_id",
            issue.alias("issue"),
            "payments",
            money_or_zero("paid").alias("paid"),
        )
        .filter(col("issue").isNotNull())
        .fillna({"payments": 0})
    )
