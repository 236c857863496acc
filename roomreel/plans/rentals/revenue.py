"""Revenue by category over time and by city.

Payments are deduplicated, and the full amount is attributed to each distinct category name of the film.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    month,
    when,
    year,
)

from roomreel.functions.money import MONEY_TOTAL, money_or_zero, money_sum
from roomreel.functions.temporal import (
    microseconds_to_hours,
    day_of,
    in_period,
    timestamp_literal,
    month_of,
    sum_microseconds,
)
from roomreel.operators.joins import join_skewed
from roomreel.plans.rentals.building_blocks import (
    get_inventory_categories,
    get_customer_cities,
    rental_duration_micros,
    payments_per_rental,
    explode_by_category,
    deduplicate_payments,
)
from roomreel.sources.dataset import Source, read_table, read_tables
from roomreel.sources.scratch import new_scratch_path
from roomreel.sources.tables import Table

log = logging.getLogger(__name__)

# Exclusive `posted_at` cutoffs for successive runs. A run may be repeated; None processes all remaining payments.
RUN_CUTOFFS = (datetime(2025, 1, 1), datetime(2025, 7, 1), datetime(2025, 7, 1), None)


def _revenue_by_category(
    payment: DataFrame, source: Source, period: Column
) -> DataFrame:
    """Aggregate `payments` and `revenue` by `category_name` and `period`, an expression over `payment_date`."""
    rental = read_table(payment.sparkSession, source, "rental")
    deduped = deduplicate_payments(
        payment.filter(col("amount").isNotNull()), "rental_id", "amount", "payment_date"
    )
    return (
        explode_by_category(deduped.join(rental, "rental_id"), source)
        .groupBy("category_name", period)
        .agg(count("*").alias("payments"), money_sum("amount").alias("revenue"))
    )


class DailyRevenue:
    """A persisted table of revenue per category and day, updated incrementally from newly posted payments.

    Each write is labelled with its high watermark, the latest posting time it covers. Totals and watermark are
    therefore committed atomically, and the next run resumes from the last successful one.
    """

    _LABEL = "posted-through-"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        schema = f"category_name string, payment_day date, payments bigint, revenue {MONEY_TOTAL}"
        self.table = Table(spark, folder, schema)

    def complete_through(self) -> datetime | None:
        """Return the high watermark, if any. All payments posted at or before it have been processed."""
        watermarks = (
            datetime.fromisoformat(label.removeprefix(self._LABEL))
            for label in self.table.labels()
        )
        return max(watermarks, default=None)

    def advance(self, source: Source, posted_before: datetime | None = None) -> None:
        """Merge in payments posted after the watermark and before `posted_before` (unbounded by default).

        A late-arriving payment updates the totals for its original payment date.
        """
        watermark = self.complete_through()
        is_new = (
            lit(True)
            if watermark is None
            else col("posted_at") > timestamp_literal(watermark)
        )
        payment = read_table(self.spark, source, "payment").filter(
            is_new & in_period("posted_at", None, posted_before)
        )
        if posted_before is None:
            new_watermark = payment.agg(F.max("posted_at")).first()[0]
        else:
            new_watermark = (
                None
                if posted_before == datetime.min
                else posted_before - timedelta(microseconds=1)
            )
        if new_watermark is None or (
            watermark is not None and new_watermark <= watermark
        ):
            log.info("Daily revenue is already complete through %s.", watermark)
            return

        new_revenue = _revenue_by_category(
            payment, source, day_of("payment_date").alias("payment_day")
        )
        merged = (
            new_revenue.unionByName(self.table.read())
            .groupBy("category_name", "payment_day")
            .agg(
                F.sum("payments").alias("payments"),
                money_sum("revenue").alias("revenue"),
            )
        )
        self.table.replace(
            merged, self._LABEL + new_watermark.isoformat().replace(":", "")
        )


def incremental_category_revenue(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    runs: Sequence[datetime | None] = RUN_CUTOFFS,
) -> DataFrame:
    """Incrementally update the daily revenue table at `output` for each cutoff in `runs`, and return it."""
    revenue = DailyRevenue(spark, output or new_scratch_path(spark, "daily-revenue"))
    for posted_before in runs:
        revenue.advance(source, posted_before)
    return revenue.table.read()


def monthly_category_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue per category with its rank, month-over-month change and running total."""
    payment = read_table(spark, source, "payment")
    monthly = _revenue_by_category(
        payment, source, month_of("payment_date").alias("month_start")
    )
    category_window = Window.partitionBy("category_name").orderBy(
        year("month_start") * 12 + month("month_start")
    )
    rank_window = Window.partitionBy("month_start").orderBy(desc("revenue"))
    prev_month_revenue = F.max("revenue").over(category_window.rangeBetween(-1, -1))
    return monthly.select(
        "category_name",
        "month_start",
        "revenue",
        dense_rank().over(rank_window).cast("bigint").alias("revenue_rank"),
        (col("revenue") - prev_month_revenue).cast(MONEY_TOTAL).alias("revenue_change"),
        F.sum("revenue")
        .over(category_window)
        .cast(MONEY_TOTAL)
        .alias("running_revenue"),
    )


def city_category_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate rentals, renters, hours and revenue by city and category, with subtotals and a grand total.

    A rental is counted once per group it belongs to, so a subtotal can be less than the sum of its detail rows.
    """
    rental, payment = read_tables(spark, source, "rental", "payment")
    rentals_with_payments = rental.join(
        payments_per_rental(payment), "rental_id", "left"
    )
    # Append a null category to represent all categories, so subtotals do not double-count rentals.
    customer_totals = (
        rentals_with_payments.join(
            get_inventory_categories(spark, source), "inventory_id"
        )
        .withColumn("microseconds", rental_duration_micros())
        .withColumn(
            "category_name",
            explode(array_append("categories", lit(None).cast("string"))),
        )
        .groupBy("customer_id", "category_name")
        .agg(
            count("*").alias("rentals"),
            sum_microseconds("microseconds").alias("microseconds"),
            money_sum("paid").alias("paid"),
        )
    )
    has_city = col("city").isNotNull()
    has_category = col("category_name").isNotNull()
    grain = (
        when(has_city & has_category, "city_category")
        .when(has_city, "city")
        .when(has_category, "category")
    )
    # Each customer belongs to one city, so renter counts are additive across cities.
    return (
        join_skewed(customer_totals, get_customer_cities(spark, source), "customer_id")
        .groupingSets(
            [["city", "category_name"], ["category_name"]], "city", "category_name"
        )
        .agg(
            F.sum("rentals").alias("rentals"),
            count("*").alias("renters"),
            microseconds_to_hours(coalesce(F.sum("microseconds"), lit(0))).alias(
                "hours"
            ),
            money_or_zero(F.sum("paid")).alias("revenue"),
        )
        .select(grain.otherwise("all").alias("grain"), "*")
    )
