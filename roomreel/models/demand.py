"""Forecast daily demand per category for the coming weeks.

A forecast is the category's recent weekly level times the weekday's share of rentals. Weekday seasonality is
pooled across categories because a single category's daily counts are too noisy. The first aggregation reduces
the data to one row per category and day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, floor, lit, weekday, when

from roomreel.functions.temporal import day_of, in_period
from roomreel.models.quality import report_metrics
from roomreel.plans.rentals.building_blocks import (
    build_category_calendar,
    explode_by_category,
)
from roomreel.sources import scratch
from roomreel.sources.dataset import Source, read_table

# Half-life of the exponentially weighted average that estimates the weekly level.
_HALF_LIFE_WEEKS = 6


def forecast_category_demand(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_day: date = date(2025, 12, 1),
    days: int = 28,
) -> DataFrame:
    """Return `forecast` and `actual` daily rentals per category from `first_day`, forecasting from earlier days.

    The total absolute error is reported at `output`, alongside that of a baseline that repeats the last week.
    """
    end = first_day + timedelta(days)
    rental = read_table(spark, source, "rental").filter(
        in_period("rental_date", None, end)
    )
    day = col("calendar_day")
    is_past = day < first_day
    # Week 0 is the seven days before the first day, week 1 the seven before those.
    weeks_ago = floor((datediff(lit(first_day), day) - 1) / 7)
    daily = scratch.save(
        explode_by_category(rental, source)
        .groupBy("category_name", day_of("rental_date").alias("calendar_day"))
        .agg(count("*").alias("actual"))
        .withColumn("weekday", weekday(day)),
        past_rentals=F.sum(when(is_past, col("actual"))),
        past_weeks=F.max(when(is_past, weeks_ago + 1)),
    )

    history = daily.rows.filter(is_past)
    decay = 0.5 ** (1 / _HALF_LIFE_WEEKS)
    # Weeks without rentals have no rows but still contribute to the total weight.
    total_weight = (1 - decay ** (daily.measures["past_weeks"] or 1)) / (1 - decay)
    level = F.sum(col("actual") * F.pow(decay, weeks_ago)) / total_weight
    levels = history.groupBy("category_name").agg(level.alias("per_week"))
    weekday_shares = history.groupBy("weekday").agg(
        (F.sum("actual") / lit(daily.measures["past_rentals"])).alias("share")
    )
    last_week = history.filter(weeks_ago == 0).select(
        "category_name", "weekday", col("actual").alias("last_week")
    )

    forecasts = scratch.materialize(
        build_category_calendar(spark, source, lit(first_day), lit(end - timedelta(1)))
        .withColumn("weekday", weekday(day))
        .join(daily.rows, ["category_name", "calendar_day", "weekday"], "left")
        .join(last_week, ["category_name", "weekday"], "left")
        .join(levels, "category_name", "left")
        .join(weekday_shares, "weekday", "left")
        .fillna(0)
        .withColumn("forecast", col("per_week") * col("share"))
    )
    metrics = forecasts.agg(
        F.sum(F.abs(col("actual") - col("forecast"))).alias("absolute_error"),
        F.sum(F.abs(col("actual") - col("last_week"))).alias(
            "last_week_baseline_error"
        ),
    )
    report_metrics(
        "the demand forecast",
        metrics,
        output or scratch.new_scratch_path(spark, "demand-forecast"),
    )
    return forecasts.select("category_name", "calendar_day", "actual", "forecast")
