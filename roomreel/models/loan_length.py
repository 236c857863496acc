"""Predict rental duration from features available at checkout.

Log hours are modelled as a sum of effects. Loan lengths are approximately log-normal, so this
predicts their median, which minimises absolute error.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    coalesce,
    col,
    count,
    exp,
    get,
    lit,
    log,
    lower,
    percentile_approx,
    weekday,
)

from roomreel.functions.temporal import day_of, hours_between, timestamp_literal
from roomreel.models.quality import report_metrics
from roomreel.operators.joins import join_skewed
from roomreel.sources import files, scratch
from roomreel.sources.dataset import Source, read_tables
from roomreel.sources.tables import Table

# Factors in fitting order, each with its SQL type and shrinkage: a pseudo-count of zero-effect
# rentals added to every level, so that the effects of rare levels stay near zero.
_FACTORS = {
    "weekday": ("int", 20),
    "main_category": ("string", 20),
    "customer_id": ("bigint", 1),
}


class LoanLengthModel:
    """An additive model persisted in `folder` as the mean log hours and one effects table per factor."""

    def __init__(self, spark: SparkSession, folder: str):
        self.overall = Table(
            spark,
            files.join(folder, "overall"),
            "mean_log_hours double, median_hours double",
        )
        self.effects = {
            factor: Table(
                spark, files.join(folder, factor), f"{factor} {sql_type}, effect double"
            )
            for factor, (sql_type, _) in _FACTORS.items()
        }

    def train(self, loans: DataFrame) -> None:
        """Fit and save the model. `loans` must have the factor columns and positive `hours`."""
        mean_log = avg(log("hours"))
        median = percentile_approx("hours", 0.5)
        self.overall.replace(
            loans.agg(mean_log.alias("mean_log_hours"), median.alias("median_hours"))
        )
        fitted = self._start(loans)
        for factor, (_, shrinkage) in _FACTORS.items():
            effect = F.sum(log("hours") - col("log_hours")) / (count("*") + shrinkage)
            self.effects[factor].replace(
                fitted.groupBy(factor).agg(effect.alias("effect"))
            )
            fitted = self._add_effect(fitted, factor)

    def predict(self, checkouts: DataFrame) -> DataFrame:
        """Add `predicted_hours`. Factor levels not seen in training have no effect."""
        fitted = self._start(checkouts)
        for factor in _FACTORS:
            fitted = self._add_effect(fitted, factor)
        return fitted.withColumn("predicted_hours", exp("log_hours")).drop("log_hours")

    def _start(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "log_hours", lit(self.overall.read().first().mean_log_hours or 0.0)
        )

    def _add_effect(self, df: DataFrame, factor: str) -> DataFrame:
        joined = join_skewed(df, self.effects[factor].read(), factor, "left")
        return joined.withColumn(
            "log_hours", col("log_hours") + coalesce("effect", lit(0.0))
        ).drop("effect")


def predict_rental_hours(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Train on the loans returned before `cutoff`, save the model at `output`, and predict all later rentals.

    The mean absolute error is reported alongside that of a baseline that always predicts the training median.
    """
    output = output or scratch.new_scratch_path(spark, "loan-length-model")
    rental, inventory, film = read_tables(spark, source, "rental", "inventory", "film")
    main_category = lower(get(array_compact("category_codes"), 0))
    inventory_categories = inventory.join(
        film.select("film_id", main_category.alias("main_category")), "film_id"
    )
    checkouts = rental.join(inventory_categories, "inventory_id", "left").withColumns(
        {
            "weekday": weekday(day_of("rental_date")),
            "hours": hours_between("rental_date", "return_date"),
        }
    )
    returned = checkouts.filter(
        (col("return_date") < timestamp_literal(cutoff))
        & (col("return_date") > col("rental_date"))
    )

    LoanLengthModel(spark, output).train(
        scratch.materialize(returned.select(*_FACTORS, "hours"))
    )
    model = LoanLengthModel(spark, output)
    predictions = model.predict(
        checkouts.filter(col("rental_date") >= timestamp_literal(cutoff))
    )
    predictions = scratch.materialize(
        predictions.select(
            "rental_id", col("hours").alias("actual_hours"), "predicted_hours"
        )
    )

    actual = col("actual_hours")
    metrics = predictions.filter(actual > 0).agg(
        count("*").alias("returned_rentals"),
        avg(F.abs(actual - col("predicted_hours"))).alias("mean_absolute_error"),
        avg(F.abs(actual - lit(model.overall.read().first().median_hours))).alias(
            "median_baseline_error"
        ),
    )
    report_metrics("the loan length model", metrics, output)
    return predictions
