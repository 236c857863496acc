"""Predict customer inactivity from rental history alone."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from roomreel.functions.temporal import day_of, timestamp_literal
from roomreel.models.quality import report_metrics
from roomreel.operators.joins import union_all
from roomreel.session import run_concurrently
from roomreel.sources import scratch
from roomreel.sources.dataset import Source, read_tables

_DAYS_PER_YEAR = 365
_RECENT_DAYS = (90, 270)


def add_rental_features(
    customer_ids: DataFrame, rental: DataFrame, as_of: date
) -> DataFrame:
    """Add `features` for each `customer_id`: frequency, tenure and recency, based on rentals before `as_of`."""
    days_ago = datediff(lit(as_of), day_of("rental_date"))
    activity = (
        rental.filter(col("rental_date") < timestamp_literal(as_of))
        .groupBy("customer_id")
        .agg(
            count("*").alias("rentals"),
            (F.min(days_ago) / _DAYS_PER_YEAR).alias("silent_years"),
            (F.max(days_ago) / _DAYS_PER_YEAR).alias("known_years"),
            *(
                count_if(days_ago <= days).alias(f"within_{days}")
                for days in _RECENT_DAYS
            ),
        )
    )
    # Expected number of rentals since the customer's last one, at their historical rate.
    expected_rentals = (
        col("silent_years")
        * col("rentals")
        / (col("known_years") - col("silent_years") + 0.25)
    )
    features = array(
        (col("rentals") == 0).cast("double"),
        log1p("rentals"),
        col("silent_years"),
        sqrt("silent_years"),
        col("known_years"),
        log1p(expected_rentals),
        *(log1p(f"within_{days}") for days in _RECENT_DAYS),
    )
    joined = customer_ids.join(activity, "customer_id", "left").fillna(
        0, activity.columns
    )
    return joined.select(*customer_ids.columns, features.alias("features"))


def predict_inactive_customers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = date(2026, 1, 1),
    folds: int = 3,
) -> DataFrame:
    """Return each customer's `inactive` label, if known, and their predicted `probability` of being inactive.

    Customers are split into folds, and each fold is scored by a logistic regression trained on the labelled
    customers in the other folds. This prevents label leakage, so the metrics saved at `output` are out-of-fold.
    """
    customer, rental = read_tables(spark, source, "rental_customer", "rental")
    labelled = customer.select(
        "customer_id",
        when(col("active").isin(0, 1), col("active") == 0).alias("inactive"),
        pmod(xxhash64("customer_id"), lit(folds)).alias("fold"),
    )
    examples = scratch.materialize(add_rental_features(labelled, rental, as_of))
    examples = examples.withColumn("label", col("inactive").cast("double"))
    scored = union_all(
        run_concurrently(
            spark, (partial(_score_fold, examples, fold) for fold in range(folds))
        )
    )

    report_metrics(
        "the inactivity scores",
        _compute_metrics(scored),
        output or scratch.new_scratch_path(spark, "inactivity-model"),
    )
    return scored.select("customer_id", "inactive", "probability")


def _score_fold(examples: DataFrame, fold: int) -> DataFrame:
    held_out = examples.filter(col("fold") == fold)
    training = examples.filter(col("fold") != fold).dropna(subset="label")
    num_labelled, num_positive = training.agg(count("*"), count_if("inactive")).first()
    if num_positive in (0, num_labelled):
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        return held_out.withColumn(
            "probability", lit((num_positive + 1) / (num_labelled + 2))
        )
    vectors = training.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=0.001, tol=1e-4, maxIter=50).fit(vectors)
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return held_out.withColumn(
        "probability", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    )


def _compute_metrics(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC and Brier scores. AUC uses probabilities rounded to three decimals."""
    error = col("probability") - col("label")
    per_score = scored.groupBy(F.round("probability", 3).alias("score")).agg(
        count_if("inactive").alias("inactive"),
        count_if(~col("inactive")).alias("active"),
        F.sum(error * error).alias("squared_misses"),
    )
    # There are at most 1,001 rounded scores, so an unpartitioned window is safe.
    negatives_below = F.sum("active").over(Window.orderBy("score")) - col("active") / 2
    num_labelled = F.sum("inactive") + F.sum("active")
    num_pairs = F.sum("inactive").cast("double") * F.sum("active")
    return per_score.withColumn("outscored", negatives_below).agg(
        num_labelled.alias("labelled_customers"),
        try_divide(F.sum(col("inactive") * col("outscored")), num_pairs).alias("auc"),
        try_divide(F.sum("squared_misses"), num_labelled).alias("brier_score"),
        try_divide(num_pairs, F.pow(num_labelled, 2)).alias("base_rate_brier_score"),
    )
