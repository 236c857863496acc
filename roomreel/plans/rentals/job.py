"""Batch job that exports the standard rental reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from roomreel.operators.joins import union_all
from roomreel.plans.batch import BatchRun, raise_if_failed, run_reports
from roomreel.plans.rentals import reports
from roomreel.sources.dataset import RENTAL_SCHEMAS, Source, check_tables
from roomreel.sources.scratch import new_scratch_path

# Maps each report to the column summed for its control total. None means the row count is used.
_CONTROL_MEASURES = {
    reports.films_per_category: "film_count",
    reports.top_actors_by_rentals: "rentals_count",
    reports.top_category_by_revenue: "money_spent",
    reports.films_not_in_inventory: None,
    reports.top_actors_in_children_films: "appearance_number",
    reports.customer_activity_by_city: "inactive_customers",
    reports.top_category_by_hours_per_city: "category_rental_hours",
}


def export_rental_reports(
    spark: SparkSession, source: Source, output: str, format_name: str = "json"
) -> BatchRun:
    """Validate the input tables and export each report under its name. A failing report does not stop the rest."""
    check_tables(spark, source, RENTAL_SCHEMAS)
    reports_by_name = {
        report.__name__: partial(report, spark, source) for report in _CONTROL_MEASURES
    }
    return run_reports(spark, reports_by_name, output, format_name, at_once=4)


def compute_control_totals(batch_run: BatchRun) -> DataFrame:
    """Read each exported report back and return its `row_count` and `measure_total`."""
    totals = []
    for report, measure in _CONTROL_MEASURES.items():
        report_df = batch_run.read(report.__name__, f"{measure or 'unread'} double")
        totals.append(
            report_df.agg(
                lit(report.__name__).alias("report"),
                count("*").alias("row_count"),
                coalesce(F.sum(measure or lit(1.0)), lit(0.0)).alias("measure_total"),
            )
        )
    return union_all(totals)


def rental_report_batch(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    format_name: str = "json",
) -> DataFrame:
    """Export all the reports and return their control totals. Raises `JobFailed` at the end if any failed."""
    batch_run = export_rental_reports(
        spark, source, output or new_scratch_path(spark, "exports"), format_name
    )
    raise_if_failed(batch_run.failures)
    return compute_control_totals(batch_run)
