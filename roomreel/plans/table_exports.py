"""Full-table exports. Each function reads its export back and returns it, keeping temporal values as strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from roomreel.functions.temporal import day_of, microseconds_between
from roomreel.operators.joins import union_all
from roomreel.plans.rentals.building_blocks import deduplicate_payments
from roomreel.sources import files
from roomreel.sources.dataset import Source, read_table
from roomreel.sources.exports import export, get_export_format, read_export
from roomreel.sources.scratch import materialize, new_scratch_path

_STUDENTS_EXPORT_SCHEMA = (
    "id bigint, name string, birthday string, sex string, room bigint"
)
_PAYMENTS_EXPORT_SCHEMA = "payment_id bigint, rental_id bigint, amount double, payment_date string, payment_day string"
_DURATIONS_EXPORT_SCHEMAS = {
    "json": "rental_id bigint, duration string, millis double, returned boolean",
    "xml": "rental_id bigint, duration string, millis string, returned string",
}


def _export_table(
    df: DataFrame, name: str, format_name: str, output: str | None, schema: str
) -> DataFrame:
    path = files.join(
        output or new_scratch_path(df.sparkSession, "exports"), f"{name}.{format_name}"
    )
    export(df, path, format_name)
    return read_export(df.sparkSession, path, format_name, schema)


def export_students_json(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export all students to `students.json` in the `output` directory."""
    return _export_table(
        read_table(spark, source, "students"),
        "students",
        "json",
        output,
        _STUDENTS_EXPORT_SCHEMA,
    )


def export_students_xml(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export all students to `students.xml` in the `output` directory."""
    return _export_table(
        read_table(spark, source, "students"),
        "students",
        "xml",
        output,
        _STUDENTS_EXPORT_SCHEMA,
    )


def export_payments_by_format(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    formats: Sequence[str] = ("json", "XML"),
) -> DataFrame:
    """Export deduplicated payments to `payments.<format>` in the `output` directory for each format."""
    for format_name in formats:
        get_export_format(format_name)
    payments = materialize(
        deduplicate_payments(
            read_table(spark, source, "payment"), "rental_id", "amount", "payment_date"
        )
    )
    payments = payments.withColumn("payment_day", day_of("payment_date"))
    return union_all(
        _export_table(
            payments, "payments", format_name, output, _PAYMENTS_EXPORT_SCHEMA
        ).select(lit(format_name.lower()).alias("format"), "*")
        for format_name in formats
    )


def export_loan_durations(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export rental durations to `loan_durations.json` and `loan_durations.xml` in the `output` directory.

    `millis_text` holds the `millis` value as serialised in the XML export.
    """
    microseconds = microseconds_between("rental_date", "return_date").cast(
        "decimal(19,0)"
    )
    durations = read_table(spark, source, "rental").select(
        "rental_id",
        (col("return_date") - col("rental_date")).alias("duration"),
        (microseconds / 1000).cast("double").alias("millis"),
        col("return_date").isNotNull().alias("returned"),
    )
    return union_all(
        _export_table(durations, "loan_durations", format_name, output, schema).select(
            lit(format_name).alias("format"),
            "rental_id",
            "duration",
            col("millis").cast("double"),
            when(lit(format_name == "xml"), col("millis").cast("string")).alias(
                "millis_text"
            ),
            col("returned").cast("string"),
        )
        for format_name, schema in _DURATIONS_EXPORT_SCHEMAS.items()
    )
