"""Pre-load checks on intake records: type coercion, validation and schema drift."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from roomreel.functions.coercion import Text
from roomreel.operators.joins import union_all
from roomreel.operators.validation import coerce_fields, is_valid, profile_keys
from roomreel.plans.housing.records import (
    FIELDS,
    ROOMS,
    STUDENTS,
    validate_records,
    filter_by_entity,
    get_valid_records,
)
from roomreel.session import run_concurrently
from roomreel.sources.dataset import Source, read_table
from roomreel.sources.json_arrays import read_json_arrays
from roomreel.sources.scratch import new_scratch_path
from roomreel.sources.tables import publish


def coerce_intake_integers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the coercion `status` and integer `value` of each record's id and each student record's room."""
    records = read_table(spark, source, "intake_records").filter(
        col("entity").isin(*FIELDS)
    )
    fields = {name: FIELDS[STUDENTS][name] for name in ("id", "room")}
    result_structs = (
        struct(
            lit(name).alias("field"),
            col(f"{name}_status").alias("status"),
            col(name).alias("value"),
        )
        for name in fields
    )
    return (
        coerce_fields(records, fields)
        .filter("is_object")
        .select("record_id", "entity", inline(array(*result_structs)))
        .filter((col("entity") == STUDENTS) | col("field").isin(*FIELDS[ROOMS]))
        .drop("entity")
    )


def coerce_intake_birthdays(spark: SparkSession, source: Source) -> DataFrame:
    """Return the coercion `status` of each student record's birthday, and the `birthday` in UTC if it is valid."""
    records = filter_by_entity(read_table(spark, source, "intake_records"), STUDENTS)
    coerced = coerce_fields(records, {"birthday": FIELDS[STUDENTS]["birthday"]})
    return coerced.filter("is_object").select(
        "record_id", col("birthday_status").alias("status"), "birthday"
    )


def validate_room_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the valid room records with typed fields. Duplicate IDs are kept."""
    return get_valid_records(read_table(spark, source, "intake_records"), ROOMS)


def validate_student_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the valid student records with typed fields. Duplicate IDs are kept and the room need not exist."""
    return get_valid_records(read_table(spark, source, "intake_records"), STUDENTS)


def quarantine_rejected_records(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write every invalid record, with its raw payload and all validation errors, to a table at `output`."""
    records = read_table(spark, source, "intake_records")
    validated = union_all(validate_records(records, entity) for entity in FIELDS)
    rejected = validated.filter(~is_valid()).select(
        "record_id", "entity", "payload", "faults"
    )
    return publish(rejected, output or new_scratch_path(spark, "rejected"))


def intake_field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count records per entity, top-level key and JSON type, and flag whether the key is a declared field."""
    records = read_table(spark, source, "intake_records").filter(
        col("entity").isin(*FIELDS)
    )
    declared_flags = [
        when(col("entity") == entity, col("field").isin(*FIELDS[entity]))
        for entity in FIELDS
    ]
    return (
        profile_keys(records.select("entity", "record_id", "payload"))
        .groupBy("entity", "field", "json_type")
        .agg(count("*").alias("records"), F.min("record_id").alias("first_record_id"))
        .withColumn("declared", coalesce(*declared_flags))
    )


def list_delivered_names(
    spark: SparkSession, input_dirs: Mapping[str, str]
) -> DataFrame:
    """List the contents of the JSON array files in each entity's input directory, before any validation.

    The result has one row per element, with its `position` and its `name` if that is a string. Each unreadable
    file gets a single row at position 0 so that it still appears in the output.
    """

    def list_elements(entity: str) -> DataFrame:
        parsed = read_json_arrays(
            spark, input_dirs[entity], partial(coerce_fields, fields={"name": Text()})
        )
        elements = parsed.elements.withColumn("readable", lit(True))
        unreadable_files = parsed.files.filter(~col("readable")).withColumn(
            "position", lit(0)
        )
        return union_all([elements, unreadable_files]).withColumn("entity", lit(entity))

    entity_dfs = run_concurrently(
        spark, (partial(list_elements, entity) for entity in input_dirs)
    )
    return union_all(entity_dfs).select(
        "entity", "path", "position", "readable", "name"
    )
