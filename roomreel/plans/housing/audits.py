"""Dry-run audits that report the load outcome of each intake record without modifying the target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct

from roomreel.operators.joins import join_skewed, union_all
from roomreel.operators.keyed_load import (
    DUPLICATE,
    INSERTED,
    ORPHAN,
    classify_first_wins,
    differing_fields,
    first_per_key,
    flag_known_keys,
)
from roomreel.operators.validation import is_valid
from roomreel.plans.housing.records import FIELDS, ROOMS, STUDENTS, validate_records
from roomreel.sources.dataset import Source, read_table
from roomreel.sources.scratch import materialize, new_scratch_path
from roomreel.sources.tables import publish


class _DryRun:
    """Holds each entity's intake records, parsed once, and their target tables."""

    def __init__(self, spark: SparkSession, source: Source):
        records = read_table(spark, source, "intake_records")
        self.stored = {entity: read_table(spark, source, entity) for entity in FIELDS}
        rooms = materialize(
            validate_records(records, ROOMS).drop("payload")
        ).withColumn("room_known", lit(True))
        room_ids = (
            rooms.filter(is_valid())
            .select("id")
            .union(self.stored[ROOMS].select("id"))
            .distinct()
        )
        students = flag_known_keys(
            validate_records(records, STUDENTS).drop("payload"),
            "room",
            room_ids,
            "room_known",
        )
        self.checked = {ROOMS: rooms, STUDENTS: materialize(students)}

    def valid(self, entity: str) -> DataFrame:
        return self.checked[entity].filter(is_valid())

    def outcomes(self, entity: str) -> DataFrame:
        return classify_first_wins(
            self.valid(entity),
            self.stored[entity],
            "id",
            "record_id",
            col("room_known"),
        )


def duplicate_record_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each record whose ID duplicates a stored row or an earlier record, with the fields that differ."""
    dry_run = _DryRun(spark, source)

    def find_duplicates(entity: str) -> DataFrame:
        compare_cols = [name for name in FIELDS[entity] if name != "id"]
        records = dry_run.valid(entity).select(
            "record_id", "id", "room_known", struct(*compare_cols).alias("fields")
        )
        # Stored rows take precedence: their record_id is null, which sorts first in a struct.
        candidates = union_all(
            [
                records.filter("room_known"),
                dry_run.stored[entity].select(
                    "id", struct(*compare_cols).alias("fields")
                ),
            ]
        ).withColumn("turn", struct("record_id"))
        deduplicated = first_per_key(candidates, "id", "turn").select(
            "id", col("record_id").alias("kept_record_id"), col("fields").alias("kept")
        )
        return (
            join_skewed(records, deduplicated, "id")
            .filter(
                col("kept_record_id").isNull()
                | (col("kept_record_id") < col("record_id"))
            )
            .withColumn(
                "differing", differing_fields(col("fields"), col("kept"), compare_cols)
            )
            .select(
                "record_id",
                lit(entity).alias("entity"),
                "id",
                "kept_record_id",
                "differing",
            )
        )

    return union_all(map(find_duplicates, FIELDS))


def orphan_student_records(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the student records excluded only for referencing an unknown room to a table at `output`.

    `replaced_by` is the later record that inserted the same student, if there is one.
    """
    orphans = _DryRun(spark, source).outcomes(STUDENTS).filter(col("outcome") == ORPHAN)
    return publish(
        orphans.select("record_id", "id", "room", col("winner").alias("replaced_by")),
        output or new_scratch_path(spark, "orphans"),
    )


def load_counters(spark: SparkSession, source: Source) -> DataFrame:
    """Count the read, rejected and valid records per file, with valid records broken down by load outcome."""
    dry_run = _DryRun(spark, source)
    rejected_dfs = [
        validated.filter(~is_valid()) for validated in dry_run.checked.values()
    ]
    return (
        union_all([*map(dry_run.outcomes, FIELDS), *rejected_dfs])
        .groupBy("entity", "file_id")
        .agg(
            count("*").alias("read_count"),
            count_if(col("outcome").isNull()).alias("rejected_count"),
            count("outcome").alias("valid_count"),
            *(
                count_if(col("outcome") == outcome).alias(f"{outcome}_count")
                for outcome in (DUPLICATE, ORPHAN, INSERTED)
            ),
        )
    )
