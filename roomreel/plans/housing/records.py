"""Validation rules for incoming room and student records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roomreel.functions.coercion import Choice, Integer, Text, Timestamp
from roomreel.operators.validation import Fields, is_valid, validate

ROOMS, STUDENTS = "rooms", "students"

# Required fields of each entity, with the constraints of their target columns.
FIELDS: dict[str, Fields] = {
    ROOMS: {
        "id": Integer(bits=32),
        "name": Text(max_length=255),
    },
    STUDENTS: {
        "id": Integer(bits=32),
        "name": Text(max_length=255),
        "birthday": Timestamp(),
        "sex": Choice(("M", "F")),
        "room": Integer(bits=32),
    },
}


def filter_by_entity(records: DataFrame, entity: str) -> DataFrame:
    return records.filter(col("entity") == entity)


def validate_records(records: DataFrame, entity: str) -> DataFrame:
    """Return an entity's records with typed fields and `faults`. Already validated input is not parsed again."""
    entity_records = filter_by_entity(records, entity)
    return (
        entity_records
        if "faults" in records.columns
        else validate(entity_records, FIELDS[entity])
    )


def get_valid_records(records: DataFrame, entity: str, *extra_cols: str) -> DataFrame:
    """Return `record_id`, the typed fields and `extra_cols` for an entity's valid records."""
    return (
        validate_records(records, entity)
        .filter(is_valid())
        .select("record_id", *FIELDS[entity], *extra_cols)
    )
