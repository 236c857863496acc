"""Validate JSON records against declared fields, in generated JVM code and without a shuffle.

Python is used only as a fallback for rare records that exceed Spark's parser limits or would lose numeric precision.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    forall,
    inline,
    isnull,
    json_tuple,
    lit,
    parse_json,
    size,
    split,
    struct,
    transform_values,
    when,
)

from roomreel.functions import exact_json, json_values
from roomreel.functions.coercion import INVALID, LIMIT, MISSING, OK, FieldType

# A record's required fields by name. Validation errors are reported in this order.
Fields = Mapping[str, FieldType]

NOT_OBJECT = "not_object"


def mark_objects(records: DataFrame) -> DataFrame:
    """Add `is_object`, which is true when `payload` is a single, strictly valid JSON object."""
    is_plain = json_values.is_plain_object(col("payload"), {})
    return _parse_payloads(records, is_plain).select(*records.columns, "is_object")


def coerce_fields(records: DataFrame, fields: Fields) -> DataFrame:
    """Add `is_object`, plus a typed value and a `<field>_status` column for each field.

    The status is 'missing' for an absent key or JSON null, 'invalid' for a value that the type does not
    accept, 'limit' for one that exceeds the table's limits, and 'ok' otherwise. The value is null unless
    the status is 'ok'. Undeclared keys are ignored.
    """
    result_cols = ["is_object", *fields, *(f"{name}_status" for name in fields)]
    return _evaluate_once(
        _coerce_fields(records, fields), *records.columns, *result_cols
    )


def validate(records: DataFrame, fields: Fields) -> DataFrame:
    """Add `is_object`, each field's typed value, and `faults`: ['not_object'], or 'field:status' per failing field."""
    field_errors = (
        when(isnull(name), concat(lit(f"{name}:"), f"{name}_status")) for name in fields
    )
    error_text = when(col("is_object"), concat_ws(",", *field_errors)).otherwise(
        NOT_OBJECT
    )
    errors = when(col("listed") == "", array()).otherwise(split("listed", ","))
    validated = (
        _coerce_fields(records, fields)
        .withColumn("listed", error_text)
        .withColumn("faults", errors)
    )
    return _evaluate_once(validated, *records.columns, "is_object", *fields, "faults")


def is_valid() -> Column:
    """Return a predicate for rows from `validate` that have no validation errors."""
    return size("faults") == 0


def has_only_limit_violations() -> Column:
    """Return a predicate for rows from `validate` that are correctly typed but exceed the table's limits."""
    return ~is_valid() & forall("faults", lambda error: error.endswith(f":{LIMIT}"))


def profile_keys(records: DataFrame) -> DataFrame:
    """Return one row per top-level key of each JSON object in `payload`, as `field` and `json_type`."""
    passthrough_cols = [name for name in records.columns if name != "payload"]
    # Records parsed in Python get a one-key placeholder to survive `variant_explode`, and are exploded afterwards.
    variant = when(col("exact").isNull(), col("json")).otherwise(
        parse_json(lit('{"": 0}'))
    )
    objects = _parse_payloads(records, is_plain=lit(False)).select(
        *passthrough_cols, "exact", variant.alias("json")
    )
    members = objects.lateralJoin(
        records.sparkSession.tvf.variant_explode(col("json").outer())
    )
    types_by_key = coalesce(
        transform_values("exact", lambda _key, member: member["json_type"]),
        create_map("key", json_values.json_type(col("value"))),
    )
    return members.select(
        *passthrough_cols, explode(types_by_key).alias("field", "json_type")
    )


def _parse_payloads(records: DataFrame, is_plain: Column) -> DataFrame:
    """Add `is_plain` and `is_object`, and parse non-plain objects into the map `exact` or else the variant `json`."""
    json_values.allow_duplicate_keys(records.sparkSession)
    payload, json = col("payload"), col("json")
    parsed = records.withColumn("is_plain", is_plain)
    parsed = _evaluate_once(
        parsed,
        "*",
        when(~col("is_plain"), json_values.parse_with_checksum(payload)).alias("json"),
    )
    fallback_payload = when(
        ~col("is_plain") & json_values.needs_exact_parser(json, payload), payload
    )
    exact = exact_json.parse_members(fallback_payload)
    variant = json_values.extract_verified_object(json, payload)
    is_object = col("is_plain") | json.isNotNull() | col("exact").isNotNull()
    return _evaluate_once(
        parsed.withColumns({"exact": exact, "json": variant}),
        "*",
        is_object.alias("is_object"),
    )


def _coerce_fields(records: DataFrame, fields: Fields) -> DataFrame:
    """Extract and coerce the fields. Plain records use `json_tuple`; only the rest are parsed as variants."""
    payload = col("payload")
    expected_types = {
        name: field_type.usual_json_type for name, field_type in fields.items()
    }
    parsed = _parse_payloads(
        records, json_values.is_plain_object(payload, expected_types)
    ).select(
        "*",
        json_tuple(when(col("is_plain"), payload), *fields).alias(
            *(f"{name}_plain" for name in fields)
        ),
    )
    text_cols, accepted_cols, value_cols, status_cols = zip(
        *(
            _build_coercion_steps(name, field_type)
            for name, field_type in fields.items()
        )
    )
    extracted = _evaluate_once(
        parsed, *records.columns, "is_plain", "json", "exact", "is_object", *text_cols
    )
    return _evaluate_once(extracted, *extracted.columns, *accepted_cols).select(
        "*", *value_cols, *status_cols
    )


class _CoercionSteps(NamedTuple):
    """Expressions that coerce one field of a parsed record. Each step reads columns added by earlier steps."""

    text: Column
    accepted: Column
    value: Column
    status: Column


@cache
def _build_coercion_steps(name: str, field_type: FieldType) -> _CoercionSteps:
    """Build a field's coercion expressions. Cached because building them takes hundreds of JVM calls."""
    json, is_plain = col("json"), col("is_plain")
    text = col(f"{name}_text")
    accepted = col(f"{name}_accepted")
    is_exact = col("exact").isNotNull()
    exact = col("exact")[name]
    extracted_text = when(is_plain, col(f"{name}_plain")).when(is_exact, exact["text"])
    extracted_text = extracted_text.otherwise(json_values.get_member_text(json, name))
    json_type = when(is_plain, field_type.usual_json_type).when(
        is_exact, exact["json_type"]
    )
    json_type = json_type.otherwise(
        json_values.json_type(json_values.get_member(json, name))
    )
    is_in_range = field_type.fits(accepted)
    status = (
        when(text.isNull(), MISSING)
        .when(accepted.isNull(), INVALID)
        .when(is_in_range, OK)
    )
    return _CoercionSteps(
        extracted_text.alias(f"{name}_text"),
        field_type.accept(json_type, text).alias(f"{name}_accepted"),
        when(is_in_range, accepted.cast(field_type.sql_type)).alias(name),
        status.otherwise(field_type.out_of_range).alias(f"{name}_status"),
    )


def _evaluate_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` through a generator that acts as an optimization barrier.

    Downstream filters reuse the results instead of re-evaluating the expressions. Spark also starts a new method
    in the generated code, which keeps each method below the JVM's size limit for JIT compilation.
    """
    return df.select(*columns).select(inline(array(struct("*"))))
