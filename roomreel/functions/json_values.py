"""Strict JSON parsing that preserves value types, so that 5 and "5" remain distinct."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    map_from_arrays,
    octet_length,
    schema_of_variant,
    substring,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# JSON whitespace and scalar grammar (RFC 8259), excluding surrogate escapes.
_SPACE = r"[ \t\r\n]*+"
_UNESCAPED = r'[^"\\\x00-\x1F]*+'
_STRING = rf'"{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])[0-9a-fA-F]{{4}}){_UNESCAPED})*+"'
_INTEGER = "-?(?:0|[1-9][0-9]*+)"
_SCALAR = rf"{_STRING}|{_INTEGER}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"

_PLAIN_VALUES = {"string": _STRING, "number": _INTEGER}
# In bytes. Input this short cannot hit any of the length limits in Spark's JSON parser.
_MAX_PLAIN_OBJECT_LENGTH = 1000
# Matches a numeric member value that has an exponent or exceeds the maximum decimal precision.
_ROUNDED_NUMBER = rf":{_SPACE}-?(?:[0-9.]{{39}}|[0-9.]++[eE])"

# Maps Spark variant type names to JSON types.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}
# Match on a unique prefix, since some type names are followed by a precision or nested types.
_TYPE_PREFIX_LENGTH = 2


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys in variant parsing, which Spark otherwise treats as malformed JSON."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_plain_object(text: Column, field_types: Mapping[str, str]) -> Column:
    """Check whether `text` is a short, flat, strictly valid JSON object whose values match `field_types`.

    Supported types are 'string' and 'number' (integer literals only). Most records qualify for this fast path,
    and the regex match is much cheaper than parsing a variant.
    """
    typed_members = [
        f'"{re.escape(key)}"{_SPACE}:{_SPACE}{_PLAIN_VALUES[type_name]}'
        for key, type_name in field_types.items()
    ]
    untyped_key_lookahead = "".join(f'(?!"{re.escape(key)}")' for key in field_types)
    any_member = "|".join(
        [
            *typed_members,
            f'{untyped_key_lookahead}"{_UNESCAPED}"{_SPACE}:{_SPACE}(?:{_SCALAR})',
        ]
    )
    pattern = rf'^{_SPACE}\{{{_SPACE}(?:(?:{any_member}){_SPACE}(?:,{_SPACE}(?=")|(?!")))*+\}}{_SPACE}\z'
    return (octet_length(text) <= _MAX_PLAIN_OBJECT_LENGTH) & text.rlike(pattern)


def needs_exact_parser(parsed: Column, text: Column) -> Column:
    """Given `parse_with_checksum(text)`, check whether Spark may have hit a parser limit or rounded a number."""
    return when(
        parsed.isNull(), octet_length(text) > _MAX_PLAIN_OBJECT_LENGTH
    ).otherwise(text.rlike(_ROUNDED_NUMBER))


def parse_with_checksum(text: Column) -> Column:
    """Parse `text` wrapped in the array `[<text>, <checksum>]`, where the checksum is the hash of `text`.

    Spark's parser stops after the first value and ignores trailing content. The checksum is the second element
    only if `text` has no trailing content.
    """
    return try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    )


def extract_verified_object(parsed: Column, text: Column) -> Column:
    """Given `parse_with_checksum(text)`, return the variant if `text` is one strictly valid JSON object, else null."""
    return when(
        parsed.isNotNull() & _is_single_object(parsed, text),
        try_variant_get(parsed, "$[0]", "variant"),
    )


def _is_single_object(parsed: Column, text: Column) -> Column:
    checksum_matches = try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(
        xxhash64(text)
    )
    return text.rlike(rf"^{_SPACE}\{{") & checksum_matches


def get_member(json_object: Column, key: str) -> Column:
    """Return the value of a top-level key as a variant, or null if the key is missing."""
    return try_variant_get(json_object, f'$["{key}"]', "variant")


def get_member_text(json_object: Column, key: str) -> Column:
    """Return the value of a top-level key as text, with strings decoded. Missing and null values return null."""
    return try_variant_get(json_object, f'$["{key}"]', "string")


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'null', 'array' or 'object', or SQL null for a missing value."""
    prefixes = [name[:_TYPE_PREFIX_LENGTH] for name in _JSON_TYPES]
    type_by_prefix = map_from_arrays(lit(prefixes), lit(list(_JSON_TYPES.values())))
    return type_by_prefix[substring(schema_of_variant(value), 1, _TYPE_PREFIX_LENGTH)]
