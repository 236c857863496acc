"""Python fallback parser for the rare JSON objects that Spark rejects or parses with a loss of precision.

Spark rejects valid JSON with a number over 1,000 digits, nesting over 1,000 levels, a key over 50,000 characters
or a string over 20 million characters. It also rounds numbers with an exponent or over 38 digits to doubles.
"""

from __future__ import annotations

import json
import re
import sys
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Serialize this module with each task so that executors don't need to import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|[^"\[\]{}]++', re.DOTALL)
_NUMBER = re.compile(r"(-?)(\d+)\.?(\d*)[eE]([+-]?\d+)")
# Further padding cannot affect any field: the number is already out of range or a fraction close to 0.
_MAX_PADDING_ZEROS = 400


class _Number(NamedTuple):
    spelling: str


def parse_members(text: Column) -> Column:
    """Map each top-level key to its `json_type` and `text`. Returns null unless `text` is one strictly valid object.

    Only non-null rows incur a parsing cost. Numeric text has full precision and no exponent.
    """
    return arrow_udf(
        _parse_members_batch, "map<string, struct<json_type: string, text: string>>"
    )(text.cast("binary"))


def _parse_members_batch(texts):
    map_type = pa.map_(
        pa.string(), pa.struct({"json_type": pa.string(), "text": pa.string()})
    )
    unique_texts = texts.drop_null().unique()
    return pa.array(
        [_parse_object_members(text) for text in unique_texts.to_pylist()], map_type
    ).take(pc.index_in(texts, unique_texts))


def _parse_object_members(raw_json: bytes) -> list[tuple] | None:
    try:
        parsed = _parse_top_level(raw_json.decode(errors="replace"))
    except ValueError:
        return None
    return (
        [
            (_encode_utf8(key), _get_type_and_text(value))
            for key, value in parsed.items()
        ]
        if isinstance(parsed, dict)
        else None
    )


def _parse_top_level(text: str):
    """Parse `text`, validating and then emptying each nested array or object to support any nesting depth."""
    stack: list[list[str]] = [[]]
    for token in _TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 2:
            nested_tokens = stack.pop()
            _parse("".join(nested_tokens))
            stack[-1].append(nested_tokens[0] + token)
    if len(stack) != 2:
        raise ValueError("not one array or object")
    return _parse("".join(stack[0] + stack[1]))


def _parse(text: str):
    # `int` raises on NaN and Infinity, which are not valid JSON.
    return json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=int)


def _get_type_and_text(value) -> tuple[str, bytes | str | None]:
    match value:
        case _Number(literal):
            return "number", _expand_scientific_notation(literal)
        case str():
            return "string", _encode_utf8(value)
        case None:
            return "null", None
    return {bool: "boolean", list: "array", dict: "object"}[type(value)], json.dumps(
        value
    )


def _expand_scientific_notation(literal: str) -> str:
    if not (number_match := _NUMBER.fullmatch(literal)):
        return literal
    sign, integer_part, fraction, exponent = number_match.groups()
    digits = (
        "0" * _MAX_PADDING_ZEROS + integer_part + fraction + "0" * _MAX_PADDING_ZEROS
    )
    decimal_pos = int(
        min(
            max(_MAX_PADDING_ZEROS + len(integer_part) + float(exponent), 0),
            len(digits),
        )
    )
    return f"{sign}{digits[:decimal_pos].lstrip('0') or 0}.{digits[decimal_pos:].rstrip('0') or 0}"


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing unpaired surrogates with a question mark to match Spark."""
    return text.encode(errors="replace")
