"""Field types that validate, coerce and range-check JSON values.

Each value is passed as two columns: its JSON type and its text. Computing the JSON type is more expensive, so
common formats are matched on the text alone. Numeric text has full precision and no exponent.
The expressions never raise an error, regardless of the input value.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    regexp_extract,
    replace,
    timestamp_add,
    when,
)

from roomreel.functions.temporal import timestamp_literal

OK = "ok"
MISSING = "missing"
INVALID = "invalid"
LIMIT = "limit"

_WHOLE_NUMBER = r"^[ \t\r\n]*[+-]?[0-9]+(?:\.0+)?[ \t\r\n]*\z"
_DECIMAL_NUMBER = r"^[+-]?[0-9]+(?:\.[0-9]+)?\z"

_HOUR = "(?:[01][0-9]|2[0-3])"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = rf"{_HOUR}:[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?"
_ISO_IN_UTC = rf"^{_DATE}(?:[T ]{_TIME}Z?)?\z"
# Group 1 captures the local date and time, group 2 the UTC offset.
_ISO_WITH_OFFSET = rf"^({_DATE}[T ]{_TIME})([+-]{_HOUR}:?[0-5][0-9])\z"

# Epoch values above this magnitude are interpreted as milliseconds instead of seconds.
_MAX_EPOCH_SECONDS = 20_000_000_000


class FieldType(ABC):
    """Coerces values, typically `usual_json_type`, to `sql_type`. Out-of-range values get status `out_of_range`."""

    sql_type: str
    usual_json_type = "string"
    out_of_range = LIMIT

    @abstractmethod
    def accept(self, json_type: Column, text: Column) -> Column:
        """Coerce the value to this type, or return null if it is invalid."""

    def fits(self, value: Column) -> Column:
        """Check whether a coerced value is within the target column's limits."""
        return lit(True)


@dataclass(frozen=True)
class Integer(FieldType):
    """An integral number, a boolean, or a digit string with an optional sign and optional all-zero fraction."""

    bits: int = 32
    sql_type = "bigint"
    usual_json_type = "number"

    def __post_init__(self):
        if self.bits > 53:
            raise ValueError(
                "Integers are compared as doubles, which are exact only up to 53 bits."
            )

    def accept(self, json_type: Column, text: Column) -> Column:
        integral_value = when(text.rlike(_WHOLE_NUMBER), text.try_cast("double"))
        return integral_value.when(
            json_type == "boolean", (text == "true").cast("double")
        )

    def fits(self, value: Column) -> Column:
        return value.between(-(2 ** (self.bits - 1)), 2 ** (self.bits - 1) - 1)


@dataclass(frozen=True)
class Text(FieldType):
    """Any string, including the empty string. Length is measured in code points."""

    max_length: int | None = None
    sql_type = "string"

    def accept(self, json_type: Column, text: Column) -> Column:
        return when(json_type == "string", text)

    def fits(self, value: Column) -> Column:
        return (
            lit(True) if self.max_length is None else length(value) <= self.max_length
        )


@dataclass(frozen=True)
class Choice(FieldType):
    """A string that exactly matches one of `options`."""

    options: tuple[str, ...]
    sql_type = "string"

    def accept(self, json_type: Column, text: Column) -> Column:
        return when(text.isin(*self.options) & (json_type == "string"), text)


@dataclass(frozen=True)
class Timestamp(FieldType):
    """An ISO date or datetime, or epoch seconds or milliseconds, normalized to UTC and limited to years 1-9999."""

    sql_type = "timestamp_ntz"
    out_of_range = INVALID

    def accept(self, json_type: Column, text: Column) -> Column:
        return (
            when(
                text.rlike(_ISO_IN_UTC),
                replace(text, lit("Z")).try_cast("timestamp_ntz"),
            )
            .when(text.rlike(_ISO_WITH_OFFSET), _parse_offset_timestamp(text))
            .when(text.rlike(_DECIMAL_NUMBER), _parse_epoch_timestamp(text))
        )

    def fits(self, value: Column) -> Column:
        return value.between(
            timestamp_literal(date.min), timestamp_literal(datetime.max)
        )


def _parse_offset_timestamp(text: Column) -> Column:
    local_timestamp = regexp_extract(text, _ISO_WITH_OFFSET, 1).try_cast(
        "timestamp_ntz"
    )
    offset_hhmm = replace(regexp_extract(text, _ISO_WITH_OFFSET, 2), lit(":")).try_cast(
        "int"
    )
    return timestamp_add(
        "MINUTE",
        -((offset_hhmm / 100).cast("int") * 60 + offset_hhmm % 100),
        local_timestamp,
    )


def _parse_epoch_timestamp(text: Column) -> Column:
    # Both branches round to microseconds and return null for values far outside the timestamp range.
    is_milliseconds = F.abs(text.try_cast("decimal(38,20)")) > _MAX_EPOCH_SECONDS
    microseconds = when(
        is_milliseconds, text.try_cast("decimal(18,3)") * 1_000
    ).otherwise(text.try_cast("decimal(18,6)") * 1_000_000)
    return timestamp_add(
        "MICROSECOND", microseconds.cast("bigint"), timestamp_literal(date(1970, 1, 1))
    )
