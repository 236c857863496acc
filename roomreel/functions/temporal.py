"""Age, duration and date truncation helpers for `timestamp_ntz` columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_add,
    dayofmonth,
    hour,
    instr,
    lit,
    lpad,
    month,
    pmod,
    replace,
    rpad,
    timestamp_add,
    trunc,
    when,
    year,
)

MICROSECONDS_PER_HOUR = 3_600_000_000


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_literal(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal. Dates are converted to midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the first day of its month."""
    return trunc(day_of(timestamp), "month")


def week_of(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the Monday that starts its week."""
    return trunc(day_of(timestamp), "week")


def hour_of(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), day_of(timestamp).cast("timestamp_ntz")
    )


def is_past_midnight(timestamp: Column | str) -> Column:
    return _to_column(timestamp) > day_of(timestamp).cast("timestamp_ntz")


def ceil_to_date(timestamp: Column | str) -> Column:
    """Round the timestamp up to a date. A timestamp at exactly midnight keeps its date."""
    return date_add(day_of(timestamp), is_past_midnight(timestamp).cast("int"))


def age_in_years(birthday: Column | str, as_of: Column | date) -> Column:
    """Return the full years from `birthday` to the start of the `as_of` date, truncated toward zero.

    A year is complete once the month, day and time of day are reached, so leap-day birthdays roll over on
    1 March in non-leap years. Birthdays after `as_of` give zero or a negative age.
    """

    def encode_date(day: Column) -> Column:
        return (
            year(day).cast("bigint") * 10_000 + month(day) * 100 + dayofmonth(day) * 2
        )

    encoded_birthday = encode_date(day_of(birthday)) + is_past_midnight(birthday).cast(
        "int"
    )
    return ((encode_date(lit(as_of)) - encoded_birthday) / 10_000).cast("int")


def microseconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference `end - start` in microseconds."""
    return call_function(
        "div", _to_column(end) - _to_column(start), lit(timedelta(microseconds=1))
    )


def epoch_microseconds(timestamp: Column | str) -> Column:
    return microseconds_between(timestamp_literal(date(1970, 1, 1)), timestamp)


def sum_microseconds(microseconds: Column | str) -> Column:
    """Sum as an exact decimal so that equal totals tie. A bigint would overflow after tens of millions of rentals."""
    return F.sum(_to_column(microseconds).cast("decimal(18,0)"))


def microseconds_to_hours(microseconds: Column | str) -> Column:
    return _to_column(microseconds).cast("double") / MICROSECONDS_PER_HOUR


def hours_between(start: Column | str, end: Column | str) -> Column:
    return microseconds_to_hours(microseconds_between(start, end))


def format_timestamp(timestamp: Column | str, separator: str) -> Column:
    """Format as `YYYY-MM-DD<separator>HH:MM:SS`, with six fractional digits if the microseconds are non-zero."""
    text = replace(_to_column(timestamp).cast("string"), lit(" "), lit(separator))
    decimal_pos = instr(text, ".")
    return when(decimal_pos > 0, rpad(text, decimal_pos + 6, lit("0"))).otherwise(text)


def format_interval(interval: Column) -> Column:
    """Format a day-time interval like `str(timedelta)`: '2 days, 1:00:00', or '-1 day, 23:00:00' for -1 hour."""

    def count_units(unit_micros: int, duration_micros: Column) -> Column:
        return call_function("div", duration_micros, lit(unit_micros))

    def format_component(prefix: str, number: Column, width: int) -> Column:
        return concat(lit(prefix), lpad(number.cast("string"), width, "0"))

    total_micros = call_function("div", interval, lit(timedelta(microseconds=1)))
    micros_of_day = pmod(total_micros, lit(24 * MICROSECONDS_PER_HOUR))
    days = count_units(24 * MICROSECONDS_PER_HOUR, total_micros - micros_of_day)
    fraction = micros_of_day % 1_000_000
    day_suffix = when(F.abs(days) == 1, " day, ").otherwise(" days, ")
    return concat(
        when(days == 0, "").otherwise(concat(days.cast("string"), day_suffix)),
        count_units(MICROSECONDS_PER_HOUR, micros_of_day).cast("string"),
        format_component(":", count_units(60_000_000, micros_of_day) % 60, 2),
        format_component(":", count_units(1_000_000, micros_of_day) % 60, 2),
        when(fraction == 0, "").otherwise(format_component(".", fraction, 6)),
    )


def split_into_periods(
    cutoffs: Sequence[date],
) -> list[tuple[date | None, date | None]]:
    """Return the consecutive (start, end) periods delimited by ascending `cutoffs`. None means unbounded."""
    return list(pairwise([None, *cutoffs, None]))


def in_period(timestamp: Column | str, start: date | None, end: date | None) -> Column:
    """Check whether the timestamp is in the half-open interval [`start`, `end`). None means unbounded."""
    start_condition = (
        lit(True)
        if start is None
        else _to_column(timestamp) >= timestamp_literal(start)
    )
    return (
        start_condition
        if end is None
        else start_condition & (_to_column(timestamp) < timestamp_literal(end))
    )
