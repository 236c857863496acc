import random
from datetime import date, datetime, timedelta

from pyspark.sql.functions import col

from roomreel.functions.temporal import (
    age_in_years,
    hour_of,
    microseconds_between,
    format_timestamp,
)
from tests.support import ts, create_df, tuples


def complete_years(start, end):
    before_anniversary = (end.month, end.day, end.time()) < (
        start.month,
        start.day,
        start.time(),
    )
    return end.year - start.year - before_anniversary


def test_ages_around_anniversaries_and_leap_days(spark):
    rng = random.Random(1)

    def sample_near_leap_day():
        return datetime(rng.randint(1995, 2005), 2, 26) + timedelta(
            days=rng.randint(0, 5)
        )

    offsets = [timedelta(0), timedelta(microseconds=1), timedelta(hours=23)]
    cases = [
        (sample_near_leap_day() + rng.choice(offsets), sample_near_leap_day())
        for _ in range(3000)
    ]
    df = create_df(
        spark,
        "birthday timestamp_ntz, as_of date",
        [(dob, as_of.date()) for dob, as_of in cases],
    )
    expected = [
        (complete_years(dob, as_of) if dob <= as_of else -complete_years(as_of, dob),)
        for dob, as_of in cases
    ]
    assert tuples(df.select(age_in_years("birthday", col("as_of")))) == expected


def test_age_is_null_for_null_birthday(spark):
    df = create_df(spark, "birthday timestamp_ntz", [(None,)])
    assert tuples(df.select(age_in_years("birthday", date(2026, 1, 1)))) == [(None,)]


def test_ntz_timestamps_are_unaffected_by_dst_gap(spark):
    df = create_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(ts("2024-03-10 02:30:00.25"), ts("2024-03-10 01:30"))],
    )
    result_df = df.select(
        microseconds_between("a", "b"),
        hour_of("a"),
        format_timestamp("a", "T"),
        format_timestamp("b", " "),
    )
    assert tuples(result_df) == [
        (
            -3_600_250_000,
            ts("2024-03-10 02:00"),
            "2024-03-10T02:30:00.250000",
            "2024-03-10 01:30:00",
        )
    ]
