"""Compare the generic operators with brute-force implementations on random data with one hot key."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc,
    floor,
    greatest,
    lit,
    timestamp_seconds,
)

from roomreel.operators import intervals, ranking
from roomreel.operators.joins import join_salted
from roomreel.operators.ordered import SLICE_ROWS_SETTING, OrderedGroups
from roomreel.operators.ranges import explode_range
from roomreel.operators.set_overlap import find_overlapping_sets
from tests.support import create_df, ordered, settings, collect_task_metrics

MICROS_PER_MINUTE = 60_000_000


def skewed_key(rng, num_keys=12):
    return 0 if rng.random() < 0.4 else rng.randrange(num_keys)


def timestamp_at_minute(minute):
    return datetime(2025, 1, 1, 23) + timedelta(minutes=minute)


def test_running_aggregates(spark, any_group_size):
    rng = random.Random(1)
    rows = [
        (skewed_key(rng, 40) or None, index, rng.choice([None, *range(-5, 90)]))
        for index in range(300)
    ]
    expected, values_by_key = [], defaultdict(list)
    for key, index, value in reversed(rows):
        preceding = [other for other in values_by_key[key] if other is not None]
        values_by_key[key].append(value)
        expected.append(
            (
                key,
                index,
                value,
                len(values_by_key[key]),
                sum(preceding),
                max(preceding, default=None),
            )
        )

    groups = OrderedGroups.of(
        create_df(spark, "key int, turn int, value int", rows), ["key"], [desc("turn")]
    )
    result = (
        groups.with_row_number("n")
        .with_sum_before("sum", F.col("value"))
        .with_max_before("max", F.col("value"))
    )
    assert ordered(result.rows) == ordered(expected)


def test_explode_range_handles_any_length(spark):
    ranges_df = create_df(
        spark,
        "low bigint, high bigint",
        [(3, 2), (5, 5), (-1, 25_000), (1, 10_000), (None, 1)],
    )
    exploded_df = explode_range(ranges_df, "n", F.col("low"), F.col("high"))
    stats_df = exploded_df.groupBy("low").agg(
        F.min("n"), F.max("n"), count("n"), count_distinct("n")
    )
    assert ordered(stats_df) == [
        (-1, -1, 25_000, 25_002, 25_002),
        (1, 1, 10_000, 10_000, 10_000),
        (5, 5, 5, 1, 1),
    ]


def test_ranking_keeps_ties_and_ranks_nulls_first(spark):
    df = create_df(
        spark,
        "id int, team string, points int",
        [
            (1, "a", None),
            (2, "a", None),
            (3, "a", 9),
            (4, None, 5),
            (5, None, 5),
            (6, None, 4),
            (7, None, 3),
        ],
    )
    assert ordered(ranking.leaders(df, "points", by=["team"]).select("id")) == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]
    assert ordered(ranking.filter_top_ranks(df, "points", 3).select("id", "rank")) == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 3),
    ]
    top_per_team_df = ranking.filter_top_ranks(df, "points", 2, by=["team"])
    assert ordered(top_per_team_df.select("id", "rank")) == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 1),
        (5, 1),
        (6, 2),
    ]


def test_overlaps_and_covered_time(spark, any_group_size):
    rng = random.Random(2)
    starts = [(skewed_key(rng), rng.randrange(60)) for _ in range(120)]
    spans = [
        (id, key, start, start + rng.choice([-2, 0, 1, 1, 2, 3, 25]))
        for id, (key, start) in enumerate(starts)
    ]
    df = create_df(
        spark,
        "id int, key int, start timestamp_ntz, end timestamp_ntz",
        [
            (i, k, timestamp_at_minute(s), timestamp_at_minute(e))
            for i, k, s, e in spans
        ],
    )

    minute_sets = [(id, key, set(range(start, end))) for id, key, start, end in spans]
    expected_pairs = [
        (k, a, b, MICROS_PER_MINUTE * len(x & y))
        for (a, k, x), (b, other_key, y) in combinations(minute_sets, 2)
        if k == other_key and x & y
    ]
    assert ordered(intervals.overlapping_pairs(df, "key", "id")) == sorted(
        expected_pairs
    )

    covered_minutes = defaultdict(set)
    for _, key, minutes in minute_sets:
        covered_minutes[key] |= minutes
    assert dict(ordered(intervals.covered_time(df, "key", "id"))) == {
        key: MICROS_PER_MINUTE * len(minutes)
        for key, minutes in covered_minutes.items()
        if minutes
    }


@pytest.mark.parametrize("keys", [2000, 1], ids=["many keys", "one key"])
def test_interval_sweep_parallelism_scales_with_input_size(spark, keys):
    """Each interval lasts 90 seconds, and intervals with the same key start 60 seconds apart."""
    start = floor(F.col("id") / keys) * 60
    timestamp_cols = {
        "start": timestamp_seconds(start),
        "end": timestamp_seconds(start + 90),
    }
    df = spark.range(8000).withColumn("key", F.col("id") % keys)
    df = df.withColumns(
        {name: col.cast("timestamp_ntz") for name, col in timestamp_cols.items()}
    )

    def check_overlaps():
        pairs_df = intervals.overlapping_pairs(df, "key", "id").drop("key")
        assert ordered(pairs_df) == [
            (id, id + keys, MICROS_PER_MINUTE // 2) for id in range(8000 - keys)
        ]

    small_task_conf = {"spark.roomreel.taskRows": 500, SLICE_ROWS_SETTING: 100}
    with settings(spark, small_task_conf):
        task_metrics = collect_task_metrics(spark, check_overlaps)
    assert max(task["Output Metrics"]["Records Written"] for task in task_metrics) < 600


def test_sessionize(spark):
    rng = random.Random(3)
    starts = [(skewed_key(rng, 4), rng.randrange(0, 9000, 5)) for _ in range(400)]
    spans = [
        (key, start, start + rng.choice([0, 0, 0, 1, 100])) for key, start in starts
    ]
    expected = []
    for key, start, end in sorted(spans):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + 30:
            expected[-1][2:] = max(end, expected[-1][2]), expected[-1][3] + 1
        else:
            expected.append([key, start, end, 1])

    df = create_df(
        spark,
        "key int, start timestamp_ntz, end timestamp_ntz, events int",
        [(k, timestamp_at_minute(s), timestamp_at_minute(e), 1) for k, s, e in spans],
    )
    assert ordered(intervals.sessionize(df, "key", 30)) == [
        (k, timestamp_at_minute(s), timestamp_at_minute(e), n)
        for k, s, e, n in expected
    ]


@pytest.mark.parametrize("widespread, tile", [(1, 3), (12, 5), (1000, 1000)])
def test_overlapping_sets_match_brute_force(spark, widespread, tile):
    rng = random.Random(4)
    sets = [
        {item for item in range(40) if rng.random() < 1.5 / (item + 1.5) + 0.03}
        for _ in range(70)
    ]
    members_df = create_df(
        spark,
        "set int, item int, weight int",
        [(id, item, item * item) for id, items in enumerate(sets) for item in items],
    )
    expected = [
        (a, b, len(x), len(y), len(x & y), sum(item * item for item in x & y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if len(x & y) >= max(2, len(x) // 2, len(y) // 2)
    ]
    pairs_df = find_overlapping_sets(
        members_df, lambda size: greatest(lit(2), floor(size / 2)), widespread, tile
    )
    assert len(expected) > 100 and ordered(pairs_df) == expected


def test_item_shared_by_all_sets_generates_no_candidate_pairs(spark):
    """A self-join of the 300,000 sets on the common item would produce 45 billion pairs."""
    members_df = spark.range(300_000).select(
        F.col("id").alias("set"), floor(F.col("id") / 2).alias("item")
    )
    pairs_df = find_overlapping_sets(
        members_df.union(members_df.withColumn("item", lit(-1))), lambda _size: lit(2)
    )
    assert ordered(
        pairs_df.groupBy("shared", F.col("set_b") - F.col("set_a")).count()
    ) == [(2, 1, 150_000)]


def test_salted_join_matches_unsalted_join(spark):
    rng = random.Random(5)
    left_df = create_df(
        spark,
        "key int, a int",
        [(skewed_key(rng), rng.randrange(50)) for _ in range(200)],
    )
    right_df = create_df(
        spark,
        "key int, b int",
        [(rng.choice([None, *range(14)]), b) for b in range(60)],
    )
    assert ordered(join_salted(left_df, right_df, "key", rows_per_salt=9)) == ordered(
        left_df.join(right_df, "key")
    )
