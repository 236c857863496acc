"""Tests for how set overlap counting is distributed across Spark tasks."""

import pytest
from pyspark.sql.functions import array, col, explode, floor, lit, xxhash64

from roomreel.operators.set_overlap import find_overlapping_sets
from tests.support import create_df, ordered, settings, collect_task_metrics


def rows_written(task_metrics):
    return [task["Output Metrics"]["Records Written"] for task in task_metrics]


def test_task_count_scales_with_pair_count_when_one_set_overlaps_all_others(spark):
    small_sets_df = spark.range(2000).select(
        col("id").alias("set"), (col("id") % 10).alias("item")
    )
    members_df = small_sets_df.union(spark.range(10).select(lit(-1), "id"))

    def count_pairs():
        pairs_df = find_overlapping_sets(members_df, lambda _size: lit(1), tile=64)
        assert ordered(pairs_df.groupBy("size_a", "shared").count()) == [
            (1, 1, 199_000),
            (10, 1, 2000),
        ]

    with settings(spark, {"spark.roomreel.taskRows": 5000}):
        assert max(rows_written(collect_task_metrics(spark, count_pairs))) < 10_000


def test_prunes_candidate_pairs_when_only_one_set_has_frequent_items(spark):
    """Each group of 100 sets shares one item. Only the first set per group also contains two frequent items."""
    sets_df = spark.range(20_000).toDF("set")
    frequent_df = sets_df.filter(col("set") % 100 == 0).withColumn(
        "item", explode(lit([-1, -2]))
    )
    infrequent_df = sets_df.withColumn(
        "item", explode(array(floor(col("set") / 100), col("set") + 1000))
    )

    def count_pairs():
        pairs_df = find_overlapping_sets(
            infrequent_df.union(frequent_df), lambda _size: lit(2), widespread=150
        )
        assert ordered(pairs_df.groupBy("shared").count()) == [(2, 19_900)]

    # Membership rows that can overlap and matching pairs are each written once, about 20,000 rows each.
    assert sum(rows_written(collect_task_metrics(spark, count_pairs))) < 45_000


def test_shuffle_writes_less_than_three_bytes_per_pair(spark):
    """Each of 200 items is in 150 sets, giving 2.2 million pairs. Only duplicate sets share all five items."""
    sets_df = spark.range(6000).select(
        xxhash64("id").alias("set"), floor(col("id") / 2).alias("twins")
    )
    low = col("twins") % 40
    middle = floor(col("twins") / 40) % 40
    high = floor(col("twins") / 1600)
    items = array(*((low + i * middle + i * i * high) % 40 + 40 * i for i in range(5)))
    members_df = sets_df.select("set", explode(items).alias("item"))

    def count_pairs():
        assert find_overlapping_sets(members_df, lambda _size: lit(5)).count() == 3000

    with settings(
        spark,
        {"spark.roomreel.taskRows": 50_000, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        task_metrics = collect_task_metrics(spark, count_pairs)
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics
        )
        < 3 * 2_235_000
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([("a", 1), ("b", 1)], []),
        ([("a", 1), ("a", 2), ("b", 3), ("b", 4)], []),
        (
            [
                ("a", 1),
                ("a", 2),
                ("a", None),
                ("b", 1),
                ("b", 2),
                ("c", 1),
                ("c", None),
                (None, 1),
                (None, 2),
            ],
            [("a", "b", 3, 2, 2, 0)],
        ),
    ],
    ids=["no members", "all too small", "nothing shared", "nulls"],
)
def test_handles_empty_results_and_counts_null_items_in_size_but_not_overlap(
    spark, rows, expected
):
    members_df = create_df(spark, "set string, item int", rows)
    assert ordered(find_overlapping_sets(members_df, lambda _size: lit(2))) == expected
