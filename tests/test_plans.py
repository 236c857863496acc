"""Tests for the physical plan properties that determine whether a job scales to much larger inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get_json_object, spark_partition_id, when

from roomreel.operators.joins import join_salted, join_skewed
from roomreel.operators.ordered import SLICE_ROWS_SETTING, OrderedGroups
from roomreel.plans.housing import intake
from roomreel.plans.housing import reports as room_reports
from roomreel.plans.rentals import actors, reports
from roomreel.sources import scratch
from roomreel.sources.dataset import read_tables
from roomreel.sources.json_arrays import read_json_arrays
from tests.support import explain_plan, settings, tuples

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
# Lower the AQE thresholds so that Spark treats a few hundred kilobytes as it would many gigabytes.
TINY_PARTITIONS = NO_BROADCAST | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 32,
}
# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000

STANDARD_REPORTS = [
    room_reports.room_student_counts,
    room_reports.rooms_lowest_average_age,
    room_reports.rooms_largest_age_difference,
    room_reports.rooms_with_mixed_sexes,
    reports.films_per_category,
    reports.top_actors_by_rentals,
    reports.top_category_by_revenue,
    reports.films_not_in_inventory,
    reports.top_actors_in_children_films,
    reports.customer_activity_by_city,
    reports.top_category_by_hours_per_city,
]


def max_partition_fraction(df):
    sizes = [
        size
        for _, size, _ in tuples(
            df.groupBy(spark_partition_id()).agg(count("*"), F.max(F.hash("*")))
        )
    ]
    return max(sizes) / sum(sizes)


def create_skewed_df(spark):
    return spark.range(0, 90_000, 1, 16).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id") % 999)
    )


@pytest.mark.parametrize("report", STANDARD_REPORTS, ids=lambda report: report.__name__)
def test_standard_report_needs_no_python_udfs_or_table_broadcasts(
    spark, supplied, report
):
    with settings(spark, NO_BROADCAST):
        plan = explain_plan(report(spark, supplied))
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)
    # The top-actor reports broadcast only their few highest counts.
    assert len(re.findall(r"\) BroadcastExchange", plan)) == report.__name__.startswith(
        "top_actors"
    )


@pytest.mark.parametrize(
    "report, expected",
    [
        (room_reports.room_student_counts, r"ReadSchema: struct<room:bigint>"),
        (room_reports.rooms_lowest_average_age, "TakeOrderedAndProject"),
        (reports.films_not_in_inventory, "LeftAnti"),
        (
            reports.top_actors_in_children_films,
            r"PushedFilters: .*EqualTo\(name,Children\)",
        ),
        (
            reports.top_category_by_hours_per_city,
            r"PushedFilters: .*Or\(StringStartsWith\(city,A\),StringContains",
        ),
        (actors.top_actors_per_city, r"row_number\(\), 3, Partial"),
        (intake.validate_room_records, r"PushedFilters: .*EqualTo\(entity,rooms\)"),
    ],
)
def test_plan_prunes_rows_and_columns_early(spark, supplied, report, expected):
    assert re.search(expected, explain_plan(report(spark, supplied)))


def test_validation_uses_jit_compilable_codegen_without_shuffle(spark, supplied):
    validated_df = intake.validate_student_records(spark, supplied)
    max_method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(validated_df, "codegen")
    )
    # One codegen stage runs before the exact parser, which handles only a few records, and one runs after it.
    assert (
        len(max_method_sizes) == 2
        and max(map(int, max_method_sizes)) < JIT_METHOD_SIZE_LIMIT
    )
    assert "Exchange" not in explain_plan(validated_df)


def test_skew_join_filters_null_keys_before_shuffle(spark, supplied):
    students_df, rooms_df = read_tables(spark, supplied, "students", "rooms")
    assert "PushedFilters: [IsNotNull(room)]" in explain_plan(
        join_skewed(students_df, rooms_df.toDF("room", "room_name"), "room")
    )


def test_join_does_not_reshuffle_prepartitioned_input(spark):
    with settings(spark, NO_BROADCAST), scratch.cache_partitioned_by_keys(
        spark.range(9000), "id"
    ) as cached_df:
        plan = explain_plan(cached_df.join(spark.range(5), "id"), "simple")
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark):
    skewed_df = create_skewed_df(spark)
    counts_df = skewed_df.groupBy("key").count()
    with settings(spark, TINY_PARTITIONS):
        assert max_partition_fraction(skewed_df.join(counts_df, "key")) > 1 / 3
        assert max_partition_fraction(join_skewed(skewed_df, counts_df, "key")) < 0.1


def test_salted_join_distributes_hot_key_fanout_even_for_small_input(spark):
    skewed_df = create_skewed_df(spark)
    right_df = spark.range(5000).select(
        (col("id") % 999).alias("key"), col("id").alias("other")
    )
    assert max_partition_fraction(join_salted(skewed_df, right_df, "key")) < 0.2


def test_row_numbering_distributes_large_group_across_tasks(spark):
    with settings(spark, TINY_PARTITIONS | {SLICE_ROWS_SETTING: 1000}):
        numbered_groups = OrderedGroups.of(
            create_skewed_df(spark), ["key"], ["id"]
        ).with_row_number("place")
        assert max_partition_fraction(numbered_groups.rows) < 0.1


def test_large_json_file_is_read_in_parallel_preserving_order(spark, tmp_path):
    elements = (
        f'{{"id": {id}}}' if id % 5 else f'{{"id": {id}, "more": {{"a": "}}"}}}}'
        for id in range(1, 200_001)
    )
    (tmp_path / "large.json").write_text(f"[{','.join(elements)}]")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256KB"}):
        elements_df = read_json_arrays(spark, str(tmp_path)).elements
        assert (
            elements_df.filter(
                get_json_object("payload", "$.id") == col("position")
            ).count()
            == 200_000
        )
        assert max_partition_fraction(elements_df) < 1 / 3
