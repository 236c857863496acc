"""Student entity resolution and room assignment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    trim,
    when,
)

from roomreel.functions.temporal import day_of
from roomreel.functions.text import normalize_name
from roomreel.operators.graph import label_components
from roomreel.operators.joins import join_skewed
from roomreel.operators.near_matches import one_edit_links
from roomreel.operators.ordered import OrderedGroups
from roomreel.plans.housing.records import STUDENTS, get_valid_records
from roomreel.sources.dataset import Source, read_table
from roomreel.sources.scratch import materialize, new_scratch_path
from roomreel.sources.tables import publish


def _build_match_keys(students: DataFrame) -> DataFrame:
    """Return `id`, birth date (`born`) and normalised name (`key`) for students with both a birthday and a name."""
    match_keys = students.select(
        "id", day_of("birthday").alias("born"), normalize_name("name").alias("key")
    )
    return match_keys.filter(col("born").isNotNull() & (trim("name") != ""))


def duplicate_enrolments(spark: SparkSession, source: Source) -> DataFrame:
    """Find students with the same birth date and name, after normalising case and spaces.

    Each row includes the group's lowest id as `person_id` and the group's size as `enrolments`.
    """
    match_keys = _build_match_keys(read_table(spark, source, "students"))
    groups = match_keys.groupBy("born", "key").agg(
        F.min("id").alias("person_id"), count("*").alias("enrolments")
    )
    duplicate_groups = groups.filter(col("enrolments") > 1)
    return join_skewed(match_keys, duplicate_groups, ["born", "key"]).select(
        "id", "person_id", "enrolments"
    )


def student_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each student a `person_id` using connected components over fuzzy name matches.

    Two students match if they share a birth date and their names are within edit distance 1.
    """
    students = read_table(spark, source, "students")
    edges = one_edit_links(_build_match_keys(students).toDF("node", "block", "text"))
    return label_components(students.select(col("id").alias("node")), edges).toDF(
        "id", "person_id", "enrolments"
    )


def student_room_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each student's room history to an SCD Type 2 table at `output`, with one row per stay.

    A stay is a run of consecutive records, in arrival order, with the same room. It is valid from the arrival
    of its first record until the next stay starts. The latest stay has a null `valid_to`.
    """
    records = get_valid_records(
        read_table(spark, source, "intake_records"), STUDENTS, "arrived_at"
    )
    order_cols = ["arrived_at", "record_id"]
    numbered = (
        OrderedGroups.of(
            materialize(records.select("id", "room", *order_cols)), ["id"], order_cols
        )
        .with_max_before("previous", struct(*order_cols, "room"))
        .with_column(
            "moves_in", (~col("room").eqNullSafe(col("previous.room"))).cast("int")
        )
        .with_sum_before("earlier_stays", col("moves_in"))
        .rows
    )
    # The first record of a stay is also exploded into the previous stay to supply that stay's `valid_to`.
    current_stay_no = col("earlier_stays") + col("moves_in")
    belongs_to_stay = col("stay_no") == current_stay_no
    stays = (
        numbered.withColumn(
            "stay_no",
            explode(sequence(greatest("earlier_stays", lit(1)), current_stay_no)),
        )
        .groupBy("id", "stay_no")
        .agg(
            F.min(when(belongs_to_stay, col("room"))).alias("room"),
            F.min("arrived_at").alias("valid_from"),
            F.min(when(~belongs_to_stay, col("arrived_at"))).alias("valid_to"),
            count_if(belongs_to_stay).alias("records"),
        )
    )
    return publish(stays, output or new_scratch_path(spark, "room-history"))
