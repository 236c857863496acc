"""Load incoming records into the housing tables.

Each load writes to the store in the `store` directory, which defaults to a new one under the shared scratch
directory. A new store is seeded with the rooms and students from `source`, which is never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from roomreel.functions.temporal import in_period, split_into_periods
from roomreel.operators.joins import union_all
from roomreel.operators.keyed_load import INSERTED, UNCHANGED
from roomreel.plans.housing.records import FIELDS, ROOMS, STUDENTS
from roomreel.plans.housing.store import HousingStore, ErrorPolicy
from roomreel.sources.dataset import Source, read_table
from roomreel.sources.scratch import cleared_afterwards, new_scratch_path
from roomreel.sources.tables import unique_label

# Arrival dates on which the second and third deliveries start.
DELIVERY_CUTOFFS = (date(2025, 4, 1), date(2025, 8, 1))


def _open_store_and_records(
    spark: SparkSession, source: Source, store: str | None, *entities: str
) -> tuple[HousingStore, DataFrame]:
    housing = HousingStore(spark, store or new_scratch_path(spark, "housing")).adopt(
        source, *(entities or FIELDS)
    )
    return housing, read_table(spark, source, "intake_records")


def load_rooms(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Insert the first valid room record for each new id and return the resulting table."""
    housing, records = _open_store_and_records(spark, source, store, ROOMS)
    housing.load_entity(records, ROOMS, unique_label())
    return housing.rooms.read().select(*FIELDS[ROOMS], "record_id")


def load_students(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Load rooms, then valid students with a new id and an existing room. Return the students table."""
    housing, records = _open_store_and_records(spark, source, store)
    housing.load(records, unique_label())
    return housing.students.read().select(*FIELDS[STUDENTS], "record_id")


def load_students_strict(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    policy: ErrorPolicy = ErrorPolicy.FAIL,
) -> DataFrame:
    """Load each student file atomically and return its status, 'loaded' or 'refused'.

    Rejection reasons are recorded in the store's `refused_files` table.
    """
    housing, records = _open_store_and_records(spark, source, store)
    delivery = unique_label()
    housing.load_entity(records, ROOMS, delivery)
    result = housing.load_entity(records, STUDENTS, delivery, policy)

    insert_counts = result.rows.groupBy("file_id").agg(
        count_if(col("outcome") == INSERTED).alias("inserted")
    )
    rejected_files = housing.refused_files.read().filter(col("delivery") == delivery)
    return insert_counts.join(rejected_files, "file_id", "left").select(
        "file_id",
        when(col("fatal_records").isNull(), "loaded")
        .otherwise("refused")
        .alias("status"),
        coalesce("fatal_records", lit(0)).alias("fatal_records"),
        "first_fatal_record",
        "inserted",
    )


def upsert_students_latest(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Upsert the latest record per student. Return all students, marked 'inserted', 'updated' or 'unchanged'."""
    housing, records = _open_store_and_records(spark, source, store)
    delivery = unique_label()
    housing.load_entity(records, ROOMS, delivery)
    housing.correct_students(records, delivery)
    outcome = when(col("delivery") == delivery, col("change")).otherwise(UNCHANGED)
    return housing.students.read().select(*FIELDS[STUDENTS], outcome.alias("outcome"))


def load_deliveries(
    housing: HousingStore,
    records: DataFrame,
    cutoffs: Sequence[date],
    policy: ErrorPolicy = ErrorPolicy.QUARANTINE,
    stop_after: tuple[int, str] | None = None,
) -> None:
    """Split records into deliveries 1, 2, ... by `arrived_at` and load them in order, skipping completed steps.

    `stop_after` is a (delivery number, entity) pair; the run stops once that step is committed.
    """
    for delivery_number, period in enumerate(split_into_periods(cutoffs), start=1):
        delivery_records = records.filter(in_period("arrived_at", *period))
        for entity in (ROOMS, STUDENTS):
            with cleared_afterwards(housing.spark):
                housing.load_entity(
                    delivery_records, entity, str(delivery_number), policy
                )
            if (delivery_number, entity) == stop_after:
                return


def load_resume_after_stop(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    cutoffs: Sequence[date] = DELIVERY_CUTOFFS,
    stop_after: tuple[int, str] = (2, ROOMS),
) -> DataFrame:
    """Load deliveries up to `stop_after`, then resume using only the state persisted in the store's directory.

    Return the students with the `delivery` that inserted each one, or 0 for pre-existing rows.
    """
    housing, records = _open_store_and_records(spark, source, store)
    load_deliveries(housing, records, cutoffs, stop_after=stop_after)
    resumed_store = HousingStore(spark, housing.folder)
    load_deliveries(resumed_store, records, cutoffs)
    delivery = coalesce(_delivery_number("delivery"), lit(0))
    return resumed_store.students.read().select(
        *FIELDS[STUDENTS], delivery.alias("delivery")
    )


def replay_orphan_students(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    cutoffs: Sequence[date] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Load deliveries in order, retrying orphan students until their room arrives. Return each orphan's outcome."""
    housing, records = _open_store_and_records(spark, source, store)
    load_deliveries(housing, records, cutoffs, ErrorPolicy.HOLD)
    pending = housing.held.read().withColumn("outcome", lit("waiting"))
    return union_all([housing.settled.read(), pending]).select(
        "record_id",
        "id",
        "room",
        _delivery_number("held_in").alias("held_in"),
        "outcome",
        _delivery_number("delivery").alias("settled_in"),
    )


def _delivery_number(delivery_col: str) -> Column:
    return col(delivery_col).try_cast("int")
