"""Streaming jobs for student housing."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, count_if

from roomreel.functions.temporal import day_of
from roomreel.operators.joins import union_all
from roomreel.operators.validation import NOT_OBJECT, is_valid
from roomreel.plans.housing.records import (
    FIELDS,
    STUDENTS,
    validate_records,
    filter_by_entity,
)
from roomreel.plans.housing.reports import AS_OF, compute_room_metrics
from roomreel.plans.housing.store import HousingStore
from roomreel.sources.dataset import Source, read_table
from roomreel.sources.tables import KeyedTable, Table
from roomreel.streaming.base import FILES_PER_BATCH, StreamJob


class StudentLoad(StreamJob):
    """Loads student records from `intake_records` into the housing store in the job's folder.

    Rooms must already be loaded. Each micro-batch is treated as a delivery and deduplicated against the target
    table, so an ID is inserted only once, regardless of when it first arrived. The table is kept sorted by ID, so a
    batch reads only the files in its own ID range.

    The first record for each ID is kept, so files must arrive in `record_id` order. An out-of-order batch
    fails the job before any of its rows are written.
    """

    @cached_property
    def housing(self) -> HousingStore:
        return HousingStore(self.spark, self.folder)

    @cached_property
    def read_so_far(self) -> Table:
        return Table(self.spark, self.path("read_so_far"), "record_id bigint")

    def history(self) -> dict[Table, str]:
        return {self.housing.students: "id", self.housing.quarantine: "record_id"}

    def changes(self) -> DataFrame:
        return filter_by_entity(self.feed("intake_records"), STUDENTS)

    def store(self, batch: DataFrame, label: str) -> None:
        self._require_order(batch, label)
        self.housing.load_entity(batch, STUDENTS, label)

    def result(self) -> DataFrame:
        return self.housing.students.read().select(*FIELDS[STUDENTS], "record_id")

    def _require_order(self, batch: DataFrame, label: str) -> None:
        previous_max = (
            self.read_so_far.read(before=label).select(F.max("record_id")).scalar()
        )
        min_id, max_id, high_water_mark = (
            batch.agg(F.min("record_id"), F.max("record_id"))
            .select("*", previous_max)
            .first()
        )
        if min_id is None:
            return
        if high_water_mark is not None and min_id <= high_water_mark:
            raise ValueError(
                f"Record {min_id} landed after record {high_water_mark}; files must land in record order."
            )
        self.read_so_far.replace(self.read_so_far.one_row({"record_id": max_id}), label)


class IntakeQuality(StreamJob):
    """Computes rejection counts and rates for `intake_records` by entity and arrival date."""

    aggregates_in_state = True

    @cached_property
    def quality(self) -> KeyedTable:
        schema = "entity string, arrival_day date, records bigint, rejected bigint, not_objects bigint, reject_rate double"
        return KeyedTable(
            self.spark, self.path("quality"), schema, key=["entity", "arrival_day"]
        )

    def changes(self) -> DataFrame:
        records = self.feed("intake_records")
        return (
            union_all(validate_records(records, entity) for entity in FIELDS)
            .groupBy("entity", day_of("arrived_at").alias("arrival_day"))
            .agg(
                count("*").alias("records"),
                count_if(~is_valid()).alias("rejected"),
                count_if(array_contains("faults", NOT_OBJECT)).alias("not_objects"),
            )
            .withColumn("reject_rate", col("rejected") / col("records"))
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.quality.upsert(batch, label)

    def result(self) -> DataFrame:
        return self.quality.read()


class RoomStatistics(StreamJob):
    """Updates the room report metrics from the `students` stream. The rooms table is static."""

    needs_source = True
    aggregates_in_state = True

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        source: Source,
        files_per_batch: int = FILES_PER_BATCH,
        as_of: date = AS_OF,
    ):
        super().__init__(spark, landing, folder, source, files_per_batch)
        self.as_of = as_of

    @cached_property
    def statistics(self) -> KeyedTable:
        schema = "id bigint, students_count bigint, average_age double, age_difference double, mixed boolean"
        return KeyedTable(self.spark, self.path("statistics"), schema, key=["id"])

    def changes(self) -> DataFrame:
        return compute_room_metrics(self.feed("students"), self.as_of)

    def store(self, batch: DataFrame, label: str) -> None:
        self.statistics.upsert(batch, label)

    def result(self) -> DataFrame:
        rooms = read_table(self.spark, self.source, "rooms").select("id")
        return rooms.join(self.statistics.read(), "id", "left").fillna(
            {"students_count": 0, "mixed": False}
        )
