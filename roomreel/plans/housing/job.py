"""Housing ETL job: ingest JSON files, persist validated tables and export reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roomreel.operators.joins import union_all
from roomreel.operators.validation import validate
from roomreel.plans.batch import BatchRun, raise_if_failed, run_query_file
from roomreel.plans.housing.layout import cluster_by_room
from roomreel.plans.housing.lookups import StudentIndexes
from roomreel.plans.housing.records import FIELDS, ROOMS, STUDENTS
from roomreel.plans.housing.store import HousingStore, ErrorPolicy
from roomreel.plans.housing.user_queries import ROOM_REPORTS_FILE, housing_sql
from roomreel.session import run_concurrently
from roomreel.sources import files, scratch
from roomreel.sources.dataset import Source
from roomreel.sources.exports import get_export_format
from roomreel.sources.json_arrays import JsonArrays, read_json_arrays
from roomreel.sources.tables import unique_label

log = logging.getLogger(__name__)

# Record ids are computed as file_id * _POSITIONS_PER_FILE + position within the file.
_POSITIONS_PER_FILE = 10**12

# Metric column of each room report. The mixed-sex report has no metric.
_REPORT_MEASURES = {
    "room_student_counts": "students_count",
    "rooms_lowest_average_age": "average_age",
    "rooms_largest_age_difference": "age_difference",
    "rooms_with_mixed_sexes": "none",
}


@dataclass(frozen=True)
class HousingOptions:
    """Input and output options for a job run, validated on construction to fail fast.

    `students` and `rooms` are JSON array files, directories or globs; files are ordered by path. `store` is the
    directory of the persistent tables (default: `tables` under `output`), and `stored` provides the seed rows
    for a new store. A `delivery` name makes the load resumable: rerunning an already loaded delivery skips
    straight to the reports. `as_of` overrides the current date in the queries.
    """

    students: str
    rooms: str
    output: str = "output_data"
    format_name: str = "json"
    query_file: str = ROOM_REPORTS_FILE
    store: str | None = None
    stored: Source | None = None
    policy: ErrorPolicy = ErrorPolicy.QUARANTINE
    delivery: str = field(default_factory=unique_label)
    as_of: date | None = None

    def __post_init__(self):
        if not self.students or not self.rooms:
            raise ValueError(
                "The paths of both the student files and the room files are needed."
            )
        get_export_format(self.format_name)


@dataclass(frozen=True)
class HousingRun:
    """Result of a job run: the populated store, load counts per entity, and exports."""

    store: HousingStore
    counts: dict[str, dict[str, int]]
    exports: BatchRun


def run_housing_job(spark: SparkSession, options: HousingOptions) -> HousingRun:
    """Load rooms and then students, cluster the students by room, and export the result of every named query.

    Unreadable files, invalid records and orphan students are recorded with their rejection reasons. Raises
    `JobFailed` at the end of the run if a query failed, or if a file was rejected under the FAIL policy.
    """
    store = HousingStore(spark, options.store or files.join(options.output, "tables"))
    with scratch.cleared_afterwards(spark):
        counts = _load_files(store, options)
    cluster_by_room(store.students, only_latest=True)
    if (indexes := StudentIndexes(store)).exist():
        indexes.refresh()
    session = housing_sql(spark, store.as_source(), options.as_of)
    exports = run_query_file(
        session, options.query_file, options.output, options.format_name
    )
    raise_if_failed(_report_rejected_files(store, options) + exports.failures)
    return HousingRun(store, counts, exports)


def _load_files(
    store: HousingStore, options: HousingOptions
) -> dict[str, dict[str, int]]:
    """Load the input files and return counts per entity, without reading the inputs of completed steps.

    Inputs are read before any table is written, so an invalid path leaves the store unchanged.
    """
    input_paths = {ROOMS: options.rooms, STUDENTS: options.students}
    paths = {
        entity: path
        for entity, path in input_paths.items()
        if not store.has_loaded(entity, options.delivery)
    }

    def read_entity(entity: str) -> JsonArrays:
        return read_json_arrays(
            store.spark, paths[entity], partial(validate, fields=FIELDS[entity])
        )

    parsed_inputs = run_concurrently(
        store.spark, (partial(read_entity, entity) for entity in paths)
    )
    if options.stored is not None:
        store.adopt(options.stored, *FIELDS)

    counts = {}
    for entity, arrays in zip(paths, parsed_inputs):
        store.refuse_unreadable(
            arrays.files.filter(~col("readable")), entity, options.delivery
        )
        record_id = col("file_id") * _POSITIONS_PER_FILE + col("position")
        records = arrays.elements.withColumns(
            {"entity": lit(entity), "record_id": record_id}
        )
        if load_result := store.load_entity(
            records, entity, options.delivery, options.policy
        ):
            counts[entity] = load_result.measures
    return counts


def _report_rejected_files(store: HousingStore, options: HousingOptions) -> list[str]:
    rejected_count = (
        store.refused_files.read().filter(col("delivery") == options.delivery).count()
    )
    if not rejected_count:
        return []
    message = f"{rejected_count} files were refused; {store.refused_files.path} has their paths and causes"
    log.warning(message)
    return [message] if options.policy is ErrorPolicy.FAIL else []


def read_room_reports(exports: BatchRun) -> DataFrame:
    """Union the four exported room reports into one DataFrame of `report`, room `id` and `name`, and `value`."""
    return union_all(
        exports.read(report, f"id bigint, name string, {metric_col} double").select(
            lit(report).alias("report"), "id", "name", col(metric_col).alias("value")
        )
        for report, metric_col in _REPORT_MEASURES.items()
    )
