"""Persistent housing tables and the incremental load that populates them."""

from __future__ import annotations

import logging
from enum import StrEnum
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    when,
)

from roomreel.operators import keyed_load
from roomreel.operators.joins import join_skewed, union_all
from roomreel.operators.keyed_load import DUPLICATE, INSERTED, ORPHAN, UNCHANGED
from roomreel.operators.validation import (
    NOT_OBJECT,
    has_only_limit_violations,
    is_valid,
)
from roomreel.plans.housing.records import FIELDS, ROOMS, STUDENTS, validate_records
from roomreel.session import configure, run_concurrently
from roomreel.sources import files, scratch
from roomreel.sources.dataset import SCHEMAS, SchemaMismatch, Source, read_table
from roomreel.sources.tables import Table

log = logging.getLogger(__name__)

REJECTED, REFUSED = "rejected", "refused"
UNKNOWN_ROOM = "room:unknown"
_MAX_LOGGED_REJECTIONS = 10

# The record and delivery that last wrote a row, and the change type (insert or update). Null for seed rows.
_LINEAGE_SCHEMA = "record_id bigint, delivery string, change string"
_QUARANTINE_SCHEMA = (
    "delivery string, entity string, file_id bigint, path string, record_id bigint, payload string, "
    "faults array<string>"
)
_REJECTED_FILES_SCHEMA = (
    "delivery string, entity string, file_id bigint, path string, fatal_records bigint, "
    "first_fatal_record bigint, cause string"
)
_PENDING_ORPHANS_SCHEMA = f"{SCHEMAS[STUDENTS]}, record_id bigint, held_in string"
_RESOLVED_ORPHANS_SCHEMA = "record_id bigint, id bigint, room bigint, held_in string, outcome string, delivery string"
_CHANGE_LOG_SCHEMA = "label string, entity string, description string, status string, row_count bigint, cause string"


class ErrorPolicy(StrEnum):
    """How a load handles malformed records, column limit violations and unknown rooms."""

    QUARANTINE = "quarantine"
    """Quarantine the record and load the rest."""
    FAIL = "fail"
    """Reject the entire file containing the record and load the other files."""
    HOLD = "hold"
    """Like QUARANTINE, but keep students with an unknown room pending and retry them with each later delivery."""


class LoadResult(NamedTuple):
    """Result of a load: every record with its `outcome`, and the record counts."""

    rows: DataFrame
    measures: dict[str, int]


class HousingStore:
    """The housing tables stored under one directory.

    Input records have `record_id` (lower is earlier), `file_id`, `entity`, `payload` and optionally `path`.
    They arrive in named batches called deliveries. Each step of a delivery commits its entity's table last and
    is skipped if that table already has a commit for the delivery, so rerunning an interrupted load resumes it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder
        self.rooms = self._table(ROOMS, f"{SCHEMAS[ROOMS]}, {_LINEAGE_SCHEMA}")
        self.students = self._table(STUDENTS, f"{SCHEMAS[STUDENTS]}, {_LINEAGE_SCHEMA}")
        self.quarantine = self._table("quarantine", _QUARANTINE_SCHEMA)
        self.refused_files = self._table("refused_files", _REJECTED_FILES_SCHEMA)
        self.held = self._table("held_students", _PENDING_ORPHANS_SCHEMA)
        self.settled = self._table("settled_students", _RESOLVED_ORPHANS_SCHEMA)
        self.changes = self._table("changes", _CHANGE_LOG_SCHEMA)
        self.tables = {ROOMS: self.rooms, STUDENTS: self.students}

    @classmethod
    def loaded(cls, spark: SparkSession, folder: str) -> HousingStore:
        """Open the existing store in `folder`. Raise `SchemaMismatch` if nothing has been loaded there."""
        store = cls(spark, folder)
        if not any(table.labels() for table in store.tables.values()):
            raise SchemaMismatch(f"{folder} holds no loaded rooms or students.")
        return store

    def _table(self, name: str, schema: str) -> Table:
        return Table(self.spark, files.join(self.folder, name), schema)

    def adopt(self, source: Source, *entities: str) -> HousingStore:
        """Seed the tables for `entities` from `source`, skipping any that have already been written."""

        def seed_table(entity: str) -> None:
            table = self.tables[entity]
            if not table.labels():
                table.replace(
                    table.padded(read_table(self.spark, source, entity)), "adopted"
                )

        run_concurrently(
            self.spark, (partial(seed_table, entity) for entity in entities)
        )
        return self

    def as_source(self) -> dict[str, DataFrame]:
        """Return the rooms and students without lineage columns, for use as a report source."""
        return {
            entity: table.read().select(*FIELDS[entity])
            for entity, table in self.tables.items()
        }

    def has_loaded(self, entity: str, delivery: str) -> bool:
        """Return whether `entity` has already been loaded for `delivery`."""
        if is_loaded := self.tables[entity].has(delivery):
            log.info("The %s of delivery %s are already loaded.", entity, delivery)
        return is_loaded

    def load(
        self,
        records: DataFrame,
        delivery: str,
        policy: ErrorPolicy = ErrorPolicy.QUARANTINE,
    ) -> None:
        """Load a delivery's rooms before its students, which may reference those rooms."""
        for entity in (ROOMS, STUDENTS):
            with scratch.cleared_afterwards(self.spark):
                self.load_entity(records, entity, delivery, policy)

    def load_entity(
        self,
        records: DataFrame,
        entity: str,
        delivery: str,
        policy: ErrorPolicy = ErrorPolicy.QUARANTINE,
    ) -> LoadResult | None:
        """Insert an entity's valid records with new ids, keeping the first record per id.

        Return None if this step has already completed.
        """
        if self.has_loaded(entity, delivery):
            return None
        table = self.tables[entity]
        retry_orphans = policy is ErrorPolicy.HOLD and entity == STUDENTS
        staged = self._check(
            records,
            entity,
            delivery,
            also=self._held_before(delivery) if retry_orphans else None,
        )
        validated = self._mark_refused(staged.rows, entity, delivery, policy)
        # Filter on the delivery's id range so that existing files outside it are skipped.
        existing = table.read().filter(
            col("id").between(
                staged.measures["lowest_id"], staged.measures["highest_id"]
            )
        )

        classified = _classify(validated, existing)
        if retry_orphans:
            classified = scratch.materialize(classified)
            self._hold_orphans(classified, delivery)

        observation = Observation()
        observed = classified.observe(
            observation,
            count("*").alias("read"),
            count_if(is_valid()).alias("valid"),
            *(
                count_if(_outcome_is(name)).alias(name)
                for name in (REJECTED, REFUSED, DUPLICATE, ORPHAN, INSERTED)
            ),
        )
        outcomes = observed
        bad_records = validated.filter(~is_valid())
        if staged.measures["homeless"] and not retry_orphans:
            # Only `outcome` distinguishes orphans from duplicates, so materialize once for the table and quarantine.
            is_bad_record = _outcome_is(REJECTED) | _is_orphan()
            unused_cols = set(observed.columns) - {
                *table.columns,
                *self.quarantine.columns,
                "outcome",
                "room_known",
            }
            outcomes = scratch.materialize(
                observed.filter(_outcome_is(INSERTED) | is_bad_record).drop(
                    *unused_cols
                )
            )
            bad_records = outcomes.filter(is_bad_record)
        inserts = outcomes.filter(_outcome_is(INSERTED)).withColumn(
            "change", col("outcome")
        )
        table.append_with(
            inserts, delivery, partial(self._set_aside, bad_records, entity, delivery)
        )
        log.info("Loaded the %s of delivery %s: %s.", entity, delivery, observation.get)
        return LoadResult(classified, observation.get)

    def correct_students(self, records: DataFrame, delivery: str) -> None:
        """Upsert students by id, using the record with the latest `arrived_at`."""
        if self.students.has(delivery):
            log.info("The corrections of delivery %s are already applied.", delivery)
            return
        with scratch.cleared_afterwards(self.spark):
            self._apply_corrections(
                self._check(records, STUDENTS, delivery).rows, delivery
            )

    def refuse_unreadable(
        self, unreadable_files: DataFrame, entity: str, delivery: str
    ) -> None:
        """Record unreadable files as rejected. Expects `file_id`, `path` and `cause` columns."""
        rejected_files = unreadable_files.withColumns(
            {"delivery": lit(delivery), "entity": lit(entity)}
        )
        self._refuse(rejected_files, f"{delivery}.{entity}.unreadable")

    def _refuse(self, rejected_files: DataFrame, label: str) -> DataFrame:
        """Append all rejected files to `refused_files`, log the first few, and return the written rows."""
        self.refused_files.append(self.refused_files.padded(rejected_files), label)
        written_rows = self.refused_files.written_as(label)
        for row in written_rows.orderBy("file_id").take(_MAX_LOGGED_REJECTIONS):
            log.warning(
                "Refused the %s file %s: %s.",
                row.entity,
                row.path or row.file_id,
                row.cause,
            )
        return written_rows

    def _check(
        self,
        records: DataFrame,
        entity: str,
        delivery: str,
        also: DataFrame | None = None,
    ) -> scratch.SavedResult:
        """Validate and stage records once, adding `room_known`. Only bad records retain `payload` and `path`."""
        if "path" not in records.columns:
            records = records.withColumn("path", lit(None).cast("string"))
        validated = validate_records(records, entity)
        if also is not None:
            validated = union_all([validated, also])
        if entity == STUDENTS:
            validated = keyed_load.flag_known_keys(
                validated, "room", self.rooms.read().select("id"), "room_known"
            )
        else:
            validated = validated.withColumn("room_known", lit(True))
        is_bad_record = ~is_valid() | ~col("room_known")
        diagnostic_cols = {
            name: when(is_bad_record, col(name)) for name in ("payload", "path")
        }
        return scratch.save(
            validated.withColumns({**diagnostic_cols, "delivery": lit(delivery)}),
            lowest_id=F.min("id"),
            highest_id=F.max("id"),
            homeless=count_if(is_valid() & ~col("room_known")),
        )

    def _mark_refused(
        self, validated: DataFrame, entity: str, delivery: str, policy: ErrorPolicy
    ) -> DataFrame:
        if policy is not ErrorPolicy.FAIL:
            return validated.withColumn("refused", lit(False))
        is_fatal = (
            array_contains("faults", NOT_OBJECT)
            | has_only_limit_violations()
            | (is_valid() & ~col("room_known"))
        )
        errors_by_file = (
            validated.filter(is_fatal)
            .groupBy("delivery", "entity", "file_id", "path")
            .agg(
                count("*").alias("fatal_records"),
                F.min("record_id").alias("first_fatal_record"),
                min_by(array_join(_rejection_reasons(), ", "), "record_id").alias(
                    "cause"
                ),
            )
        )
        rejected_files = self._refuse(errors_by_file, f"{delivery}.{entity}")
        rejection_flags = rejected_files.select("file_id", lit(True).alias("refused"))
        return join_skewed(validated, rejection_flags, "file_id", "left").fillna(
            {"refused": False}
        )

    def _apply_corrections(self, validated: DataFrame, delivery: str) -> None:
        is_loadable = is_valid() & col("room_known")
        self._set_aside(validated.filter(~is_loadable), STUDENTS, delivery)

        latest_records = keyed_load.latest_per_key(
            validated.filter(is_loadable), "id", ["arrived_at", "record_id"]
        )
        incoming = latest_records.withColumn("change", lit(None).cast("string"))
        merged = keyed_load.merge(
            self.students.read(), incoming, "id", compared=list(FIELDS[STUDENTS])[1:]
        )
        change_type = when(_outcome_is(UNCHANGED), col("change")).otherwise(
            col("outcome")
        )
        self.students.replace(merged.withColumn("change", change_type), delivery)

    def _set_aside(self, records: DataFrame, entity: str, delivery: str) -> None:
        self.quarantine.append(
            records.withColumn("faults", _rejection_reasons()), f"{delivery}.{entity}"
        )

    def _held_before(self, delivery: str) -> DataFrame:
        return self.held.read(before=delivery).withColumn(
            "faults", array().cast("array<string>")
        )

    def _hold_orphans(self, classified: DataFrame, delivery: str) -> None:
        self.settled.append(
            classified.filter(col("held_in").isNotNull() & ~_outcome_is(ORPHAN)),
            delivery,
        )
        pending = classified.filter(_outcome_is(ORPHAN)).withColumn(
            "held_in", coalesce("held_in", "delivery")
        )
        self.held.replace(pending, delivery)


def _classify(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Add each record's `outcome`, which depends only on the incoming records and existing row with the same id."""
    is_eligible = is_valid() & ~col("refused")
    classified = keyed_load.classify_first_wins(
        validated.filter(is_eligible), existing, "id", "record_id", col("room_known")
    )
    excluded = validated.filter(~is_eligible).withColumn(
        "outcome", when(is_valid(), REFUSED).otherwise(REJECTED)
    )
    return union_all([classified, excluded])


def _is_orphan() -> Column:
    """Return a predicate matching classified records excluded because their room is unknown."""
    return _outcome_is(ORPHAN, REFUSED) & ~col("room_known")


def _outcome_is(*outcomes: str) -> Column:
    return col("outcome").isin(*outcomes)


def _rejection_reasons() -> Column:
    """Return a record's validation errors, or `UNKNOWN_ROOM` if it passed validation."""
    return when(is_valid(), lit([UNKNOWN_ROOM])).otherwise(col("faults"))
