"""Conditional updates and deletes on the stored rooms and students, with table constraints enforced."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from roomreel.operators.joins import union_all
from roomreel.plans.batch import get_root_cause
from roomreel.plans.housing.records import FIELDS, ROOMS, STUDENTS
from roomreel.plans.housing.store import HousingStore
from roomreel.plans.sql_session import SqlSession
from roomreel.sources import scratch
from roomreel.sources.dataset import Source
from roomreel.sources.tables import unique_label

log = logging.getLogger(__name__)

APPLIED, REFUSED = "applied", "refused"

# Constraints on updated rows, keyed by the cause recorded on violation.
_ROW_CONSTRAINTS = {
    ROOMS: {
        "id:missing": "id IS NOT NULL",
        "id:limit": "id BETWEEN -2147483648 AND 2147483647",
        "name:missing": "name IS NOT NULL",
        "name:limit": "length(name) <= 255",
    }
}
_ROW_CONSTRAINTS[STUDENTS] = _ROW_CONSTRAINTS[ROOMS] | {
    "sex:limit": "length(sex) <= 10"
}


@dataclass(frozen=True)
class Change:
    """An update that sets `values` on the rows of `table` matching `where`, or a delete if `values` is None.

    The condition and the values are PostgreSQL expressions. They may query both tables.
    """

    table: str
    where: str = "true"
    values: Mapping[str, str] | None = None

    def __post_init__(self):
        if self.table not in FIELDS:
            raise ValueError(
                f"There is no table {self.table!r}; choose one of {', '.join(FIELDS)}."
            )
        if self.values is not None and not (
            self.values and self.values.keys() <= FIELDS[self.table].keys()
        ):
            raise ValueError(
                f"An update of {self.table} sets some of {', '.join(FIELDS[self.table])}."
            )


_OCCUPIED_ROOMS_SQL = "SELECT room FROM students WHERE room IS NOT NULL GROUP BY room"

CLEANUP_CHANGES = (
    Change(STUDENTS, "sex IN ('m', 'f', 'M ', 'F ')", {"sex": "upper(trim(sex))"}),
    Change(STUDENTS, "birthday > TIMESTAMP '2026-01-01 00:00'"),
    Change(
        ROOMS,
        f"NOT EXISTS (SELECT 1 FROM ({_OCCUPIED_ROOMS_SQL} HAVING COUNT(*) >= 2) shared WHERE shared.room = rooms.id)",
    ),
    Change(ROOMS, values={"name": "name || ' annex'"}),
    Change(
        ROOMS,
        f"NOT EXISTS (SELECT 1 FROM ({_OCCUPIED_ROOMS_SQL}) occupied WHERE occupied.room = rooms.id)",
    ),
)


def update_and_delete_stored_rows(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    changes: Sequence[Change] = CLEANUP_CHANGES,
) -> DataFrame:
    """Apply updates and deletes in order, rejecting any that would violate a constraint, and return both tables."""
    housing = HousingStore(
        spark, store or scratch.new_scratch_path(spark, "housing")
    ).adopt(source, *FIELDS)
    for change in changes:
        apply_change(housing, change)
    return union_all(
        df.select(lit(entity).alias("entity"), "*")
        for entity, df in housing.as_source().items()
    )


def apply_change(housing: HousingStore, change: Change) -> str | None:
    """Apply a change atomically and log the outcome in the `changes` table. Return the rejection cause, if any."""
    label, row_count = unique_label(), None
    with scratch.cleared_afterwards(housing.spark):
        try:
            affected = scratch.save(
                _get_affected_rows(housing, change), count=count("*")
            )
        except Exception as error:
            cause = get_root_cause(error)
        else:
            table = housing.tables[change.table]
            unchanged = table.read().join(
                affected.rows.select(col("old_id").alias("id")), "id", "left_anti"
            )
            updated = affected.rows.drop("old_id").filter(
                lit(change.values is not None)
            )
            cause = _find_constraint_violation(
                housing, change, affected.rows, unchanged, updated
            )
            row_count = None if cause else affected.measures["count"]
            if row_count:
                lineage_cols = {"delivery": lit(label), "change": lit("updated")}
                table.replace(
                    union_all([unchanged, updated.withColumns(lineage_cols)]), label
                )

    outcome = {
        "label": label,
        "entity": change.table,
        "status": REFUSED if cause else APPLIED,
    }
    outcome |= {"description": repr(change), "row_count": row_count, "cause": cause}
    housing.changes.append(housing.changes.one_row(outcome), label)
    log.log(
        logging.WARNING if cause else logging.INFO,
        "%s was %s: %s.",
        change,
        outcome["status"],
        cause or row_count,
    )
    return cause


def _get_affected_rows(housing: HousingStore, change: Change) -> DataFrame:
    """Return the rows that match the change's condition, with their new values and their `old_id`."""
    tables = housing.as_source()
    select_list = ", ".join(
        f"({(change.values or {}).get(name, name)}) AS {name}"
        for name in FIELDS[change.table]
    )
    query = (
        f"SELECT id AS old_id, {select_list} FROM {change.table} WHERE {change.where}"
    )
    df = SqlSession(housing.spark, tables).query(query)
    return df.select(
        "old_id",
        *(col(name).cast(dtype) for name, dtype in tables[change.table].dtypes),
    )


def _find_constraint_violation(
    housing: HousingStore,
    change: Change,
    affected: DataFrame,
    unchanged: DataFrame,
    updated: DataFrame,
) -> str | None:
    """Return the first violation caused by the change, if any. Pre-existing violations do not block it."""
    assignments = change.values or {}
    rules = {
        cause: rule
        for cause, rule in _ROW_CONSTRAINTS[change.table].items()
        if cause.partition(":")[0] in assignments
    }
    violations = {
        cause: updated.filter(f"NOT ({rule})") for cause, rule in rules.items()
    }
    if "id" in assignments:
        ids = updated.select("id").union(unchanged.select("id"))
        violations["id:duplicate"] = ids.groupBy("id").count().filter("count > 1")
    if "room" in assignments:
        referenced_rooms = updated.select(col("room").alias("id")).dropna().distinct()
        violations["room:unknown"] = referenced_rooms.join(
            housing.rooms.read(), "id", "left_anti"
        )
    if change.table == ROOMS and (change.values is None or "id" in assignments):
        removed_rooms = affected.select(col("old_id").alias("id")).join(
            updated, "id", "left_anti"
        )
        occupied_rooms = (
            housing.students.read().select(col("room").alias("id")).distinct()
        )
        violations["room:occupied"] = removed_rooms.join(
            occupied_rooms, "id", "left_semi"
        )
    return next((cause for cause, df in violations.items() if not df.isEmpty()), None)
