"""Look up students by room, birthday or sex without a full table scan.

For each of these columns, a sorted copy of the students table acts as a covering index: lookups use file
statistics to skip files that cannot match. Indexes are refreshed incrementally, so small loads are cheap,
and a lookup falls back to the base table only for writes that have not been indexed yet.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roomreel.functions.temporal import epoch_microseconds, timestamp_literal
from roomreel.operators.joins import union_all
from roomreel.plans.housing.records import FIELDS, STUDENTS
from roomreel.plans.housing.store import HousingStore
from roomreel.session import run_concurrently
from roomreel.sources import files
from roomreel.sources.dataset import SCHEMAS, Source, read_table
from roomreel.sources.scratch import new_scratch_path
from roomreel.sources.tables import SortedCopy, search_key, unique_label

log = logging.getLogger(__name__)

INDEXED_COLUMNS = ("room", "birthday", "sex")


@dataclass(frozen=True)
class Lookup:
    """A filter on `column`: null-safe equality with `value`, or the range [`value`, `below`) if `below` is set."""

    column: str
    value: int | str | date | None
    below: int | str | date | None = None

    def __post_init__(self):
        if self.column not in INDEXED_COLUMNS:
            raise ValueError(
                f"Students are looked up by {', '.join(INDEXED_COLUMNS)}, not by {self.column!r}."
            )

    def condition(self) -> Column:
        """Build the filter predicate for the index on `column`."""
        key = search_key(self.column) if self.column == "birthday" else col(self.column)
        value, upper_bound = (
            (
                epoch_microseconds(timestamp_literal(bound))
                if isinstance(bound, date)
                else lit(bound)
            )
            for bound in (self.value, self.below)
        )
        return (
            key.eqNullSafe(value)
            if self.below is None
            else (key >= value) & (key < upper_bound)
        )


DEFAULT_LOOKUPS = {
    "born": Lookup("birthday", date(2003, 1, 1), below=date(2003, 4, 1)),
    "no_birthday": Lookup("birthday", None),
    "female": Lookup("sex", "F"),
}


class StudentIndexes:
    """Covering indexes on a store's students table, with one sorted copy per indexed column."""

    def __init__(self, housing: HousingStore):
        self.spark = housing.spark
        self.copies = {
            column: SortedCopy(
                housing.students,
                files.join(housing.folder, f"students_by_{column}"),
                SCHEMAS[STUDENTS],
                [column, "id"],
            )
            for column in INDEXED_COLUMNS
        }

    def exist(self) -> bool:
        return any(index.table.labels() for index in self.copies.values())

    def refresh(self) -> bool:
        """Refresh all indexes and return True on success. Failures only log a warning, as lookups remain correct."""
        return all(
            run_concurrently(
                self.spark, (partial(self._refresh, column) for column in self.copies)
            )
        )

    def find(self, lookup: Lookup) -> DataFrame:
        return self.copies[lookup.column].read(lookup.condition())

    def _refresh(self, column: str) -> bool:
        try:
            self.copies[column].catch_up()
        except Exception as error:
            log.warning(
                "The students could not be organised by %s, so such lookups read more: %s",
                column,
                error,
            )
            return False
        return True


def indexed_student_lookups(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    lookups: Mapping[str, Lookup] = DEFAULT_LOOKUPS,
) -> DataFrame:
    """Index a store's students, load the incoming records, and return the students matching each `lookup`."""
    housing = HousingStore(spark, store or new_scratch_path(spark, "housing")).adopt(
        source, *FIELDS
    )
    indexes = StudentIndexes(housing)
    indexes.refresh()
    housing.load(read_table(spark, source, "intake_records"), unique_label())
    indexes.refresh()
    return union_all(
        indexes.find(lookup).select(lit(name).alias("lookup"), "*")
        for name, lookup in lookups.items()
    )
