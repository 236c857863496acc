"""Cluster the students table for efficient lookups without indexes."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last

from roomreel.operators.ordered import OrderedGroups
from roomreel.plans.housing.records import STUDENTS
from roomreel.plans.housing.store import HousingStore
from roomreel.sources.dataset import Source
from roomreel.sources.scratch import new_scratch_path
from roomreel.sources.tables import Table

log = logging.getLogger(__name__)


def _room_sort_order() -> list[Column]:
    return [asc_nulls_last("birthday"), asc("id")]


def cluster_by_room(students: Table, only_latest: bool = False) -> bool:
    """Sort the students table by room, birthday and id. Return True on success.

    Each file then covers a narrow range of rooms, so lookups can skip files using Parquet statistics.
    A very large room spans several files, split by birthday. Clustering is only an optimisation, so a failure
    logs a warning and readers continue to see the previous table version.

    With `only_latest`, a small delivery is sorted separately, so a room's rows may be spread over a few files.
    """
    sort_fn = students.sort_latest if only_latest else students.sort_all
    try:
        sort_fn("room", *_room_sort_order())
    except Exception as error:
        log.warning(
            "The students could not be organised by room and stay as loaded: %s", error
        )
        return False
    return True


def students_layout_by_room(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Cluster a store's students by room and return them with `place`, the 1-based row number within each room."""
    housing = HousingStore(spark, store or new_scratch_path(spark, "housing")).adopt(
        source, STUDENTS
    )
    cluster_by_room(housing.students)
    return (
        OrderedGroups.of(housing.as_source()[STUDENTS], ["room"], _room_sort_order())
        .with_row_number("place")
        .rows
    )
