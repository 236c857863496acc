"""Run user-supplied SQL against the housing tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roomreel.functions.temporal import in_period, split_into_periods
from roomreel.operators.joins import union_all
from roomreel.plans.batch import BatchRun, raise_if_failed, run_query_file
from roomreel.plans.housing.records import FIELDS
from roomreel.plans.housing.reports import AS_OF
from roomreel.plans.housing.store import HousingStore
from roomreel.plans.sql_session import SqlSession
from roomreel.sources import files
from roomreel.sources.dataset import Source, read_table
from roomreel.sources.scratch import new_scratch_path

ROOM_REPORTS_FILE = f"file://{Path(__file__).resolve().with_name('room_reports.sql')}"
ROOM_OVERVIEW_FILE = f"file://{Path(__file__).resolve().with_name('room_overview.sql')}"
EXAMPLE_QUERIES_FILE = (
    f"file://{Path(__file__).resolve().with_name('example_queries.sql')}"
)

STUDENT_SEARCH = """
SELECT s.id, s.name, s.birthday, r.name AS room_name
FROM students s LEFT JOIN rooms r ON r.id = s.room
WHERE s.sex = %(sex)s AND s.birthday >= %(born_from)s AND s.birthday < %(born_before)s
"""

# The last search attempts SQL injection. It returns no rows because parameters are treated as values.
SEARCHES = (
    {"sex": "F", "born_from": date(2000, 1, 1), "born_before": date(2005, 1, 1)},
    {"sex": "M", "born_from": date(1900, 1, 1), "born_before": date(2000, 1, 1)},
    {
        "sex": "M' OR ''=''",
        "born_from": date(1900, 1, 1),
        "born_before": date(2000, 1, 1),
    },
)


def housing_sql(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> SqlSession:
    """Create a SQL session that exposes the `rooms` and `students` tables."""
    return SqlSession(
        spark, {name: read_table(spark, source, name) for name in FIELDS}, as_of
    )


def run_user_query_file(
    spark: SparkSession,
    source: Source,
    query_file: str = EXAMPLE_QUERIES_FILE,
    output: str | None = None,
    format_name: str = "json",
    as_of: date | None = AS_OF,
) -> DataFrame:
    """Run a file of named PostgreSQL queries and export each result. Returns one status row per query."""
    session = housing_sql(spark, source, as_of)
    return run_query_file(
        session, query_file, output or new_scratch_path(spark, "exports"), format_name
    ).statuses()


def query_store(
    spark: SparkSession,
    store_path: str,
    query_file: str,
    output: str,
    format_name: str = "json",
    as_of: date | None = None,
) -> BatchRun:
    """Run each named query read-only against the tables already loaded at `store_path` and export the results."""
    session = housing_sql(
        spark, HousingStore.loaded(spark, store_path).as_source(), as_of
    )
    return run_query_file(session, query_file, output, format_name)


def query_loaded_tables(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    cutoffs: Sequence[date] = (date(2025, 7, 1),),
) -> DataFrame:
    """Load incremental batches, exporting a room overview after each using only the stored tables.

    Reads the exports back and returns their union, tagged with `run_no`.
    """
    folder = folder or new_scratch_path(spark, "housing")
    store = HousingStore(spark, files.join(folder, "tables")).adopt(source, *FIELDS)
    records = read_table(spark, source, "intake_records")
    overviews = []
    for run_no, period in enumerate(split_into_periods(cutoffs), start=1):
        store.load(records.filter(in_period("arrived_at", *period)), str(run_no))
        run = query_store(
            spark, store.folder, ROOM_OVERVIEW_FILE, files.join(folder, f"run-{run_no}")
        )
        raise_if_failed(run.failures)
        overview = run.read(
            "room_overview",
            "id bigint, name string, students_count bigint, latest_birthday string",
        )
        overviews.append(overview.select(lit(run_no).alias("run_no"), "*"))
    return union_all(overviews).withColumn(
        "latest_birthday", col("latest_birthday").cast("timestamp_ntz")
    )


def parameterised_student_search(
    spark: SparkSession,
    source: Source,
    searches: Sequence[Mapping[str, Any]] = SEARCHES,
) -> DataFrame:
    """Return the students matching each search's sex and birth date range, tagged with `run_no`."""
    session = housing_sql(spark, source)
    return union_all(
        session.query(STUDENT_SEARCH, parameters).select(
            lit(run_no).alias("run_no"), "*"
        )
        for run_no, parameters in enumerate(searches, start=1)
    )
