"""Tests for updates, deletes and indexed lookups on stored tables. All personal data is synthetic."""

import pytest

from roomreel.plans.housing.changes import Change, apply_change
from roomreel.plans.housing.lookups import (
    DEFAULT_LOOKUPS,
    Lookup,
    StudentIndexes,
    indexed_student_lookups,
)
from roomreel.plans.housing.store import HousingStore
from roomreel.sources.tables import SortedCopy
from tests.support import ordered, count_rows_scanned, tables, tuples

ROOMS = [(1, "x" * 254), (2, "Empty")]
STUDENTS = [
    (1, "Ada", None, "F", 1),
    (2, "Bo", None, None, 99),
    (3, "Cy", None, "M", None),
]


@pytest.fixture
def store(spark, tmp_path):
    return HousingStore(spark, str(tmp_path)).adopt(
        tables(spark, rooms=ROOMS, students=STUDENTS), "rooms", "students"
    )


def test_constraint_violations_are_recorded_and_leave_rows_unchanged(store):
    changes_by_error = {
        "name:limit": Change("rooms", values={"name": "name || '!!'"}),
        "name:missing": Change("students", values={"name": "sex"}),
        "id:duplicate": Change("students", "id = 1", {"id": "id + 1"}),
        "id:limit": Change("students", "id = 1", {"id": "2147483648"}),
        "room:unknown": Change("students", values={"room": "id"}),
        "room:occupied": Change("rooms", values={"id": "id + 1"}),
    }
    assert [
        apply_change(store, change) for change in changes_by_error.values()
    ] == list(changes_by_error)
    assert apply_change(store, Change("rooms")) == "room:occupied"
    assert "colour" in apply_change(store, Change("rooms", "colour = 1"))
    assert [ordered(df) for df in store.as_source().values()] == [ROOMS, STUDENTS]
    assert (
        tuples(store.changes.read().select("status", "row_count"))
        == [("refused", None)] * 8
    )


def test_changes_apply_sequentially_and_skip_rows_where_predicate_is_null(store):
    changes = [
        Change("rooms", values={"id": "3 - id"}),
        Change("students", "sex <> 'F'"),
        Change(
            "students",
            "room NOT IN (SELECT id FROM rooms)",
            {"room": "NULL", "birthday": "'2001-02-03'"},
        ),
        Change("rooms", "id = 2"),
        Change("rooms", "false"),
    ]
    assert [apply_change(store, change) for change in changes] == [None] * 5
    assert tuples(store.as_source()["rooms"]) == [(1, "Empty")]
    assert ordered(
        store.students.read().selectExpr("id", "year(birthday)", "room")
    ) == [(1, None, 1), (2, 2001, None)]
    assert ordered(store.changes.read().select("row_count")) == [
        (0,),
        (1,),
        (1,),
        (1,),
        (2,),
    ]


def test_indexed_lookup_skips_most_nonmatching_rows_after_load(
    spark, supplied, tmp_path
):
    indexed_student_lookups(spark, supplied, str(tmp_path))
    housing_store = HousingStore.loaded(spark, str(tmp_path))
    total_students = housing_store.students.read().count()
    predicates = [
        "birthday >= '2003-01-01' AND birthday < '2003-04-01'",
        "birthday IS NULL",
        "sex = 'F'",
        "room = 77",
    ]
    for lookup, predicate in zip(
        [*DEFAULT_LOOKUPS.values(), Lookup("room", 77)], predicates, strict=True
    ):
        matched_df = StudentIndexes(housing_store).find(lookup)
        assert ordered(matched_df) == ordered(
            housing_store.as_source()["students"].filter(predicate)
        )
        assert (
            count_rows_scanned(spark, matched_df.collect)
            < matched_df.count() + total_students / 3
        )


def test_failed_index_refresh_logs_warning_and_lookups_remain_correct(
    store, monkeypatch, caplog
):
    monkeypatch.setattr(SortedCopy, "catch_up", lambda _self: 1 / 0)
    indexes = StudentIndexes(store)
    assert not indexes.refresh() and "could not be organised by sex" in caplog.text
    assert tuples(indexes.find(Lookup("sex", None))) == [STUDENTS[1]]
