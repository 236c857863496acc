"""Tests for the side effects of loads beyond their target tables. The invalid records are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roomreel.plans.housing import loads
from roomreel.plans.housing.layout import cluster_by_room, students_layout_by_room
from roomreel.plans.housing.store import HousingStore, ErrorPolicy
from roomreel.sources import files
from roomreel.sources.tables import Table
from tests.awkward_rows import make_intake_rows, room, student
from tests.support import ordered, count_rows_scanned, settings, tables, tuples


def create_intake_df(spark, *input_files):
    rows = make_intake_rows(
        *((entity, "2025-01-01", payloads) for entity, payloads in input_files)
    )
    return tables(spark, intake_records=rows)["intake_records"]


def test_batch_load_matches_sequential_inserts(spark, tmp_path):
    rng = random.Random(3)
    records = [
        (0 if rng.random() < 0.33 else rng.randrange(40), rng.randrange(6))
        for _ in range(300)
    ]
    existing_tables = tables(
        spark,
        rooms=[(0, ""), (1, "")],
        students=[(id, "", None, None, None) for id in range(30, 35)],
    )
    existing_ids, expected = set(range(30, 35)), []
    for id, room_id in records:
        expected.append(
            "duplicate"
            if id in existing_ids
            else "inserted" if room_id < 2 else "orphan"
        )
        if expected[-1] == "inserted":
            existing_ids.add(id)

    store = HousingStore(spark, str(tmp_path)).adopt(
        existing_tables, "rooms", "students"
    )
    result = store.load_entity(
        create_intake_df(spark, ("students", [student(*pair) for pair in records])),
        "students",
        "one",
    )
    assert [
        outcome for _, outcome in ordered(result.rows.select("record_id", "outcome"))
    ] == expected
    assert result.measures == {
        "read": 300,
        "valid": 300,
        "rejected": 0,
        "refused": 0,
    } | {
        outcome: expected.count(outcome)
        for outcome in ("duplicate", "orphan", "inserted")
    }
    assert ordered(store.students.read().select("id")) == [
        (id,) for id in sorted(existing_ids)
    ]


def test_orphan_replay_matches_sequential_retries(spark):
    rng = random.Random(4)
    arrival_dates = {1: "2025-01-01", 2: "2025-04-01", 3: "2025-08-01"}
    # Each record is (delivery, id, room). Room n arrives in delivery n; room 4 never arrives.
    records = [
        (rng.randint(1, 3), rng.randrange(60), rng.randint(1, 4)) for _ in range(250)
    ]
    existing_ids, pending, expected = set(), {}, []
    for delivery in arrival_dates:
        incoming = {
            record_id: record
            for record_id, record in enumerate(records, start=1)
            if record[0] == delivery
        }
        for record_id, (source_delivery, id, room_id) in sorted(
            (pending | incoming).items()
        ):
            if id not in existing_ids and room_id > delivery:
                pending[record_id] = (source_delivery, id, room_id)
                continue
            if pending.pop(record_id, None):
                expected.append(
                    (
                        record_id,
                        id,
                        room_id,
                        source_delivery,
                        "duplicate" if id in existing_ids else "inserted",
                        delivery,
                    )
                )
            existing_ids.add(id)
    expected += [
        (record_id, *record, source_delivery, "waiting", None)
        for record_id, (source_delivery, *record) in pending.items()
    ]

    input_files = [
        ("students", arrival_dates[delivery], [student(id, room_id)])
        for delivery, id, room_id in records
    ]
    input_files += [
        ("rooms", arrival_date, [room(delivery)])
        for delivery, arrival_date in arrival_dates.items()
    ]
    source = tables(
        spark, rooms=[], students=[], intake_records=make_intake_rows(*input_files)
    )
    assert ordered(loads.replay_orphan_students(spark, source)) == ordered(expected)


def test_invalid_records_and_orphans_are_quarantined_with_raw_payload(spark, tmp_path):
    store = HousingStore(spark, str(tmp_path))
    students = [student(1, 9), student(1, 1), student(1, 9), student(2, 1, sex="?")]
    store.load(
        create_intake_df(spark, ("students", students), ("rooms", [room(1), "[]"])),
        "one",
    )
    assert ordered(
        store.quarantine.read().select("record_id", "payload", "faults")
    ) == [
        (1, students[0], ["room:unknown"]),
        (4, students[3], ["sex:invalid"]),
        (6, "[]", ["not_object"]),
    ]


def test_load_with_orphans_scans_existing_students_once(spark, tmp_path):
    existing_tables = tables(
        spark,
        rooms=[(1, "")],
        students=[(id, "", None, None, 1) for id in range(1, 5000)],
    )
    store = HousingStore(spark, str(tmp_path)).adopt(
        existing_tables, "rooms", "students"
    )
    intake_df = create_intake_df(
        spark, ("students", [student(0, 9), student(7, 9), student(5000, 1)])
    )
    assert (
        count_rows_scanned(
            spark, lambda: store.load_entity(intake_df, "students", "one")
        )
        < 6000
    )
    assert tuples(store.quarantine.read().select("record_id", "faults")) == [
        (1, ["room:unknown"])
    ]
    assert tuples(store.students.written_as("one").select("id", "change")) == [
        (5000, "inserted")
    ]


@pytest.mark.parametrize(
    "policy, quarantined, inserted",
    [
        (ErrorPolicy.QUARANTINE, [1, 4, 5, 6], [2]),
        (ErrorPolicy.FAIL, [1, 3, 4, 5, 6], []),
    ],
)
def test_load_accounts_for_null_duplicate_and_orphan_records(
    spark, tmp_path, policy, quarantined, inserted
):
    store = HousingStore(spark, str(tmp_path)).adopt(
        tables(spark, rooms=[(1, "")]), "rooms"
    )
    students = [
        student(1, 9),
        student(1, 1),
        student(1, 9),
        student(None, 1),
        student(2, None),
        None,
    ]
    intake_df = create_intake_df(spark, ("students", students))
    result = store.load_entity(intake_df.union(intake_df), "students", "one", policy)
    assert ordered(store.quarantine.read().select("record_id", "payload")) == [
        (record_id, students[record_id - 1]) for record_id in sorted(quarantined * 2)
    ]
    assert tuples(store.students.read().select("record_id")) == [
        (record_id,) for record_id in inserted * 2
    ]
    assert [result.measures[name] for name in ("read", "valid", "rejected")] == [
        12,
        6,
        6,
    ]


def test_fail_policy_rejects_entire_files_and_records_cause(spark, tmp_path):
    store = HousingStore(spark, str(tmp_path))
    fatal_payloads = ["7", student(2**40, 1), student(1, 9)]
    bad_files = [
        ("students", [student(10 + index, 1), payload])
        for index, payload in enumerate(fatal_payloads)
    ]
    store.load(
        create_intake_df(
            spark, ("rooms", [room(1)]), ("students", [student(1, 1), "{}"]), *bad_files
        ),
        "one",
        ErrorPolicy.FAIL,
    )
    assert tuples(store.students.read().select("id")) == [(1,)]
    assert ordered(store.refused_files.read().select("file_id", "cause")) == [
        (3, "not_object"),
        (4, "id:limit"),
        (5, "room:unknown"),
    ]


@pytest.mark.parametrize("load", [loads.load_students, loads.upsert_students_latest])
def test_student_load_is_idempotent(spark, awkward, tmp_path, load):
    first_run_rows = ordered(load(spark, awkward, str(tmp_path)).drop("outcome"))
    assert (
        ordered(load(spark, awkward, str(tmp_path)).drop("outcome")) == first_run_rows
    )


def test_retry_after_crash_before_students_commit_loads_exactly_once(
    spark, tmp_path, monkeypatch
):
    HousingStore(spark, str(tmp_path)).load(
        create_intake_df(spark, ("students", [student(1, 1), student(2, 2)])),
        "1",
        ErrorPolicy.HOLD,
    )
    second_delivery_df = create_intake_df(
        spark, ("rooms", [room(1)] * 2), ("students", ["7"])
    )

    def fail_on_students_commit_marker(
        session, path, text, write_text=files.write_text
    ):
        if "/students/" in path:
            raise ConnectionError("lost the cluster")
        write_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "write_text", fail_on_students_commit_marker)
        HousingStore(spark, str(tmp_path)).load(
            second_delivery_df, "2", ErrorPolicy.HOLD
        )

    store = HousingStore(spark, str(tmp_path))
    store.load(second_delivery_df, "2", ErrorPolicy.HOLD)
    assert tuples(store.students.read().select("id", "delivery")) == [(1, "2")]
    assert tuples(store.settled.read().select("id", "held_in", "outcome")) == [
        (1, "1", "inserted")
    ]
    assert tuples(store.held.read().select("id", "held_in")) == [(2, "1")]
    assert (store.rooms.read().count(), store.quarantine.read().count()) == (1, 1)


def test_clustering_writes_sorted_ranges_and_splits_large_rooms_across_files(
    spark, supplied, tmp_path
):
    store = HousingStore(spark, str(tmp_path)).adopt(supplied, "students")
    original_rows = ordered(store.students.read())
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32}
    ):
        assert cluster_by_room(store.students) and cluster_by_room(store.students)

    parts = [
        pq.read_table(part).to_pylist()
        for part in sorted(max((tmp_path / "students").iterdir()).glob("part-*"))
    ]
    sort_keys = [
        (
            row["room"] is not None,
            row["room"],
            row["birthday"] is None,
            row["birthday"],
            row["id"],
        )
        for part in parts
        for row in part
    ]
    assert sort_keys == sorted(sort_keys)
    assert max(map(len, parts)) < len(original_rows) / 12
    assert ordered(store.students.read()) == original_rows


def test_layout_is_single_sorted_run_after_small_incremental_load(
    spark, supplied, tmp_path
):
    store = HousingStore(spark, str(tmp_path)).adopt(supplied, "students")
    cluster_by_room(store.students)
    store.load(
        create_intake_df(spark, ("rooms", [room(1)]), ("students", [student(-5, 1)])),
        "small",
    )
    assert (
        students_layout_by_room(spark, supplied, str(tmp_path))
        .filter("id = -5")
        .count()
        == 1
    )
    assert len({Path(file).parent for file in store.students.read().inputFiles()}) == 1


def test_clustering_failure_logs_warning_and_preserves_rows(
    spark, awkward, tmp_path, monkeypatch, caplog
):
    store = HousingStore(spark, str(tmp_path)).adopt(awkward, "students")
    with monkeypatch.context() as patch:
        failing_df = store.students.read().filter("assert_true(id < 5) IS NULL")
        patch.setattr(Table, "_scan", lambda *_: failing_df)
        assert not cluster_by_room(store.students)
    assert "stay as loaded" in caplog.text
    assert store.students.read().count() == 13
