"""Test that streaming jobs match the batch result regardless of input file boundaries, failures and restarts."""

import os
import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from roomreel.plans.housing.loads_sql import LOAD_STUDENTS
from roomreel.plans.housing.store import HousingStore
from roomreel.sources.dataset import read_table
from roomreel.streaming import housing_sql, payments_sql, rentals_sql
from roomreel.streaming.base import TimeSpan
from roomreel.streaming.housing import IntakeQuality, RoomStatistics, StudentLoad
from roomreel.streaming.payments import (
    CityRevenueLeaders,
    HourlyTakings,
    RentalPaymentMatch,
)
from roomreel.streaming.rentals import CustomerVisits, TrendingFilms
from tests.awkward_rows import payment, rental, student
from tests.support import (
    assert_matches_sql,
    ts,
    create_df,
    ordered,
    explain_plan,
    count_rows_scanned,
    run_sql,
    settings,
    tables,
    tuples,
    write_rows,
    write_tables,
)

# Maps each job to its streaming input tables and the SQL for its expected result.
JOBS = {
    StudentLoad: (["intake_records"], LOAD_STUDENTS),
    IntakeQuality: (["intake_records"], housing_sql.INTAKE_QUALITY),
    RoomStatistics: (["students"], housing_sql.ROOM_STATISTICS),
    HourlyTakings: (["payment"], payments_sql.HOURLY_TAKINGS),
    CityRevenueLeaders: (["payment"], payments_sql.CITY_REVENUE_LEADERS),
    RentalPaymentMatch: (["rental", "payment"], payments_sql.RENTAL_PAYMENT_MATCH),
    CustomerVisits: (["rental"], rentals_sql.CUSTOMER_VISITS),
    TrendingFilms: (["rental"], rentals_sql.TRENDING_FILMS),
}


def write_landing_file(landing_dir, table, rows):
    file_index = len(list(landing_dir.glob("*/*")))
    write_rows(landing_dir / table / f"{file_index}.parquet", table, rows)
    os.utime(
        landing_dir / table / f"{file_index}.parquet", (file_index + 1, file_index + 1)
    )


def with_crash_after_second_batch(job_type):
    class CrashingJob(job_type):
        def store(self, batch_df, label):
            super().store(batch_df, label)
            if label.endswith("-1"):
                raise ConnectionError("lost the cluster")

    return CrashingJob


@pytest.mark.parametrize("given", ["supplied", "awkward"])
@pytest.mark.parametrize("job_type", JOBS)
def test_batch_replay_after_crash_is_idempotent(
    spark, request, tmp_path, job_type, given
):
    source, (input_tables, expected_sql) = (
        request.getfixturevalue(given),
        JOBS[job_type],
    )
    landing_dir = tmp_path / "landing"
    job_dir = str(tmp_path / "job")
    for table in input_tables:
        rows = tuples(run_sql(f"SELECT * FROM {table} ORDER BY 1", source))
        if job_type is not StudentLoad:
            random.Random(1).shuffle(rows)
        for i in range(3):
            write_landing_file(
                landing_dir, table, rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3]
            )
    if job_type is StudentLoad:
        store = HousingStore(spark, job_dir).adopt(source, "rooms", "students")
        store.load_entity(
            read_table(spark, source, "intake_records"), "rooms", "beforehand"
        )

    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        with_crash_after_second_batch(job_type)(
            spark, str(landing_dir), job_dir, source, files_per_batch=1
        ).catch_up()
    job = job_type(spark, str(landing_dir), job_dir, source, files_per_batch=1)
    job.catch_up()

    assert_matches_sql(job.result(), expected_sql, source)
    if job_type is StudentLoad:
        quarantined_ids = tuples(store.quarantine.read().select("record_id"))
        assert len(quarantined_ids) == len(set(quarantined_ids)) > 0


@pytest.mark.parametrize(
    "job_type", [HourlyTakings, RentalPaymentMatch, CustomerVisits, TrendingFilms]
)
def test_batches_with_narrow_time_ranges_read_all_required_history(
    spark, supplied, tmp_path, job_type
):
    """The last third of the time range arrives before the middle third; history is sorted after the second batch."""
    input_tables, expected_sql = JOBS[job_type]
    for table in input_tables:
        rows = tuples(run_sql(f"SELECT * FROM {table} ORDER BY {table}_date", supplied))
        for i in (0, 2, 1):
            write_landing_file(
                tmp_path / "landing",
                table,
                rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3],
            )
    job = job_type(
        spark,
        str(tmp_path / "landing"),
        str(tmp_path / "job"),
        supplied,
        files_per_batch=1,
    )
    job.batches_between_sorts = 2
    job.catch_up()
    assert_matches_sql(job.result(), expected_sql, supplied)


def test_micro_batches_use_adaptive_execution_for_skew_handling(
    spark, tmp_path, monkeypatch
):
    job = HourlyTakings(spark, str(tmp_path / "landing"), str(tmp_path / "job"))
    plans = []
    monkeypatch.setattr(
        job,
        "store",
        lambda batch_df, _label: plans.append(explain_plan(batch_df.distinct())),
    )
    write_landing_file(
        tmp_path / "landing", "payment", [payment(9, 1, None, "2025-01-02")]
    )
    job.catch_up()
    assert ["AdaptiveSparkPlan" in plan for plan in plans] == [True]


def test_late_rental_merges_two_visit_sessions(spark, tmp_path):
    job = CustomerVisits(spark, str(tmp_path / "landing"), str(tmp_path / "job"))
    write_landing_file(
        tmp_path / "landing",
        "rental",
        [
            rental(1, 1, 1, "2025-01-01 10:00", None),
            rental(2, 1, 1, "2025-01-01 11:00", None),
        ],
    )
    job.catch_up()
    assert job.result().count() == 2
    write_landing_file(
        tmp_path / "landing", "rental", [rental(3, 1, 1, "2025-01-01 10:30", None)]
    )
    job.catch_up()
    assert tuples(job.result()) == [
        (1, ts("2025-01-01 10:00"), ts("2025-01-01 11:00"), 3)
    ]


def test_late_payment_matches_rental_already_marked_unpaid(spark, tmp_path):
    job = RentalPaymentMatch(spark, str(tmp_path / "landing"), str(tmp_path / "job"))
    write_landing_file(
        tmp_path / "landing", "rental", [rental(1, 1, 5, "2025-01-01", None)]
    )
    write_landing_file(tmp_path / "landing", "payment", [])
    job.catch_up()
    assert ordered(job.result()) == [(1, None, 5, None)]
    write_landing_file(
        tmp_path / "landing", "payment", [payment(9, 1, None, "2025-01-02")]
    )
    job.start().awaitTermination()
    assert ordered(job.result()) == [(1, 9, 5, None)]
    job.catch_up()
    assert ordered(job.result()) == [(1, 9, 5, None)] and job.unpaid.read().count() == 0


def test_matching_scans_batch_twice_and_does_not_recompute_up_to_date_results(
    spark, tmp_path
):
    job = RentalPaymentMatch(spark, str(tmp_path / "landing"), str(tmp_path / "job"))
    write_landing_file(
        tmp_path / "landing",
        "rental",
        [rental(id, 1, 5, "2025-01-01", None) for id in range(1000)],
    )
    write_landing_file(
        tmp_path / "landing",
        "payment",
        [payment(id, id, "1", "2025-01-02") for id in range(500, 1500)],
    )
    # The third scan comes from the join, which reads both tables.
    assert count_rows_scanned(spark, lambda: job.start().awaitTermination()) == 3 * 2000
    job.settle()
    assert count_rows_scanned(spark, job.catch_up) == 0
    assert "Join" not in explain_plan(job.result())
    assert ordered(job.result().select("rental_id", "payment_id")) == [
        (id, id if id >= 500 else None) for id in range(1000)
    ]


def test_matching_handles_empty_files_nulls_and_duplicate_ids(spark, tmp_path):
    job = RentalPaymentMatch(spark, str(tmp_path / "landing"), str(tmp_path / "job"))
    day = ts("2025-01-01")
    rentals = [
        (1, 1, 5, day, None),
        (2, 1, None, None, None),
        (None, 1, 7, day, None),
    ] * 2
    payments = [
        (9, 1, None, day, day),
        (8, 2, None, day, day),
        (7, None, None, day, day),
        (6, 1, None, None, day),
    ] * 2
    for rows_by_table in (
        {"rental": [], "payment": []},
        {"rental": rentals, "payment": payments},
    ):
        for table, rows in rows_by_table.items():
            write_landing_file(tmp_path / "landing", table, rows)
        job.catch_up()
    assert ordered(job.result()) == ordered(
        [(1, 9, 5, None), (2, None, None, None), (None, None, 7, None)] * 2
    )


@pytest.mark.parametrize(
    "times",
    [[None], ["1970-01-01"], ["0001-01-01", None, "9999-12-31 23:59:59.999999"]],
)
def test_time_span_observed_during_write_matches_direct_computation(
    spark, tmp_path, times
):
    batch_df = create_df(
        spark, "time timestamp_ntz", [(time and ts(time),) for time in times]
    )
    span = TimeSpan.during(
        lambda df: df.write.parquet(str(tmp_path / "rows")), batch_df, "time"
    )
    assert span == TimeSpan.of(batch_df, "time")


def test_deduplicates_payments_at_min_and_max_timestamps(spark, tmp_path):
    job = HourlyTakings(
        spark, str(tmp_path / "landing"), str(tmp_path / "job"), files_per_batch=1
    )
    boundary_payments = [
        payment(1, 1, "1", "0001-01-01"),
        payment(2, 1, "-1", "9999-12-31 23:59:59.999999"),
    ]
    for _ in range(2):
        write_landing_file(tmp_path / "landing", "payment", boundary_payments)
    job.catch_up()
    assert ordered(job.result()) == [
        (ts("0001-01-01"), 1, 1, 0),
        (ts("9999-12-31 23:00"), 1, 0, -1),
    ]


def student_record(id):
    return id, 1, "students", ts("2025-01-01"), student(id, 1)


def test_out_of_order_student_records_fail_job_and_are_not_loaded(spark, tmp_path):
    job = StudentLoad(spark, str(tmp_path / "landing"), str(tmp_path / "job"))
    job.housing.adopt(tables(spark, rooms=[(1, "")]), "rooms")
    write_landing_file(tmp_path / "landing", "intake_records", [student_record(5)])
    job.catch_up()
    write_landing_file(
        tmp_path / "landing", "intake_records", [student_record(4), student_record(6)]
    )
    with pytest.raises(StreamingQueryException, match="Record 4 landed after record 5"):
        job.catch_up()
    assert tuples(job.result().select("id")) == [(5,)]


HISTORY_SIZE = 30_000


def timestamp_at_hour(hour_offset):
    return str(ts("2020-01-01") + timedelta(hours=hour_offset))


@pytest.mark.parametrize(
    "job_type, table, row",
    [
        (StudentLoad, "intake_records", student_record),
        (
            CustomerVisits,
            "rental",
            lambda id: rental(id, 1, 1, timestamp_at_hour(id), None),
        ),
        (
            CityRevenueLeaders,
            "payment",
            lambda id: payment(id, id, "1", timestamp_at_hour(id)),
        ),
    ],
    ids=["students", "visits", "leaders"],
)
def test_small_batches_do_not_scan_or_rewrite_unaffected_history(
    spark, tmp_path, job_type, table, row
):
    """One large batch is followed by enough small batches to trigger table compaction twice."""
    rows = [row(id) for id in range(HISTORY_SIZE + 32)]
    static_tables = {
        "rooms": [(1, "")],
        "rental": [
            rental(id, 1, 1, timestamp_at_hour(id), None) for id in range(len(rows))
        ],
        "rental_customer": [(1, 1, 1, 1)],
        "city": [(1, "Town")],
        "inventory": [(1, 1)],
        "film": [(1, "", ["a"])],
        "category": [("a", "Action")],
    }
    source = write_tables(tmp_path / "source", **static_tables | {table: rows})
    HousingStore(spark, str(tmp_path / "job")).adopt(source, "rooms")
    job = job_type(
        spark,
        str(tmp_path / "landing"),
        str(tmp_path / "job"),
        source,
        files_per_batch=1,
    )

    def run_batches(*batches):
        for batch in batches:
            write_landing_file(tmp_path / "landing", table, batch)
        job.catch_up()

    # A Parquet page is the smallest unit that a scan can skip.
    with settings(spark, {"parquet.page.row.count.limit": 100}):
        run_batches(
            rows[:HISTORY_SIZE], *([record] for record in rows[HISTORY_SIZE:-17])
        )
    assert (
        count_rows_scanned(
            spark, lambda: run_batches(*([record] for record in rows[-17:]))
        )
        < HISTORY_SIZE / 10
    )
    assert_matches_sql(job.result(), JOBS[job_type][1], source)
