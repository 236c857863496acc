"""End-to-end tests for the CLI. All personal data and malformed files are synthetic."""

from xml.etree import ElementTree

import pytest

from roomreel import cli
from roomreel.plans.housing.store import HousingStore
from roomreel.plans.rentals import reports
from tests.awkward_rows import TABLES, room, student
from tests.support import (
    read_exported_json,
    read_exported_parts,
    ordered,
    read_stored_rows,
    write_rows,
)


def run(*args):
    return cli.main([str(arg) for arg in args], environment={})


def prepare_housing_args(base_dir, **payloads_by_file):
    for name, payloads in payloads_by_file.items():
        (base_dir / f"{name}.json").write_text(f"[{','.join(payloads)}]")
    paths = {
        "--rooms": base_dir / "rooms.json",
        "--students": base_dir / "students*.json",
        "--output": base_dir / "out",
    }
    return [
        "housing",
        "--as-of",
        "2026-01-01",
        *(str(arg) for pair in paths.items() for arg in pair),
    ]


def test_option_precedence_is_flag_then_environment_then_default():
    environment = {
        "STUDENTS_FILE_PATH": "s.json",
        "ROOMS_FILE_PATH": "r.json",
        "EXPORT_PATH": "exports",
    }
    options = cli.parse_housing_options(["--rooms", "other.json"], environment)
    assert (options.students, options.rooms, options.output, options.format_name) == (
        "s.json",
        "other.json",
        "exports",
        "json",
    )


@pytest.mark.parametrize(
    "command",
    [
        "housing --rooms r",
        "housing --rooms r --students s --format csv",
        "report room_profile --input i --set as_of=yesterday",
        "report room_profile --input i --set colour=red",
        "send-store --store s",
        "queries housing q.sql",
        "update rooms --store s --where true --set colour=1",
        "find-students birthday yesterday --store s",
    ],
)
def test_invalid_options_fail_before_spark_starts(command, monkeypatch):
    monkeypatch.setattr(cli, "build_session", pytest.fail)
    with pytest.raises(SystemExit) as exc_info:
        cli.main(command.split(), environment={})
    assert exc_info.value.code != 0


def test_housing_job_preserves_tables_and_exports_across_runs(spark, tmp_path):
    args = prepare_housing_args(
        tmp_path,
        rooms=[room(2, "Two"), room(1, "One"), room("x")],
        students_a=[
            student(1, 1, birthday="2000-06-01"),
            student(2, 1, birthday="2004-01-01", sex="M"),
            student(3, 9),
        ],
        students_b=[student(1, 2)],
        students_c=[student(4, 2), "7"],
    )
    output_dir = tmp_path / "out"
    assert cli.main(args, environment={}) == 0
    store = HousingStore(spark, str(output_dir / "tables"))
    assert [
        (path[-15:], errors)
        for path, errors in ordered(store.quarantine.read().select("path", "faults"))
    ][1:] == [("students_a.json", ["room:unknown"])]
    assert [
        (row.path[-15:], row.cause) for row in store.refused_files.read().collect()
    ] == [("students_c.json", "unreadable")]

    prepare_housing_args(tmp_path, students_0=[student(2, 2), student(5, 2)])
    assert cli.main(args, environment={"EXPORT_DATA_FORMAT": "xml"}) == 0
    items = [
        item
        for part in read_exported_parts(output_dir / "room_student_counts.xml")
        for item in ElementTree.fromstring(part)
    ]
    assert [[child.text for child in item] for item in items] == [
        ["1", "One", "2"],
        ["2", "Two", "1"],
    ]
    assert read_exported_json(output_dir / "rooms_lowest_average_age.json") == [
        {"id": 1, "name": "One", "average_age": 23.5},
        {"id": 2, "name": "Two", "average_age": None},
    ]
    assert read_exported_json(output_dir / "rooms_largest_age_difference.json") == [
        {"id": 1, "name": "One", "age_difference": 3.0}
    ]
    assert read_exported_json(output_dir / "rooms_with_mixed_sexes.json") == [
        {"id": 1, "name": "One"}
    ]


def test_housing_job_completes_then_exits_nonzero_on_rejected_load_or_invalid_query(
    spark, tmp_path, caplog
):
    args = prepare_housing_args(
        tmp_path, rooms=[room(1)], students=[student(1, 1), student(2, 9)]
    )
    (tmp_path / "own.sql").write_text(
        "-- @broken\nSELEC\n-- @size\nSELECT COUNT(*) FROM students"
    )
    assert (
        cli.main(
            [*args, "--policy", "fail", "--queries", str(tmp_path / "own.sql")],
            environment={},
        )
        == 1
    )
    assert "refused" in caplog.messages[-1] and "report broken" in caplog.messages[-1]
    assert read_exported_json(tmp_path / "out" / "size.json") == [{"count": 0}]


def test_stored_tables_support_queries_changes_and_lookups_without_source_files(
    spark, tmp_path
):
    args = prepare_housing_args(
        tmp_path,
        rooms=[room(1, "One"), room(2, "Two")],
        students=[student(1, 1), student(2, 1)],
    )
    assert run(*args) == 0
    store_args = ["--store", tmp_path / "out" / "tables"]
    output_dir = tmp_path / "later"
    (tmp_path / "own.sql").write_text("-- @some\nSELECT * FROM rooms LIMIT 5")

    assert run("index", *store_args) == 0
    assert run("delete", "rooms", "--where", "true", *store_args) == 1
    assert run("delete", "rooms", "--where", "id = 2", *store_args) == 0
    assert (
        run("update", "students", "--set", "sex='X'", "--where", "id = 2", *store_args)
        == 0
    )
    assert (
        run(
            "queries",
            "housing",
            tmp_path / "own.sql",
            *store_args,
            "--output",
            output_dir,
        )
        == 0
    )
    assert (
        run("report", "rooms_with_mixed_sexes", *store_args, "--output", output_dir)
        == 0
    )
    assert run("find-students", "sex", "X", *store_args, "--output", output_dir) == 0
    for name in ("some", "rooms_with_mixed_sexes"):
        assert read_exported_json(output_dir / f"{name}.json") == [
            {"id": 1, "name": "One"}
        ]
    assert [
        row["id"] for row in read_exported_json(output_dir / "students_by_sex.json")
    ] == [2]


def test_report_logs_error_when_store_has_no_loaded_tables(spark, tmp_path, caplog):
    assert (
        run("report", "preview_rooms", "--store", tmp_path, "--output", tmp_path) == 1
    )
    assert "holds no loaded rooms or students" in caplog.text


def test_rerunning_completed_delivery_skips_input_files(spark, tmp_path, monkeypatch):
    args = prepare_housing_args(tmp_path, rooms=[room(1)], students=[student(1, 1)])
    assert run(*args, "--delivery", "monday") == 0
    monkeypatch.setattr("roomreel.plans.housing.job.read_json_arrays", pytest.fail)
    assert run(*args, "--delivery", "monday") == 0


def test_failed_rental_report_does_not_block_other_reports(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        reports, "payments_per_rental", lambda payment_df: payment_df.select("absent")
    )
    assert (
        run(
            "rental-reports",
            "--input",
            awkward,
            "--output",
            tmp_path,
            "--format",
            "XML",
        )
        == 1
    )
    export_names = {path.name for path in tmp_path.iterdir()}
    assert len(export_names) == 6 and "top_category_by_revenue.XML" not in export_names


def test_reports_builds_and_streams_run_by_name(spark, awkward, tmp_path):
    assert (
        run(
            "report", "films_not_in_inventory", "--input", awkward, "--output", tmp_path
        )
        == 0
    )
    assert read_exported_json(tmp_path / "films_not_in_inventory.json") == [
        {"film_id": 6, "title": "Unstocked"}
    ]

    assert (
        run(
            "build",
            "orphan_student_records",
            "--input",
            awkward,
            "--folder",
            tmp_path / "orphans",
        )
        == 0
    )
    assert sorted(row["id"] for row in read_stored_rows(tmp_path / "orphans")) == [
        26,
        27,
    ]

    write_rows(
        tmp_path / "landing" / "payment" / "1.parquet", "payment", TABLES["payment"]
    )
    assert (
        run(
            "stream",
            "hourly_takings",
            "--landing",
            tmp_path / "landing",
            "--folder",
            tmp_path,
        )
        == 0
    )
    assert sum(row["payments"] for row in read_stored_rows(tmp_path / "totals")) == 10


def test_settings_are_passed_to_reports_that_accept_them(spark, awkward, tmp_path):
    command = "report rooms_lowest_average_age rooms_with_mixed_sexes --set count=2 --set as_of=2040-06-15"
    assert run(*command.split(), "--input", awkward, "--output", tmp_path) == 0
    report_rows = read_exported_json(tmp_path / "rooms_lowest_average_age.json")
    assert [(row["id"], row["average_age"]) for row in report_rows] == [
        (-7, -7959),
        (4, 10),
    ]


def test_missing_input_file_fails_job_before_writing_tables(spark, tmp_path):
    assert (
        cli.main(prepare_housing_args(tmp_path, rooms=[room(1)]), environment={}) == 1
    )
    assert not (tmp_path / "out").exists()


def test_list_command_does_not_start_spark(capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", pytest.fail)
    assert cli.main(["list"], environment={}) == 0
    assert (
        "build sample_customer_histories [seed=0] [one_in=10]\n    Draw one in"
        in capsys.readouterr().out
    )
