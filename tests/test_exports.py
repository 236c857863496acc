import json
from datetime import date, timedelta
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc, expr

from roomreel.plans.table_exports import export_loan_durations
from roomreel.plans.table_exports_sql import EXPORT_LOAN_DURATIONS
from roomreel.sources.exports import export, read_export
from tests.support import (
    assert_matches_sql,
    ts,
    read_exported_json,
    read_exported_parts,
    create_df,
    settings,
    collect_task_metrics,
    write_tables,
)

SCHEMA = "id bigint, name string, seen timestamp_ntz, day date, amount decimal(18,2), open boolean"
ROWS = [
    (
        1,
        ' <a&b> "é" : \r\n🦉\x0b',
        ts("2011-08-22"),
        date(2011, 8, 22),
        Decimal("5.00"),
        True,
    ),
    (2, "", ts("2011-08-22 10:00:00.5"), None, None, None),
]


def test_json_export_matches_indented_json_dumps(spark, tmp_path):
    export(
        create_df(spark, SCHEMA, ROWS).coalesce(1),
        str(tmp_path / "new" / "rows.json"),
        "JSON",
    )
    expected = [
        {
            "id": 1,
            "name": ROWS[0][1],
            "seen": "2011-08-22T00:00:00",
            "day": "2011-08-22",
            "amount": 5.0,
            "open": True,
        },
        {
            "id": 2,
            "name": "",
            "seen": "2011-08-22T10:00:00.500000",
            "day": None,
            "amount": None,
            "open": None,
        },
    ]
    (document,) = read_exported_parts(tmp_path / "new" / "rows.json")
    assert (
        document.decode().replace("000B", "000b")
        == json.dumps(expected, indent=2, ensure_ascii=False) + "\n"
    )


def test_xml_export_writes_all_elements_and_replaces_invalid_characters(
    spark, tmp_path
):
    export(
        create_df(spark, SCHEMA, ROWS).coalesce(1), str(tmp_path / "rows.xml"), "xml"
    )
    (document,) = read_exported_parts(tmp_path / "rows.xml")
    assert document.startswith(
        b"<?xml version='1.0' encoding='utf-8'?>\n<results>\n  <item>\n    <id>1</id>\n"
    )
    assert [
        [child.text for child in item] for item in ElementTree.fromstring(document)
    ] == [
        [
            "1",
            ' <a&b> "é" : \r\n🦉\ufffd',
            "2011-08-22 00:00:00",
            "2011-08-22",
            "5.00",
            "True",
        ],
        ["2", None, "2011-08-22 10:00:00.500000", None, None, None],
    ]


def test_json_export_preserves_sort_order_across_part_files(spark, tmp_path):
    small_batch_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with settings(spark, small_batch_conf):
        export(
            spark.range(2000).orderBy(desc("id")), str(tmp_path / "ids.json"), "json"
        )
    assert len(read_exported_parts(tmp_path / "ids.json")) > 1
    assert [row["id"] for row in read_exported_json(tmp_path / "ids.json")] == list(
        range(1999, -1, -1)
    )


@pytest.mark.parametrize(
    "format_name, parse", [("json", json.loads), ("xml", ElementTree.fromstring)]
)
@pytest.mark.parametrize(
    "condition, rows", [("false", 0), ("id < 0", 0), ("id = 99", 1)]
)
def test_export_with_empty_partitions_writes_valid_documents(
    spark, tmp_path, format_name, parse, condition, rows
):
    path = tmp_path / "ids"
    export(spark.range(0, 100, 1, 4).filter(condition), str(path), format_name)
    documents = [parse(part) for part in read_exported_parts(path)]
    assert documents and sum(map(len, documents)) == rows
    assert read_export(spark, str(path), format_name, "id bigint").count() == rows


@pytest.mark.parametrize(
    "format_name, parse", [("json", json.loads), ("xml", ElementTree.fromstring)]
)
@pytest.mark.parametrize("sizes", [[10, 10], [10, 10, 1]])
def test_large_partition_is_split_into_valid_documents(
    spark, tmp_path, monkeypatch, format_name, parse, sizes
):
    monkeypatch.setattr("roomreel.sources.exports.ROWS_PER_DOCUMENT", 10)
    edge_case_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.execution.arrow.useLargeVarTypes": True,
        "spark.sql.files.maxRecordsPerFile": 3,
    }
    with settings(spark, edge_case_conf):
        export(spark.range(0, sum(sizes), 1, 1), str(tmp_path / "ids"), format_name)
    assert [len(parse(part)) for part in read_exported_parts(tmp_path / "ids")] == sizes


def test_json_export_supports_arbitrary_column_names_and_nested_values(spark, tmp_path):
    df = spark.sql(
        "SELECT 1 AS `a.b`, 2 AS `x y`, 3 AS `x y`, array('p', NULL) AS `\"list\"`, INTERVAL 2 DAYS AS span"
    )
    export(df, str(tmp_path / "odd.json"), "json")
    assert read_exported_json(tmp_path / "odd.json") == [
        {"a.b": 1, "x y": 3, '"list"': ["p", None], "span": "2 days, 0:00:00"}
    ]


def test_intervals_and_doubles_match_python_formatting(spark, tmp_path):
    intervals = [
        timedelta(hours=hours)
        for hours in (0, 1, 24, 49, -1, -24, -25, 1e-9, -1e-9, 8e7)
    ]
    numbers = [
        0.0,
        -0.0,
        0.1,
        12345678.5,
        -1e7,
        1e15,
        1e16,
        1.5e300,
        0.0001,
        0.00012345678912345678,
        1e-5,
        -2.5e-100,
    ]
    rows = list(zip(intervals * 2, numbers))
    df = create_df(spark, "span interval day to second, number double", rows).coalesce(
        1
    )
    df = df.withColumn("months", expr("INTERVAL '-1-2' YEAR TO MONTH"))
    export(df, str(tmp_path / "xml"), "xml")
    export(df, str(tmp_path / "json"), "json")
    expected = [
        [str(interval), repr(number), "-425 days, 0:00:00"] for interval, number in rows
    ]
    assert [
        [child.text for child in item]
        for item in ElementTree.fromstring(*read_exported_parts(tmp_path / "xml"))
    ] == expected
    assert [
        list(row.values())
        for row in json.loads(*read_exported_parts(tmp_path / "json"), parse_float=str)
    ] == expected


def test_xml_export_supports_arbitrary_column_names_and_non_finite_numbers(
    spark, tmp_path
):
    df = spark.sql(
        "SELECT double('nan') AS `?column?`, double('-inf') AS `1 b`, double(NULL) AS `é.c`"
    )
    export(df, str(tmp_path / "odd.xml"), "xml")
    (item,) = ElementTree.fromstring(*read_exported_parts(tmp_path / "odd.xml"))
    assert {child.tag: child.text for child in item} == {
        "_x003F_column_x003F_": "nan",
        "_x0031__x0020_b": "-inf",
        "é.c": None,
    }


@pytest.mark.parametrize("format_name", ["json", "xml"])
def test_failed_write_preserves_previous_export_and_leaves_no_partial_output(
    spark, tmp_path, format_name
):
    export(spark.range(5), str(tmp_path / "ids"), format_name)
    original_parts = read_exported_parts(tmp_path / "ids")
    for name in ("ids", "new"):
        with pytest.raises(PySparkException):
            export(
                spark.range(9).filter("assert_true(id < 8) IS NULL"),
                str(tmp_path / name),
                format_name,
            )
    assert read_exported_parts(tmp_path / "ids") == original_parts and [
        path.name for path in tmp_path.glob("[!.]*")
    ] == ["ids"]


def test_export_overwrites_previous_export_but_not_unrelated_files(spark, tmp_path):
    export(spark.range(5), str(tmp_path / "ids.json"), "json")
    export(spark.range(1), str(tmp_path / "ids.json"), "json")
    assert read_exported_json(tmp_path / "ids.json") == [{"id": 0}]

    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            export(spark.range(1), str(path), "json")
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_unsupported_format_is_rejected_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="csv"):
        export(spark.range(1), str(tmp_path / "out" / "ids.csv"), "csv")
    assert not list(tmp_path.iterdir())


def test_loan_duration_exports_are_read_in_single_scan(spark, tmp_path):
    start = ts("2025-01-01")
    rental_rows = [
        (
            rental_id,
            1,
            1,
            start,
            start + timedelta(hours=rental_id - 30, microseconds=rental_id % 3),
        )
        for rental_id in range(2000)
    ]
    input_dir = write_tables(tmp_path / "tables", rental=rental_rows)
    output_dir = tmp_path / "exports"
    durations_df = export_loan_durations(spark, input_dir, str(output_dir))
    task_metrics = collect_task_metrics(
        spark,
        lambda: assert_matches_sql(durations_df, EXPORT_LOAN_DURATIONS, input_dir),
    )
    bytes_written = sum(part.stat().st_size for part in output_dir.glob("*/part-*"))
    assert (
        sum(metrics["Input Metrics"]["Bytes Read"] for metrics in task_metrics)
        < 1.5 * bytes_written
    )
