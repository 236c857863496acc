"""Helpers for building small test tables and comparing results with DuckDB."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomreel.session import run_concurrently
from roomreel.sources.dataset import SCHEMAS

ts = datetime.fromisoformat


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _to_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def tables(spark: SparkSession, **rows: list[tuple]) -> dict[str, DataFrame]:
    """Build a source that maps each table name to a DataFrame of the given rows."""
    return {
        name: create_df(spark, SCHEMAS[name], table_rows)
        for name, table_rows in rows.items()
    }


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table_name], rows), path)


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write every source table to `folder` as Parquet and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, rows.get(name, []))
    return str(folder)


def tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, preserving their order."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def ordered(rows: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Sort rows deterministically, with nulls first and floating-point columns compared last."""

    def sort_key(row: tuple) -> list:
        exact_keys = [
            (False, None) if isinstance(value, float | None) else (True, value)
            for value in row
        ]
        return exact_keys + [value for value in row if isinstance(value, float)]

    return sorted(rows if isinstance(rows, list) else tuples(rows), key=sort_key)


def explain_plan(rows: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as stdout:
        rows.explain(mode)
    return stdout.getvalue()


def count_rows_scanned(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows read from files by the tasks of `action`."""
    return sum(
        metrics["Input Metrics"]["Records Read"]
        for metrics in collect_task_metrics(spark, action)
    )


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run `action` and return per-task metrics from a temporary Spark event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open() as event_log:
            task_end_events = (
                json.loads(line)
                for line in event_log
                if line.startswith('{"Event":"SparkListenerTaskEnd"')
            )
            return [event["Task Metrics"] for event in task_end_events]


def read_exported_parts(export_dir: Path) -> list[bytes]:
    return [part.read_bytes() for part in sorted(export_dir.glob("part-*"))]


def read_exported_json(export_dir: Path) -> list[dict]:
    return [row for part in read_exported_parts(export_dir) for row in json.loads(part)]


def read_stored_rows(table_dir: Path) -> list[dict]:
    """Read the rows of a table's latest version."""
    return pq.read_table(max(table_dir.iterdir())).to_pylist()


def run_on_folders(
    job: Callable, spark: SparkSession, folders: list[str]
) -> dict[str, pa.Table]:
    """Return the job's result for each input folder. The jobs are small, so they run concurrently."""
    results = run_concurrently(
        spark,
        (lambda folder=folder: job(spark, folder).toArrow() for folder in folders),
    )
    return dict(zip(folders, results, strict=True))


def fail_first_task_attempt(rows: DataFrame) -> DataFrame:
    """Wrap `rows` so that each task fails after yielding its last row and succeeds only on retry."""

    def fail_after_last_batch(batches):
        from pyspark import TaskContext

        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost the executor")

    return rows.mapInArrow(fail_after_last_batch, rows.schema)


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, folder: str, in_order: bool = False
) -> None:
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(sql, folder)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows} on {folder}"
    to_rows = tuples if in_order else ordered
    for actual_row, expected_row in zip(to_rows(actual), to_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} on {folder}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return found == wanted and type(found) is type(wanted)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
