"""Run batches of named reports and export each under its name. A failed report does not stop the others."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from roomreel.operators.joins import union_all
from roomreel.plans.sql_session import Parameters, SqlSession
from roomreel.session import run_concurrently
from roomreel.sources import files
from roomreel.sources.exports import export, get_export_format, read_export
from roomreel.sources.query_files import read_named_queries
from roomreel.sources.tables import empty

log = logging.getLogger(__name__)

_STATUS_SCHEMA = "query_name string, position int, status string, output_name string, row_count bigint, message string"


class JobFailed(RuntimeError):
    """Raised when a job has run every step it could but at least one failed."""


@dataclass(frozen=True)
class BatchRun:
    """The result of a batch. `errors` maps each report name, in run order, to its error message or None."""

    spark: SparkSession
    output: str
    format_name: str
    errors: dict[str, str | None]

    @property
    def failures(self) -> list[str]:
        return [
            f"report {name}: {error}"
            for name, error in self.errors.items()
            if error is not None
        ]

    def output_name(self, name: str) -> str:
        return f"{name}.{self.format_name}"

    def path(self, name: str) -> str:
        # The name becomes a subdirectory of the output directory, so reject path traversal and hidden names.
        if not re.fullmatch(r"[^\W_][\w .()-]*", name):
            raise ValueError(f"{name!r} cannot be used as the name of an export.")
        return files.join(self.output, self.output_name(name))

    def read(self, name: str, schema: str | StructType) -> DataFrame:
        """Read a report's exported output."""
        return read_export(self.spark, self.path(name), self.format_name, schema)

    def statuses(self) -> DataFrame:
        """Return one status row per report, with its exported row count or its error message."""
        status_dfs = [
            self._status(name, position)
            for position, name in enumerate(self.errors, start=1)
        ]
        return union_all([empty(self.spark, _STATUS_SCHEMA), *status_dfs])

    def _status(self, name: str, position: int) -> DataFrame:
        if self.errors[name] is None:
            count_df = self.read(name, "unread string").agg(
                count("*").alias("row_count")
            )
            status_df = count_df.withColumns(
                {"status": lit("ok"), "output_name": lit(self.output_name(name))}
            )
        else:
            status_df = self.spark.range(0, 1, 1, 1).select(
                lit("failed").alias("status"), lit(self.errors[name]).alias("message")
            )
        return status_df.withColumns(
            {"query_name": lit(name), "position": lit(position)}
        )


def raise_if_failed(failures: list[str]) -> None:
    if failures:
        raise JobFailed("; ".join(failures))


def get_root_cause(error: Exception) -> str:
    """Return a one-line error message, using the innermost cause for JVM exceptions."""
    message = str(error)
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        while next_cause := cause.getCause():
            cause = next_cause
        message = cause.toString()
    return message.strip().partition("\n")[0] or type(error).__name__


def run_reports(
    spark: SparkSession,
    reports: Mapping[str, Callable[[], DataFrame]],
    output: str,
    format_name: str,
    at_once: int = 1,
) -> BatchRun:
    """Run the reports in order, up to `at_once` concurrently, and export each to `<output>/<name>.<format_name>`."""
    get_export_format(format_name)
    run = BatchRun(spark, output, format_name, errors=dict.fromkeys(reports))

    def run_report(name: str) -> None:
        try:
            path = run.path(name)
            export(reports[name](), path, format_name)
            log.info("Exported %s.", path)
        except Exception as error:
            run.errors[name] = get_root_cause(error)
            log.error("Report %s failed: %s", name, run.errors[name])

    run_concurrently(spark, (partial(run_report, name) for name in reports), at_once)
    return run


def run_query_file(
    session: SqlSession,
    query_file: str,
    output: str,
    format_name: str,
    parameters: Parameters | None = None,
) -> BatchRun:
    """Run a file's named queries in order and export each result."""
    queries = read_named_queries(session.spark, query_file)
    reports = {
        name: partial(session.query, sql, parameters) for name, sql in queries.items()
    }
    return run_reports(session.spark, reports, output, format_name)
