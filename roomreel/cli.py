"""Command-line interface. Options are validated before Spark starts, and a failed job exits with status 1."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Mapping, Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from roomreel import catalog
from roomreel.plans.batch import JobFailed, raise_if_failed, run_query_file, run_reports
from roomreel.plans.housing.changes import Change, apply_change
from roomreel.plans.housing.database_sync import (
    extract_students,
    send_rooms,
    send_tables,
)
from roomreel.plans.housing.job import HousingOptions, run_housing_job
from roomreel.plans.housing.lookups import Lookup, StudentIndexes
from roomreel.plans.housing.records import FIELDS
from roomreel.plans.housing.store import HousingStore, ErrorPolicy
from roomreel.plans.housing.user_queries import housing_sql
from roomreel.plans.rentals.job import rental_report_batch
from roomreel.plans.rentals.user_queries import rental_sql
from roomreel.session import build_session
from roomreel.sources.database import Database
from roomreel.sources.dataset import SchemaMismatch, Source
from roomreel.sources.exports import get_export_format
from roomreel.sources.scratch import cleared_afterwards

log = logging.getLogger(__name__)

_SQL_SESSIONS = {"housing": housing_sql, "rentals": rental_sql}
_LOOKUP_TYPES = {"room": int, "birthday": datetime.fromisoformat, "sex": str}
_NAMED_JOBS = {
    "report": catalog.REPORTS,
    "build": catalog.BUILDS,
    "stream": catalog.STREAMS,
}


def main(
    argv: Sequence[str] | None = None, environment: Mapping[str, str] = os.environ
) -> int:
    parser = build_parser(environment)
    parsed = parser.parse_args(argv)
    if parsed.command == "list":
        print(_format_job_list())
        return 0
    try:
        _resolve_arguments(parsed, environment)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roomreel").setLevel(logging.INFO)
    spark = build_session(f"roomreel {parsed.command}")
    try:
        with cleared_afterwards(spark):
            parsed.run(spark, parsed)
    except (JobFailed, SchemaMismatch, AnalysisException, FileExistsError) as error:
        log.error("Failed: %s", error)
        return 1
    return 0


def parse_housing_options(
    argv: Sequence[str], environment: Mapping[str, str] = os.environ
) -> HousingOptions:
    """Parse the `housing` command's options from CLI arguments and environment variables."""
    return _as_housing_options(build_parser(environment).parse_args(["housing", *argv]))


def build_parser(environment: Mapping[str, str]) -> ArgumentParser:
    """Build the parser for all subcommands. Flags take precedence over their environment variables."""
    parser = ArgumentParser(
        prog="roomreel",
        description="Spark jobs for student housing and film rental data.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, *parents: ArgumentParser) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_env_option(
        target: ArgumentParser,
        flag: str,
        env_var: str,
        default: str | None,
        help_text: str,
        **kwargs,
    ) -> None:
        value = environment.get(env_var) or default
        target.add_argument(
            flag,
            default=value,
            required=value is None,
            help=f"{help_text} [{env_var}]",
            **kwargs,
        )

    export_parser = ArgumentParser(add_help=False)
    add_env_option(
        export_parser,
        "--output",
        "EXPORT_PATH",
        HousingOptions.output,
        "folder for the exports",
    )
    add_env_option(
        export_parser,
        "--format",
        "EXPORT_DATA_FORMAT",
        "json",
        "json or xml",
        dest="format_name",
        type=_validate_format_name,
    )
    input_parser = ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--input",
        required=True,
        help="folder that holds <table>.parquet for each input table",
    )
    source_parser = ArgumentParser(add_help=False)
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input", help="folder that holds <table>.parquet for each input table"
    )
    source_group.add_argument(
        "--store", help="folder of the tables that the housing job keeps"
    )
    store_parser = ArgumentParser(add_help=False)
    store_parser.add_argument(
        "--store", required=True, help="folder of the tables that the housing job keeps"
    )
    as_of_parser = ArgumentParser(add_help=False)
    as_of_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the date that stands for today, as YYYY-MM-DD",
    )
    settings_parser = ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting that `list` shows",
    )
    jdbc_parser = ArgumentParser(add_help=False)
    jdbc_parser.add_argument(
        "--url", help="JDBC URL [DATABASE_URL]; the login comes from the environment"
    )

    housing = add_command("housing", _housing, export_parser, as_of_parser)
    add_env_option(
        housing,
        "--students",
        "STUDENTS_FILE_PATH",
        None,
        "JSON array file, folder or glob of students",
    )
    add_env_option(
        housing,
        "--rooms",
        "ROOMS_FILE_PATH",
        None,
        "JSON array file, folder or glob of rooms",
    )
    housing.add_argument(
        "--queries",
        dest="query_file",
        help="file of named queries; by default the room reports",
    )
    housing.add_argument(
        "--store",
        help="folder of the persistent tables; by default tables in the output folder",
    )
    housing.add_argument(
        "--stored",
        help="folder with the rooms.parquet and students.parquet to start a new store",
    )
    housing.add_argument(
        "--policy",
        type=ErrorPolicy,
        choices=list(ErrorPolicy),
        help="what to do about faulty records",
    )
    housing.add_argument(
        "--delivery",
        help="a name for these files, under which a stopped load can be resumed",
    )

    add_command("rental-reports", _rental_reports, input_parser, export_parser)

    queries = add_command(
        "queries", _queries, source_parser, export_parser, as_of_parser
    )
    queries.add_argument(
        "tables", choices=_SQL_SESSIONS, help="the tables that the queries see"
    )
    queries.add_argument(
        "query_file", help="file of named queries, or folder of .sql files"
    )

    report = add_command(
        "report", _report, source_parser, export_parser, settings_parser
    )
    report.add_argument(
        "names", nargs="+", choices=catalog.REPORTS, metavar="name", help="%(choices)s"
    )

    build = add_command("build", _build, input_parser, settings_parser)
    build.add_argument(
        "names", nargs=1, choices=catalog.BUILDS, metavar="name", help="%(choices)s"
    )
    build.add_argument(
        "--folder", required=True, help="where its tables, exports or model are kept"
    )
    build.add_argument(
        "--result",
        help="a new folder for the rows that it returns, such as predictions, as Parquet",
    )

    stream = add_command("stream", _stream, settings_parser)
    stream.add_argument(
        "names", nargs=1, choices=catalog.STREAMS, metavar="name", help="%(choices)s"
    )
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder of Parquet files per streamed table",
    )
    stream.add_argument(
        "--folder", required=True, help="where its tables and progress are kept"
    )
    stream.add_argument(
        "--input", help="folder that holds the static tables, if it needs any"
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else stop when caught up",
    )

    extract = add_command("extract-students", _extract_students, jdbc_parser)
    extract.add_argument("--folder", required=True, help="where the extract is kept")
    add_command("send-rooms", _send_rooms, input_parser, jdbc_parser)
    add_command("send-store", _send_store, store_parser, jdbc_parser)

    dml_parser = ArgumentParser(add_help=False, parents=[store_parser])
    dml_parser.add_argument("table", choices=FIELDS)
    dml_parser.add_argument(
        "--where", required=True, help="a PostgreSQL condition that selects the rows"
    )
    update = add_command("update", _update, dml_parser)
    update.add_argument(
        "--set",
        action="append",
        required=True,
        metavar="COLUMN=EXPRESSION",
        help="a new value",
    )
    add_command("delete", _delete, dml_parser)

    add_command("index", _index, store_parser)
    find = add_command("find-students", _find_students, store_parser, export_parser)
    find.add_argument("column", choices=_LOOKUP_TYPES)
    find.add_argument(
        "value",
        nargs="?",
        help="the value, or the start of a range; leave it out to find nulls",
    )
    find.add_argument("--below", help="the end of the range, which is not part of it")

    subparsers.add_parser(
        "list",
        help="Show every report, build and stream with its purpose and settings.",
    )
    return parser


def _format_job_list() -> str:
    lines = []
    for command, jobs in _NAMED_JOBS.items():
        for name, job in jobs.items():
            defaults = " ".join(
                f"[{setting}={value}]"
                for setting, value in catalog.get_job_settings(job).items()
            )
            lines += [
                f"{command} {name} {defaults}".rstrip(),
                f"    {catalog.get_job_summary(job)}",
            ]
    return "\n".join(lines)


def _resolve_arguments(parsed: Namespace, environment: Mapping[str, str]) -> None:
    """Attach the configured database, change, lookup or jobs to `parsed`. Raises `ValueError` on invalid options."""
    if "url" in parsed:
        parsed.database = Database.from_environment(parsed.url, environment)
    if parsed.command == "update":
        parsed.change = Change(
            parsed.table,
            parsed.where,
            dict(pair.partition("=")[::2] for pair in parsed.set),
        )
    if parsed.command == "find-students":
        bounds = (
            bound and _LOOKUP_TYPES[parsed.column](bound)
            for bound in (parsed.value, parsed.below)
        )
        parsed.lookup = Lookup(parsed.column, *bounds)
    if parsed.command in _NAMED_JOBS:
        overrides = dict(pair.partition("=")[::2] for pair in parsed.set)
        jobs = {name: _NAMED_JOBS[parsed.command][name] for name in parsed.names}
        if unknown := overrides.keys() - {
            setting
            for job in jobs.values()
            for setting in catalog.get_job_settings(job)
        }:
            raise ValueError(
                f"There is no setting {', '.join(sorted(unknown))}; `roomreel list` shows them all."
            )
        parsed.jobs = {
            name: catalog.bind_settings(job, overrides) for name, job in jobs.items()
        }


def _validate_format_name(name: str) -> str:
    try:
        get_export_format(name)
    except ValueError as error:
        raise ArgumentTypeError(error) from error
    return name


def _as_housing_options(parsed: Namespace) -> HousingOptions:
    options = {
        field.name: getattr(parsed, field.name) for field in fields(HousingOptions)
    }
    return HousingOptions(
        **{name: value for name, value in options.items() if value is not None}
    )


def _resolve_source(spark: SparkSession, parsed: Namespace) -> Source:
    return parsed.input or HousingStore.loaded(spark, parsed.store).as_source()


def _housing(spark: SparkSession, parsed: Namespace) -> None:
    """Load room and student JSON files into persistent tables and export the room reports."""
    run_housing_job(spark, _as_housing_options(parsed))


def _rental_reports(spark: SparkSession, parsed: Namespace) -> None:
    """Export the seven standard rental reports and show their control totals."""
    rental_report_batch(spark, parsed.input, parsed.output, parsed.format_name).show(
        truncate=False
    )


def _queries(spark: SparkSession, parsed: Namespace) -> None:
    """Run a file of named PostgreSQL queries and export each result."""
    session = _SQL_SESSIONS[parsed.tables](
        spark, _resolve_source(spark, parsed), parsed.as_of
    )
    raise_if_failed(
        run_query_file(
            session, parsed.query_file, parsed.output, parsed.format_name
        ).failures
    )


def _report(spark: SparkSession, parsed: Namespace) -> None:
    """Export reports by name."""
    source = _resolve_source(spark, parsed)
    reports = {
        name: partial(report, spark, source) for name, report in parsed.jobs.items()
    }
    raise_if_failed(
        run_reports(
            spark, reports, parsed.output, parsed.format_name, at_once=4
        ).failures
    )


def _build(spark: SparkSession, parsed: Namespace) -> None:
    """Run a load, table build or model by name."""
    (build,) = parsed.jobs.values()
    result_df = build(spark, parsed.input, parsed.folder)
    if parsed.result:
        result_df.write.parquet(parsed.result)


def _stream(spark: SparkSession, parsed: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    (job_factory,) = parsed.jobs.values()
    job = job_factory(spark, parsed.landing, parsed.folder, parsed.input)
    if parsed.every:
        job.start(parsed.every).awaitTermination()
    else:
        job.catch_up()


def _extract_students(spark: SparkSession, parsed: Namespace) -> None:
    """Extract students from a relational database to a folder."""
    extract_students(spark, parsed.database, parsed.folder)


def _send_rooms(spark: SparkSession, parsed: Namespace) -> None:
    """Insert incoming rooms into a relational database, skipping existing ones."""
    send_rooms(spark, parsed.input, parsed.database)


def _send_store(spark: SparkSession, parsed: Namespace) -> None:
    """Insert loaded rooms and students into a relational database, skipping existing ones."""
    send_tables(
        spark, HousingStore.loaded(spark, parsed.store).as_source(), parsed.database
    )


def _update(spark: SparkSession, parsed: Namespace) -> None:
    """Update stored rooms or students that match a condition, unless that violates a constraint."""
    _apply_change_or_fail(spark, parsed.store, parsed.change)


def _delete(spark: SparkSession, parsed: Namespace) -> None:
    """Delete stored rooms or students that match a condition, unless a student references a matching room."""
    _apply_change_or_fail(spark, parsed.store, Change(parsed.table, parsed.where))


def _apply_change_or_fail(spark: SparkSession, store: str, change: Change) -> None:
    if rejection_reason := apply_change(HousingStore.loaded(spark, store), change):
        raise JobFailed(f"the change was refused: {rejection_reason}")


def _index(spark: SparkSession, parsed: Namespace) -> None:
    """Index stored students by room, birthday and sex. Subsequent housing runs maintain the indexes."""
    StudentIndexes(HousingStore.loaded(spark, parsed.store)).refresh()


def _find_students(spark: SparkSession, parsed: Namespace) -> None:
    """Look up stored students by room, birthday or sex and export the matches."""
    run_lookup = partial(
        StudentIndexes(HousingStore.loaded(spark, parsed.store)).find, parsed.lookup
    )
    raise_if_failed(
        run_reports(
            spark,
            {f"students_by_{parsed.column}": run_lookup},
            parsed.output,
            parsed.format_name,
        ).failures
    )
