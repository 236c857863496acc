"""Run user-supplied SQL against named tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from roomreel.sources.postgres_dialect import to_spark_sql

Parameters = Mapping[str, Any] | Sequence[Any]

# Match PostgreSQL: TIMESTAMP has no time zone, overflows and invalid casts fail, and ${...} is not substituted.
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variable.substitute": "false",
}


class SqlSession:
    """Runs read-only PostgreSQL-dialect queries in a session isolated from the caller's views and settings.

    Each entry in `tables` is registered as a temporary view. `today` overrides CURRENT_DATE.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        today: date | None = None,
    ):
        self.spark = spark
        self.today = today
        self._private = spark.newSession()
        for key, value in _SETTINGS.items():
            self._private.conf.set(key, value)
        for name, table in tables.items():
            _rebind_to_session(table, self._private).createTempView(name)

    def query(self, sql: str, parameters: Parameters | None = None) -> DataFrame:
        """Return the result of `sql`. Parameters are bound as typed values, by name or by position."""
        if not isinstance(parameters, Mapping):
            parameters = {
                f"p{index}": value for index, value in enumerate(parameters or ())
            }
        analyser = _QueryAnalyser(
            self._private, {name: _literal(value) for name, value in parameters.items()}
        )
        result = analyser.resolve(to_spark_sql(sql, analyser, self.today))
        column_names = (_column_name(name, sql) for name in result.columns)
        return _rebind_to_session(_strip_time_zones(result), self.spark).toDF(
            *column_names
        )


@dataclass(frozen=True)
class _QueryAnalyser:
    session: SparkSession
    arguments: dict[str, Any]

    def resolve(self, sql: str) -> DataFrame:
        # Enforce read-only access: only queries can be parenthesised, so DDL and DML statements fail to parse.
        return self.session.sql(f"({sql})", args=self.arguments)

    def has_function(self, name: str) -> bool:
        return (
            self.session.sql(f"SHOW SYSTEM FUNCTIONS LIKE '{name}'").first() is not None
        )

    def mistyped_part(self, sql: str) -> str | None:
        error = self._try(sql)
        if isinstance(error, DataFrame) or not (error.getCondition() or "").startswith(
            "DATATYPE_MISMATCH"
        ):
            return None
        return "".join(context.fragment() for context in error.getQueryContext())

    def subtracts_dates(self, sql: str) -> bool:
        result = self._try(sql)
        return (
            isinstance(result, DataFrame)
            and ".SubtractDates" in result._jdf.queryExecution().analyzed().toJSON()
        )

    def _try(self, sql: str) -> DataFrame | AnalysisException:
        # Analysis failures are expected when probing a query, so suppress PySpark's error logging.
        error_logger = PySparkLogger.getLogger("SQLQueryContextLogger")
        was_disabled, error_logger.disabled = error_logger.disabled, True
        try:
            return self.resolve(sql)
        except AnalysisException as error:
            return error
        finally:
            error_logger.disabled = was_disabled


def _strip_time_zones(df: DataFrame) -> DataFrame:
    """Rename columns by position and cast the zoned timestamps some functions return to `timestamp_ntz` in UTC."""
    renamed = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    timestamp_cols = (name for name, dtype in renamed.dtypes if dtype == "timestamp")
    return renamed.withColumns(
        {name: col(name).cast("timestamp_ntz") for name in timestamp_cols}
    )


def _rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return a DataFrame in `session` backed by the resolved plan of `df`."""
    view_name = f"roomreel_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _literal(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo is None:
        return expr(f"TIMESTAMP_NTZ'{value.isoformat()}'")
    return value


def _column_name(name: str, query: str) -> str:
    """Apply PostgreSQL naming: unaliased calls use the function name, other unaliased expressions `?column?`."""
    if name.isidentifier() or f'"{name.replace('"', '""')}"' in query:
        return name
    call_match = re.fullmatch(r"(\w+)\(.*\)", name, re.DOTALL)
    return call_match[1].lower() if call_match else "?column?"
