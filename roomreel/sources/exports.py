"""Export query results as JSON or XML documents.

An export is a directory of self-contained documents of bounded size, written in parallel. Reading the files in
name order preserves the row order of the result. Output goes to a hidden staging directory that is renamed to
the target path only once complete, so a failed write leaves any previous export intact.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from datetime import UTC, datetime
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    extract,
    lit,
    make_dt_interval,
    regexp_extract,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
    YearMonthIntervalType,
)

from roomreel.functions.temporal import format_interval, format_timestamp
from roomreel.functions.text import format_float, escape_xml_name, sanitize_xml_text
from roomreel.sources import files, scratch

# Limit the document size, since most readers load a whole document into memory.
ROWS_PER_DOCUMENT = 250_000

# Hidden sibling directory where previous versions of an export are archived. Retention is up to their owner.
REPLACED_SUFFIX = ".replaced"

_TIMESTAMP_TYPES = (TimestampNTZType, TimestampType)
_NESTED_TYPES = (ArrayType, MapType, StructType)


class ExportFormat(ABC):
    """Base class that defines how a format serializes values and writes and reads documents."""

    empty_document: str

    def field_name(self, column_name: str) -> str:
        """Return the output field name for a column."""
        return column_name

    @abstractmethod
    def spell(self, value: Column, data_type: DataType) -> Column:
        """Serialize `value` to a string in this format, preserving nulls."""

    @abstractmethod
    def write(self, df: DataFrame, path: str) -> None:
        """Write a DataFrame whose values are already serialized."""

    @abstractmethod
    def read(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> DataFrame:
        """Read an export back, failing on a malformed document."""


class JsonFormat(ExportFormat):
    """UTF-8 JSON arrays of objects, with two-space indentation and explicit null fields."""

    empty_document = "[]\n"

    def spell(self, value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, (IntegralType, BooleanType)):
            return value.cast("string")
        if isinstance(data_type, _TIMESTAMP_TYPES):
            return concat(lit('"'), format_timestamp(value, separator="T"), lit('"'))
        if isinstance(data_type, FractionalType):
            # JSON numbers cannot represent NaN or infinity, so write those as strings.
            is_finite = F.abs(value.cast("double")) < float("inf")
            number = format_float(
                value.cast("double") if isinstance(data_type, DecimalType) else value
            )
            return when(is_finite, number).otherwise(
                concat(lit('"'), value.cast("string"), lit('"'))
            )
        # `to_json` does not accept scalars, so wrap the value in an array and strip the brackets afterwards.
        encodable = (
            value
            if isinstance(data_type, _NESTED_TYPES)
            else _format_as_string(value, data_type)
        )
        json_array = to_json(array(encodable), {"ignoreNullFields": "false"})
        return regexp_extract(json_array, r"(?s)^.(.*).\z", 1)

    def write(self, df: DataFrame, path: str) -> None:
        # Nested so that it is pickled by value and executors do not need to import this package.
        def add_array_delimiters(batches):
            """Add brackets and commas so that each output file, including the partition's last, is a JSON array."""
            rows_written = 0
            for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
                offsets = (
                    np.arange(rows_written, rows_written + len(batch))
                    % ROWS_PER_DOCUMENT
                )
                rows_written += len(batch)
                is_last = offsets == ROWS_PER_DOCUMENT - 1
                is_last[-1] |= next_batch is None
                delimiters = (
                    pc.if_else(offsets == 0, "[\n", ""),
                    pc.if_else(is_last, "\n]", ","),
                    pa.scalar(""),
                )
                prefix, suffix, sep = (
                    delimiter.cast(batch["value"].type) for delimiter in delimiters
                )
                yield pa.record_batch(
                    {
                        "value": pc.binary_join_element_wise(
                            prefix, batch["value"], suffix, sep
                        )
                    }
                )

        members = (
            concat(
                lit(f"    {json.dumps(name, ensure_ascii=False)}: "),
                coalesce(_quoted_col(name), lit("null")),
            )
            for name in df.columns
        )
        element = concat(lit("  {\n"), concat_ws(",\n", *members), lit("\n  }"))
        lines_df = df.select(element.alias("value")).mapInArrow(
            add_array_delimiters, "value string"
        )
        _create_writer(lines_df).text(path)

    def read(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> DataFrame:
        return (
            spark.read.schema(schema)
            .options(multiLine=True, mode="FAILFAST")
            .json(path)
        )


class XmlFormat(ExportFormat):
    """UTF-8 XML with `item` elements under a `results` root. Nulls and empty strings both become empty elements."""

    _declaration = "version='1.0' encoding='utf-8'"
    # Spark writes underscore-prefixed columns as attributes by default, so use markers no element name can match.
    _layout = {
        "rowTag": "item",
        "nullValue": "",
        "attributePrefix": "@",
        "valueTag": "#text",
    }
    empty_document = f"<?xml {_declaration}?>\n<results />\n"

    def field_name(self, column_name: str) -> str:
        return escape_xml_name(column_name)

    def spell(self, value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, _TIMESTAMP_TYPES):
            return format_timestamp(value, separator=" ")
        if isinstance(data_type, BooleanType):
            return when(value, "True").when(~value, "False")
        if isinstance(data_type, (DoubleType, FloatType)):
            return format_float(value)
        if isinstance(data_type, (NumericType, DateType)):
            return value.cast("string")
        return sanitize_xml_text(
            to_json(value)
            if isinstance(data_type, _NESTED_TYPES)
            else _format_as_string(value, data_type)
        )

    def write(self, df: DataFrame, path: str) -> None:
        writer = _create_writer(df).format("xml").options(**self._layout)
        writer.options(
            rootTag="results", declaration=self._declaration, indent="  "
        ).save(path)

    def read(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> DataFrame:
        reader = spark.read.schema(schema).format("xml").options(**self._layout)
        return reader.options(mode="FAILFAST", ignoreSurroundingSpaces=False).load(path)


_FORMATS = {"json": JsonFormat(), "xml": XmlFormat()}


def get_export_format(name: str) -> ExportFormat:
    """Look up an export format by case-insensitive name."""
    if name.lower() not in _FORMATS:
        raise ValueError(
            f"Cannot export as {name!r}; choose one of {', '.join(_FORMATS)}."
        )
    return _FORMATS[name.lower()]


def export(df: DataFrame, path: str, format_name: str) -> None:
    """Export `df` to `path`, replacing any previous export and creating missing directories."""
    spark = df.sparkSession
    export_format = get_export_format(format_name)
    check_safe_to_overwrite(spark, path, "part-*")

    # Select columns by position, since a query can return arbitrary names. For duplicate names, keep the last column.
    positional_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    serialized_cols = {
        export_format.field_name(field.name): export_format.spell(
            positional_df[index], field.dataType
        )
        for index, field in enumerate(df.schema)
    }
    with scratch.staging_folder(spark, beside=path) as staging_path:
        export_format.write(
            positional_df.select(
                *(col.alias(name) for name, col in serialized_cols.items())
            ),
            staging_path,
        )
        # Spark writes a zero-byte file if the first partition is empty. Replace it with a valid empty document.
        for first_part in files.find(spark, staging_path, "part-00000-*"):
            if files.size(spark, first_part) == 0:
                files.write_text(spark, first_part, export_format.empty_document)
        if files.exists(spark, path):
            folder, _, name = files.qualify_path(spark, path).rpartition("/")
            files.move(
                spark,
                path,
                files.join(
                    folder,
                    REPLACED_SUFFIX,
                    f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}",
                ),
            )
        files.move(spark, staging_path, path)


def read_export(
    spark: SparkSession, path: str, format_name: str, schema: str | StructType
) -> DataFrame:
    """Read an export into a DataFrame. Declare timestamps and dates as strings to get the text as written.

    Declare JSON numbers and booleans with their actual types. If they are declared as strings, Spark rereads
    the file to get the raw text, which costs several kilobytes of I/O per value.
    """
    return get_export_format(format_name).read(spark, path, schema)


def check_safe_to_overwrite(
    spark: SparkSession, path: str, output_pattern: str
) -> None:
    """Raise FileExistsError if `path` is a file or has non-hidden entries that do not match `output_pattern`."""
    if files.is_file(spark, path) or files.count(spark, path, "[!._]*") > files.count(
        spark, path, output_pattern
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier output and is left as it is."
        )


def _format_as_string(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, YearMonthIntervalType):
        # Match PostgreSQL's Python clients, which treat a year as 365 days and a month as 30.
        years, months = (extract(lit(unit), value) for unit in ("year", "month"))
        return format_interval(make_dt_interval(years * 365 + months * 30))
    return (
        format_interval(value)
        if isinstance(data_type, DayTimeIntervalType)
        else value.cast("string")
    )


def _create_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.option("maxRecordsPerFile", ROWS_PER_DOCUMENT)


def _quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
