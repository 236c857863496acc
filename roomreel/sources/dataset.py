"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomreel.session import configure
from roomreel.sources import files

HOUSING_SCHEMAS = {
    "rooms": "id bigint, name string",
    "students": "id bigint, name string, birthday timestamp_ntz, sex string, room bigint",
    "intake_records": (
        "record_id bigint, file_id bigint, entity string, arrived_at timestamp_ntz, payload string"
    ),
}

RENTAL_SCHEMAS = {
    "category": "category_code string, name string",
    "film": "film_id bigint, title string, category_codes array<string>",
    "actor": "actor_id bigint, first_name string, last_name string",
    "film_actor": "actor_id bigint, film_id bigint",
    "inventory": "inventory_id bigint, film_id bigint",
    "city": "city_id bigint, city string",
    "rental_customer": "customer_id bigint, address_id bigint, city_id bigint, active int",
    "rental": (
        "rental_id bigint, inventory_id bigint, customer_id bigint, "
        "rental_date timestamp_ntz, return_date timestamp_ntz"
    ),
    "payment": (
        "payment_id bigint, rental_id bigint, amount decimal(18,2), "
        "payment_date timestamp_ntz, posted_at timestamp_ntz"
    ),
}

SCHEMAS = HOUSING_SCHEMAS | RENTAL_SCHEMAS

# A directory containing `<table>.parquet` for each table, or a mapping of table names to DataFrames.
Source = str | Mapping[str, DataFrame]


class SchemaMismatch(ValueError):
    """Raised when an input table or column is missing, or a column has an unexpected type."""


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table. Files are read with the declared schema, avoiding schema inference."""
    configure(spark)
    if isinstance(source, Mapping):
        if name not in source:
            raise SchemaMismatch(f"table {name} is absent")
        return source[name]
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(source, f"{name}.parquet")
    )


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    return [read_table(spark, source, name) for name in names]


def check_tables(spark: SparkSession, source: Source, names: Iterable[str]) -> None:
    """Validate tables against their declared schemas, raising `SchemaMismatch` with all errors found."""
    errors = []
    for name in names:
        actual_types = _read_column_types(spark, source, name)
        if actual_types is None:
            errors.append(f"table {name} is absent")
            continue
        for field in StructType.fromDDL(SCHEMAS[name]):
            expected_type = field.dataType.simpleString()
            if actual_types.get(field.name) != expected_type:
                errors.append(
                    f"{name}.{field.name} is {actual_types.get(field.name, 'absent')}, not {expected_type}"
                )
    if errors:
        raise SchemaMismatch("; ".join(errors))


def _read_column_types(
    spark: SparkSession, source: Source, name: str
) -> dict[str, str] | None:
    if isinstance(source, Mapping):
        return dict(source[name].dtypes) if name in source else None
    try:
        return dict(spark.read.parquet(files.join(source, f"{name}.parquet")).dtypes)
    except AnalysisException:
        return None
