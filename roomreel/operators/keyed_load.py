"""Deduplication, insert classification and upserts for tables with a primary key.

Deduplication uses aggregation, so partial aggregation reduces a hot key before the shuffle. A window
partitioned by the key would send all of its records to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from roomreel.operators.joins import join_skewed

INSERTED = "inserted"
DUPLICATE = "duplicate"
ORPHAN = "orphan"
UPDATED, UNCHANGED = "updated", "unchanged"


def flag_known_keys(
    df: DataFrame, foreign_key: str, parent_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether `foreign_key` is in `parent_keys`, one column of distinct values."""
    parents = parent_keys.toDF(foreign_key).withColumn(flag_col, lit(True))
    return join_skewed(df, parents, foreign_key, "left").fillna({flag_col: False})


def first_per_key(records: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the first record for each key, ordered by the unique column `order_col`."""
    value_cols = [name for name in records.columns if name != key]
    first = records.groupBy(key).agg(
        min_by(struct(*value_cols), order_col).alias("_first")
    )
    return first.select(key, "_first.*")


def latest_per_key(
    records: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by `order_cols`, which must be unique in combination."""
    value_cols = [name for name in records.columns if name != key]
    latest = records.groupBy(key).agg(
        max_by(struct(*value_cols), struct(*order_cols)).alias("_latest")
    )
    return latest.select(key, "_latest.*")


def classify_first_wins(
    records: DataFrame,
    existing: DataFrame,
    key: str,
    order_col: str,
    is_insertable: Column,
) -> DataFrame:
    """Add the `outcome` each record would have if the records were inserted sequentially by `order_col`.

    A record whose key is already in the table at that point is a 'duplicate'. Otherwise it is 'inserted' if
    `is_insertable` holds, or else an 'orphan', which does not reserve the key. `winner` is the `order_col` value
    of the record inserted for the key; it is null if the key is in `existing` or nothing was inserted.

    Only existing keys that also occur in `records` are aggregated. A small batch is broadcast for this semi join,
    so the other existing keys are never shuffled.
    """
    candidates = records.filter(is_insertable).select(
        key, col(order_col).alias("winner"), lit(False).alias("_stored")
    )
    matched_keys = existing.select(key).join(
        records.select(key).distinct(), key, "left_semi"
    )
    existing_keys = matched_keys.withColumn("_stored", lit(True))
    key_status = (
        candidates.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            when(~F.max("_stored"), F.min("winner")).alias("winner"),
            F.max("_stored").alias("_stored"),
        )
    )
    outcome = (
        when(col("_stored") | (col("winner") < col(order_col)), DUPLICATE)
        .when(col("winner") == col(order_col), INSERTED)
        .otherwise(ORPHAN)
    )
    return (
        join_skewed(records, key_status, key, "left")
        .withColumn("outcome", outcome)
        .drop("_stored")
    )


def merge(
    existing: DataFrame, incoming: DataFrame, key: str, compared: Sequence[str]
) -> DataFrame:
    """Upsert the `incoming` rows that are new or differ in a `compared` column into `existing`, adding `outcome`.

    Both sides must have the same columns and one row per key. The outcome is 'inserted', 'updated' or 'unchanged'.
    """
    value_cols = [name for name in existing.columns if name != key]
    old, new = col("_old"), col("_new")
    joined = existing.select(key, struct(*value_cols).alias("_old")).join(
        incoming.select(key, struct(*value_cols).alias("_new")), key, "full"
    )
    is_changed = new.isNotNull() & (size(differing_fields(old, new, compared)) > 0)
    outcome = (
        when(old.isNull(), INSERTED).when(is_changed, UPDATED).otherwise(UNCHANGED)
    )
    merged_values = when(col("outcome") == UNCHANGED, old).otherwise(new)
    return (
        joined.withColumn("outcome", outcome)
        .withColumn("_kept", merged_values)
        .select(key, "_kept.*", "outcome")
    )


def differing_fields(left: Column, right: Column, field_names: Sequence[str]) -> Column:
    """Return an array of the `field_names` that differ between two structs, using null-safe comparison."""
    return array_compact(
        array(
            *(when(~left[name].eqNullSafe(right[name]), name) for name in field_names)
        )
    )
