"""Helpers for combining DataFrames: joins for skewed keys or large inputs, and union by name."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from roomreel.session import get_shuffle_partitions


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Return `df.join(lookup, on, how)`, planned so that a hot key in `df` is split across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle.
    A side that was just grouped or joined on the same key reuses that partitioning, which leaves the hot key in
    one task. Joining on `greatest(key, key)`, a different expression with the same value, forces a new shuffle
    on each side. A side that Spark measures as small is still broadcast.

    A plain join is enough when neither side is already partitioned by the join key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        # Wrapping the join keys stops Spark from inferring and pushing down these null filters, so add them explicitly.
        keys_not_null = reduce(and_, (col(key).isNotNull() for key in keys))
        lookup = lookup.filter(keys_not_null)
        df = df.filter(keys_not_null) if how in ("inner", "left_semi") else df
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_pairs = [
        (greatest(key, key), greatest(alias, alias))
        for key, alias in key_aliases.items()
    ]
    conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_salted(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int = 1000
) -> DataFrame:
    """Perform a salted many-to-many inner join, where `left` may have hot keys.

    AQE detects skew from input size and cannot see join fan-out. The rows of a hot key in `left` are therefore
    salted into buckets of about `rows_per_salt`, and the matching rows of `right` are replicated to each bucket.
    """
    salt_counts = (
        left.groupBy(key)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .filter(col("_salts") > 1)
    )
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_counts = join_skewed(df, salt_counts, key, "left").fillna({"_salts": 1})
        return with_counts.select(*df.columns, salt.alias("_salt")).repartition(
            num_partitions, key, "_salt"
        )

    salted = add_salt(left, pmod(xxhash64(*left.columns), "_salts"))
    replicated = add_salt(right, explode(sequence(lit(0), col("_salts") - 1)))
    return salted.join(disable_broadcast(replicated), [key, "_salt"]).drop("_salt")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that Spark does not broadcast an exploded DataFrame whose size it underestimates."""
    return df.hint("merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
