"""Top-N and ranking operators, applied globally or per group.

Nulls rank above every number, matching PostgreSQL's descending sort order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    desc,
    desc_nulls_first,
    row_number,
)

from roomreel.operators.joins import join_skewed


def top_n_per_group(
    df: DataFrame, n: int, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first `n` rows of each group with their 1-based `position`.

    Spark limits each group to `n` rows per task before the shuffle, so large groups do not cause skew.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= n)


def leaders(df: DataFrame, metric_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows with the highest `metric_col` per group. Intended for small groups, such as category totals."""
    rank = dense_rank().over(
        Window.partitionBy(*by).orderBy(desc_nulls_first(metric_col))
    )
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def filter_top_ranks(
    df: DataFrame, metric_col: str, max_rank: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows in each group's top `max_rank` distinct values of `metric_col`, with their dense `rank`.

    Only distinct values are ranked and then joined back, so tied rows are never collected into a single
    task, however many there are.
    """
    distinct_values = df.select(*by, metric_col).distinct()
    top_values = top_n_per_group(
        distinct_values, max_rank, by, [desc_nulls_first(metric_col)]
    )
    ranked = top_values.select(
        *by, metric_col, col("position").cast("bigint").alias("rank")
    )
    # Without grouping keys there are at most `max_rank` values, so they are safe to broadcast.
    return join_skewed(
        df, ranked if by else broadcast(ranked), [*by, metric_col], nulls_match=True
    )


def rank_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Add `rank`, the dense rank of `count_col` in descending order.

    Counts that sum to n have at most about sqrt(2n) distinct values, and only those go through the global window.
    """
    rank = row_number().over(Window.orderBy(desc(count_col))).cast("bigint")
    return join_skewed(
        df, df.select(count_col).distinct().withColumn("rank", rank), count_col
    )
