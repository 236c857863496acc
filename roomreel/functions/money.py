"""Exact decimal aggregation of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

MONEY_TOTAL = "decimal(28,2)"


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, or return null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_or_zero(total: Column | str) -> Column:
    return coalesce(total, lit(0)).cast(MONEY_TOTAL)
