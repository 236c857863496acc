"""Range partitioning with explicit boundaries that a query plan can reference. Runs entirely in the JVM."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, get, lit, pmod, split, when

_SAMPLES_PER_RANGE = 100


@dataclass(frozen=True)
class Splitters:
    """Range partition boundaries. `keys` is a literal array of the lower bound of every range except the first."""

    keys: Column
    ranges: int

    @classmethod
    def sample(cls, df: DataFrame, key_col: str, num_ranges: int) -> Splitters:
        """Estimate boundaries by sampling rows on `doc_id`, reading only the other columns that `key_col` needs.

        The key must be an integer or a string without commas.
        """
        sample_size = num_ranges * _SAMPLES_PER_RANGE
        sampled_df = df.filter(
            pmod(F.hash("doc_id"), lit(max(df.count() // sample_size, 1))) == 0
        ).select(key_col)
        # The limit matters only if very many rows share a sampled id. Boundaries affect balance, not correctness.
        sample = sorted(
            value for (value,) in sampled_df.distinct().take(4 * sample_size)
        )
        boundaries = [
            sample[len(sample) * range_id // num_ranges]
            for range_id in range(1, num_ranges)
            if sample
        ]
        keys = (
            split(lit(",".join(map(str, boundaries))), ",") if boundaries else array()
        )
        return cls(keys.cast(f"array<{dict(df.dtypes)[key_col]}>"), num_ranges)

    def lowest_key(self, range_id: Column) -> Column:
        """Return the lower bound of a range, or null for the first range and for ids past the last."""
        return get(self.keys, range_id - 1)

    def range_of(self, key_col: str) -> Column:
        """Return the id of the range containing the key, using binary search."""

        def search_step(range_id: Column, step: Column) -> Column:
            return when(
                self.lowest_key(range_id + step) <= col(key_col), range_id + step
            ).otherwise(range_id)

        steps = array(
            *(lit(1 << bit) for bit in reversed(range(self.ranges.bit_length())))
        )
        return aggregate(steps, lit(0), search_step)
