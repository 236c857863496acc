"""Base class and shared helpers for streaming jobs.

Jobs must never drop late data, so a watermark could never evict state. Spark's state store therefore
holds only aggregates whose cardinality does not grow with stream volume, such as one per room or per day.
Unbounded history, such as previously seen payments, is stored in tables. Each batch reads only its own time
range from them and uses batch joins, where Spark can pre-aggregate and split skewed partitions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from roomreel.functions.temporal import day_of, epoch_microseconds, timestamp_literal
from roomreel.session import configure, set_defaults
from roomreel.sources import files, scratch
from roomreel.sources.dataset import SCHEMAS, Source
from roomreel.sources.tables import Table, search_key

FILES_PER_BATCH = 1000

# RocksDB keeps state off-heap, and changelog checkpointing saves only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Incrementally updates tables in `folder` from Parquet files arriving in `<landing>/<table>`.

    `source` provides the static tables, if the job needs any. A micro-batch reads at most `files_per_batch`
    files, oldest first. The checkpoint is also stored in `folder`, so a job created on the same folder resumes.
    Spark may then replay the last batch; tables skip labels they have already committed, so it is applied once.
    """

    needs_source = False
    aggregates_in_state = False
    batches_between_sorts = 16

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        source: Source | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        if self.needs_source and source is None:
            raise ValueError(
                f"{type(self).__name__} needs the folder of the static tables."
            )
        self.spark = configure(spark)
        self.landing = landing
        self.folder = folder
        self.source = source
        self.files_per_batch = files_per_batch

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame that feeds the tables."""

    @abstractmethod
    def store(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of `changes` to the tables under `label`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the tables."""

    def history(self) -> dict[Table, str]:
        """Return the tables that every batch appends to, each mapped to its sort column for compaction."""
        return {}

    def feed(self, table_name: str) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(
            files.join(self.landing, table_name)
        )

    def path(self, name: str) -> str:
        return files.join(self.folder, name)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query. Poll at `trigger_interval` (e.g. '1 minute') if given; otherwise stop once caught up."""
        if self.aggregates_in_state:
            set_defaults(self.spark, _STATE_DEFAULTS)
        writer = (
            self.changes().writeStream.outputMode("update").foreachBatch(self._on_batch)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", self.path("progress")).start()

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start().awaitTermination()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch.cleared_afterwards(self.spark):
            # Evaluating the batch updates the state store, so it must be fully evaluated exactly once, even if the
            # tables have already committed it.
            self.store(
                scratch.materialize(batch) if self.aggregates_in_state else batch,
                f"batch-{batch_id}",
            )
        if (batch_id + 1) % self.batches_between_sorts == 0:
            for table, sort_col in self.history().items():
                table.sort_latest(sort_col)


@dataclass(frozen=True)
class TimeSpan:
    """The minimum and maximum event time in a batch. Both are None if the batch is empty."""

    earliest: date | datetime | None
    latest: date | datetime | None

    @classmethod
    def of(cls, batch: DataFrame, time_col: Column | str) -> TimeSpan:
        return cls(*batch.agg(F.min(time_col), F.max(time_col)).first())

    @classmethod
    def during(
        cls,
        write_fn: Callable[[DataFrame], None],
        batch: DataFrame,
        timestamp_col: Column | str,
    ) -> TimeSpan:
        """Observe the span while `write_fn` runs, avoiding the extra scan in `of`. `write_fn` must read the batch."""
        bounds = Observation()
        epoch_col = epoch_microseconds(timestamp_col)
        write_fn(
            batch.observe(
                bounds,
                F.min(epoch_col).alias("earliest"),
                F.max(epoch_col).alias("latest"),
            )
        )
        if bounds.get["earliest"] is None:
            return cls(None, None)
        return cls(
            **{
                name: datetime(1970, 1, 1) + timedelta(microseconds=micros)
                for name, micros in bounds.get.items()
            }
        )

    def holds(self, time_col: str, margin: timedelta = timedelta(0)) -> Column:
        """Return a predicate for whether `time_col` falls within the span, extended by `margin`."""
        return self.meets(time_col, time_col, margin)

    def meets(
        self, start_col: str, end_col: str, margin: timedelta = timedelta(0)
    ) -> Column:
        """Return a data-skipping predicate for whether an interval overlaps the span, extended by `margin`.

        Timestamps are compared by their search keys, so timestamp predicates must be passed to `Table.read`.
        """
        if self.earliest is None:
            return lit(False)
        lower = timestamp_literal(self.earliest) - margin
        upper = timestamp_literal(self.latest) + margin
        if isinstance(self.earliest, datetime):
            return (search_key(end_col) >= epoch_microseconds(lower)) & (
                search_key(start_col) <= epoch_microseconds(upper)
            )
        return (col(end_col) >= day_of(lower)) & (col(start_col) <= day_of(upper))
