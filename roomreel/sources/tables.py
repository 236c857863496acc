"""Persistent Parquet tables with idempotent writes.

Every write goes to a new subdirectory and is committed by its success marker, so readers
never see a partial write and nothing is modified in place. Each write has a label, such as a
delivery name or a micro-batch ID; writing an already committed label is a no-op. Labels are the only
progress tracking a job needs in order to resume. A table supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType, TimestampNTZType

from roomreel.functions.temporal import epoch_microseconds
from roomreel.session import get_shuffle_partitions, run_concurrently
from roomreel.sources import files

_LABEL = r"[\w.-]+"
_COMMITTED_WRITE_PATTERN = re.compile(
    rf"(.*/(\d+)-from(\d+)-({_LABEL})-[0-9a-f]+)/_SUCCESS"
)
_SORTED_PREFIX = "sorted-"
# A sorted write is compacted again only once later writes exceed this fraction of its size.
_RESORT_GROWTH_THRESHOLD = 0.25
# A sorted copy compacts its most recent writes once it has more than this many.
_MAX_SORTED_RUNS = 8


class _CommittedWrite(NamedTuple):
    """A committed write, which supersedes any earlier writes numbered `replaces_from` or higher."""

    folder: str
    number: int
    replaces_from: int
    label: str


def unique_label() -> str:
    """Generate a unique label for a write that should never be skipped as a retry."""
    return f"run-{uuid.uuid4().hex[:12]}"


def search_key(time_col: str) -> Column:
    """Return the `epoch_microseconds` column for one of a table's `searched_times`, for `Table.read` filters."""
    return col(f"_{time_col}_key")


class Table:
    """A table that supports appends and full overwrites.

    Spark cannot push TIMESTAMP_NTZ filters down to Parquet, so each column in `searched_times` is also stored as a
    bigint, its `search_key`, to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        searched_times: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._search_keys = {
            f"_{time_col}_key": time_col for time_col in searched_times
        }
        self._stored_schema = ", ".join(
            [schema, *(f"{key} bigint" for key in self._search_keys)]
        )

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return [write.label for write in self._writes()]

    def has(self, label: str) -> bool:
        return label in self.labels()

    def read(
        self, before: str | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Read rows matching `where` from the current snapshot, or the one preceding the write labelled `before`."""
        return self._scan(self._current_writes(before), where)

    def written_as(self, label: str) -> DataFrame:
        """Read the rows written under `label`."""
        return self._scan([write for write in self._writes() if write.label == label])

    def padded(self, rows: DataFrame) -> DataFrame:
        """Add any table columns missing from `rows` as typed nulls."""
        missing_fields = (
            field
            for field in StructType.fromDDL(self.schema)
            if field.name not in rows.columns
        )
        return rows.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )

    def one_row(self, values: Mapping[str, object]) -> DataFrame:
        """Build a single-row DataFrame with this table's schema from a literal value for each column."""
        fields = StructType.fromDDL(self.schema)
        columns = (
            lit(values[field.name]).cast(field.dataType).alias(field.name)
            for field in fields
        )
        return self.spark.range(0, 1, 1, 1).select(*columns)

    def append(self, rows: DataFrame, label: str) -> None:
        self._write(rows.select(*self.columns), label)

    def append_with(
        self, rows: DataFrame, label: str, concurrent_step: Callable[[], None]
    ) -> None:
        """Append `rows` while `concurrent_step` runs, and commit only if both succeed."""
        self._write(rows.select(*self.columns), label, other_steps=[concurrent_step])

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self._write(
            rows.select(*self.columns), label or unique_label(), replaces_from=1
        )

    def sort_all(self, *order: Column | str) -> None:
        """Compact the whole table into one write, range-partitioned and sorted by `order`."""
        if writes := self._current_writes():
            self._sort(writes, order)

    def sort_latest(self, *order: Column | str) -> None:
        """Compact like `sort_all`, but skip large, already sorted writes so a small append never rewrites them."""
        writes = self._current_writes()
        sizes = [files.size(self.spark, write.folder) for write in writes]
        for index, write in enumerate(writes):
            exceeds_threshold = (
                sum(sizes[index + 1 :]) > _RESORT_GROWTH_THRESHOLD * sizes[index]
            )
            if exceeds_threshold or not write.label.startswith(_SORTED_PREFIX):
                self._sort(writes[index:], order)
                return

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by later writes. The table owner is responsible for expiring them."""
        current_writes = self._current_writes()
        return [write.folder for write in self._writes() if write not in current_writes]

    def _sort(
        self, writes: Sequence[_CommittedWrite], order: Sequence[Column | str]
    ) -> None:
        sorted_rows = (
            self._gathered(writes)
            .repartitionByRange(*order)
            .sortWithinPartitions(*order)
        )
        self._write(
            sorted_rows, _SORTED_PREFIX + unique_label(), replaces_from=writes[0].number
        )

    def _gathered(self, writes: Sequence[_CommittedWrite]) -> DataFrame:
        """Return the rows to retain when compacting `writes`, the table's most recent writes."""
        return self._scan(writes)

    def _writes(self) -> list[_CommittedWrite]:
        matches = map(
            _COMMITTED_WRITE_PATTERN.fullmatch,
            files.find(self.spark, self.path, "*/_SUCCESS"),
        )
        writes = [
            _CommittedWrite(match[1], int(match[2]), int(match[3]), match[4])
            for match in matches
            if match
        ]
        return sorted(writes, key=lambda write: write.number)

    def _current_writes(self, before: str | None = None) -> list[_CommittedWrite]:
        current_writes = []
        for write in takewhile(lambda write: write.label != before, self._writes()):
            current_writes = [
                *(
                    prior
                    for prior in current_writes
                    if prior.number < write.replaces_from
                ),
                write,
            ]
        return current_writes

    def _scan(
        self, writes: Sequence[_CommittedWrite], where: Column | str = "true"
    ) -> DataFrame:
        if writes:
            rows = self.spark.read.schema(self._stored_schema).parquet(
                *(write.folder for write in writes)
            )
        else:
            rows = empty(self.spark, self._stored_schema)
        return (
            rows.filter(where).drop(*self._search_keys)
            if self._search_keys
            else rows.filter(where)
        )

    def _with_search_keys(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {
                key: epoch_microseconds(time_col)
                for key, time_col in self._search_keys.items()
            }
        )

    def _next_number(self) -> int:
        return max((write.number for write in self._writes()), default=0) + 1

    def _write(
        self,
        rows: DataFrame,
        label: str,
        replaces_from: int | None = None,
        other_steps: Sequence[Callable] = (),
    ) -> None:
        if not re.fullmatch(_LABEL, label):
            raise ValueError(
                f"A label holds only letters, digits, '_', '.' and '-', unlike {label!r}."
            )
        if self.has(label):
            return
        version = self._next_number()
        folder = files.join(
            self.path,
            f"{version:06d}-from{replaces_from or version}-{label}-{uuid.uuid4().hex[:8]}",
        )
        writer = self._with_search_keys(rows).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        run_concurrently(self.spark, [partial(writer.parquet, folder), *other_steps])
        files.write_text(self.spark, files.join(folder, "_SUCCESS"), "")


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Changes are appended with a version, and reads return the latest version of each key. Every `fold_after` writes,
    recent writes are compacted and sorted by key, so a filter on the first key column skips most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        fold_after: int = 16,
    ):
        super().__init__(
            spark, path, schema, _filter_timestamp_ntz_columns(key, schema)
        )
        self.key = list(key)
        self.fold_after = fold_after
        self._stored_schema += ", _version bigint, _removed boolean"

    def read(
        self, before: str | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Read like `Table.read`, but `where` may only reference key columns. Each timestamp key has a `search_key`."""
        return self._latest(super().read(before, where))

    def read_matching(self, keys: DataFrame, where: Column | str = "true") -> DataFrame:
        """Read the current rows matching `where`, semi-joined to `keys` on some or all of the key columns."""
        return self._latest(
            super().read(where=where).join(keys, keys.columns, "left_semi")
        )

    def append(self, rows: DataFrame, label: str) -> None:
        self.upsert(rows, label)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        self._write(self._stamped(rows, None), label or unique_label(), replaces_from=1)

    def upsert(
        self, changes: DataFrame, label: str, removed: str | None = None
    ) -> None:
        """Insert or update one row per key, and delete keys for which the column named by `removed` is true."""
        self._write(self._stamped(changes, removed), label)
        if (
            sum(
                not write.label.startswith(_SORTED_PREFIX)
                for write in self._current_writes()
            )
            >= self.fold_after
        ):
            self.sort_latest(*self.key)

    def _stamped(self, rows: DataFrame, removed: str | None) -> DataFrame:
        return rows.select(
            *self.columns,
            lit(self._next_number()).cast("bigint").alias("_version"),
            (col(removed) if removed else lit(False)).alias("_removed"),
        )

    def _gathered(self, writes: Sequence[_CommittedWrite]) -> DataFrame:
        latest = self._latest_versions(self._scan(writes))
        # A tombstone must be retained while an earlier write may still contain its key.
        return (
            latest.filter(~col("_removed"))
            if writes == self._current_writes()
            else latest
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        return (
            self._latest_versions(versions)
            .filter(~col("_removed"))
            .select(*self.columns)
        )

    def _latest_versions(self, versions: DataFrame) -> DataFrame:
        value_cols = [name for name in versions.columns if name not in self.key]
        return versions.groupBy(*self.key).agg(
            *(max_by(name, "_version").alias(name) for name in value_cols)
        )


class SortedCopy:
    """A projection of the table `original`, stored at `path` and sorted by `order`. Reads are never stale."""

    def __init__(self, original: Table, path: str, schema: str, order: Sequence[str]):
        self.original = original
        self.table = Table(
            original.spark, path, schema, _filter_timestamp_ntz_columns(order, schema)
        )
        self.order = order

    def read(self, where: Column | str = "true") -> DataFrame:
        """Read the original table's current rows matching `where`, using the sorted copy where possible."""
        pending_writes, needs_rebuild = self._lacking()
        rows = (
            self.table._with_search_keys(self.original._scan(pending_writes))
            .filter(where)
            .select(*self.table.columns)
        )
        return rows if needs_rebuild else rows.union(self.table.read(where=where))

    def catch_up(self) -> None:
        pending_writes, needs_rebuild = self._lacking()
        if not pending_writes:
            return
        rows = self.original._scan(pending_writes).select(*self.table.columns)
        # A fixed partition count stops Spark coalescing a small table into one file, which would defeat data skipping.
        partitioned = rows.repartitionByRange(
            get_shuffle_partitions(rows.sparkSession), *self.order
        )
        label = f"{_SORTED_PREFIX}through-{self.original._next_number() - 1}"
        self.table._write(
            partitioned.sortWithinPartitions(*self.order),
            label,
            replaces_from=1 if needs_rebuild else None,
        )
        if len(self.table._current_writes()) > _MAX_SORTED_RUNS:
            self.table.sort_latest(*self.order)

    def _lacking(self) -> tuple[list[_CommittedWrite], bool]:
        """Return the writes still to be copied, and whether they require a full rebuild rather than an append."""
        matches = (
            re.fullmatch(rf"{_SORTED_PREFIX}through-(\d+)", label)
            for label in self.table.labels()
        )
        last_synced = max((int(match[1]) for match in matches if match), default=0)
        new_writes = [
            write for write in self.original._writes() if write.number > last_synced
        ]
        data_writes = [
            write for write in new_writes if not write.label.startswith(_SORTED_PREFIX)
        ]
        none_expired = [write.number for write in new_writes] == list(
            range(last_synced + 1, last_synced + 1 + len(new_writes))
        )
        if (
            last_synced
            and none_expired
            and all(write.replaces_from == write.number for write in data_writes)
        ):
            return data_writes, False
        return self.original._current_writes(), True


def _filter_timestamp_ntz_columns(
    column_names: Sequence[str], schema: str
) -> list[str]:
    fields = StructType.fromDDL(schema)
    return [
        name for name in column_names if fields[name].dataType == TimestampNTZType()
    ]


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from query plans."""
    columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*columns).filter(lit(False))


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return a DataFrame that reads them back."""
    table = Table(
        rows.sparkSession,
        path,
        ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes),
    )
    table.replace(rows)
    return table.read()
