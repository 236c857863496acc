"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`.

A result written there outlives the executors that computed it, so losing one never repeats earlier steps.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from roomreel.session import get_shuffle_partitions
from roomreel.sources import files

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_pending_cleanup: ContextVar[list[str]] = ContextVar("folders to clear")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. It may be unset only in local mode, which falls back to a temp directory."""
    folder = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
        )
    own_folder = tempfile.mkdtemp(prefix="roomreel-")
    atexit.register(shutil.rmtree, own_folder, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(own_folder)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory."""
    folder = files.join(shared_folder(spark), f"roomreel-{purpose}-{uuid.uuid4().hex}")
    _pending_cleanup.get([]).append(folder)
    return folder


@contextmanager
def staging_folder(spark: SparkSession, beside: str) -> Iterator[str]:
    """Yield a unique hidden staging path in the same directory as `beside`. Delete anything left there on exit."""
    folder = files.join(files.parent(spark, beside), f".staged-{uuid.uuid4().hex}")
    try:
        yield folder
    finally:
        _remove(spark, folder)


def _remove(spark: SparkSession, own_folder: str) -> None:
    """Delete a directory allocated by this module in the current run. The library never deletes anything else."""
    file_system, path = files.resolve_hadoop_path(spark, own_folder)
    file_system.delete(path, True)


@contextmanager
def cleared_afterwards(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created in this context. DataFrames backed by them become invalid."""
    scratch_paths: list[str] = []
    token = _pending_cleanup.set(scratch_paths)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in scratch_paths:
            _remove(spark, folder)


@dataclass(frozen=True)
class SavedResult:
    """A materialized intermediate result and the metrics observed while writing it."""

    rows: DataFrame
    measures: dict
    folder: str

    def discard(self) -> None:
        _remove(self.rows.sparkSession, self.folder)


def save(rows: DataFrame, **metrics: Column) -> SavedResult:
    """Write `rows` to the checkpoint directory, computing the aggregate `metrics` in the same pass."""
    return _write(rows, new_scratch_path(rows.sparkSession, "step"), metrics)


def save_result(spark: SparkSession, step: Callable[[], DataFrame]) -> SavedResult:
    """Write the output of `step` to the checkpoint directory, then delete the step's intermediate results."""
    folder = new_scratch_path(spark, "step")
    with cleared_afterwards(spark):
        return _write(step(), folder, {})


def _write(rows: DataFrame, folder: str, metrics: dict[str, Column]) -> SavedResult:
    spark = rows.sparkSession
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    (rows.observe(observation, *aggregates) if metrics else rows).write.parquet(folder)
    return SavedResult(
        spark.read.schema(rows.schema).parquet(folder),
        observation.get if metrics else {},
        folder,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet for reuse, giving consumers column pruning and accurate size statistics."""
    return save(rows).rows


def cache_partitioned_by_keys(
    rows: DataFrame, *keys: str
) -> AbstractContextManager[DataFrame]:
    """Cache `rows` partitioned and sorted by `keys`, so joins on those keys within the context do not reshuffle it.

    Pass a materialized DataFrame so that partitions lost with an executor only need to be reread.
    """
    return _kept(
        rows.repartition(
            get_shuffle_partitions(rows.sparkSession), *keys
        ).sortWithinPartitions(*keys)
    )


def cache_partitioned_by_block(
    rows: DataFrame, blocks: int, block: str, *order: str
) -> AbstractContextManager[DataFrame]:
    """Like `cache_partitioned_by_keys`, but the `block` column holds each row's zero-based partition ID.

    A join on `block` and any additional keys does not reshuffle `rows` if the other side also used `repartitionById`.
    """
    return _kept(
        rows.repartitionById(blocks, block).sortWithinPartitions(block, *order)
    )


@contextmanager
def _kept(ordered: DataFrame) -> Iterator[DataFrame]:
    try:
        # Populate the cache eagerly, since the planner only uses its partitioning once it has been computed.
        ordered.persist().count()
        yield ordered
    finally:
        ordered.unpersist()
