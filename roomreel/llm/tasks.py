"""Run vectorized code in Spark tasks, on chunks of rows whose size is independent of the partition size."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomreel.llm import arrays
from roomreel.session import configure, set_defaults, get_shuffle_partitions
from roomreel.sources import files, scratch

# Maps column names to Arrow arrays, NumPy arrays or lists.
Columns = Mapping[str, object]

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_DEFAULT_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}
_PACKAGE_DIR = Path(__file__).parents[1]
_initialized_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Apply the session defaults and ship this package to the executors once per application."""
    set_defaults(configure(spark), _DEFAULT_SPARK_CONF)
    context = spark.sparkContext
    # A package imported from an archive was submitted with the application, so the executors already have it.
    if context in _initialized_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = files.join(scratch.shared_folder(spark), f"roomreel-{uuid.uuid4().hex}.zip")
    files.write_bytes(spark, path, zip_buffer.getvalue())
    context.addPyFile(files.qualify_path(spark, path))
    _initialized_contexts.add(context)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's iterator of record batches."""
    prepare_session(df.sparkSession)
    output_schema = arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, schema=output_schema) for columns in func(batches)
        ),
        schema,
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each record batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of rows, each holding about `chunk_bytes` of `text` or a single longer text."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_chunks(batches, chunk_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    key_cols: list[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group as a single record batch. The caller must ensure that every group is small."""
    prepare_session(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_group(group):
        return pa.table(
            func(pa.concat_batches(group.to_batches())), schema=output_schema
        )

    return df.groupBy(*key_cols).applyInArrow(process_group, schema)


def stream_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Group by the integer column `key_col` and stream each group's batches through `func`. Groups can be any size."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        runs = (
            batch[run_slice]
            for batch in batches
            for run_slice in arrays.run_slices(batch[key_col].to_numpy())
        )
        for _, group in groupby(runs, lambda run: run[key_col][0].as_py()):
            yield from func(group)

    # Assign consecutive keys to partitions round-robin, which is more even than hash partitioning.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionById(
        num_partitions, pmod(key_col, lit(num_partitions)).cast("int")
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions(key_col, *order_by),
        process_partition,
        schema,
    )


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF whose first argument is a text column. Columns not passed to it never leave the JVM."""
    prepare_session(spark)

    def apply(*columns):
        chunk_slices = _text_slices(columns[0], CHUNK_BYTES)
        return pa.concat_arrays(
            [
                func(*(column[chunk_slice] for column in columns))
                for chunk_slice in chunk_slices
            ]
        )

    return arrow_udf(apply, return_type)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in _text_slices(batch["text"], chunk_bytes)
    )


def _text_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return arrays.slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes
    )
