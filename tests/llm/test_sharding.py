import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from roomreel.llm import queries
from roomreel.llm.prefix_sums import prefix_sums
from roomreel.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import ordered, settings, tuples


def assign_shards_sequentially(sizes, num_shards):
    offset = 0
    total_size = sum(sizes)
    rows_per_shard = Counter()
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        yield shard, rows_per_shard[shard]
        offset, rows_per_shard[shard] = offset + size, rows_per_shard[shard] + 1


def test_shards_are_contiguous_and_balanced_by_bytes(spark, supplied):
    docs = [
        (doc_id, text.encode())
        for doc_id, text in sorted(
            read_table_rows(supplied, "documents", "doc_id", "text")
        )
    ]
    sizes = [len(text) + 1 for _, text in docs]
    actual = ordered(queries.balanced_shards(spark, supplied))
    assert actual == [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", *assignment, None)
        for (doc_id, text), assignment in zip(
            docs, assign_shards_sequentially(sizes, 8)
        )
    ]
    assert all(
        abs(sum(row[1] for row in actual if row[4] == shard) - sum(sizes) / 8)
        <= max(sizes)
        for shard in range(8)
    )


@pytest.mark.parametrize("shards", [1, 3, 50])
def test_assigns_slots_to_edge_cases_and_preserves_other_columns(spark, shards):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    result = assign_shards(docs, shards).orderBy("shard", "slot")
    rows = tuples(result.select("doc_id", "text", "size", "shard", "slot"))
    assert ordered([row[:2] for row in rows]) == ordered(EDGE_CASE_ROWS)
    assert [row[0] for row in rows] == [doc_id for doc_id, _ in ordered(EDGE_CASE_ROWS)]
    sizes = [len((row[1] or "").encode()) + 1 for row in rows]
    assert [row[2:] for row in rows] == [
        (size, *assignment)
        for size, assignment in zip(sizes, assign_shards_sequentially(sizes, shards))
    ]
    assert (
        sorted(result.columns) == sorted(docs.columns)
        and result.first()["row"] == "row"
    )


def test_identical_rows_are_distributed_across_range_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 10}):
        sums = prefix_sums(
            spark.range(3000).select(lit(7).alias("doc_id")), lit(2), ["doc_id"]
        )
    assert ordered(sums.rows.select("position", "before")) == [
        (position, 2 * position) for position in range(3000)
    ]
    assert sums.total == 6000 and len(sums.rows.inputFiles()) == 10


def test_writes_documents_to_assigned_shard_partition(spark, tmp_path):
    rows = [(doc_id, "x" * 9) for doc_id in range(12)]
    write_shards(create_documents_df(spark, rows), str(tmp_path / "shards"), 3)
    assert (
        ordered(
            spark.read.parquet(str(tmp_path / "shards" / "shard=1")).select(
                "doc_id", "text"
            )
        )
        == rows[4:8]
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 8).count() == 0
