import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from roomreel.llm import exact_dedup, queries, queries_sql
from roomreel.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from roomreel.sources import scratch
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, ordered, explain_plan, settings, tuples


def reference_duplicate_groups(rows, select_keep_id):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    for doc_ids in groups.values():
        keep_id = select_keep_id(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        for index, doc_id in enumerate(doc_ids):
            yield doc_id, keep_id, len(doc_ids), index == doc_ids.index(keep_id)


def test_exact_copies_matches_sql_without_python_udfs(spark, supplied, monkeypatch):
    plans, materialize = [], scratch.materialize
    monkeypatch.setattr(
        scratch,
        "materialize",
        lambda df: plans.append(explain_plan(df)) or materialize(df),
    )
    result = queries.exact_copies(spark, supplied)
    assert_matches_sql(result, queries_sql.EXACT_COPIES, supplied)
    assert not re.search("Python|Arrow|Pandas", "".join([*plans, explain_plan(result)]))
    assert [len(re.findall(r"\) Exchange", plan)) for plan in plans] == [1]


@pytest.mark.parametrize(
    "colliding", [False, True], ids=["real hashes", "colliding hashes"]
)
@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_merges_duplicate_groups_across_partition_boundaries(
    spark, monkeypatch, keep, choose, colliding
):
    rng = random.Random(3)
    prefix = "The same long beginning of all these texts: "
    rows = [
        (doc_id, prefix + rng.choice(["HOT", "hot", "É", "é", str(doc_id % 90)]))
        for doc_id in range(10, 900)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (8, LONG_TEXT.upper()),
        (9, LONG_TEXT + "."),
        (None, prefix + "hot"),
        rows[0],
    ]
    if colliding:
        xxhash64 = F.xxhash64
        monkeypatch.setattr(
            F, "xxhash64", lambda name: lit(0) if name == "content" else xxhash64(name)
        )
    with settings(spark, {"spark.sql.shuffle.partitions": 23}):
        assert ordered(
            mark_exact_duplicates(create_documents_df(spark, rows), keep)
        ) == ordered(list(reference_duplicate_groups(rows, choose)))


def test_skewed_key_is_distributed_across_range_partitions(spark):
    content = (
        when(col("id") % 3 == 0, "hot")
        .otherwise(col("id").cast("string"))
        .cast("binary")
    )
    skewed_docs = spark.range(30_000).select(
        col("id").alias("doc_id"), content.alias("content")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 30}):
        sizes = [
            size
            for _, size in tuples(
                exact_dedup._partition_by_range(skewed_docs).groupBy("range").count()
            )
        ]
    assert max(sizes) < 2 * 1000


def test_drop_duplicates_keeps_one_unmodified_row_per_group(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (9, "SAID twice")])
    )
    deduplicated = drop_exact_duplicates(docs)
    assert (
        deduplicated.columns == docs.columns and deduplicated.first()["kept"] == "kept"
    )
    assert ordered(deduplicated.select("doc_id", "text")) == ordered(
        list(set(EDGE_CASE_ROWS) - {(2, ""), (None, None)})
    )


@pytest.mark.parametrize("partitions", [1, 8])
def test_handles_empty_and_single_row_input(spark, partitions):
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert mark_exact_duplicates(create_documents_df(spark, [])).count() == 0
        assert tuples(
            mark_exact_duplicates(create_documents_df(spark, [(1, "a")]))
        ) == [(1, 1, 1, True)]
