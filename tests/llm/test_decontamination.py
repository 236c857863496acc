import random
import re

import numpy as np
import pyarrow as pa
import pytest

from roomreel.llm import decontamination, queries, queries_sql
from roomreel.llm.decontamination import BenchmarkWindows, decontaminate, find_leaks
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, create_df, ordered, explain_plan, tuples


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id bigint, text string", rows)


def find_contamination_brute_force(rows, benchmark_rows, window_size):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    item_ids_by_ngram = {}
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in benchmark_rows
    ):
        for start in range(max(len(words) - window_size, 0) + 1 if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for size in range(1, window_size + 1):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def test_benchmark_leaks_matches_sql_without_shuffle(spark, supplied):
    result = queries.benchmark_leaks(spark, supplied)
    assert_matches_sql(result, queries_sql.BENCHMARK_LEAKS, supplied)
    assert (
        "Exchange" not in explain_plan(result)
        and result.filter("contaminated").count() > 0
    )


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 130])
def test_find_leaks_matches_brute_force_regardless_of_broadcast_limit(
    spark, max_broadcast_bytes
):
    rng = random.Random(4)

    def generate_text(min_words, max_words):
        words = rng.choices(
            ["a", "A", "b", "é", "É", "7"], k=rng.randint(min_words, max_words)
        )
        return "".join(word + rng.choice([" ", ",\n", "_"]) for word in words)

    items = [(item_id, generate_text(3, 9)) for item_id in range(5, 25)]
    items += [
        items[0],
        (5, "said"),
        (None, "b b"),
        (30, None),
        (31, "?!"),
        (32, items[1][1]),
        (33, LONG_TEXT[-30:]),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(0, 25)) for doc_id in range(10, 150)),
    ]
    result = find_leaks(
        with_conflicting_columns(create_documents_df(spark, rows)),
        create_benchmark_df(spark, items),
        4,
        max_broadcast_bytes,
    )
    assert ordered(result.drop("runs")) == ordered(
        list(find_contamination_brute_force(rows, items, 4))
    )


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "ngram_hashes",
        lambda hashes, size: np.zeros_like(hashes[size - 1 :]),
    )
    windows = BenchmarkWindows(pa.array(["1", "2"]), pa.array(["a b", "c d"]), 2)
    null_runs = pa.nulls(
        3, pa.list_(pa.struct({"first": pa.int64(), "end": pa.int64()}))
    )
    assert windows.scan(pa.array(["b a", "b x", "x c d"]), null_runs).field(
        "item_ids"
    ).to_pylist() == [[], [], ["2"]]


def test_removes_contaminated_documents_or_spans(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [*EDGE_CASE_ROWS, (10, "Ça: WHAT is\ntwo + two? Four. What is two, two")],
        )
    )
    benchmark = create_benchmark_df(spark, [(1, "What is two + two?")])
    for mode, remaining_rows in (("documents", []), ("spans", [(10, "Ça: ? Four. ")])):
        cleaned = decontaminate(docs, benchmark, mode)
        assert cleaned.columns == docs.columns
        assert ordered(cleaned.select("doc_id", "text")) == ordered(
            EDGE_CASE_ROWS + remaining_rows
        )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_leaks(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    assert tuples(
        find_leaks(
            create_documents_df(spark, [(1, "a")]), create_benchmark_df(spark, [])
        )
    ) == [(1, 1, 0, [], [])]
