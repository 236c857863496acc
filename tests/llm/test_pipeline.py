"""Stage-level and end-to-end tests for the corpus pipeline. Injected documents are synthetic."""

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from roomreel.llm.corpus import read_corpus_table
from roomreel.llm.jaccard_join import JaccardJoin
from roomreel.llm.language_model import LanguageModel
from roomreel.llm.line_dedup import delete_repeated_runs
from roomreel.llm.queries import build_sequence_layout
from roomreel.llm.token_store import TokenStore
from roomreel.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    read_table_rows,
    token_ids,
    with_conflicting_columns,
)
from tests.support import fail_first_task_attempt, create_df, ordered, tuples

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_removes_only_its_injected_documents(spark, supplied, tmp_path):
    benchmark_text = read_table_rows(supplied, "benchmark", "text")[0][0]
    clean_rows = [(doc_id, random_text(doc_id, 150)) for doc_id in range(100, 200)]
    injected_by_stage = {
        "toxicity": [
            (doc_id, f"{random_text(doc_id, 150)} stupid worthless loser")
            for doc_id in range(200, 220)
        ],
        "exact_dedup": [(1, clean_rows[0][1].upper())],
        "near_dedup": [(300, clean_rows[1][1] + " with a new ending")],
        "decontamination": [
            (400, f"{random_text(400, 150)} {benchmark_text} {random_text(401, 9)}")
        ],
    }
    rows = clean_rows + [
        row for injected_rows in injected_by_stage.values() for row in injected_rows
    ]
    labels = [(doc_id, int(200 <= doc_id < 220)) for doc_id, _ in rows if doc_id % 2]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_corpus_table(spark, supplied, "benchmark").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    for name, injected_rows in injected_by_stage.items():
        remaining = [row for row in rows if row not in injected_rows]
        assert ordered(
            STAGES[name](spark, create_documents_df(spark, rows), str(tmp_path))
        ) == sorted(remaining)
        rows = remaining
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert ordered(packed.select("doc_id", "length")) == [
        (doc_id, len(token_ids(text))) for doc_id, text in clean_rows
    ]


def test_failed_run_resumes_from_last_checkpoint(
    spark, supplied, tmp_path, monkeypatch
):
    def keep_even_ids(_spark, docs, _folder):
        return docs.filter("doc_id % 2 = 0")

    def fail_stage(_spark, docs, _folder):
        return docs.filter("assert_true(doc_id < 5) IS NULL")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", keep_even_ids), ("second", fail_stage)]
    )
    with pytest.raises(PySparkException):
        corpus_pipeline.run_with_checkpoints(spark, supplied, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", fail_stage), ("second", keep_even_ids)]
    )
    even_ids = [
        row
        for row in read_table_rows(supplied, "documents", "doc_id")
        if row[0] % 2 == 0
    ]
    assert ordered(
        corpus_pipeline.run_with_checkpoints(spark, supplied, str(tmp_path)).select(
            "doc_id"
        )
    ) == sorted(even_ids)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, supplied, name):
    rows = [(4, "so long " * 200_000) if row[0] == 4 else row for row in EDGE_CASE_ROWS]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result = STAGES[name](spark, docs, supplied)
    if name == "packing":
        assert sum(length for (length,) in tuples(result.select("length"))) == sum(
            len(token_ids(row[1])) for row in rows
        )
    else:
        num_dropped = {"exact_dedup": 3, "near_dedup": 4}.get(name, 0)
        assert (
            result.columns == docs.columns and result.count() == len(rows) - num_dropped
        )
        assert set(tuples(result)) <= set(tuples(docs))
    assert STAGES[name](spark, docs.limit(0), supplied).count() == 0


def stored(docs, folder):
    store = TokenStore.write(docs, Encoder.from_file(docs.sparkSession), folder)
    return store.read(store.keys(docs.sparkSession))


@pytest.mark.parametrize(
    "job",
    [
        lambda docs, _: build_sequence_layout(docs),
        lambda docs, _: JaccardJoin().classes(docs),
        lambda docs, _: LanguageModel.fit(docs).score(docs),
        lambda docs, _: delete_repeated_runs(docs).drop("runs"),
        stored,
    ],
    ids=["packing", "jaccard join", "language model", "line dedup", "token store"],
)
def test_task_retry_does_not_drop_or_duplicate_rows(spark, tmp_path, job):
    docs = create_documents_df(
        spark,
        [(doc_id, random_text(doc_id % 7, 60 + doc_id % 3)) for doc_id in range(30)],
    ).coalesce(2)
    assert ordered(job(fail_first_task_attempt(docs), str(tmp_path / "a"))) == ordered(
        job(docs, str(tmp_path / "b"))
    )
