import random

import pyarrow as pa
import pytest

from roomreel.llm import line_dedup, queries
from roomreel.llm.line_dedup import delete_repeated_runs
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import ordered


def deduplicate_lines_brute_force(rows, min_lines, min_words):
    seen = set()
    for doc_id, text in sorted(rows):
        raw_lines = text.encode().split(b"\n")
        line_numbers = [number for number, line in enumerate(raw_lines) if line.strip()]
        lines, deleted = [raw_lines[number].strip() for number in line_numbers], set()
        for start in range(len(lines)):
            num_words = 0
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                num_words = num_words + len(lines[end - 1].split())
                if run in seen and (len(run) >= min_lines or num_words >= min_words):
                    deleted.update(range(start, end))
                seen.add(run)
        deleted_line_numbers = {line_numbers[i] for i in deleted}
        deleted_line_numbers.update(
            *(
                range(line_numbers[i], line_numbers[i + 1])
                for i in deleted
                if i + 1 in deleted
            )
        )
        lines_with_endings = [*(line + b"\n" for line in raw_lines[:-1]), raw_lines[-1]]
        cleaned = b"".join(
            line
            for number, line in enumerate(lines_with_endings)
            if number not in deleted_line_numbers
        )
        yield doc_id, cleaned.decode(), len(lines), len(deleted)


@pytest.mark.parametrize("min_lines, min_words", [(1, 50), (3, 50), (4, 7), (7, 12)])
def test_delete_repeated_runs_matches_brute_force(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = ["a", " a\r", "b é", "", "  ", "c d e", random_text(1, 8)]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 25))))
        for doc_id in range(80)
    ]
    result = delete_repeated_runs(
        create_documents_df(spark, rows), min_lines, min_words
    ).drop("runs")
    assert ordered(result) == list(
        deduplicate_lines_brute_force(rows, min_lines, min_words)
    )


def test_line_dedup_query_matches_brute_force(spark, supplied):
    expected = list(
        deduplicate_lines_brute_force(
            read_table_rows(supplied, "documents", "doc_id", "text"), 3, 50
        )
    )
    assert (
        ordered(
            queries.texts_without_repeated_runs(spark, supplied).drop("n_deleted_runs")
        )
        == expected
    )
    assert 0 < sum(row[3] > 0 for row in expected) < len(expected) / 3


def test_winnowing_has_expected_fingerprint_density():
    batch = pa.record_batch({"key": [0], "text": ["\n".join(map(str, range(10_000)))]})
    assert len(line_dedup._winnow(9, 50, batch)["fingerprint"]) == pytest.approx(
        2000, rel=0.05
    )


def test_preserves_edge_cases_and_removes_duplicate_run_at_end_of_long_text(spark):
    passage = random_text(9, 50)
    rows = [
        *EDGE_CASE_ROWS,
        (None, passage),
        (10, f"x {LONG_TEXT}\n{passage}\nend"),
        *[(11, passage)] * 2,
    ]
    result = delete_repeated_runs(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = [
        *EDGE_CASE_ROWS,
        (None, passage),
        (10, f"x {LONG_TEXT}\nend"),
        *[(11, "")] * 2,
    ]
    assert ordered(result.select("doc_id", "text")) == ordered(expected)
    assert result.filter("doc_id = 10").first().runs == [(1, 2)]


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_runs(create_documents_df(spark, [])).count() == 0
