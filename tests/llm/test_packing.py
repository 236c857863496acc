import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomreel.llm import queries
from roomreel.llm.packing import (
    pack_documents,
    assign_pieces_to_sequences,
    plan_packing,
)
from roomreel.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    as_bytes,
    create_documents_df,
    read_table_rows,
    token_ids,
    with_conflicting_columns,
)
from tests.support import create_df, ordered, tuples


def pack_sequentially(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequences = []
    while large_lengths:
        sequences.append([large_lengths.pop()])
        if candidates := [
            length for length in large_lengths if length + sequences[-1][0] <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            sequences[-1].append(candidates[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]:
            max(candidates, key=sum).append(length)
        else:
            sequences.append([length])
    return sorted(map(sum, sequences))


def get_sequence_lengths(placements):
    """Return sorted sequence lengths, asserting that the (sequence, offset, length) placements are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    return sorted(sequence_lengths.values())


def chunk_documents(rows, capacity):
    for doc_id, text in rows:
        ids = token_ids(text)
        for start in range(0, len(ids), capacity):
            yield doc_id, start // capacity, start, as_bytes(
                ids[start : start + capacity]
            )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 30).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_histogram_plan_matches_sequential_packing(case):
    capacity, lengths = case
    plan = sorted(plan_packing(Counter(lengths), capacity))
    placements = []
    for rank, length in enumerate(sorted(lengths)):
        step = [step for step in plan if step.first_rank <= rank][-1]
        sequence_index, piece_index = divmod(rank - step.first_rank, step.per_sequence)
        assert step.length == length
        placements.append(
            (
                step.first_sequence + sequence_index,
                step.offset + piece_index * length,
                length,
            )
        )
    assert get_sequence_lengths(placements) == pack_sequentially(lengths, capacity)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    rng = random.Random(1)
    assert (
        len(
            plan_packing(
                {length: rng.randrange(1, 10**9) for length in range(1, 4097)}, 4096
            )
        )
        < 40_000
    )


def test_packed_sequence_count_is_near_optimal(spark, supplied):
    result = queries.packed_sequences(spark, supplied)
    pieces = chunk_documents(
        sorted(read_table_rows(supplied, "documents", "doc_id", "text")), 4096
    )
    expected = [
        (*piece_key, len(ids) // 4, zlib.crc32(ids)) for *piece_key, ids in pieces
    ]
    assert (
        ordered(result.select("doc_id", "piece", "start", "length", "ids_crc32"))
        == expected
    )
    lengths = get_sequence_lengths(
        tuples(result.select("sequence_id", "offset", "length"))
    )
    assert (
        lengths == pack_sequentially([row[3] for row in expected], 4096)
        and len(lengths) <= sum(lengths) / 4096 + 2
    )


def test_packing_preserves_token_ids_for_edge_cases(spark):
    packed = pack_documents(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)),
        Encoder.from_file(spark),
        500,
    ).collect()
    actual = [
        (
            part.doc_id,
            part.piece,
            part.piece * 500,
            bytes(row.ids[4 * part.offset : 4 * (part.offset + part.length)]),
        )
        for row in packed
        for part in row.pieces
    ]
    assert (
        ordered(actual) == ordered(list(chunk_documents(EDGE_CASE_ROWS, 500)))
        and max(len(row.ids) for row in packed) == 2000
    )


@pytest.mark.parametrize("length", [0, None, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 to 10"):
        assign_pieces_to_sequences(
            create_df(
                spark, "doc_id bigint, piece int, length bigint", [(1, 0, length)]
            ),
            10,
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), Encoder.from_file(spark), 8
        ).count()
        == 0
    )
