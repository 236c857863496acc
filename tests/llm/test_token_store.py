import zlib
from itertools import accumulate

import numpy as np
import pytest

from roomreel.llm import arrays, perfect_hash, queries, token_store
from roomreel.llm.token_store import TokenStore
from roomreel.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    as_bytes,
    create_documents_df,
    read_table_rows,
    token_ids,
    with_conflicting_columns,
)
from tests.support import create_df, ordered


@pytest.mark.parametrize("count", [1, 2, 3, 17, 50_000])
def test_perfect_hash_assigns_unique_slots(count):
    hashes = arrays.mix64(np.arange(count, dtype=np.uint64) << 20)
    pilots = perfect_hash.find_pilots(hashes)
    slots = perfect_hash.compute_slots(
        hashes, pilots[perfect_hash.compute_buckets(hashes, count)], count
    )
    assert sorted(slots) == list(range(count))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_pilots(np.array([5, 5], np.uint64))


def test_stored_tokens_match_tokenizer_output(spark, supplied):
    docs = [
        (doc_id, token_ids(text))
        for doc_id, text in sorted(
            read_table_rows(supplied, "documents", "doc_id", "text")
        )
    ]
    offsets = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(as_bytes(ids)))
        for (doc_id, ids), offset in zip(docs, offsets)
    ]
    assert ordered(queries.stored_tokens(spark, supplied)) == expected


def test_edge_case_rows_are_stored_in_order_with_three_reads_per_lookup(
    spark, tmp_path, monkeypatch
):
    store_dir = tmp_path / "with space"
    TokenStore.write(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)),
        Encoder.from_file(spark),
        str(store_dir),
        shards=5,
    )
    expected = {
        doc_id: token_ids(text)
        for doc_id, text in reversed(ordered(EDGE_CASE_ROWS))
        if doc_id is not None
    }
    store = TokenStore.open(str(store_dir))
    read_calls = []
    original_read = token_store._read
    payload = np.concatenate(
        [np.fromfile(path, "<u2") for path in sorted(store_dir.glob("*.ids"))]
    )
    assert payload.tolist() == [
        token for doc_id in sorted(expected) for token in expected[doc_id]
    ]

    keys_df = create_df(
        spark,
        "doc_id bigint",
        [(7,), (7,), (None,), (2,), *((missing_id,) for missing_id in range(100, 130))],
    )
    assert ordered(store.read(keys_df).drop("start")) == [
        (doc_id, as_bytes(expected[doc_id])) for doc_id in (2, 7)
    ]
    assert all(store.get(missing_id) is None for missing_id in range(100, 130))
    monkeypatch.setattr(
        token_store,
        "_read",
        lambda *args, **kwargs: read_calls.append(args)
        or original_read(*args, **kwargs),
    )
    assert {
        doc_id: store.get(doc_id).tolist() for doc_id in expected
    } == expected and len(read_calls) == 3 * len(expected)


def test_write_supports_token_ids_over_16_bits_and_rejects_overwrite(spark, tmp_path):
    docs_df = create_documents_df(spark, [(1, "")])
    encoder = Encoder.from_file(spark, end_id=70_000)
    assert TokenStore.write(docs_df, encoder, str(tmp_path)).get(1).tolist() == [70_000]
    with pytest.raises(FileExistsError):
        TokenStore.write(docs_df, encoder, str(tmp_path))


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = TokenStore.write(
        create_documents_df(spark, []), Encoder.from_file(spark), str(tmp_path)
    )
    assert (
        store.read(store.keys(spark)).count() == 0
        and TokenStore.open(str(tmp_path)).get(1) is None
    )
