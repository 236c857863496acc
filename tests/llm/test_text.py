"""Test the vectorised text helpers against pure Python equivalents on synthetic text."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomreel.llm import arrays
from roomreel.llm.text import ALPHANUMERIC, Texts
from roomreel.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    as_bytes,
    token_ids,
    tokenizer_file,
    words_of,
)

TEXT_FRAGMENTS = [
    *"aBJ7.,'s\u030c \n\t\x0b\x00\x1c\x85\xa0éΣİ🦉́ ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "abcdefgh",
]
text_batches = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
    min_size=1,
    max_size=6,
)
hypothesis_settings = settings(deadline=None, database=None, max_examples=150)


@hypothesis_settings
@given(text_batches)
def test_word_and_line_splitting_matches_python(texts):
    encoded = [(text or "").encode() for text in texts]
    batch = Texts.of(pa.array(texts, pa.string()))
    words = batch.lower().words()
    assert words.strings().to_pylist() == [
        word for text in texts for word in words_of(text)
    ]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert batch.words(ALPHANUMERIC).strings().to_pylist() == re.findall(
        rb"[0-9A-Za-z\x80-\xff]+", b" ".join(encoded)
    )
    lines = [
        line.strip() for text in encoded for line in text.split(b"\n") if line.strip()
    ]
    assert batch.words().lines()[0].strings().to_pylist() == lines


def test_distinct_words_have_distinct_hashes():
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    words = {
        "x" * length + suffix
        for length in range(40)
        for suffix in ("y", "\x00", "\x00\x00", "y" + "x" * 17)
    }
    words |= {
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        thue_morse,
        thue_morse.translate(str.maketrans("ab", "ba")),
    }
    hashes = Texts.of(pa.array([" ".join(words)] * 2)).words().hashes().reshape(2, -1)
    assert (hashes[0] == hashes[1]).all() and len(set(hashes[0])) == len(words)


def test_slice_by_weight_covers_input_and_isolates_oversized_element():
    parts = arrays.slice_by_weight(np.array([0, 2, 2, 9, 0, 1, 3, 1]), 4)
    assert [(part.start, part.stop) for part in parts] == [
        (0, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer_even_when_cache_is_full(
    name, by_word, monkeypatch
):
    monkeypatch.setattr("roomreel.llm.tokens._REMEMBERED_WORDS", 30)
    path = tokenizer_file(name)
    with open(path, encoding="utf-8") as file:
        encoder = Encoder(file.read())

    def assert_matches_reference(texts):
        assert encoder.encode(pa.array(texts, pa.string())) == [
            as_bytes(token_ids(text, path)) for text in texts
        ]

    assert_matches_reference([text for _, text in EDGE_CASE_ROWS])
    hypothesis_settings(given(text_batches)(assert_matches_reference))()
    assert bool(encoder._cutter) == by_word and len(encoder._word_ids) == 30
