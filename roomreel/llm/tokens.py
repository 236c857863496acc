"""Encode texts as token ids using a Hugging Face `tokenizers` JSON file."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from roomreel.llm.text import Spans, Texts, to_bytes_list
from roomreel.sources import files

# In a DataFrame, token ids are packed into a binary column using this dtype.
ID_DTYPE = np.dtype("<u4")

DEFAULT_TOKENIZER = "word_bpe_49k.json"
DEFAULT_END_ID = 1

# Each distinct word is looked up once per chunk, so larger chunks need fewer lookups overall.
CHUNK_BYTES = 2 << 20

# Word cache limits: maximum entries and maximum word length in bytes. A full cache uses about 100 MB per worker.
_REMEMBERED_WORDS = 650_000
_LONGEST_REMEMBERED = 32
# A pre-tokenizer is used only if it leaves the token ids of this text unchanged.
_PROBE_TEXT = " It's  a\tprobe:\r\n12 34 ,\x0b. naïve\x0c'll " + "".join(
    f"{letter}ab{letter.lower()}. {letter}{letter}, "
    for letter in string.ascii_uppercase
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

PreTokenizer = Callable[[Texts], Spans]


class Encoder:
    """Encodes each text as token ids followed by `end_id`, without adding any other special tokens.

    A tokenizer that discards whitespace encodes a word the same way in any context. In that case each worker caches
    token ids by word and tokenizes only cache misses, which gives the same ids several times faster. If the tokenizer
    also ignores case and splits off punctuation, `Word,` reuses the cache entry for `word`. Any other tokenizer
    falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int = DEFAULT_END_ID):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._word_ids: dict[bytes, bytes] = {}

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str | None = None, end_id: int = DEFAULT_END_ID
    ) -> Encoder:
        """Load a tokenizer JSON file, by default `DEFAULT_TOKENIZER` in the local directory `$TOKENIZER_DIR`."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR.")
            path = files.join(
                f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}",
                DEFAULT_TOKENIZER,
            )
        return cls(files.read_text(spark, path), end_id)

    def __reduce__(self):
        return Encoder, (self._definition, self._end_id)

    @property
    def highest_id(self) -> int:
        return max(self._end_id, *self._tokenizer.get_vocab().values())

    def encode(self, column: pa.Array) -> list[bytes]:
        """Return each text's token ids packed as `ID_DTYPE`. A null or empty text produces only the end token."""
        end_token = np.array([self._end_id], ID_DTYPE).tobytes()
        if self._cutter:
            return [
                ids + end_token for ids in self._encode_by_word(self._cutter, column)
            ]
        return [self._encode_whole(text) + end_token for text in to_bytes_list(column)]

    def _encode_by_word(
        self, pre_tokenizer: PreTokenizer, column: pa.Array
    ) -> list[bytes]:
        words = pre_tokenizer(Texts.of(column))
        dict_array = words.strings().dictionary_encode()
        ids_by_word = pa.array(
            self._recall(to_bytes_list(dict_array.dictionary)), pa.large_binary()
        ).take(dict_array.indices)
        ids_by_text = pa.LargeListArray.from_arrays(words.offsets, ids_by_word)
        return to_bytes_list(
            pc.binary_join(ids_by_text, pa.scalar(b"", ids_by_word.type))
        )

    def _recall(self, words: list[bytes]) -> list[bytes]:
        """Look up the token ids of distinct words in the cache, encoding any misses.

        Frequent words tend to appear early, so the cache keeps the first words it sees and never evicts them.
        """
        cached_ids = list(map(self._word_ids.get, words))
        cache_misses = [word for word, ids in zip(words, cached_ids) if ids is None]
        new_ids = self._encode_words(cache_misses)
        cacheable = (
            (word, ids)
            for word, ids in zip(cache_misses, new_ids)
            if len(word) <= _LONGEST_REMEMBERED
        )
        self._word_ids.update(
            islice(cacheable, _REMEMBERED_WORDS - len(self._word_ids))
        )
        new_ids_iter = iter(new_ids)
        return [next(new_ids_iter) if ids is None else ids for ids in cached_ids]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cutter(self) -> PreTokenizer | None:
        """The finest-grained pre-tokenizer that preserves this tokenizer's output, or None if there is none."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not all(
            re.fullmatch(r"[^\w\s][^\s.,]*", token.content) for token in added_tokens
        ):
            return None
        expected = [self._encode_whole(_PROBE_TEXT.encode())]
        for pre_tokenizer in (_split_normalized_words, Texts.words):
            if self._encode_by_word(pre_tokenizer, pa.array([_PROBE_TEXT])) == expected:
                return pre_tokenizer
        return None

    def _encode_whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, ID_DTYPE).tobytes()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode each word. Words of only a-z skip normalization and splitting, which dominate tokenization time."""
        plain_mask = [word.isalpha() and word.islower() for word in words]
        tokenize = self._tokenizer.model.tokenize
        slow_path_ids = iter(
            self._encode_in_full(
                [word for word, is_plain in zip(words, plain_mask) if not is_plain]
            )
        )
        return [
            (
                b"".join(
                    [
                        token.id.to_bytes(4, "little")
                        for token in tokenize(word.decode())
                    ]
                )
                if is_plain
                else next(slow_path_ids)
            )
            for word, is_plain in zip(words, plain_mask)
        ]

    def _encode_in_full(self, words: list[bytes], batch_size: int = 500) -> list[bytes]:
        encoded = []
        for batch_start in range(0, len(words), batch_size):
            batch = [
                word.decode(errors="replace")
                for word in words[batch_start : batch_start + batch_size]
            ]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_DTYPE).tobytes()
            bounds = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * ID_DTYPE.itemsize
            ).tolist()
            encoded += [ids[start:end] for start, end in zip(bounds, bounds[1:])]
        return encoded


def _split_normalized_words(texts: Texts) -> Spans:
    """Split texts into words, lowercasing each word's first letter and splitting off a trailing comma or period.

    Each change applies only when the adjacent character is an ASCII letter.
    """
    words, codes = texts.words(), texts.codes.copy()
    codes[
        words.starts[
            _IS_LETTER[codes[words.starts]] & _IS_LETTER[codes[words.starts + 1]]
        ]
    ] |= ord("a") - ord("A")
    last_pos = words.ends - 1
    split_indices = np.flatnonzero(
        np.isin(codes[last_pos], list(b".,")) & _IS_LETTER[codes[last_pos - 1]]
    )
    starts = np.insert(words.starts, split_indices + 1, last_pos[split_indices])
    ends = np.insert(words.ends, split_indices, last_pos[split_indices])
    return Spans(Texts(codes.tobytes(), texts.offsets), starts, ends)
