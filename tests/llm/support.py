"""Helpers and small synthetic corpora for the LLM tests."""

from __future__ import annotations

import os
import random
import string
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df

# Column names that the operators also use, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key size shard slot score label kept keep_id group_size content range run order position before leaks "
    "node block n_hit offset sequence_id runs item_ids count a.b"
).split()


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


LONG_TEXT = random_text(0, 130_000)

# Covers null, empty, blank, very long and non-ASCII texts; null, duplicate and boundary IDs; and duplicate rows.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, LONG_TEXT),
    (5, "Ünï ÇÖDE no-break İ ß 🦉 \x00 <|endoftext|> J̌ it's 42!"),
    (6, "Said twice"),
    (6, "Said twice"),
    (7, "One id"),
    (7, "with two texts"),
    (None, "No id at all"),
    (None, None),
    (-(2**63), "lowest"),
    (2**63 - 1, "highest"),
]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    conflicting_columns = (lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return docs.select(
        "*", *conflicting_columns, lit(None).cast("map<string, int>").alias("tags")
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(table[column].to_pylist() for column in columns)))


def assign_fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def tokenizer_file(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str | None, path: str | None = None) -> list[int]:
    """Encode the full text directly with the tokenizers library and append the EOS token ID."""
    return [
        *_tokenizer(path or tokenizer_file())
        .encode(text or "", add_special_tokens=False)
        .ids,
        1,
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
