"""Run one of the standard corpus queries on a folder of tables, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from roomreel.llm import queries
from roomreel.llm.corpus import read_corpus_table
from roomreel.llm.token_store import TokenStore
from roomreel.llm.tokens import Encoder
from roomreel.session import build_session
from roomreel.sources.scratch import cleared_afterwards

_QUERIES = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.exact_copies,
    queries.near_copy_classes,
    queries.texts_without_repeated_runs,
    queries.benchmark_leaks,
    queries.balanced_shards,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    io_parser = ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--input",
        required=True,
        help="folder that holds documents.parquet and the other tables",
    )
    io_parser.add_argument(
        "--output", required=True, help="a new folder for the result"
    )
    parser = ArgumentParser(prog="python -m roomreel.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparsers.add_parser(
            query.__name__, help=query.__doc__, parents=[io_parser]
        ).set_defaults(query=query)
    store_parser = subparsers.add_parser(
        "token_store", help="Write all token ids with their index.", parents=[io_parser]
    )
    store_parser.add_argument(
        "--tokenizer", help="a JSON file of the tokenizers library"
    )
    parsed = parser.parse_args(argv)

    spark = build_session("roomreel corpus")
    with cleared_afterwards(spark):
        if "query" in parsed:
            parsed.query(spark, parsed.input).write.parquet(parsed.output)
        else:
            docs = read_corpus_table(spark, parsed.input, "documents")
            TokenStore.write(
                docs, Encoder.from_file(spark, parsed.tokenizer), parsed.output
            )


if __name__ == "__main__":
    main()
