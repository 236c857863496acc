"""Load named SQL queries from files."""

from __future__ import annotations

import logging
import re
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from roomreel.sources import files

log = logging.getLogger(__name__)

# A marker line such as `-- @busy_rooms` names the query that follows it.
_MARKER = re.compile(r"^[^\S\n]*-- @(.*)$", re.MULTILINE)


def split_named_queries(text: str) -> dict[str, str]:
    """Return a mapping of query name to SQL text, in file order.

    Text before the first marker is ignored. A duplicate name keeps its first position and its last definition.
    """
    _preamble, *parts = (part.strip() for part in _MARKER.split(text))
    return {name: sql for name, sql in zip(parts[::2], parts[1::2]) if name}


def read_named_queries(spark: SparkSession, path: str) -> dict[str, str]:
    """Read named queries from the file at `path`. Log a warning and return an empty dict if it is missing.

    `path` may also be a directory of `.sql` files. In that case, a file without markers is treated as a single
    query named after the file.
    """
    if files.is_file(spark, path):
        return split_named_queries(files.read_text(spark, path))
    queries: dict[str, str] = {}
    for query_file in files.find(spark, path, "*.sql"):
        text = files.read_text(spark, query_file)
        queries |= split_named_queries(text) or {
            PurePosixPath(query_file).stem: text.strip()
        }
    if not queries:
        log.warning("There is no query file at %s, so there is nothing to run.", path)
    return queries
