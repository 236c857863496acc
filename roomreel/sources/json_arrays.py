"""Splittable reader for files that each contain a single JSON array of objects.

Spark's JSON reader processes an array file in a single task, loads all of its elements into memory and discards
their raw text. This module reads the file as splittable text instead, in fragments delimited by closing braces.
Running counts of quotes and brackets identify which braces end an element. The first pass aggregates these counts
per split. The second pass uses each split's starting counts to parse elements in the task that reads them.
Only the totals and the one element that spans each split boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    instr,
    is_valid_utf8,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
)

from roomreel.operators.joins import union_all
from roomreel.operators.validation import mark_objects
from roomreel.session import configure
from roomreel.sources import files
from roomreel.sources.scratch import materialize

# Each element is stored as a single column value, so its size must be bounded. This matches Spark's VARIANT limit.
MAX_ELEMENT_BYTES = 128 * 1024 * 1024

# Rejection reasons: the file is not an array of objects, has an oversized element, or has a name that Spark skips.
UNREADABLE = "unreadable"
OVERSIZED = "oversized element"
HIDDEN = "hidden name"

_SPLIT_KEYS = ["file_id", "split"]
_SEGMENT_SCHEMA = (
    "file_id long, split long, ended long, text binary, opened boolean, closed boolean"
)

_JSON_WHITESPACE = " \t\r\n"
_NON_STRUCTURAL_CHAR = r'[^"\[\]{}\\]'
# Fast path for the common fragment: one pair of braces around balanced quotes, which leaves the parser state unchanged.
_FLAT_OBJECT_PATTERN = rf'^{_NON_STRUCTURAL_CHAR}*+\{{{_NON_STRUCTURAL_CHAR}*+(?:"{_NON_STRUCTURAL_CHAR}*+"{_NON_STRUCTURAL_CHAR}*+)*+\}}'


class JsonArrays(NamedTuple):
    """Per-file validation results and the parsed array elements.

    `files` has `file_id` (assigned in path order), `path`, `readable` and, for rejected files, a `cause`.
    `elements` covers readable files only and has `file_id`, `path`, `position` (1-based), `payload` (the element's
    raw text) and any columns added by parsing.
    """

    files: DataFrame
    elements: DataFrame


def read_json_arrays(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame] = mark_objects,
) -> JsonArrays:
    """Read uncompressed UTF-8 JSON arrays from a file, directory or glob.

    A file is readable if it contains exactly one strictly valid JSON array whose elements are all objects. Any
    other file is rejected entirely. `parse` must add `is_object` and can extract other columns from `payload`
    at the same time, which avoids parsing each element twice.
    """
    reader = configure(spark).read.option(
        "mapreduce.input.linerecordreader.line.maxlength", MAX_ELEMENT_BYTES
    )
    text = reader.schema("value string").text(
        path, lineSep="}", recursiveFileLookup=True
    )
    files_df = _list_files(text, path)
    fragments_df = _scan_fragments(text)
    splits_df = materialize(_compute_split_start_states(fragments_df, files_df))
    elements_df, errors_df = _assemble_elements(
        _build_element_segments(fragments_df, splits_df.filter(col("cause").isNull())),
        parse,
    )

    validation_df = (
        splits_df.select("file_id", "cause")
        .union(errors_df)
        .groupBy("file_id")
        .agg(F.min("cause").alias("found"), (count("cause") == 0).alias("readable"))
    )
    cause = when(~col("readable"), coalesce("cause", "found", lit(UNREADABLE)))
    file_status_df = files_df.join(validation_df, "file_id", "left").fillna(
        {"readable": False}
    )
    file_status_df = materialize(
        file_status_df.select("file_id", "path", "readable", cause.alias("cause"))
    )
    # Safe to broadcast: this is no larger than the file listing Spark already holds in memory.
    readable_df = broadcast(file_status_df.filter("readable").select("file_id", "path"))
    return JsonArrays(
        file_status_df,
        elements_df.filter("closed")
        .join(readable_df, "file_id")
        .drop("closed", "is_sound"),
    )


def _list_files(text: DataFrame, path: str) -> DataFrame:
    """List the scan's input files, including empty ones, along with the hidden paths that Spark skipped."""
    cause_by_path = dict.fromkeys(
        files.list_hidden_data(text.sparkSession, path), HIDDEN
    ) | dict.fromkeys(text.inputFiles())
    paths = sorted(cause_by_path)
    columns = {
        "file_id": pa.array(range(1, len(paths) + 1), pa.int64()),
        "path": pa.array(paths, pa.string()),
        "cause": pa.array(map(cause_by_path.get, paths), pa.string()),
    }
    return text.sparkSession.createDataFrame(pa.table(columns))


def _scan_fragments(text: DataFrame) -> DataFrame:
    """Return one `text` fragment per closing brace, with counts of its structural characters.

    `quotes` is the quote count and `brackets` is the number of opening minus closing brackets. `deepens` is the
    change in nesting depth: it counts only brackets outside strings, assuming the fragment starts outside a string.
    """

    def count_chars(col_name: str, chars: str) -> Column:
        return sum(
            length(col_name) - length(replace(col_name, lit(char))) for char in chars
        )

    fragments_df = text.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("split"),
        concat("value", lit("}")).alias("text"),
    )
    structural_chars = regexp_replace("text", rf"(?s)\\.|{_NON_STRUCTURAL_CHAR}++", "")
    return (
        fragments_df.withColumn(
            "marks",
            when(col("text").rlike(_FLAT_OBJECT_PATTERN), "").otherwise(
                structural_chars
            ),
        )
        .withColumn("unquoted", regexp_replace("marks", '"[^"]*"?', ""))
        .withColumn("quotes", count_chars("marks", '"'))
        .withColumn("brackets", count_chars("marks", "[{") - count_chars("marks", "]}"))
        .withColumn(
            "deepens", count_chars("unquoted", "[{") - count_chars("unquoted", "]}")
        )
    )


def _compute_split_start_states(
    fragments_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Compute each split's starting quote count and nesting depth, plus a `cause` if its file's totals are invalid."""

    def get_depth_delta(quotes_before: Column) -> Column:
        """Return the depth change. After an odd number of quotes, quoted and unquoted brackets swap roles."""
        return when(quotes_before % 2 == 0, col("deepens")).otherwise(
            col("brackets") - col("deepens")
        )

    # Balanced fragments do not affect the parser state, so collapse them into one row per split.
    count_cols = ["quotes", "brackets", "deepens"]
    split_cols = ["path", "file_size", "split"]
    sequence_id = when(col("marks") != "", monotonically_increasing_id())
    total_bytes = F.sum(octet_length("text")).alias("bytes")
    collapsed_df = (
        fragments_df.withColumn("turn", sequence_id)
        .groupBy(*split_cols, "turn", *count_cols)
        .agg(total_bytes)
    )
    file_window = Window.partitionBy("path")
    # The brace appended to the last fragment adds one byte. Bytes are missing only if the reader skipped a fragment.
    cause = when(F.sum("bytes").over(file_window) < col("file_size"), OVERSIZED).when(
        (F.sum("quotes").over(file_window) % 2 == 1)
        | (F.sum("deepens").over(file_window) != -1)
        | (F.sum("bytes").over(file_window) != col("file_size") + 1),
        UNREADABLE,
    )
    # Spark formats a URI without a host as either `scheme:///path` or `scheme:/path`, so match both.
    path_variants = array_distinct(
        array("path", regexp_replace("path", r"^([^:]+):///", "$1:/"))
    )
    return (
        collapsed_df.withColumn(
            "deepens",
            get_depth_delta(
                _exclusive_prefix_sum(
                    "quotes", Window.partitionBy(*split_cols).orderBy("turn")
                )
            ),
        )
        .groupBy(*split_cols)
        .agg(*(F.sum(name).alias(name) for name in (*count_cols, "bytes")))
        .withColumn(
            "start_quotes",
            _exclusive_prefix_sum("quotes", file_window.orderBy("split")),
        )
        .withColumn("deepens", get_depth_delta(col("start_quotes")))
        .withColumns(
            {
                "start_depth": _exclusive_prefix_sum(
                    "deepens", file_window.orderBy("split")
                ),
                "cause": cause,
            }
        )
        .join(files_df.select("file_id", explode(path_variants).alias("path")), "path")
        .select("path", *_SPLIT_KEYS, "start_quotes", "start_depth", "cause")
    )


def _build_element_segments(fragments_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Merge fragments into one segment per element and split.

    Each segment has its `text`, flags for whether the element is `opened` and `closed` in that split, and the
    number of elements that `ended` before it in the split.
    """

    # Nested so that they are pickled by value and executors do not need to import this package.
    def slice_by_split(batches):
        for batch in batches:
            boundaries = (
                np.flatnonzero(
                    np.diff(batch["file_id"].to_numpy())
                    | np.diff(batch["split"].to_numpy())
                )
                + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    def build_segment_batch(split_key, num_ended, texts, closed):
        indices = num_ended + np.arange(len(texts))
        columns = {
            name: np.full(len(texts), value)
            for name, value in zip(_SPLIT_KEYS, split_key)
        }
        flags = {"opened": indices > 0, "closed": np.full(len(texts), closed)}
        return pa.record_batch(columns | {"ended": indices, "text": texts} | flags)

    def concat_ranges(texts, offsets):
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, texts), pa.scalar(b"", texts.type)
        )

    def merge_fragments(batches):
        def get_start_state(batch):
            return [
                batch[name][0].as_py()
                for name in (*_SPLIT_KEYS, "start_quotes", "start_depth")
            ]

        for (*split_key, quotes, depth), split_batches in groupby(
            slice_by_split(batches), get_start_state
        ):
            num_ended, pending = 0, []
            for batch in split_batches:
                fragment_quotes, brackets, depth_deltas = (
                    batch[name].to_numpy() for name in ("quotes", "brackets", "deepens")
                )
                running_quotes = quotes + np.cumsum(fragment_quotes)
                depths = depth + np.cumsum(
                    np.where(
                        (running_quotes - fragment_quotes) % 2,
                        brackets - depth_deltas,
                        depth_deltas,
                    )
                )
                texts = pa.concat_arrays([*pending, batch["text"]])
                end_offsets = (
                    np.flatnonzero((running_quotes % 2 == 0) & (depths == 1))
                    + 1
                    + len(texts)
                    - len(batch)
                )
                offsets = np.concatenate([[0], end_offsets])
                yield build_segment_batch(
                    split_key, num_ended, concat_ranges(texts, offsets), closed=True
                )
                quotes = running_quotes[-1]
                depth = depths[-1]
                num_ended = num_ended + len(end_offsets)
                pending = [texts[offsets[-1] :]]
            if len(pending[0]):
                yield build_segment_batch(
                    split_key,
                    num_ended,
                    concat_ranges(pending[0], [0, len(pending[0])]),
                    closed=False,
                )

    # Broadcast to preserve fragment order. The table has one row per split, like the scan plan Spark already holds.
    joined_df = fragments_df.join(broadcast(splits_df), ["path", "split"])
    count_cols = ["start_quotes", "start_depth", "quotes", "brackets", "deepens"]
    input_df = joined_df.select(*_SPLIT_KEYS, *count_cols, col("text").cast("binary"))
    return input_df.mapInArrow(merge_fragments, _SEGMENT_SCHEMA).withColumn(
        "text", col("text").cast("string")
    )


def _assemble_elements(
    segments_df: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed, numbered elements and each file's rejection `cause`, if any.

    The text after a file's last element is included as an extra row.
    """
    is_complete = col("opened") & col("closed")
    segments_df = segments_df.withColumns(
        {
            "part": when(~is_complete, col("text")),
            "text": when(is_complete, col("text")),
        }
    )
    parsed_df = materialize(_parse_elements(segments_df, parse, is_first=lit(False)))

    split_offset = _exclusive_prefix_sum(
        "ended", Window.partitionBy("file_id").orderBy("split")
    ).alias("ended_earlier")
    split_totals_df = materialize(
        parsed_df.groupBy(*_SPLIT_KEYS)
        .agg(
            count_if("closed").alias("ended"),
            bool_and(when(is_complete, col("is_sound"))).alias("is_sound"),
        )
        .select(*_SPLIT_KEYS, split_offset, "is_sound")
    )
    numbered_df = parsed_df.join(
        broadcast(split_totals_df.drop("is_sound")), _SPLIT_KEYS
    )
    numbered_df = numbered_df.withColumn(
        "position", col("ended_earlier") + col("ended") + 1
    )

    within_size_limit = (
        F.sum(octet_length("part")).over(Window.partitionBy("file_id", "position"))
        <= MAX_ELEMENT_BYTES
    )
    sorted_parts = sort_array(collect_list(when(col("fits"), struct("split", "part"))))
    concatenated_df = (
        numbered_df.filter(~is_complete)
        .withColumn("fits", within_size_limit)
        .groupBy("file_id", "position", "fits")
        .agg(
            array_join(sorted_parts["part"], "").alias("text"),
            F.max("closed").alias("closed"),
        )
    )
    reassembled_df = materialize(
        _parse_elements(concatenated_df, parse, is_first=col("position") == 1)
    )
    elements_df = reassembled_df.drop("fits")
    return numbered_df.filter(is_complete).select(*elements_df.columns).union(
        elements_df
    ), _find_file_errors(split_totals_df, reassembled_df)


def _find_file_errors(
    split_totals_df: DataFrame, reassembled_df: DataFrame
) -> DataFrame:
    """Return each file's rejection `cause`, or null if valid. Split totals cover elements contained in one split."""
    is_valid = bool_and("is_sound") & (count_if(~col("closed")) == 1)
    cause = when(~bool_and("fits"), OVERSIZED).when(~is_valid, UNREADABLE)
    return (
        union_all([split_totals_df, reassembled_df])
        .groupBy("file_id")
        .agg(cause.alias("cause"))
    )


def _parse_elements(
    segments_df: DataFrame, parse: Callable[[DataFrame], DataFrame], is_first: Column
) -> DataFrame:
    """Parse the `payload` after the leading bracket or comma in each `text`, and add the `is_sound` validity flag."""

    def matches_delimiter(
        text: Column, first_delimiter: str, later_delimiter: str
    ) -> Column:
        return regexp_replace(text, f"[{_JSON_WHITESPACE}]+", "") == when(
            is_first, first_delimiter
        ).otherwise(later_delimiter)

    has_valid_framing = when(
        col("closed"),
        is_valid_utf8("text")
        & matches_delimiter(substring_index("text", "{", 1), "[", ","),
    ).otherwise(matches_delimiter(col("text"), "[]}", "]}"))
    payloads_df = segments_df.withColumns(
        {"is_sound": has_valid_framing, "payload": substr("text", instr("text", "{"))}
    ).drop("text")
    return parse(payloads_df).withColumn(
        "is_sound", col("is_sound") & (col("is_object") | ~col("closed"))
    )


def _exclusive_prefix_sum(value: Column | str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
