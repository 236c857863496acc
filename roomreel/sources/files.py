"""Utilities for listing paths and handling small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_SKIPPED_NAME = re.compile(r"/(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)\Z")


def join(folder: str, *names: str) -> str:
    """Append components to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme of the file system Spark resolves it to."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def parent(spark: SparkSession, path: str) -> str:
    return qualify_path(spark, path).rpartition("/")[0]


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def _glob(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(folder))
    return _glob_statuses(spark, join(escaped_folder, pattern))


def _glob_statuses(spark: SparkSession, pattern: str):
    file_system, hadoop_pattern = resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_pattern) or []


def _get_sorted_paths(spark: SparkSession, statuses) -> list[str]:
    """Return the sorted paths of `statuses`, fetched in bulk to avoid three JVM calls per path."""
    if not statuses:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
    )


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    return _get_sorted_paths(spark, _glob(spark, folder, pattern))


def list_hidden_data(spark: SparkSession, path: str) -> list[str]:
    """List entries that Spark skips by name in a file, directory or glob, excluding empty ones such as marker files."""
    hidden_paths, level_glob = [], str(path)
    while entries := _get_sorted_paths(spark, _glob_statuses(spark, level_glob)):
        hidden_prefixes = tuple(f"{folder}/" for folder in hidden_paths)
        skipped = (
            entry
            for entry in entries
            if _SKIPPED_NAME.search(entry) and not entry.startswith(hidden_prefixes)
        )
        # Spark reads a directory matched directly by `path` regardless of its name.
        hidden_paths += [
            entry
            for entry in skipped
            if level_glob != str(path) or is_file(spark, entry)
        ]
        level_glob = join(level_glob, "*")
    return [entry for entry in hidden_paths if size(spark, entry)]


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename `path` to `target`, which must not exist. Missing parent directories are created."""
    (file_system, source), (_, destination) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, target)
    file_system.mkdirs(destination.getParent())
    if file_system.exists(destination) or not file_system.rename(source, destination):
        raise OSError(f"{path} could not be renamed to {target}.")


def count(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths under `folder` that match a glob pattern."""
    return len(_glob(spark, folder, pattern))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a query file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating missing parent directories."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, creating missing parent directories."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
