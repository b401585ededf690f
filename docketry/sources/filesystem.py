"""File operations missing from Spark's readers and writers, for any Hadoop file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file or a directory with a ``_SUCCESS`` marker."""
    fs, hadoop_path = _resolve_path(spark, path)
    _, marker_path = _resolve_path(spark, f"{path}/{_SUCCESS_MARKER}")
    return fs.isFile(hadoop_path) or fs.exists(marker_path)


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise if the path is missing or partially written, since the latter would read as empty."""
    if not is_complete(spark, path):
        raise FileNotFoundError(
            f"{path} is missing, or the run that wrote it did not finish"
        )


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Write the ``_SUCCESS`` marker, which some clusters are configured to omit."""
    touch(spark, f"{directory}/{_SUCCESS_MARKER}")


def touch(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. An interrupted write may leave it truncated."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to the directory."""
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in _glob(spark, directory, pattern))
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def sizes(spark: SparkSession, directory: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file directly in a directory that matches a glob pattern."""
    statuses = _glob(spark, directory, pattern)
    return {status.getPath().getName(): status.getLen() for status in statuses}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified URI of a path."""
    fs, hadoop_path = _resolve_path(spark, path)
    _, qualified_path = _resolve_path(spark, fs.makeQualified(hadoop_path).toString())
    return qualified_path.toUri().toString()


class CreatedFileTracker:
    """Track the files created by the running job, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: list[str] = []

    @contextmanager
    def noting(self, directory: str, pattern: str) -> Iterator[None]:
        """Track files matching a glob pattern that are added to a directory within the context."""
        existing_files = set(find(self._spark, directory, pattern))
        yield
        new_files = set(find(self._spark, directory, pattern)) - existing_files
        self._paths += [f"{directory}/{name}" for name in sorted(new_files)]

    def remove(self) -> None:
        """Delete the tracked files individually. Directories are never deleted."""
        while self._paths:
            fs, hadoop_path = _resolve_path(self._spark, self._paths.pop())
            if fs.isFile(hadoop_path):
                fs.delete(hadoop_path, False)


def _glob(spark: SparkSession, directory: str, pattern: str):
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", directory)
    fs, hadoop_path = _resolve_path(spark, f"{escaped_dir}/{pattern}")
    return fs.globStatus(hadoop_path) or ()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
