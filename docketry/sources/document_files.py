"""Read and write court documents as individual files, for the crawler's store and for end users.

Executors list, read and write the files through pyarrow, because Spark's file source skips empty
files and names that start with a dot or an underscore.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from docketry.operators.rows import union_all
from docketry.sources import filesystem
from docketry.workspace import materialize

# Fallback directory for paths that are both a file and a directory, which object stores allow.
_COLLISIONS_DIR = "~clashes"
# Maximum file name length, in bytes, on common file systems.
_MAX_NAME_BYTES = 255
_BYTES_PER_BATCH = 16 << 20


def read_document_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read the files in a directory as relative ``path`` and binary ``content``."""
    root_uri = _get_root_uri(spark, directory)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dirs_df = spark.range(1).selectExpr("'' AS path")
    file_dfs = []
    while not dirs_df.isEmpty():
        repartitioned_df = dirs_df.repartition(n_partitions, "path")
        entries_df = repartitioned_df.mapInArrow(
            partial(_list_file_batches, root_uri), "path string, is_file boolean"
        )
        entries_df = materialize(entries_df, "listing")
        dirs_df = entries_df.filter("NOT is_file")
        file_dfs.append(entries_df.filter("is_file"))
    paths_df = union_all(file_dfs).repartition(n_partitions, "path")
    return paths_df.mapInArrow(
        partial(_read_file_batches, root_uri), "path string, content binary"
    )


def write_document_files(documents_df: DataFrame, directory: str) -> DataFrame:
    """Write each non-null ``content`` to its ``path`` under a directory and return a file listing.

    The listing has ``path``, ``file_path``, ``n_bytes`` and ``sha256``. The two paths differ only
    when ``path`` is invalid or collides with another, in which case the offending name is prefixed
    with a hash. Writes are idempotent across retries and reruns.
    """
    write_batches = partial(
        _write_file_batches, _get_root_uri(documents_df.sparkSession, directory)
    )
    schema = "path string, file_path string, n_bytes long, sha256 string"
    return materialize(
        documents_df.select("path", "content")
        .dropna()
        .mapInArrow(write_batches, schema)
    )


def _get_root_uri(spark: SparkSession, directory: str) -> str:
    return re.sub("^s3[an]:", "s3:", filesystem.qualify_path(spark, directory))


def _list_file_batches(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(root_uri)
    for batch in batches:
        for directory in batch["path"].to_pylist():
            if entries := fs.get_file_info(FileSelector(f"{root}/{directory}")):
                paths = [
                    f"{directory}/{entry.base_name}".removeprefix("/")
                    for entry in entries
                ]
                yield pa.record_batch(
                    {"path": paths, "is_file": [entry.is_file for entry in entries]}
                )


def _read_file_batches(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(root_uri)
    rows, n_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with fs.open_input_stream(f"{root}/{path}", compression=None) as file:
            rows.append({"path": path, "content": file.read()})
        n_bytes += len(path) + len(rows[-1]["content"])
        if n_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _write_file_batches(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(root_uri)

    def write_file(path: str, content: bytes) -> str:
        fs.create_dir(f"{root}/{path}".rpartition("/")[0])
        with fs.open_output_stream(f"{root}/{path}", compression=None) as file:
            file.write(content)
        return path

    def write_document(path: str, content: bytes) -> dict:
        try:
            file_path = write_file(
                "/".join(map(_sanitize_name, path.split("/"))), content
            )
        except (FileExistsError, IsADirectoryError, NotADirectoryError):
            file_path = write_file(
                f"{_COLLISIONS_DIR}/{_make_fallback_name(path)}", content
            )
        digest = sha256(content).hexdigest()
        return {
            "path": path,
            "file_path": file_path,
            "n_bytes": len(content),
            "sha256": digest,
        }

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [write_document(**row) for row in batch.to_pylist()]
        )


def _sanitize_name(name: str) -> str:
    """Return the name unchanged, or a fallback if it is invalid or would allow path traversal."""
    is_valid = "\0" not in name and len(name.encode()) <= _MAX_NAME_BYTES
    return (
        name if is_valid and name not in ("", ".", "..") else _make_fallback_name(name)
    )


def _make_fallback_name(name: str) -> str:
    hash_prefix = f"{sha256(name.encode()).hexdigest()[:32]}~"
    suffix = re.sub("[/\0]", "_", name).encode()[len(hash_prefix) - _MAX_NAME_BYTES :]
    return hash_prefix + suffix.decode(errors="ignore")


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
