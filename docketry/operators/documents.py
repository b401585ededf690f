"""File type detection, case lookup and completeness audits for downloaded court documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    isnull,
    length,
    max_by,
    sha2,
    substring,
    unhex,
    when,
)

from docketry.functions.text import base_name, null_to_zero
from docketry.operators.rows import ROW_ORDER, with_row_order
from docketry.operators.skew import HotKeys, spread_join
from docketry.workspace import materialize

# Maps standard file signatures (magic bytes, in hex) to file extensions.
FILE_SIGNATURES = {
    "25504446": "pdf",
    "49492A00": "tif",
    "4D4D002A": "tif",
    "89504E470D0A1A0A": "png",
    "FFD8FF": "jpg",
    "504B0304": "zip",
}


def detect_file_type(content: str) -> Column:
    """Return the file extension matching the content's magic bytes, or null if none matches."""
    header_hex = F.hex(substring(content, 1, max(map(len, FILE_SIGNATURES)) // 2))
    return coalesce(
        *(
            when(header_hex.startswith(signature), extension)
            for signature, extension in FILE_SIGNATURES.items()
        )
    )


def with_file_types(documents: DataFrame) -> DataFrame:
    """Add ``file_type``, ``n_bytes`` and ``typed_path``, the path with the extension appended."""
    return documents.withColumn("file_type", detect_file_type("content")).withColumns(
        {
            "typed_path": concat_ws(".", "path", "file_type"),
            "n_bytes": _content_length(),
        }
    )


def get_case_documents(files: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one document per case and base name, with its content, size and SHA-256.

    If a case has several files with the same name, the last row is kept. Documents missing from
    the store are returned with null content. Names are deduplicated before the content is joined.
    """
    valid_files = files.dropna(subset=["case_code", "path"])
    deduped_files = (
        with_row_order(valid_files)
        .groupBy("case_code", base_name("path").alias("file_name"))
        .agg(max_by("path", ROW_ORDER).alias("path"))
    )
    return (
        HotKeys.find(valid_files, "path")
        .join(deduped_files, documents, "left")
        .select(
            "case_code",
            "file_name",
            col("path").alias("source_path"),
            concat_ws("/", "case_code", "file_name").alias("target_path"),
            _content_length().alias("n_bytes"),
            sha2("content", 256).alias("sha256"),
            "content",
        )
    )


def audit_documents(files: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the state, reference counts and first identical copy for each path in either table.

    Documents are compared by SHA-256, so the content is read once and never shuffled.
    """
    digest = unhex(sha2("content", 256)).alias("digest")
    fingerprints = materialize(
        documents.select("path", _content_length().alias("n_bytes"), digest),
        "fingerprints",
    )
    by_digest = fingerprints.filter("n_bytes > 0").groupBy("digest")
    first_copies = by_digest.agg(F.min("path").alias("first_copy"))
    reference_counts = (
        files.dropna(subset="path")
        .groupBy("path")
        .agg(
            count("*").alias("n_references"),
            count_distinct("case_code").alias("n_cases"),
        )
    )
    state = (
        when(isnull("n_bytes"), "missing")
        .when(col("n_bytes") == 0, "empty")
        .when(isnull("n_references"), "unreferenced")
        .otherwise("ok")
    )
    return (
        spread_join(fingerprints, first_copies, ["digest"], "left")
        .join(reference_counts, "path", "full")
        .select(
            "path",
            state.alias("state"),
            null_to_zero("n_references"),
            null_to_zero("n_cases"),
            "n_bytes",
            "first_copy",
        )
    )


def _content_length() -> Column:
    return length("content").cast("long")
