"""Document keys, and helpers for joining per-document results back to the input rows.

Every text operator takes a DataFrame with ``doc_id`` and ``text``. A document is a distinct pair of
the two, so duplicate rows count as one document and all receive its result, while different texts
with the same id are separate documents. Documents are ordered by id, nulls last, and then by a hash
of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    nullif,
    regexp_replace,
    struct,
    transform,
    xxhash64,
)

from docketry.llm.scratch import Scratch
from docketry.operators.skew import HotKeys

MAX_BROADCAST_BYTES = 64 << 20
MIN_HOT_ROWS = 250
_HASHED_ROW_BYTES = 128
_NULL_ID_SENTINEL = (1 << 63) - 1


def to_sortable_id(name: str) -> Column:
    """Cast an id column to long, replacing null with the maximum value so that it sorts last."""
    return coalesce(col(name).cast("long"), lit(_NULL_ID_SENTINEL))


def from_sortable_id(name: str) -> Column:
    """Restore the null ids replaced by ``to_sortable_id``."""
    return nullif(col(name), lit(_NULL_ID_SENTINEL))


def document_key() -> Column:
    """Return the ``(id, digest)`` struct that identifies and orders a row's document."""
    return struct(
        to_sortable_id("doc_id").alias("id"), xxhash64("text").alias("digest")
    )


def select_keyed_texts(documents_df: DataFrame) -> DataFrame:
    """Select the document key, as ``doc``, and the ``text`` of each row."""
    return documents_df.select(document_key().alias("doc"), "text")


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace without building an array. Null counts as 0."""
    word_markers = regexp_replace(concat_ws(" ", lit("x"), text), r"\S++\s*+", "x")
    return length(word_markers).cast("long") - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), body)[0]


def get_parallelism(df: DataFrame) -> int:
    """Return the task count for work whose cost Spark cannot estimate from its input size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_fits(table: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Hint a broadcast join if a materialized table is small enough, otherwise a sort-merge join.

    ``payload_bytes`` is the size of each row beyond a few fixed-width columns.
    """
    return (
        broadcast(table)
        if _fits_in_broadcast(table, payload_bytes)
        else table.hint("merge")
    )


def look_up(
    df: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    how: str = "inner",
    payload_bytes: Column | int = 0,
) -> DataFrame:
    """Join a narrow, materialized lookup table: broadcast if it fits, otherwise with salting."""
    if _fits_in_broadcast(table, payload_bytes):
        return df.join(broadcast(table), join_keys, how)
    return spread_join(df, table.hint("merge"), join_keys, how)


def _fits_in_broadcast(table: DataFrame, payload_bytes: Column | int) -> bool:
    (estimated_bytes,) = table.agg(
        F.sum(lit(payload_bytes).cast("long") + _HASHED_ROW_BYTES)
    ).first()
    return (estimated_bytes or 0) <= MAX_BROADCAST_BYTES


def find_hot_keys(df: DataFrame, *join_keys: str) -> HotKeys:
    """Find the join keys to salt. Rows may contain arrays, so a few hundred can cause skew."""
    return HotKeys.find(df, *join_keys, min_rows=MIN_HOT_ROWS)


def spread_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized ``df`` to a lookup table with few rows per key, salting its hot keys."""
    return find_hot_keys(df, *join_keys).join(df, lookup_df, how)


def add_derived_columns(
    df: DataFrame, value: Column, columns: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Add columns derived from one expensive expression, replacing any with the same names."""
    temp_column = f"_{uuid4().hex}"
    return (
        df.withColumn(temp_column, value)
        .withColumns(dict(columns(col(temp_column))))
        .drop(temp_column)
    )


def join_document_results(
    documents_df: DataFrame,
    results_df: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
    predicate: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add columns derived from each document's single result row, replacing any of the same name.

    ``columns`` receives that row as a struct, which is null for a document without a result. The
    optional ``predicate`` receives the same struct and filters the output rows.
    """
    temp_column = f"_{uuid4().hex}"
    result = col(temp_column)
    packed_df = results_df.select(struct("*").alias(temp_column))
    joined_df = documents_df.join(packed_df, document_key() == result["doc"], "left")
    filtered_df = joined_df.filter(predicate(result)) if predicate else joined_df
    return filtered_df.withColumns(dict(columns(result))).drop(temp_column)


def anti_join_documents(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the ``doc`` column of the materialized ``excluded_df``."""
    return _join_on_document_key(documents_df, excluded_df, "left_anti")


def semi_join_documents(documents_df: DataFrame, included_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in the ``doc`` column of the materialized ``included_df``."""
    return _join_on_document_key(documents_df, included_df, "left_semi")


def _join_on_document_key(
    documents_df: DataFrame, table: DataFrame, how: str
) -> DataFrame:
    temp_column = f"_{uuid4().hex}"
    keys_df = broadcast_if_fits(table.select(col("doc").alias(temp_column)))
    return documents_df.join(keys_df, document_key() == col(temp_column), how)


class ExactDedupResult(NamedTuple):
    """The result of exact deduplication.

    ``originals`` holds the first document for each distinct text. ``copies`` holds each duplicate
    ``doc`` with its ``original`` and its ``size`` in bytes.
    """

    originals: DataFrame
    copies: DataFrame
    total_bytes: int


def deduplicate_texts(texts_df: DataFrame, scratch: Scratch) -> ExactDedupResult:
    """Separate exact duplicates from ``select_keyed_texts`` output to avoid skew in later steps.

    Only SHA-256 digests are shuffled, and large groups of duplicates are combined map-side first.
    """
    digests_df = texts_df.selectExpr(
        "doc", "unhex(sha2(text, 256)) AS sha", "octet_length(text) AS size"
    )
    digests_df = scratch.write(digests_df, "digests")
    (total_bytes,) = digests_df.agg(F.sum("size")).first()
    groups_df = digests_df.groupBy("sha").agg(
        F.min("doc").alias("original"), count("*").alias("n")
    )
    duplicates_df = look_up(
        digests_df, scratch.write(groups_df.filter("n > 1"), "originals"), ["sha"]
    )
    duplicates_df = (
        duplicates_df.filter("doc > original")
        .select("doc", "original", "size")
        .distinct()
    )
    duplicates_df = scratch.write(duplicates_df, "copies")
    scratch.discard(digests_df)
    originals_df = texts_df.join(
        broadcast_if_fits(duplicates_df.select("doc")), "doc", "left_anti"
    )
    return ExactDedupResult(originals_df, duplicates_df, total_bytes or 0)
