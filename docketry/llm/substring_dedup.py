"""Remove long repeated substrings from a corpus using a distributed suffix sort.

Sorting suffixes is far more expensive than scanning them, so two kinds of text are excluded from
the sort without affecting the result: exact duplicates of earlier documents, and spans that are
provably unique. The remaining duplicates are found by sorting suffixes (see ``suffix_sort``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    shiftleft,
    shiftright,
    struct,
    substring,
    zip_with,
)

from docketry.llm.arrays import (
    get_bytes_and_offsets,
    sliding_uint64,
    merge_ranges,
    splitmix64,
    hash_multipliers,
    run_offsets,
    iter_slices,
)
from docketry.llm.corpus import (
    broadcast_if_fits,
    deduplicate_texts,
    select_keyed_texts,
    let,
    join_document_results,
)
from docketry.llm.recurrence import Fingerprints, owner, recurring
from docketry.llm.scratch import Scratch
from docketry.llm.suffix_sort import BlockTable, find_repeated_intervals
from docketry.operators.rows import number_rows
from docketry.workspace import materialize

BLOCK_BYTES = 1 << 19
WINDOWS_PER_PIECE = 1 << 14

# A global position packs the chunk ID above this many bits of offset within the chunk.
_OFFSET_BITS = 15
_MAX_MIN_LENGTH = 1 << 16
# Duplicate passages aligned modulo this value are sampled identically for three recursion levels.
_ALIGNMENT = 27
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_SPAN_BYTES = 32


def remove_repeated_substrings(
    documents: DataFrame, min_length: int = 100, screen: bool = True
) -> DataFrame:
    """Add or overwrite the columns ``spans`` (removed ranges) and ``kept`` (remaining bytes).

    A byte is removed if it is part of a ``min_length``-byte substring that also occurs earlier, in
    the same document or a previous one. Matches are computed on the original input, may overlap
    and never cross documents. A span is a maximal removed range from ``start`` to exclusive ``end``.

    Texts are treated as UTF-8 bytes and nulls as empty, so a span may split a multi-byte character.
    See ``corpus`` for null IDs and duplicate rows. Long texts are not truncated, and empty input
    gives empty output. Disabling ``screen`` also sorts unique spans: same result, but slower.
    """
    spans = repeated_spans(documents, min_length, screen)

    def build_columns(result: Column) -> dict[str, Column]:
        removed = coalesce(result["spans"], array().cast(_SPANS_SCHEMA))

        def remove_spans(data: Column) -> Column:
            kept_segments = zip_with(
                array_prepend(removed["end"], lit(0).cast("long")),
                array_append(removed["start"], F.length(data).cast("long")),
                lambda start, end: substring(data, start + 1, end - start).cast(
                    "string"
                ),
            )
            return array_join(kept_segments, "").cast("binary")

        return {
            "spans": removed,
            "kept": let(_sanitize_text().cast("binary"), remove_spans),
        }

    return join_document_results(
        documents, _broadcast_spans_if_fits(spans), build_columns
    )


def repeated_spans(
    documents: DataFrame, min_length: int = 100, screen: bool = True
) -> DataFrame:
    """Return the ``spans`` that ``remove_repeated_substrings`` removes, per affected ``doc``."""
    if not 1 <= min_length <= _MAX_MIN_LENGTH:
        raise ValueError(f"min_length must be from 1 to {_MAX_MIN_LENGTH}")
    texts = select_keyed_texts(documents).withColumn("text", _sanitize_text())
    texts = texts.filter(octet_length("text") >= min_length)
    with Scratch(documents.sparkSession) as scratch:
        unique_texts, duplicates, total_bytes = deduplicate_texts(texts, scratch)
        if screen:
            candidates = scratch.write(
                _suspects(unique_texts, min_length, total_bytes), "suspects"
            )
            unique_texts = unique_texts.select("*", owner()).join(
                _broadcast_spans_if_fits(candidates), "owner"
            )
        else:
            n_windows = octet_length("text") - min_length + 1
            unique_texts = unique_texts.withColumn("spans", _prefix_span(n_windows))
        spans = _find_duplicate_spans(unique_texts, min_length, scratch)
        full_doc_spans = duplicates.select(
            "doc", _prefix_span(col("size")).alias("spans")
        )
        return materialize(spans.unionByName(full_doc_spans), "repeated-spans")


def _find_duplicate_spans(texts: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """Sort the suffixes that start in the texts' ``spans``, and return the spans to remove."""
    schema = (
        f"doc {texts.schema['doc'].dataType.simpleString()}, offset long, data binary"
    )
    chunks = texts.mapInArrow(
        partial(_split_into_chunks, length=length), f"{schema}, anchor long, phase long"
    )
    chunks = scratch.write(chunks, "pieces")
    n_chunks, n_bytes = chunks.agg(count("*"), F.sum(F.length("data"))).first()
    chunk_ids = number_rows(
        chunks.select("doc", "offset").distinct(), "piece", "doc", "offset"
    )

    # Chunks with the same anchor are usually duplicates, so co-locate them in one block.
    indexed_chunks = chunks.join(broadcast_if_fits(chunk_ids), ["doc", "offset"]).drop(
        "doc", "offset"
    )
    blocks = indexed_chunks.orderBy("anchor", "piece").mapInArrow(
        _pack_blocks,
        "block long, symbols binary, starts array<long>, places array<long>",
    )
    blocks = BlockTable(scratch.write(blocks, "blocks"), {"symbols": 1}, n_bytes or 0)
    scratch.discard(chunks)

    repeats = find_repeated_intervals(
        blocks, length, n_chunks + 1 << _OFFSET_BITS, scratch
    )
    repeats = repeats.withColumn("piece", shiftright("start", _OFFSET_BITS)).join(
        chunk_ids, "piece"
    )
    shift = col("offset") - shiftleft("piece", _OFFSET_BITS)
    span_bounds = {
        "start": col("start") + shift,
        "end": col("end") + shift + length - 1,
    }
    return _merge_spans(repeats.withColumns(span_bounds), "doc")


def _suspects(texts: DataFrame, length: int, total_bytes: int) -> DataFrame:
    """Return, per ``owner``, the ``spans`` of start offsets of candidate duplicate windows.

    A window's anchor is its minimizer: the shorter substring with the smallest hash. Equal windows
    have equal anchors, so a window is unique if its anchor is not selected anywhere else.
    """
    estimated_anchors = 2 * total_bytes / (length - _anchor_length(length) + 2)
    candidates = recurring(
        texts,
        partial(_select_anchors, length=length),
        estimated_anchors,
        start="u4",
        count="u2",
    )
    return _merge_spans(
        candidates.withColumn("end", col("start") + col("count")), "owner"
    )


def _select_anchors(texts: pa.Array, length: int) -> Fingerprints:
    """Return each anchor with the ``start`` and ``count`` of consecutive windows that select it."""
    data, bounds = get_bytes_and_offsets(texts)
    hashes = _hash_substrings(data, _anchor_length(length))
    minimizers = hashes & 0xFFFFFFFF00000000 | np.arange(len(hashes), dtype=np.uint64)
    for step in _iter_doubling_steps(1, length - _anchor_length(length) + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    runs = run_offsets(minimizers)
    anchors = minimizers[runs[:-1]].astype(np.uint32)
    rows = np.searchsorted(bounds, anchors, "right") - 1
    starts = np.maximum(runs[:-1], bounds[rows])
    counts = np.minimum(runs[1:], bounds[rows + 1] - length + 1) - starts
    in_bounds = counts > 0
    fields = {"start": (starts - bounds[rows])[in_bounds], "count": counts[in_bounds]}
    return splitmix64(hashes[anchors[in_bounds]]), rows[in_bounds], fields


def _anchor_length(length: int) -> int:
    return max(1, length * 5 // 8)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by combining the hashes of its two halves."""
    base_length = min(length, 8)
    multipliers = iter(hash_multipliers(64))
    hashes = (
        sliding_uint64(data)[: len(data) - base_length + 1] << 64 - 8 * base_length
    ) * next(multipliers)
    for step in _iter_doubling_steps(base_length, length):
        left = hashes[:-step]
        hashes = ((left >> 29 ^ left) + hashes[step:]) * next(multipliers)
    return hashes


def _iter_doubling_steps(size: int, target: int) -> Iterator[int]:
    while size < target:
        yield min(size, target - size)
        size *= 2


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Split each span's windows into bounded-size chunks, each tagged with its minimum anchor."""
    for batch in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        data, bounds = get_bytes_and_offsets(batch["text"])
        rows, offsets, chunks = [], [], []
        for row, spans in enumerate(batch["spans"].to_pylist()):
            text = data[bounds[row] : bounds[row + 1]]
            for span in spans:
                end = min(span["end"], len(text) - length + 1)
                for start in range(span["start"], end, WINDOWS_PER_PIECE):
                    rows.append(row)
                    offsets.append(start)
                    last_start = min(end, start + WINDOWS_PER_PIECE) - 1
                    chunks.append(text[start : last_start + length].tobytes())
        if chunks:
            chunks = pa.array(chunks)
            columns = [
                batch["doc"].take(rows),
                offsets,
                chunks,
                *_find_min_anchors(chunks, length),
            ]
            yield pa.record_batch(columns, ["doc", "offset", "data", "anchor", "phase"])


def _find_min_anchors(chunks: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each chunk's minimum anchor and its offset within the chunk."""
    data, bounds = get_bytes_and_offsets(chunks)
    width = _anchor_length(length)
    hashes = _hash_substrings(data, width)
    anchor_offsets = np.array(
        [hashes[a : b - width + 1].argmin() for a, b in pairwise(bounds.tolist())]
    )
    return (
        splitmix64(hashes[bounds[:-1] + anchor_offsets]).view(np.int64),
        anchor_offsets,
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack chunks into blocks. UTF-8 never uses byte 255, so adding 1 frees 0 as a separator."""
    previous_id = None
    for batch in (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["data"], BLOCK_BYTES)
    ):
        buffer = bytearray()
        starts = []
        global_starts = []
        for chunk in batch.to_pylist():
            # Duplicate input rows produce duplicate chunks, so keep only the first.
            if chunk["piece"] != previous_id:
                buffer += b"\xff" * (-(len(buffer) + chunk["phase"]) % _ALIGNMENT)
                starts.append(len(buffer))
                global_starts.append(chunk["piece"] << _OFFSET_BITS)
                buffer += chunk["data"] + b"\xff"
            previous_id = chunk["piece"]
        if global_starts:
            symbols = (np.frombuffer(buffer, np.uint8) + 1).tobytes()
            block = {
                "block": global_starts[0],
                "symbols": symbols,
                "starts": starts,
                "places": global_starts,
            }
            yield pa.RecordBatch.from_pylist([block])


def _merge_spans(ranges: DataFrame, key: str) -> DataFrame:
    """Merge the ``start`` to ``end`` ranges of each ``key`` into sorted, disjoint ``spans``."""

    @arrow_udf(_SPANS_SCHEMA)
    def merge_packed_ranges(range_lists: pa.Array) -> pa.Array:
        packed = range_lists.flatten().to_numpy()
        rows = range_lists.value_parent_indices().to_numpy().astype(np.int64) << 32
        starts, ends = merge_ranges(rows | packed >> 32, rows | packed & 0xFFFFFFFF)
        offsets = [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF]
        spans = pa.StructArray.from_arrays(offsets, ["start", "end"])
        return pa.ListArray.from_arrays(
            np.searchsorted(starts >> 32, range(len(range_lists) + 1)), spans
        )

    packed = shiftleft("start", 32) + col("end")
    grouped = ranges.groupBy(key).agg(collect_list(packed).alias("spans"))
    return grouped.withColumn("spans", merge_packed_ranges("spans"))


def _prefix_span(end: Column) -> Column:
    return array(struct(lit(0), end)).cast(_SPANS_SCHEMA)


def _sanitize_text() -> Column:
    return coalesce(make_valid_utf8("text"), lit(""))


def _broadcast_spans_if_fits(spans: DataFrame) -> DataFrame:
    return broadcast_if_fits(spans, F.size("spans").cast("long") * _SPAN_BYTES)
