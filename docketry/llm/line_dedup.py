"""Deduplicate runs of lines, such as menus, footers and licences, using only built-in functions.

Texts are split by content-defined chunking, with a rolling hash over the line hashes. Identical
passages therefore get the same chunk boundaries regardless of the preceding text, and a chunk is
removed if it is a byte-for-byte duplicate of an earlier one. However, the first and last lines of a
passage share their chunks with the surrounding text. Two-line sliding windows extend each removal
to the passage boundaries, and also detect long passages that contain no complete chunk.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    greatest,
    inline,
    lit,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from docketry.llm.corpus import (
    broadcast_if_fits,
    select_keyed_texts,
    let,
    spread_join,
    join_document_results,
    word_count,
)
from docketry.llm.scratch import Scratch
from docketry.workspace import materialize

_CHUNK_BYTES = 40
_SPAN_FIELDS = ("start", "n_lines", "is_chunk")


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size and the thresholds for removing duplicate runs of lines.

    Chunks average ``mean_lines`` lines. A run is removed if it contains a duplicate chunk and at
    least ``min_letters`` letters or digits, which preserves closing braces and horizontal rules.
    A run with no duplicate chunk is removed if it has at least ``passage_words`` words.
    """

    mean_lines: int = 3
    min_letters: int = 16
    passage_words: int = 30


DEFAULT_CHUNKING = ChunkingConfig()


def remove_repeated_chunks(
    documents: DataFrame,
    drop_emptied: bool = False,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
) -> DataFrame:
    """Remove duplicate chunks from ``text``, leaving the other columns unchanged.

    See ``repeated_chunks`` for the removal criteria. If ``drop_emptied`` is set, rows with no lines
    left are dropped. Null and empty texts are unchanged, long texts are chunked without truncation,
    and empty input gives empty output.
    """
    return remove_chunks(documents, repeated_chunks(documents, chunking), drop_emptied)


def repeated_chunks(
    documents: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Return each affected ``doc`` with the disjoint ``chunks`` (``start``, ``n_lines``) to remove.

    A chunk or window is a duplicate if a byte-identical one starts earlier, either in an earlier
    document or in the same one. Overlapping or adjacent duplicate windows are merged into runs, and
    ``chunking`` determines which runs are removed. Lines are split on line feeds and indexed from
    0. See ``corpus`` for the handling of null ids, ties and duplicate rows.

    Chunks and windows are first counted by hash, so text is shuffled only when a hash is shared.
    """
    texts = select_keyed_texts(documents)

    def hash_spans(lines: Column) -> Column:
        def build_spans(hashes: Column) -> Column:
            def tag_spans(spans: Column, is_chunk: bool) -> Column:
                def with_hash(span: Column) -> Column:
                    span_hash = _chunk_hash(
                        _slice_chunk_lines(hashes, span)
                    ).bitwiseXOR(int(is_chunk))
                    return span.withField("is_chunk", lit(is_chunk)).withField(
                        "hash", span_hash
                    )

                return transform(spans, with_hash)

            chunks = content_defined_chunks(lines, hashes, chunking.mean_lines)
            return concat(
                tag_spans(chunks, True), tag_spans(sliding_line_windows(lines), False)
            )

        return let(transform(lines, lambda line: xxhash64(line)), build_spans)

    def add_span_text(lines: Column) -> Column:
        return transform(
            "chunks", lambda span: span.withField("body", _chunk_text(lines, span))
        )

    def filter_removable_runs(lines: Column) -> Column:
        def should_remove(run: Column) -> Column:
            min_letters_pattern = (
                rf"\A(?:[^\p{{L}}\p{{N}}]*+.){{{chunking.min_letters}}}"
            )
            is_long = word_count(_chunk_text(lines, run)) >= chunking.passage_words
            return (
                run["has_chunk"] & _chunk_text(lines, run).rlike(min_letters_pattern)
            ) | is_long

        return transform(
            F.filter("chunks", should_remove), lambda run: run.dropFields("has_chunk")
        )

    with Scratch(documents.sparkSession) as scratch:
        spans = scratch.write(
            texts.select("doc", inline(let(_split_lines(), hash_spans))), "pieces"
        )
        duplicate_hashes = (
            spans.groupBy("hash").count().filter("count > 1").select("hash")
        )
        candidates = spread_join(spans, duplicate_hashes, ["hash"], "left_semi")
        candidates = scratch.write(_collect_chunks_by_document(candidates), "suspects")
        span_texts = texts.join(_broadcast_chunks_if_fits(candidates), "doc").select(
            "doc", inline(let(_split_lines(), add_span_text))
        )
        span_key = ["doc", *_SPAN_FIELDS]
        earliest = F.min(struct(*span_key)).alias("earliest")
        originals = span_texts.groupBy("is_chunk", col("body").cast("binary")).agg(
            earliest
        )
        duplicates = candidates.select("doc", inline("chunks"))
        duplicates = _collect_chunks_by_document(
            duplicates.join(originals.select("earliest.*"), span_key, "left_anti")
        )
        runs = scratch.write(
            duplicates.withColumn("chunks", _merge_repeated_windows(col("chunks"))),
            "runs",
        )
        chunks = texts.join(_broadcast_chunks_if_fits(runs), "doc").select(
            "doc", let(_split_lines(), filter_removable_runs).alias("chunks")
        )
        chunks = chunks.groupBy("doc").agg(F.first("chunks").alias("chunks"))
        return materialize(chunks.filter(size("chunks") > 0), "repeated-chunks")


def remove_chunks(
    documents: DataFrame,
    chunks: DataFrame,
    drop_emptied: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the chunks returned by ``repeated_chunks`` from the texts.

    ``count_as`` names an optional output column for the number of lines removed from each row.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        removed_spans = result["chunks"]
        starts = array_prepend(
            transform(removed_spans, lambda c: c["start"] + c["n_lines"]), 0
        )

        def join_remaining_lines(lines: Column) -> Column:
            ends = array_append(removed_spans["start"], size(lines))
            segments = zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
            return array_join(flatten(segments), "\n")

        text = when(result.isNull(), col("text")).otherwise(
            let(_split_lines(), join_remaining_lines)
        )
        n_removed = zeroifnull(_total_line_count(removed_spans)).cast("long")
        return {"text": text} | ({count_as: n_removed} if count_as else {})

    def has_remaining_lines(result: Column) -> Column:
        return result.isNull() | (
            _total_line_count(result["chunks"]) < size(_split_lines())
        )

    row_filter = has_remaining_lines if drop_emptied else None
    return join_document_results(
        documents, _broadcast_chunks_if_fits(chunks), build_columns, row_filter
    )


def content_defined_chunks(lines: Column, hashes: Column, mean_lines: int) -> Column:
    """Return the content-defined chunks of at least two lines, as ``start`` and ``n_lines``.

    Blank lines are skipped. A chunk ends at the end of the text, and after any line where the
    rolling hash of the last two lines' ``hashes`` is a multiple of ``mean_lines``.
    """

    def build_chunks(non_blank: Column) -> Column:
        def mark_boundary(line_index: Column, i: Column) -> Column:
            prev_hash = zeroifnull(get(hashes, get(non_blank, i - 1)))
            rolling_hash = shiftleft(prev_hash, 1).bitwiseXOR(get(hashes, line_index))
            return when(
                (rolling_hash % mean_lines == 0) | (i == size(non_blank) - 1), i
            )

        def split_at_boundaries(ends: Column) -> Column:
            def chunk_ending_at(last: Column, i: Column) -> Column:
                first = zeroifnull(get(ends, i - 1) + 1)
                return when(
                    last > first, _span(get(non_blank, first), get(non_blank, last))
                )

            return array_compact(transform(ends, chunk_ending_at))

        return let(
            array_compact(transform(non_blank, mark_boundary)), split_at_boundaries
        )

    return let(_non_blank_line_indices(lines), build_chunks)


def sliding_line_windows(lines: Column) -> Column:
    """Return the sliding windows over an array of lines, as ``start`` and ``n_lines``.

    Each window spans two consecutive non-blank lines. Additional windows include any blank lines
    before or after it. Every removable run of lines is therefore covered by windows that lie
    within it and are duplicated wherever the run is.
    """

    def build_windows(bounds: Column) -> Column:
        def windows_ending_at(last: Column, i: Column) -> Column:
            padded_first = bounds[i] + 1
            first = bounds[i + 1]
            padded_last = bounds[i + 3] - 1
            spans = array(
                _span(padded_first, last), _span(first, last), _span(first, padded_last)
            )
            return array_distinct(spans)

        window_ends = F.slice(bounds, 3, greatest(size(bounds) - 3, lit(0)))
        return flatten(transform(window_ends, windows_ending_at))

    return let(
        concat(array(lit(-1)), _non_blank_line_indices(lines), array(size(lines))),
        build_windows,
    )


def _non_blank_line_indices(lines: Column) -> Column:
    return array_compact(transform(lines, lambda line, i: when(line.rlike(r"\S"), i)))


def _span(first: Column, last: Column) -> Column:
    return struct(first.alias("start"), (last - first + 1).alias("n_lines"))


def _merge_repeated_windows(spans: Column) -> Column:
    """Merge duplicate windows into runs, setting ``has_chunk`` on those with a duplicate chunk.

    A duplicate chunk always lies within a run, so it directly follows that run in start order.
    """

    def make_entry_builder(is_chunk: bool) -> Callable[[Column], Column]:
        return lambda span: struct(
            span["start"].alias("start"),
            lit(is_chunk).alias("is_chunk"),
            span["n_lines"].alias("n_lines"),
        )

    def flag_runs(entries: Column) -> Column:
        def flag_run(entry: Column, i: Column) -> Column:
            has_chunk = get(entries, i + 1)["is_chunk"].eqNullSafe(True)
            flagged = entry.dropFields("is_chunk").withField("has_chunk", has_chunk)
            return when(~entry["is_chunk"], flagged)

        return array_compact(transform(entries, flag_run))

    runs = let(F.filter(spans, lambda span: ~span["is_chunk"]), _merged)
    chunks = F.filter(spans, lambda span: span["is_chunk"])
    combined = concat(
        transform(runs, make_entry_builder(False)),
        transform(chunks, make_entry_builder(True)),
    )
    return let(sort_array(combined), flag_runs)


def _merged(windows: Column) -> Column:
    """Merge overlapping or adjacent windows. Assumes sorted input with non-decreasing ends."""

    def end(window: Column) -> Column:
        return window["start"] + window["n_lines"]

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(end(left) < right["start"], lit(True))

    return zip_with(
        F.filter(windows, lambda window, i: has_gap(get(windows, i - 1), window)),
        F.filter(windows, lambda window, i: has_gap(window, get(windows, i + 1))),
        lambda first, last: first.withField("n_lines", end(last) - first["start"]),
    )


def _chunk_hash(line_hashes: Column) -> Column:
    return xxhash64(line_hashes)


def _split_lines() -> Column:
    return split("text", "\n", -1)


def _slice_chunk_lines(lines: Column, chunk: Column) -> Column:
    return F.slice(lines, chunk["start"] + 1, chunk["n_lines"])


def _chunk_text(lines: Column, chunk: Column) -> Column:
    return array_join(_slice_chunk_lines(lines, chunk), "\n")


def _total_line_count(chunks: Column) -> Column:
    return aggregate(chunks["n_lines"], lit(0), lambda total, n_lines: total + n_lines)


def _collect_chunks_by_document(chunks: DataFrame) -> DataFrame:
    sorted_spans = sort_array(collect_set(struct(*_SPAN_FIELDS)))
    return chunks.groupBy("doc").agg(sorted_spans.alias("chunks"))


def _broadcast_chunks_if_fits(chunks: DataFrame) -> DataFrame:
    return broadcast_if_fits(chunks, size("chunks").cast("long") * _CHUNK_BYTES)
