from __future__ import annotations

import re
from ctypes import c_int64
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql.functions import lit, split
from xxhash import xxh64_intdigest

from docketry.llm import line_dedup, queries
from docketry.llm.line_dedup import (
    DEFAULT_CHUNKING,
    ChunkingConfig,
    remove_repeated_chunks,
)
from tests.llm.samples import (
    BLANK_ROWS,
    assert_columns_preserved,
    make_documents_df,
    random_text,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

ALL_RUNS_CHUNKING = ChunkingConfig(passage_words=0)


def random_lines(rng: Random, count: int) -> list[str]:
    return [random_text(rng, 3) for _ in range(count)]


def content_defined_chunks(lines: list[str], mean_lines: int) -> list[tuple[int, int]]:
    """Return the (start, end) line range of each chunk with at least two non-blank lines."""
    non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
    chunks, first, prev_hash = [], 0, 0
    for last, i in enumerate(non_blank_indices):
        line_hash = xxh64_intdigest(lines[i].encode(), 42)
        rolling_hash = c_int64(prev_hash << 1 ^ line_hash).value
        prev_hash = line_hash
        if rolling_hash % mean_lines == 0 or i == non_blank_indices[-1]:
            chunks += [(non_blank_indices[first], i + 1)] * (last > first)
            first = last + 1
    return chunks


def remove_duplicate_passages(
    rows: list[tuple], chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> list[tuple]:
    """Return each row's ID and deduplicated text by tracking every chunk and run of lines seen."""
    seen_runs, seen_chunks, results = set(), set(), {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        if not text or (doc_id, text) in results:
            continue
        lines, repeated_indices, repeated_chunk_starts, kept_segments = (
            text.split("\n"),
            set(),
            set(),
            [],
        )
        non_blank = [bool(line.strip()) for line in lines]
        boundaries = [
            i for i in range(1, len(lines)) if non_blank[i - 1] or non_blank[i]
        ]
        for start, end in combinations([0, *boundaries, len(lines)], 2):
            run = tuple(lines[start:end])
            if run in seen_runs and sum(non_blank[start:end]) >= 2:
                repeated_indices.update(range(start, end))
            seen_runs.add(run)
        for start, end in content_defined_chunks(lines, chunking.mean_lines):
            if tuple(lines[start:end]) in seen_chunks:
                repeated_chunk_starts.add(start)
            seen_chunks.add(tuple(lines[start:end]))
        for is_repeated, (*indices,) in groupby(
            range(len(lines)), repeated_indices.__contains__
        ):
            segment = "\n".join(lines[i] for i in indices)
            has_min_letters = sum(map(str.isalnum, segment)) >= chunking.min_letters
            has_chunk = has_min_letters and not repeated_chunk_starts.isdisjoint(
                indices
            )
            if not (
                is_repeated
                and (has_chunk or len(segment.split()) >= chunking.passage_words)
            ):
                kept_segments.append(segment)
        results[doc_id, text] = "\n".join(kept_segments)
    return [(doc_id, results.get((doc_id, text), text)) for doc_id, text in rows]


def brute_force(input_df, chunking: ChunkingConfig = DEFAULT_CHUNKING) -> list[tuple]:
    return remove_duplicate_passages(
        collect_sorted_rows(input_df, "doc_id", "text"), chunking
    )


def make_corpus() -> list[tuple]:
    rng = Random(2)
    passages = [random_lines(rng, size) for size in (1, 2, 7, 30)] + [
        ["", "", " "],
        ["same"] * 9,
    ]
    texts = [
        "\n".join(
            line
            for passage in rng.choices(passages, k=3)
            for line in passage + random_lines(rng, i % 3)
        )
        for i in range(60)
    ]
    duplicate_row = (-1, "\n".join(random_lines(rng, 12)))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (None, texts[0]),
        (None, "x\ny"),
        *BLANK_ROWS,
    ]


def test_keeps_only_first_occurrence_of_repeated_chunks(spark, small_is_hot):
    input_df = make_documents_df(spark, make_corpus())
    result = remove_repeated_chunks(input_df)
    assert_rows_equal(result.select("doc_id", "text"), brute_force(input_df))
    assert_columns_preserved(result, input_df)


def test_hash_collisions_are_resolved_by_chunk_content(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_chunk_hash", lambda lines: lit(0))
    input_df = make_documents_df(spark, make_corpus())
    assert_rows_equal(
        remove_repeated_chunks(input_df).select("doc_id", "text"), brute_force(input_df)
    )


def test_removes_passage_at_any_offset_and_keeps_unique_lines(spark):
    rng = Random(5)
    passage = random_lines(rng, 60)
    unique_lines = [random_lines(rng, count + 2) for count in range(12)]
    texts = ["\n".join(lines[:-2] + passage + lines[-2:]) for lines in unique_lines]
    deduped_df = remove_repeated_chunks(make_documents_df(spark, enumerate(texts)))
    result = dict(collect_sorted_rows(deduped_df, "doc_id", "text"))
    assert result.pop(0) == texts[0]
    for doc_id, text in result.items():
        assert text.split("\n") == unique_lines[doc_id]


@pytest.mark.parametrize(
    ("n_words", "chunking"), [(3, ALL_RUNS_CHUNKING), (15, DEFAULT_CHUNKING)]
)
def test_fully_removes_short_passages_regardless_of_surrounding_lines(
    spark, n_words, chunking
):
    rng, texts, expected = Random(6), [], []
    for size in range(2, 9):
        passage = [random_text(rng, n_words) for _ in range(size)]
        for copy_index in range(9):
            before = random_lines(rng, (copy_index + 1) % 3)
            after = random_lines(rng, (copy_index // 3 + 1) % 3)
            texts.append("\n".join(before + passage + after))
            expected.append("\n".join(before + after) if copy_index else texts[-1])
    input_df = make_documents_df(spark, enumerate(texts))
    assert sorted(brute_force(input_df, chunking)) == [*enumerate(expected)]
    result = remove_repeated_chunks(input_df, chunking=chunking)
    assert_rows_equal(result.select("doc_id", "text"), [*enumerate(expected)])


def test_keeps_closing_braces_but_removes_short_boilerplate_menu(spark):
    menu = "\n".join(f"Section{n}" for n in range(24))
    code = [f"void f{n}() {{\n  if (x{n}) {{\n    g({n});\n  }}\n}}" for n in range(30)]
    input_df = make_documents_df(
        spark, enumerate([*code, f"{menu}\nfirst", f"own\n{menu}\nsecond"])
    )
    expected = [*code, f"{menu}\nfirst", "own\nsecond"]
    assert_rows_equal(
        remove_repeated_chunks(input_df).select("doc_id", "text"),
        [*enumerate(expected)],
    )


@pytest.mark.parametrize("chunking", [ALL_RUNS_CHUNKING, DEFAULT_CHUNKING])
def test_fully_removes_runs_that_overlap_or_contain_blank_lines(spark, chunking):
    rng = Random(9)
    line_pool = [*random_lines(rng, 12), "", "", "", " "]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 14))) for _ in range(300)
    ]
    input_df = make_documents_df(
        spark, enumerate([*texts, *["\n\nx\n\ny\n"] * 2, "z\nz\nz"])
    )
    result = remove_repeated_chunks(input_df, chunking=chunking)
    assert_rows_equal(result.select("doc_id", "text"), brute_force(input_df, chunking))


def test_sliding_windows_cover_every_adjacent_line_pair(spark):
    rng = Random(7)
    input_df = make_documents_df(
        spark, [(n, "\n".join(random_lines(rng, n))) for n in [*range(1, 40), 4000]]
    )
    windows = line_dedup.sliding_line_windows(split("text", "\n"))
    for n_lines, actual in input_df.select("doc_id", windows).collect():
        assert actual == [(start, 2) for start in range(n_lines - 1)]


def test_drop_emptied_removes_duplicate_of_very_long_document(spark):
    text = "\n".join(map(str, range(150_000)))
    expected = [(1, text), (3, "one line"), (4, "one line"), *BLANK_ROWS]
    result = remove_repeated_chunks(
        make_documents_df(spark, [*expected, (2, text)]), drop_emptied=True
    )
    assert_rows_equal(result.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).isEmpty()


def test_deduplicated_lines_query_counts_removed_lines_without_python_udfs(
    spark, typical_dir
):
    input_df = queries.read_corpus_table(spark, typical_dir, "documents")
    result = queries.deduplicated_lines(spark, typical_dir)
    line_counts = {
        doc_id: len(text.split("\n"))
        for doc_id, text in collect_sorted_rows(input_df, "doc_id", "text")
    }
    expected = [
        (doc_id, text, line_counts[doc_id] - (len(text.split("\n")) if text else 0))
        for doc_id, text in brute_force(input_df)
    ]
    assert_rows_equal(result, expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
