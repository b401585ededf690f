from __future__ import annotations

from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm import queries, substring_dedup, suffix_sort
from docketry.llm.scratch import Scratch
from docketry.llm.substring_dedup import remove_repeated_substrings
from docketry.llm.suffix_keys import (
    MergeOrder,
    decode_symbols,
    encode_symbols,
    deduplicate_records,
    compute_merged_ranks,
    get_sample_positions,
)
from tests.llm.samples import (
    BLANK_ROWS,
    replace_random_words,
    make_documents_df,
    random_text,
    words,
)
from tests.support import assert_rows_equal, read_rows


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    """Return each row's ID, removed spans and retained bytes, using a set of seen substrings."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = True
            seen.add(data[start : start + length])
        span_bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in span_bounds.tolist()]
        results[doc_id, text] = (
            doc_id,
            spans,
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return [results[row] for row in rows]


def make_corpus() -> list[tuple]:
    rng = Random(3)
    passage = random_text(rng, 60)
    base_words = words(rng, 400)
    prefixes = (random_text(rng, rng.randint(0, 30)) for _ in range(40))
    texts = [f"{prefix} {passage} {random_text(rng, 9)}" for prefix in prefixes]
    texts += [
        " ".join(replace_random_words(rng, base_words, n)) for n in (0, 0, 1, 5, 20, 60)
    ]
    texts += [
        passage[start : start + size] for start in (0, 7) for size in range(88, 104)
    ]
    texts += ["a" * size for size in (99, 100, 101)] + [
        "b" * 101,
        "xyz" * 900,
        "\0" * 150,
    ]
    texts += ["日本語" * 70 + "本", random_text(rng, 3000) * 2, random_text(rng, 200)]
    texts += ["".join(rng.choices(["ab" * 20, "a", "ba" * 9], k=40)) for _ in range(10)]
    rng.shuffle(texts)
    duplicate_row = (-5, random_text(rng, 50))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (None, passage),
        *BLANK_ROWS,
    ]


@pytest.fixture
def many_ranges(monkeypatch) -> None:
    """Lower the size limits so even a tiny corpus splits into many chunks, blocks and ranges."""
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 6000)
    monkeypatch.setattr(substring_dedup, "WINDOWS_PER_PIECE", 700)
    monkeypatch.setattr(suffix_sort, "RECORDS_PER_RANGE", 3000)


@pytest.mark.parametrize(
    ("length", "screen"), [(100, True), (100, False), (47, True), (5, True)]
)
def test_substring_removal_matches_brute_force(spark, many_ranges, length, screen):
    rows = make_corpus()
    result_df = remove_repeated_substrings(
        make_documents_df(spark, rows), length, screen
    )
    assert_rows_equal(
        result_df.select("doc_id", "spans", "kept"), brute_force(rows, length)
    )


@pytest.mark.parametrize("rows", [[], BLANK_ROWS + [(1, random_text(Random(1), 99))]])
def test_corpus_without_duplicates_is_unchanged(spark, rows):
    result_df = remove_repeated_substrings(make_documents_df(spark, rows))
    assert_rows_equal(
        result_df.select("doc_id", "spans", "kept"), brute_force(rows, 100)
    )


def test_job_returns_stats_and_hash_of_retained_bytes(spark, typical_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(f"{typical_dir}/documents.parquet")
    ]
    sizes = [len(text.encode()) for _, text in rows]
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for size, (doc_id, spans, retained) in zip(sizes, brute_force(rows, 100))
    ]
    assert_rows_equal(queries.deduplicated_substrings(spark, typical_dir), expected)


def test_full_recursion_ranks_suffixes_in_prefix_order(spark, monkeypatch):
    monkeypatch.setattr(suffix_sort, "MAX_SPELLED_BYTES", 0)
    monkeypatch.setattr(suffix_sort, "RECORDS_PER_RANGE", 200)
    rng, depth = Random(5), 60
    fragments = [b"ab" * 30, b"a", b"\xfe", b"abb" * 11, b"\0"]
    strings = [
        b"".join(rng.choices(fragments, [5, 5, 5, 5, 1], k=40)) + b"\0"
        for _ in range(5)
    ]
    blocks_df = spark.createDataFrame(enumerate(strings), "block long, symbols binary")
    with Scratch(spark) as scratch:
        blocks = suffix_sort.BlockTable(
            blocks_df, {"symbols": 1}, sum(map(len, strings))
        )
        ranked = suffix_sort.rank_suffixes(blocks, depth, scratch)
        ranked_prefixes = set()
        for block, symbols in ranked.table.collect():
            ranks = decode_symbols(
                np.frombuffer(symbols, np.uint8).reshape(len(strings[block]), -1)
            )
            ranked_prefixes |= {
                (int(rank), strings[block][n : n + depth])
                for n, rank in enumerate(ranks)
            }
    assert all((rank == 0) == (b"\0" in prefix) for rank, prefix in ranked_prefixes)
    ranks, prefixes = zip(*sorted(pair for pair in ranked_prefixes if pair[0]))
    assert len(set(ranks)) == len(ranks) > 500 and list(prefixes) == sorted(
        set(prefixes)
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 2), min_size=1, max_size=120), st.integers(5, 12))
def test_merged_rank_equals_number_of_smaller_prefixes(symbols, depth):
    text = bytes([*symbols, 0])
    order = MergeOrder(1, 2, depth)
    prefix_length = 3 * order.sample_depth(depth)
    sample_prefixes = [
        text[start : start + prefix_length] for start in get_sample_positions(len(text))
    ]
    ranks = encode_symbols(
        np.array([sorted(sample_prefixes).index(prefix) for prefix in sample_prefixes]),
        2,
    )
    strings = [np.frombuffer(text, np.uint8).reshape(-1, 1), ranks]
    _, positions_by_kind = order.places(strings[0])
    records = [
        order.records(strings, positions, kind)
        for kind, positions in enumerate(positions_by_kind)
    ]
    prefixes = [
        text[start : start + depth] for start in np.concatenate(positions_by_kind)
    ]
    expected = [sorted(prefixes).index(prefix) for prefix in prefixes]
    assert np.concatenate(compute_merged_ranks(order, records)).tolist() == expected


@pytest.mark.parametrize("width", [3, 8, 21])
def test_deduplicate_records_returns_distinct_records_and_inverse_indices(width):
    rng = np.random.default_rng(0)
    records = rng.integers(0, 2, (60, width), np.uint8)[rng.integers(0, 60, 1000)]
    distinct, inverse = deduplicate_records(records)
    assert (distinct[inverse] == records).all() and len(distinct) == len(
        np.unique(records, axis=0)
    )
