from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from math import floor, log
from random import Random
from unittest.mock import patch
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from docketry.llm import hashed_features, importance, queries
from docketry.llm.hashed_features import Vocabulary, find_frequent_features
from docketry.llm.importance import (
    sample_by_importance,
    select_sampled_documents,
    fit_importance_model,
)
from tests.llm.samples import (
    BLANK_ROWS,
    assert_columns_preserved,
    make_documents_df,
    words,
)
from tests.support import assert_rows_equal, read_rows, collect_sorted_rows

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def extract_features(text: str | None, max_order: int) -> list[bytes]:
    own = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return own + [b" ".join(pair) for pair in pairwise(own) if max_order == 2]


def brute_force(
    rows: list[tuple], target: list[str | None], max_order: int
) -> list[tuple]:
    def buckets(text: str | None) -> list[int]:
        return [
            crc32(feature) % 10_000 for feature in extract_features(text, max_order)
        ]

    s = Counter(bucket for _, text in rows for bucket in buckets(text))
    t = Counter(bucket for text in target for bucket in buckets(text))
    all_s = s.total() + 10_000
    all_t = t.total() + 10_000
    gains = {b: floor(1000 * log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in s}
    scored, eligible = [], []
    for doc_id, text in rows:
        h = int(
            sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        weight = sum(map(gains.get, buckets(text)))
        score = weight + floor(-1000 * log(-log((h + 0.5) / 2**32)))
        scored.append([doc_id, len(buckets(text)), weight, score, None])
        eligible += scored[-1:] * (len(extract_features(text, 1)) >= 20)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: len(eligible) // 10], start=1):
        row[-1] = rank
    return list(map(tuple, scored))


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abAB9éÉ𝒳 _\0@[`{\x7f", max_size=40), max_size=8),
    st.sampled_from([1, 7, 1000]),
    st.sampled_from([0, 3]),
    st.randoms(),
)
def test_buckets_depend_neither_on_the_head_nor_on_the_cuts(
    texts, run_bytes, few, random
):
    expected = [
        (row, f) for row, text in enumerate(texts) for f in extract_features(text, 2)
    ]
    head = [
        feature for feature in sorted({f for _, f in expected}) if random.random() < 0.5
    ]
    with patch.multiple(hashed_features, RUN_BYTES=run_bytes, _FEW_WORDS=few):
        runs = list(Vocabulary.of(head, 2, 9973).features(pa.array(texts, pa.string())))
    found = (
        feature
        for run in runs
        for feature in zip(run.rows.tolist(), run.buckets.tolist())
    )
    assert sorted(found) == sorted(
        (row, crc32(feature) % 9973) for row, feature in expected
    )


def test_the_head_holds_the_commonest_short_features(spark):
    texts = make_documents_df(
        spark, [(1, f"a b a b a b a c c rare {'x' * 99} {'x' * 99}")]
    ).select("text")
    assert find_frequent_features(texts, 2, 4) == [b"a", b"a b", b"b", b"b a"]
    assert find_frequent_features(texts, 1, 9) == [b"a", b"b", b"c"]


def test_words_and_pairs_are_weighed_and_drawn_as_one_by_one(many_ranges):
    random = Random(2)
    usual = words(random, 300)
    wanted = words(random, 40)
    texts = [
        " ".join(random.choices(usual, k=random.randint(15, 60))) for _ in range(300)
    ]
    texts += [", ".join(random.choices(wanted, k=20)).title() for _ in range(12)]
    texts += [" ".join(random.choices(usual, k=160_000)), "x" * 1_200_000]
    rows = [
        *enumerate(texts),
        *[(300, texts[300])] * 3,
        (None, texts[301]),
        *BLANK_ROWS,
    ]
    target = [None, "", *(" ".join(random.choices(wanted, k=50)) for _ in range(99))]

    given = make_documents_df(many_ranges, rows)
    model = fit_importance_model(
        given, make_documents_df(many_ranges, enumerate(target)), head_size=400
    )
    draw = sample_by_importance(given, model, seed=2024)
    expected = brute_force(rows, target, 2)
    assert_rows_equal(draw.select(*COLUMNS), expected)
    drawn = select_sampled_documents(given, draw)
    assert set(collect_sorted_rows(drawn, "doc_id")) == {
        row[:1] for row in expected if row[-1]
    }
    assert {(n,) for n in range(300, 312)} <= set(collect_sorted_rows(drawn, "doc_id"))
    assert_columns_preserved(drawn, given)


def test_ties_go_to_the_least_id(many_ranges, monkeypatch):
    monkeypatch.setattr(importance, "_gumbel_noise", lambda seed: lit(0))
    given = make_documents_df(
        many_ranges, [(n, "same text") for n in [None, *range(99, 0, -1)]]
    )
    draw = sample_by_importance(
        given, fit_importance_model(given, given), share=0.58, min_words=2
    )
    assert_rows_equal(
        draw.dropna(subset="rank")["doc_id", "rank"], [(n, n) for n in range(1, 59)]
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_empty_tables(spark, rows):
    given = make_documents_df(spark, rows)
    draw = sample_by_importance(
        given, fit_importance_model(given, make_documents_df(spark, [])), seed=2024
    )
    assert_rows_equal(draw.select(*COLUMNS), brute_force(rows, [], 2))


def test_the_job_draws_as_one_by_one(spark, typical_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(f"{typical_dir}/documents.parquet")
    ]
    target = [row["text"] for row in read_rows(f"{typical_dir}/benchmark.parquet")]
    result = queries.benchmark_like_sample(spark, typical_dir)
    assert_rows_equal(result.select(*COLUMNS), brute_force(rows, target, 1))
