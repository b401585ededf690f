"""Tests for duplicate fingerprint detection, using synthetic texts with numeric tokens."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from docketry.llm import recurrence
from docketry.llm.arrays import splitmix64
from docketry.llm.corpus import select_keyed_texts
from docketry.llm.recurrence import count_fingerprints, owner, recurring
from docketry.llm.scratch import Scratch
from tests.llm.samples import make_documents_df
from tests.support import assert_rows_equal

N_MARKS = 30 * recurrence.FINGERPRINTS_PER_BUCKET


def make_numeric_marks_fn() -> recurrence.FingerprintFn:
    def compute_fingerprints(texts: pa.Array) -> recurrence.Fingerprints:
        tokens = pc.split_pattern(texts, " ")
        numbers = tokens.flatten().cast(pa.uint64()).to_numpy()
        return (
            splitmix64(numbers),
            tokens.value_parent_indices().to_numpy(),
            {"number": numbers},
        )

    return compute_fingerprints


@pytest.mark.parametrize("max_direct", [1000, 4])
def test_finds_duplicate_fingerprints_with_direct_and_two_stage_shuffle(
    spark, monkeypatch, max_direct
):
    monkeypatch.setattr(recurrence, "MAX_DIRECT_BUCKETS", max_direct)
    rng = Random(3)
    tokens_by_id = {
        n: [7, *rng.sample(range(10, 9000), rng.randrange(1, 60))] for n in range(200)
    }
    tokens_by_id[200] = [9001, 9002]
    ids = [*tokens_by_id, 5]
    counts = Counter(token for n in ids for token in tokens_by_id[n])
    expected = [
        (n, token) for n in ids for token in tokens_by_id[n] if counts[token] > 1
    ]
    texts_df = select_keyed_texts(
        make_documents_df(
            spark, [(n, " ".join(map(str, tokens_by_id[n]))) for n in ids]
        )
    )
    owners_df = texts_df.select("doc.id", owner()).distinct()

    duplicates_df = recurring(texts_df, make_numeric_marks_fn(), N_MARKS, number="u2")
    assert_rows_equal(
        duplicates_df.join(owners_df, "owner").select("id", "number"), expected
    )

    fingerprint_fn = make_numeric_marks_fn()
    with Scratch(spark) as scratch:
        sizes_df, shared_df = count_fingerprints(
            texts_df, lambda batch: (*fingerprint_fn(batch)[:2], {}), N_MARKS, scratch
        )
        expected_sizes = [
            (n, ids.count(n), len(tokens)) for n, tokens in tokens_by_id.items()
        ]
        assert_rows_equal(sizes_df.select("doc.id", "n_rows", "size"), expected_sizes)
        n_shared = Counter(n for n, _ in expected)
        assert_rows_equal(
            shared_df.join(owners_df, "owner").select("id", "n_shared"),
            n_shared.items(),
        )


def test_batch_emits_a_thousand_shuffle_rows_for_a_million_buckets(spark):
    n_fingerprints = 10**6 * recurrence.FINGERPRINTS_PER_BUCKET
    grid = recurrence._BucketGrid.of(spark.range(0), n_fingerprints, {"number": "u4"})
    batch = pa.record_batch(
        {"owner": [123_456], "text": [" ".join(map(str, range(200_000)))]}
    )
    assert (
        sum(map(len, grid._sent(batch, make_numeric_marks_fn(), with_tallies=False)))
        == 1000
    )


@pytest.mark.parametrize("max_bundles", [256, 4])
def test_counts_aggregate_to_one_row_per_text_regardless_of_bucket_count(
    spark, monkeypatch, rows_from_groups, max_bundles
):
    monkeypatch.setattr(recurrence, "MAX_COUNT_BUNDLES", max_bundles)
    # Each text shares half its tokens with the previous text and the other half with the next.
    rows = [(n, " ".join(map(str, range(50 * n, 50 * n + 100)))) for n in range(600)]
    texts_df = select_keyed_texts(make_documents_df(spark, rows))
    fingerprint_fn = make_numeric_marks_fn()
    with Scratch(spark) as scratch:
        sizes_df, shared_df = count_fingerprints(
            texts_df, lambda batch: (*fingerprint_fn(batch)[:2], {}), N_MARKS, scratch
        )
        counts_df = sizes_df.join(shared_df, "owner").select(
            "doc.id", "size", "n_shared"
        )
        assert_rows_equal(
            counts_df, [(n, 100, 50 if n in (0, 599) else 100) for n, _ in rows]
        )
    assert max(rows_from_groups) == 2 * len(rows)
