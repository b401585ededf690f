from __future__ import annotations

from math import inf, isfinite, nan

import numpy as np
import pytest

from docketry.llm import embedding_dedup, queries
from docketry.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_rows_equal, read_rows


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def brute_force(rows: list[tuple], threshold: float = 0.9) -> list[tuple]:
    def is_valid(vector) -> bool:
        return any(vector or ()) and all(x is not None and isfinite(x) for x in vector)

    adjacency = np.eye(len(rows), dtype=bool)
    for dim in {len(vector) for _, vector in rows if is_valid(vector)}:
        indices = [
            n
            for n, (_, embedding) in enumerate(rows)
            if is_valid(embedding) and len(embedding) == dim
        ]
        matrix = np.array([rows[n][1] for n in indices])
        norms = np.linalg.norm(matrix, axis=1)
        adjacency[np.ix_(indices, indices)] |= (
            matrix @ matrix.T / np.outer(norms, norms) >= threshold
        )
    ids = component_ids = np.array([vec_id for vec_id, _ in rows])
    while (
        (propagated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
        != component_ids
    ).any():
        component_ids = propagated_ids
    columns = ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids
    return list(zip(*(column.tolist() for column in columns)))


@pytest.mark.parametrize(
    ("size", "threshold", "spread"), [(3, 0.995, 0.1), (48, 0.9, 0.34)]
)
def test_near_duplicates_match_brute_force(spark, monkeypatch, size, threshold, spread):
    monkeypatch.setattr(embedding_dedup, "LEAF_ROWS", 9)
    rng = np.random.default_rng(size)
    centroids = rng.normal(size=(30, size))[rng.zipf(1.6, 600) % 30]
    vectors = (centroids + spread * rng.normal(size=centroids.shape)).tolist()
    vectors += [vectors[0]] * 40 + [
        [3 * x for x in vectors[1]],
        vectors[2][:-1],
        vectors[2][:-1],
    ]
    vectors += [None, None, [], [0.0] * size, [0.0] * size, [*vectors[2], 0.0]]
    vectors += [
        [edge_value, *vectors[3][1:]]
        for edge_value in (None, None, nan, nan, inf, -inf, 0.0, -0.0)
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows.append(rows[5])
    expected = brute_force(rows, threshold)
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 500
    assert_rows_equal(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows), threshold, 4, 25),
        expected,
    )


def test_prunes_distant_block_pairs(spark, monkeypatch):
    counts = []
    original_compare = embedding_dedup._compared

    def compare_spy(pairs_df, blocks_df, *args):
        counts.extend([pairs_df.count(), blocks_df.count()])
        return original_compare(pairs_df, blocks_df, *args)

    monkeypatch.setattr(embedding_dedup, "_compared", compare_spy)
    rows = list(enumerate(np.random.default_rng(1).normal(size=(2000, 3)).tolist()))
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), 0.999, block_rows=40
    )
    assert_rows_equal(result_df, brute_force(rows, 0.999))
    n_pairs, n_blocks = counts
    assert n_blocks == 50 and n_pairs < 8 * n_blocks


def test_each_block_is_replicated_once_per_strip(spark, monkeypatch):
    row_counts = []

    def broadcast_spy(df, original_broadcast=embedding_dedup.broadcast_if_fits):
        row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(embedding_dedup, "broadcast_if_fits", broadcast_spy)
    monkeypatch.setattr(embedding_dedup, "STRIP_VALUES", 8 * 20 * 16)
    rows = list(enumerate(np.random.default_rng(2).normal(size=(800, 16)).tolist()))
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), 0.7, block_rows=20
    )
    assert_rows_equal(result_df, brute_force(rows, 0.7))
    assert row_counts == [40 * 5]


def test_handles_extreme_magnitudes_cosine_at_threshold_and_null_id(spark):
    rows = [
        (None, [1e200, 0.0]),
        (4, [1e-200, 0.0]),
        (6, [0.0, -1.0]),
        (5, [-3.0, -4.0]),
    ]
    expected = [(None, 1, 4, False), (4, 1, 4, True), (6, 1, 5, False), (5, 1, 5, True)]
    assert_rows_equal(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows), 0.8), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    assert_rows_equal(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows)),
        [(1, 0, 1, True)] * len(rows),
    )


def test_embedding_groups_job_matches_brute_force(spark, typical_dir):
    rows = [
        (r["vec_id"], r["embedding"])
        for r in read_rows(f"{typical_dir}/embeddings.parquet")
    ]
    assert_rows_equal(queries.embedding_groups(spark, typical_dir), brute_force(rows))
