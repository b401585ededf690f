from __future__ import annotations

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from docketry.llm import components, jaccard_join, queries
from docketry.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from docketry.llm.scratch import Scratch
from tests.llm.samples import (
    BLANK_ROWS,
    assert_columns_preserved,
    replace_random_words,
    make_documents_df,
    random_text,
    words,
)
from tests.support import assert_rows_equal, read_rows, collect_sorted_rows


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def links(shingle_sets: dict[int, set], threshold: float) -> list[tuple]:
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    scores = [
        (
            a,
            b,
            Fraction(
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            ),
        )
        for a, b in pairs
    ]
    return [
        (a, b, float(similarity))
        for a, b, similarity in scores
        if similarity >= Fraction(str(threshold))
    ]


def brute_force(
    rows: list[tuple], width: int = 5, threshold: float = 0.8
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, _ in links(shingle_sets, threshold):
        merged = groups[left_id] | groups[right_id]
        groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id, _ in rows
    ]


def make_corpus() -> list[tuple]:
    rng = Random(6)
    base, chain, borderline, long_doc = (
        words(rng, count) for count in (150, 300, 104, 30_000)
    )
    variant = base[:128] + words(rng, 22)
    texts = [replace_random_words(rng, base, rng.randint(0, 4)) for _ in range(120)]
    texts += [replace_random_words(rng, variant, rng.randint(0, 2)) for _ in range(50)]
    texts += [chain[start : start + 100] for start in range(0, 200, 9)]
    texts += [
        borderline,
        borderline[:84],
        borderline[21:],
        long_doc,
        replace_random_words(rng, long_doc, 300),
        ["spam"] * 500,
    ]
    texts = [" ".join(text) for text in texts] + [
        random_text(rng, 40) for _ in range(20)
    ]
    texts += [
        "Spam spam\tSPAM\nspam  spam",
        "one two",
        "ONE\vtwo ",
        "two one",
        "É",
        "é",
        "a\xa0b",
    ]
    rng.shuffle(texts)
    duplicate_row = (-1, random_text(rng, 30))
    return [*enumerate(texts), duplicate_row, duplicate_row, *BLANK_ROWS]


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (2, 0.55)])
def test_groups_match_brute_force(spark, width, threshold):
    rows = make_corpus()
    result = find_near_duplicate_groups(
        make_documents_df(spark, rows), width, threshold
    )
    assert_rows_equal(result, brute_force(rows, width, threshold))


def test_finds_all_similar_pairs_of_distinct_texts(spark, small_is_hot):
    rows = [row for row in dict(make_corpus()).items() if shingles(row[1], 5)]
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    expected = links(
        {doc_id: shingles(text, 5) for text, doc_id in min_id_by_text.items()}, 0.8
    )
    expected += [
        (min_id_by_text[text], doc_id, 1.0)
        for doc_id, text in rows
        if min_id_by_text[text] != doc_id
    ]
    assert 0.8 in {similarity for *_, similarity in expected}
    assert_rows_equal(find_similar_pairs(make_documents_df(spark, rows)), expected)


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    rng = Random(2)
    pair_counts = []
    original_verified = jaccard_join._JaccardJoin.verified
    base = words(rng, 200)
    rows = [
        (doc_id, " ".join(replace_random_words(rng, base, rng.randint(1, 2))))
        for doc_id in range(900)
    ]

    def spy_verified(join, pairs):
        pair_counts.append((verified_df := original_verified(join, pairs)).count())
        return verified_df

    monkeypatch.setattr(jaccard_join._JaccardJoin, "verified", spy_verified)
    assert set(
        collect_sorted_rows(
            find_near_duplicate_groups(make_documents_df(spark, rows)), "component_id"
        )
    ) == {(0,)}
    assert sum(pair_counts) < 3 * len(rows)


def test_edge_contraction_across_tasks_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 40)
    chains_df = spark.range(200).filter("id % 25 > 0")
    edges_df = chains_df.selectExpr(
        *(f"struct({endpoint} AS id, 0L AS digest)" for endpoint in ("id", "id - 1"))
    )
    with Scratch(spark) as scratch:
        components_df = components.find_connected_components(
            scratch.write(edges_df.toDF("a", "b"), "links"), scratch
        )
        result = components_df.selectExpr("node.id AS node", "group.id AS first")
        assert_rows_equal(result, [(node, node // 25 * 25) for node in range(200)])


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = Random(4)
    text_a, text_b, text_c, text_d = (random_text(rng, 80) for _ in range(4))
    expected = [(1, text_a), (3, text_b), (3, text_c), (None, text_d), *BLANK_ROWS]
    input_df = make_documents_df(
        spark,
        [
            *expected,
            (2, f"{text_a} more"),
            (None, text_a),
            (3, text_b),
            (9, text_b),
            (9, text_b),
        ],
    )
    result = drop_near_duplicates(input_df)
    assert_rows_equal(result.select("doc_id", "text"), expected)
    assert_columns_preserved(result, input_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_document_groups_query_matches_brute_force(spark, typical_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(f"{typical_dir}/documents.parquet")
    ]
    assert_rows_equal(queries.document_groups(spark, typical_dir), brute_force(rows))
