"""Test the general-purpose operators against brute-force reference results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from docketry.analytics.dockets import compute_docket_transitions
from docketry.operators.graph import connected_components
from docketry.operators.pairs import CasePairs
from docketry.operators.parties import build_party_lists
from docketry.operators.rows import number_rows, get_pivot_values, repeat_rows
from docketry.operators.similarity import (
    compute_edit_signatures,
    find_pairs_within_two_edits,
)
from docketry.operators.skew import HotKeys, skew_join, broadcast_if_small, spread_join
from docketry.sources.tables import read_table
from docketry.workspace import materialize
from tests.support import assert_rows_equal, edit_distance, get_physical_plan


@pytest.fixture
def many_partitions(spark):
    """Return a session with AQE partition coalescing and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame whose keys are one-third 0, one-sixth null and otherwise uniform."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id % 997 END AS key"
    return spark.range(num_rows).selectExpr("id", key_expr)


def test_number_rows_across_partitions(many_partitions):
    df = many_partitions.range(5000).selectExpr("id", "hash(id) % 50 AS value")
    numbered_df = number_rows(df, "n", desc("value"), "id")
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.value, row.id))
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_rows_equal(
        numbered_df, [(n, *row) for n, row in enumerate(sorted_rows, start=1)]
    )


def test_repeat_rows_across_blocks(spark):
    df = spark.range(1, 9).selectExpr("id", "id AS times")
    assert_rows_equal(
        repeat_rows(df, "times", block=3), [(n,) for n in range(9) for _ in range(n)]
    )


def test_get_pivot_values_rejects_too_many_values(many_partitions):
    many_partitions.conf.set("spark.sql.pivotMaxValues", 5)
    with pytest.raises(ValueError, match="over 5 values"):
        get_pivot_values(many_partitions.range(6), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_matches_plain_join(many_partitions, how):
    skewed_df = make_skewed_df(many_partitions, 70_000)
    lookup_df = many_partitions.range(900).selectExpr(
        "nullif(id div 2, 7) AS key", "id AS value"
    )
    assert len(HotKeys.find(skewed_df, "key").hashes) == 2
    assert_rows_equal(
        spread_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_spread_join_rejects_full_join_and_mismatched_key_types(many_partitions):
    skewed_df = make_skewed_df(many_partitions, 70_000)
    lookup_df = many_partitions.range(9).toDF("key")
    with pytest.raises(ValueError, match="full join"):
        spread_join(skewed_df, lookup_df, ["key"], "full")
    with pytest.raises(TypeError, match="same types"):
        spread_join(skewed_df, lookup_df.selectExpr("int(key) AS key"), ["key"])


def test_spread_join_distributes_hot_key_across_partitions(many_partitions):
    skewed_df = make_skewed_df(many_partitions, 120_000)
    lookup_df = many_partitions.range(997).toDF("key")
    partition_sizes_df = (
        spread_join(skewed_df, lookup_df, ["key"], "left")
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 120_000 / 5


def test_skew_join_handles_hot_keys_on_both_sides(many_partitions, small_is_hot):
    left_df = many_partitions.range(40).selectExpr(
        "id AS a", "if(id < 20, id % 2, id) AS key"
    )
    right_df = many_partitions.range(40).selectExpr(
        "id AS b", "if(id < 20, id % 2 * 25, id) AS key"
    )
    assert_rows_equal(
        skew_join(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )


def test_broadcast_if_small_respects_max_rows(many_partitions):
    def is_broadcast(num_rows: int) -> bool:
        lookup_df = broadcast_if_small(many_partitions.range(num_rows), max_rows=10)
        return "BroadcastHashJoin" in get_physical_plan(
            many_partitions.range(99).join(lookup_df, "id")
        )

    assert is_broadcast(10) and not is_broadcast(11)


def test_results_are_independent_of_block_size(spark, typical_dir, small_is_hot):
    parties_df, events_df = (
        read_table(spark, typical_dir, name) for name in ("case_parties", "case_events")
    )
    assert_rows_equal(
        build_party_lists(parties_df, block_bits=1),
        build_party_lists(parties_df, block_bits=62),
    )
    assert_rows_equal(
        compute_docket_transitions(events_df, block_bits=1),
        compute_docket_transitions(events_df, block_bits=62),
    )


def test_large_case_is_not_expanded_into_pairs(spark):
    members = [("big", f"m{n}") for n in range(300)] + [
        ("small", "m1"),
        ("other", "m2"),
    ]
    partners = [("big", f"p{n}") for n in range(200)] + [
        ("small", "p1"),
        ("other", "new"),
    ]
    pairs = CasePairs(spark.createDataFrame(members), spark.createDataFrame(partners))
    assert_rows_equal(
        pairs.recurring().select("case_code", "member", "partner"),
        [("big", "m1", "p1"), ("small", "m1", "p1")],
    )
    assert_rows_equal(
        pairs.partner_counts(), [(f"m{n}", 200 + (n == 2)) for n in range(300)]
    )


def test_large_cases_with_identical_parties_scale_linearly(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df, *args):
        row_counts.append((materialized_df := materialize(df, *args)).count())
        return materialized_df

    monkeypatch.setattr("docketry.operators.pairs.materialize", materialize_and_count)
    names_df = spark.range(2000).selectExpr(
        "if(id < 1000, 'one', 'other')", "id % 1000"
    )
    pairs = CasePairs(names_df, names_df)
    assert_rows_equal(pairs.partner_counts(), [(name, 1000) for name in range(1000)])
    recurring_df = pairs.recurring(all_members=False, all_partners=False)
    assert_rows_equal(recurring_df, [("one", 0, 0), ("other", 0, 0)])
    assert max(row_counts) == 2000


def test_long_common_suffix_does_not_cause_all_pairs_comparison(spark):
    rng = random.Random(6)
    suffix = "propertymanagementandinvestmentgroupllc"
    prefixes = ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(1000)]
    similar_pairs = [
        (prefix, f"{prefix[:4]}0{prefix[5:]}1") for prefix in prefixes[:50]
    ]
    keys = [prefix + suffix for prefix in (*prefixes, *dict(similar_pairs).values())]
    keys = spark.createDataFrame(zip(keys), "key string")
    signature_counts_df = compute_edit_signatures(keys).groupBy("signature").count()
    candidate_count_df = signature_counts_df.agg(expr("sum(count * (count - 1))"))
    assert candidate_count_df.first()[0] < 100 * len(prefixes)
    expected = [(min(pair) + suffix, max(pair) + suffix, 2) for pair in similar_pairs]
    assert_rows_equal(find_pairs_within_two_edits(keys), expected)


def test_connected_components_of_chains_stars_and_self_loops(spark, small_is_hot):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(900, 1000)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    labels = {node: node for edge in edges if edge[0] != edge[1] for node in edge}
    for src, dst in (edge for edge in edges if edge[0] != edge[1]):
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    component_sizes = Counter(labels.values())
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, neighbour long")
    )
    assert_rows_equal(
        components_df,
        [(node, label, component_sizes[label]) for node, label in labels.items()],
    )


@pytest.mark.parametrize("crowd", [16, 4])
def test_finds_all_pairs_within_two_edits_at_any_key_length(spark, monkeypatch, crowd):
    monkeypatch.setattr("docketry.operators.similarity.CROWD", crowd)
    rng = random.Random(5)

    def apply_random_edit(text: str) -> str:
        pos = rng.choice([0, len(text), *range(len(text))])
        return (
            text[:pos]
            + rng.choice(["", "a", "é", "𝒳"])
            + text[pos + rng.randrange(2) :]
        )

    keys = set()
    for length in (3, 10, 11, 20, 37, 38, 39, 40, 41, 42, 43, 90, 170):
        base_key = "".join(rng.choices("abé𝒳", k=length))
        keys |= {
            base_key,
            *(apply_random_edit(base_key) for _ in range(6)),
            *(apply_random_edit(apply_random_edit(base_key)) for _ in range(10)),
        }
    candidate_pairs = (
        (a, b) for a, b in combinations(sorted(keys), 2) if abs(len(a) - len(b)) <= 2
    )
    expected = [
        (a, b, distance)
        for a, b in candidate_pairs
        if (distance := edit_distance(a, b)) <= 2
    ]
    assert_rows_equal(
        find_pairs_within_two_edits(spark.createDataFrame(zip(keys), "key string")),
        expected,
    )
