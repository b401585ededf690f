"""All conversations in these tests are synthetic."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from docketry.llm import corpus, prefix_trie, queries
from docketry.llm.perfect_hash import MinimalPerfectHash
from docketry.llm.prefix_trie import build_prefix_trie, numbered_turns
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_rows_equal


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema)).withColumn(
        "depth", lit("mine")
    )


def group_conversations(rows) -> dict[int | None, tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: tuple(row[2:] for row in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def brute_force(conversations: dict[int | None, tuple]) -> list[tuple]:
    """Return the expected trie nodes by enumerating every conversation prefix."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id in sorted(
        conversations, key=lambda conv_id: (conv_id is None, conv_id)
    ):
        for depth in range(len(conversations[conv_id]) + 1):
            ids_by_prefix[conversations[conv_id][:depth]].append(conv_id)
    for prefix in filter(None, ids_by_prefix):
        children[prefix[:-1]].add(prefix)

    def count_saved_words(prefix: tuple) -> int:
        return (
            (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1].encode().split())
            if prefix
            else 0
        )

    def build_node(prefix: tuple, conv_ids: list) -> tuple:
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        terminal_ids = (
            str(conv_id)
            for conv_id in conv_ids
            if conversations[conv_id] == prefix and conv_id is not None
        )
        return (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(conv_ids),
            len(children[prefix]),
            sum(not children[other] for other in subtree),
            sum(map(count_saved_words, subtree)),
            sha256(",".join(terminal_ids).encode()).hexdigest(),
        )

    return [build_node(*item) for item in ids_by_prefix.items()]


def make_edge_case_turns() -> list[tuple]:
    rng = Random(1)
    texts = ["hi there", "hi there", "a\tb c", "", None]
    rows = [
        (conv_id, turn, "user" if turn else rng.choice(["", None]), rng.choice(texts))
        for conv_id in [-70_000, -3, *range(0, 300_000, 1500), 2**62]
        for turn in range(rng.randint(1, 5))
    ]
    for conv_id, length in ((7, 150), (8, 150), (9, 64), (10, 63)):
        rows += [
            (conv_id, turn, "user", f"step {turn % 140 or conv_id % 2}")
            for turn in range(length)
        ]
    rows += [(11, None, "b", "x"), (11, None, "a", "y"), *[(11, -1, "a", "y")] * 2]
    rows += [
        (12, 0, "a", "bc"),
        (13, 0, "ab", "c"),
        (None, 0, "a", "bc"),
        (None, 1, "a", "own"),
    ]
    return rows + [(conv_id, 0, "user", "long " * 200_000) for conv_id in (14, 15)]


def test_trie_nodes_match_brute_force(many_ranges):
    rows = make_edge_case_turns()
    conv_ids_df = many_ranges.createDataFrame([(5,), (7,), (5,)], "conv_id long")
    result = queries.shared_prefixes(make_turns_df(many_ranges, rows), conv_ids_df)
    assert_rows_equal(result, brute_force(group_conversations(rows) | {5: ()}))


@pytest.mark.parametrize("turns_per_block", [1, 4])
def test_trie_is_independent_of_block_and_shard_size(
    many_ranges, small_is_hot, monkeypatch, turns_per_block
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    rows = make_edge_case_turns()
    trie = build_prefix_trie(
        make_turns_df(many_ranges, rows), None, turns_per_block, turns_per_shard=50
    )
    expected = [node[:-1] for node in brute_force(group_conversations(rows))]
    assert_rows_equal(trie.nodes.drop("n_words", "node", "parent"), expected)


def test_turns_are_numbered_across_range_partitions(many_ranges):
    rows = make_edge_case_turns()
    expected = [
        (conv_id, depth, *turn)
        for conv_id, turns in group_conversations(rows).items()
        for depth, turn in enumerate(turns, start=1)
    ]
    assert_rows_equal(numbered_turns(make_turns_df(many_ranges, rows)), expected)


def test_sort_input_includes_text_only_for_tied_turns(spark, monkeypatch):
    sort_input_rows = []

    def spy_sort(df, *sort_cols, original_sort=prefix_trie.in_places):
        sort_input_rows.extend(map(str, df.collect()))
        return original_sort(df, *sort_cols)

    monkeypatch.setattr(prefix_trie, "in_places", spy_sort)
    rows = [(1, 0, "user", "alone"), (1, 1, "user", "tied b"), (1, 1, "user", "tied a")]
    rows += [
        (2, 0, "user", "alone"),
        (2, 1, "user", "tied a"),
        (2, None, "user", "alone"),
    ]
    assert_rows_equal(
        queries.shared_prefixes(make_turns_df(spark, rows)),
        brute_force(group_conversations(rows)),
    )
    assert [
        sum(word in row for row in sort_input_rows) for word in ("alone", "tied")
    ] == [0, 2]


def test_empty_input_has_no_root_node(spark):
    assert queries.shared_prefixes(make_turns_df(spark, [])).isEmpty()


def test_prefix_digest_collision_raises(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_turn_hash", lambda half: col("depth"))
    with pytest.raises(RuntimeError, match="same digest"):
        build_prefix_trie(
            make_turns_df(spark, [(1, 0, "user", "a"), (2, 0, "user", "b")])
        )


@given(st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 3)), max_size=200))
def test_perfect_hash_assigns_unique_slots_and_rejects_unknown_digests(pairs):
    digests = np.array(pairs, np.uint64).reshape(-1, 2)
    perfect_hash = MinimalPerfectHash(digests)
    slots = dict(zip(pairs, perfect_hash.slots(digests).tolist()))
    assert sorted(slots.values()) == [*range(len(perfect_hash))]
    with pytest.raises(KeyError):
        perfect_hash.slots(np.array([[1, 4]], np.uint64))
