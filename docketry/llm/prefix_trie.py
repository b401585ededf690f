"""Build a prefix trie over conversation turns to measure the savings from prefix caching.

Each prefix is identified by a digest. Conversations are hash-partitioned into shards, and each
shard stores the nodes its conversations visit in flat arrays indexed by a minimal perfect hash.
Counts are scatter-added into the arrays and propagated bottom-up through the parent slots. All
metrics are additive, so a node's per-shard partial aggregates can simply be summed.

The shard key does not depend on the prefix, so a very common prefix causes no skew. Very long
conversations are split into blocks of turns, and each block receives the totals of the later ones.
Texts are hashed map-side and are only used as a sort key to break ties between turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    bool_and,
    coalesce,
    collect_list,
    concat_ws,
    desc,
    expr,
    isnotnull,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from docketry.llm.arrays import run_offsets
from docketry.llm.corpus import (
    broadcast_if_fits,
    look_up,
    get_parallelism,
    from_sortable_id,
    to_sortable_id,
    word_count,
)
from docketry.llm.perfect_hash import MinimalPerfectHash
from docketry.llm.prefix_sums import in_places, with_running_totals
from docketry.llm.scratch import Scratch
from docketry.workspace import materialize

_ORDER_COLUMNS = ("conv", "turn", "tie")
_DIGEST_FIELDS = ("high", "low")
_SUBTREE_COLUMNS = ("n_leaves", "saved_tokens")
_COUNT_COLUMNS = ("n_convs", "n_children", *_SUBTREE_COLUMNS)
_NODE_SCHEMA = "node struct<high: long, low: long>"
_ID_BITS_PER_CHUNK = 16


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    turns_per_block: int = 4096,
    turns_per_shard: int = 250_000,
) -> PrefixTrie:
    """Build the prefix trie from a DataFrame of ``conv_id, turn, role, text``.

    Each distinct prefix of ``depth`` (role, text) pairs is a ``node`` linked to its ``parent``.
    ``n_convs`` counts the conversations that start with the prefix, ``conv_id`` is their minimum id
    and ``parent_conv_id`` is the parent's ``conv_id``. ``n_children`` counts direct children, and
    ``n_words`` is the word count of the last text. Two metrics cover the node's whole subtree:
    ``n_leaves`` counts leaf nodes, and ``saved_tokens`` sums ``n_words * (n_convs - 1)``.

    Turns are ordered as in ``numbered_turns``, and texts are hashed in full regardless of length.
    ``conversations`` may supply additional ids, which have no turns and end at the root. With no
    conversations at all, the trie has no root either. Other columns are ignored. A digest collision
    fails the job rather than merging two different prefixes.
    """
    with Scratch(turns.sparkSession) as scratch:
        visits = scratch.write(
            _build_node_visits(turns, conversations, turns_per_block, scratch), "visits"
        )
        prefixes = visits.groupBy("node", "parent", "depth", "content", "n_words").agg(
            F.min("conv").alias("conv"), bool_and("is_last").alias("is_leaf")
        )
        prefixes = scratch.write(prefixes.drop("content"), "prefixes")

        block = expr(f"depth DIV {turns_per_block}")
        n_shards = max(get_parallelism(visits), visits.count() // turns_per_shard)
        partial_counts = (
            _compute_node_contributions(visits, prefixes, turns_per_block)
            .withColumn("shard", pmod(xxhash64("conv", block), lit(n_shards)))
            .drop("conv")
            .groupBy("shard")
            .applyInArrow(
                lambda contributions: _aggregate_shard(contributions, turns_per_block),
                ", ".join([_NODE_SCHEMA, *(f"{name} long" for name in _COUNT_COLUMNS)]),
            )
        )
        totals = partial_counts.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        totals = scratch.write(totals, "node-sums")
        if totals.count() != prefixes.count():
            raise RuntimeError("two different prefixes have the same digest")

        nodes = scratch.write(prefixes.join(totals, "node"), "nodes")
        # Only shared parents need a lookup: a parent with one conversation has its child's conv_id.
        shared_parents = nodes.filter("n_convs > 1").selectExpr(
            "node AS parent", "conv AS above"
        )
        has_parent = F.col("depth") > 0
        nodes = (
            look_up(nodes, shared_parents, ["parent"], "left")
            .withColumn("above", coalesce("above", "conv"))
            .select(
                from_sortable_id("conv").alias("conv_id"),
                "depth",
                when(has_parent, from_sortable_id("above")).alias("parent_conv_id"),
                *_COUNT_COLUMNS,
                "n_words",
                "node",
                when(has_parent, F.col("parent")).alias("parent"),
            )
        )
        ends = visits.filter("is_last").select(
            from_sortable_id("conv").alias("conv_id"), "node"
        )
        return PrefixTrie(
            materialize(nodes, "trie-nodes"), materialize(ends, "trie-ends")
        )


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, ``role`` and ``text`` with its 1-based position, ``depth``.

    Turns are ordered by ``turn`` (nulls first), with ties broken by role and text. Null roles and
    texts become empty strings, duplicate rows count as separate turns, and rows with a null id form
    one conversation. Join trie nodes on ``conv_id`` and ``depth`` to get each node's last turn.
    """
    with Scratch(turns.sparkSession) as scratch:
        ordered = in_places(_with_sort_keys(turns, scratch), *_ORDER_COLUMNS)
        ordered = scratch.write(
            ordered.select("conv", "place", "role", "text"), "turns"
        )
        numbered = with_running_totals(ordered, F.col("conv"), scratch, depth=lit(1))
        numbered = numbered.select(
            from_sortable_id("conv").alias("conv_id"), "depth", "role", "text"
        )
        return materialize(numbered, "numbered-turns")


def compute_end_node_digests(ends: DataFrame) -> DataFrame:
    """Compute the SHA-256 of the sorted, comma-joined conversation ids for each ``node`` in ``ends``.

    The digest identifies a group of identical conversations. SHA-256 is sequential, so the ids are
    sorted and serialized in parallel in bounded chunks, which are then streamed through the hash.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node, chunks in groupby(rows, itemgetter(0, 1)):
            digest = sha256(next(chunks)[-1])
            for *_, ids in chunks:
                digest.update(b"," + ids)
            yield *node, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), 10_000):
            *node_fields, hex_digests = map(pa.array, zip(*rows))
            nodes = pa.StructArray.from_arrays(node_fields, _DIGEST_FIELDS)
            yield pa.record_batch({"node": nodes, "ends_sha256": hex_digests})

    ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    return (
        ends.groupBy("node", shiftright("conv_id", _ID_BITS_PER_CHUNK).alias("piece"))
        .agg(ids.cast("binary").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "piece")
        .select("node.*", "ids")
        .mapInArrow(hash_partition, f"{_NODE_SCHEMA}, ends_sha256 string")
    )


def _with_sort_keys(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each turn's ``role`` and ``text`` with its sort key columns.

    The ``tie`` tiebreaker is only set where several rows share a turn number, which keeps all other
    texts out of the sort key.
    """
    filled_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(to_sortable_id("conv_id").alias("conv"), "turn", *filled_cols)
    rows = rows.withColumn("seat", xxhash64("conv", "turn"))
    tied_turns = scratch.write(
        rows.groupBy("seat").count().filter("count > 1"), "tied-turns"
    )
    tiebreaker = when(isnotnull("count"), struct("role", "text"))
    return (
        look_up(rows, tied_turns, ["seat"], "left")
        .withColumn("tie", tiebreaker)
        .drop("seat", "count")
    )


def _build_node_visits(
    turns: DataFrame,
    conversations: DataFrame | None,
    turns_per_block: int,
    scratch: Scratch,
) -> DataFrame:
    """Return one row per conversation and ``node`` on its path, including the root.

    A prefix's digest is the XOR of its per-turn hashes of depth and content, so the blocks of a
    long conversation can be hashed in parallel.
    """
    content_hash = sha2(
        concat_ws(":", length("role").cast("string"), "role", "text"), 256
    )
    hashed = _with_sort_keys(turns, scratch).select(
        *_ORDER_COLUMNS,
        monotonically_increasing_id().alias("row"),
        unhex(content_hash).alias("content"),
        word_count("text").alias("n_words"),
    )
    hashed = scratch.write(hashed, "hashed-turns")
    ordered = scratch.write(
        in_places(hashed, *_ORDER_COLUMNS, "row").drop("turn", "tie", "row"), "turns"
    )
    scratch.discard(hashed)
    ids = ordered.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.select(to_sortable_id("conv_id")))
    roots = ids.distinct().withColumns(
        dict.fromkeys(("depth", "n_words", *_DIGEST_FIELDS), lit(0))
    )
    steps = (
        with_running_totals(ordered, F.col("conv"), scratch, depth=lit(1))
        .withColumns({field: _turn_hash(field) for field in _DIGEST_FIELDS})
        .unionByName(roots, allowMissingColumns=True)
        .withColumn("block", expr(f"depth DIV {turns_per_block}"))
    )
    steps = scratch.write(steps, "steps")
    block_keys = ["conv", "block"]

    conv_window = Window.partitionBy("conv")
    preceding_window = conv_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = steps.groupBy(block_keys).agg(
        F.max(F.max("depth")).over(conv_window).alias("length"),
        *(
            bit_xor(bit_xor(field)).over(preceding_window).alias(f"{field}_before")
            for field in _DIGEST_FIELDS
        ),
    )
    blocks = scratch.write(blocks.filter(F.col("length") >= turns_per_block), "blocks")

    block_window = Window.partitionBy(block_keys).orderBy("depth")
    digest_cols = (
        bit_xor(f).over(block_window).bitwiseXOR(zeroifnull(f"{f}_before"))
        for f in _DIGEST_FIELDS
    )
    parent = struct(
        *(expr(f"node.{field} ^ {field} AS {field}") for field in _DIGEST_FIELDS)
    )
    is_last = coalesce(
        expr("depth = length"), lead("depth").over(block_window).isNull()
    )
    return (
        steps.join(broadcast_if_fits(blocks), block_keys, "left")
        .withColumn(
            "node",
            struct(*(col.alias(f) for col, f in zip(digest_cols, _DIGEST_FIELDS))),
        )
        .withColumns({"parent": parent, "is_last": is_last})
        .select("conv", "depth", "node", "parent", "content", "n_words", "is_last")
    )


def _turn_hash(field: str) -> Column:
    return xxhash64(lit(field), "depth", "content")


def _compute_node_contributions(
    visits: DataFrame, prefixes: DataFrame, turns_per_block: int
) -> DataFrame:
    """Compute each conversation's contribution to the counts of the nodes on its path.

    Every visit adds the node's words to ``saved_tokens``. The conversation with the minimum id also
    represents the node itself: it cancels its own saving and counts the node as a child and, where
    applicable, a leaf. The last node of each block gets the totals of the conversation's later blocks.
    """
    key_cols = ["conv", "depth", "node", "parent"]
    contributions = (
        visits.selectExpr(*key_cols, "1L", "0L", "0L", "n_words")
        .union(
            prefixes.selectExpr(
                *key_cols, "0", "int(depth > 0)", "int(is_leaf)", "-n_words"
            )
        )
        .toDF(*key_cols, *_COUNT_COLUMNS)
    )
    suffix_window = Window.partitionBy("conv").orderBy(desc("cut"))
    suffix_totals = (
        contributions.filter(F.col("depth") >= turns_per_block)
        .withColumn("cut", expr(f"depth - depth % {turns_per_block} - 1"))
        .groupBy("conv", "cut")
        .agg(
            *(
                F.sum(F.sum(name)).over(suffix_window).alias(name)
                for name in _SUBTREE_COLUMNS
            )
        )
        .withColumnRenamed("cut", "depth")
    )
    block_ends = visits.filter(f"(depth + 1) % {turns_per_block} = 0").join(
        suffix_totals, ["conv", "depth"]
    )
    return contributions.union(
        block_ends.selectExpr(*key_cols, "0", "0", *_SUBTREE_COLUMNS)
    )


def _aggregate_shard(contributions: pa.Table, turns_per_block: int) -> pa.Table:
    """Aggregate one shard's contributions into partial counts per node."""
    nodes, parents = (
        np.column_stack(
            [field.to_numpy() for field in contributions[name].flatten()]
        ).view(np.uint64)
        for name in ("node", "parent")
    )
    perfect_hash = MinimalPerfectHash(np.concatenate([nodes, parents]))
    node_slots = perfect_hash.slots(nodes)
    parent_slots = perfect_hash.slots(parents)
    totals = {name: np.zeros(len(perfect_hash), np.int64) for name in _COUNT_COLUMNS}
    for name, counts in totals.items():
        slots = parent_slots if name == "n_children" else node_slots
        np.add.at(counts, slots, contributions[name].to_numpy())

    parent_by_slot, depths = np.zeros((2, len(perfect_hash)), np.int64)
    parent_by_slot[node_slots] = parent_slots
    depths[node_slots] = contributions["depth"].to_numpy() % turns_per_block
    deepest_first = np.argsort(-depths)[: np.count_nonzero(depths)]
    for start, end in pairwise(run_offsets(depths[deepest_first]).tolist()):
        level = deepest_first[start:end]
        for name in _SUBTREE_COLUMNS:
            np.add.at(totals[name], parent_by_slot[level], totals[name][level])
    node_fields = [
        np.ascontiguousarray(field) for field in perfect_hash.digests.view(np.int64).T
    ]
    return pa.table(
        {"node": pa.StructArray.from_arrays(node_fields, _DIGEST_FIELDS), **totals}
    )
