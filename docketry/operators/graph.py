"""Connected components and PageRank implemented with joins and aggregations.

Both algorithms are iterative and materialize each stage to shared storage, which truncates the
lineage and limits recomputation after an executor failure to one stage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, struct, xxhash64

from docketry.operators.skew import HotKeys, spread_join
from docketry.workspace import materialize

_HOPS_PER_PASS = 3
_STEPS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (``node``, ``neighbour``) edge in both directions, keeping its other columns."""
    other_columns = [
        name for name in edges.columns if name not in ("node", "neighbour")
    ]
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)",
        *other_columns,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum node (``group``) and ``size``.

    Nodes without an edge to another node are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass merges every node
    into a nearby node with the minimum hash. The graph shrinks by a constant factor, so even a
    long chain takes a logarithmic number of passes, and fully contracted components drop out.
    """

    def simplify_edges(df: DataFrame) -> DataFrame:
        return materialize(df.filter("node <> neighbour").distinct(), "edges")

    edges = simplify_edges(symmetrize_edges(edges))
    contraction_maps = []
    while not edges.isEmpty():
        hot_keys = HotKeys.find(edges, "node")
        contraction_map = materialize(
            _compute_contraction_map(edges, hot_keys, seed=len(contraction_maps)),
            "merges",
        )
        contraction_maps.append(contraction_map)
        # Keep the original source ID for the second join so that a hot key's rows stay distinct.
        source_relabeled = hot_keys.join(edges, contraction_map).toDF(
            "old_name", "node", "first_end"
        )
        relabeled = hot_keys.join(source_relabeled, contraction_map).select(
            "first_end", "merged"
        )
        edges = simplify_edges(relabeled.toDF("node", "neighbour"))

    labels = (contraction_maps.pop() if contraction_maps else edges).toDF(
        "node", "label"
    )
    for contraction_map in reversed(contraction_maps):
        joined = spread_join(
            contraction_map.toDF("member", "node"), labels, ["node"], "left"
        )
        labels = joined.selectExpr("member AS node", "coalesce(label, node) AS label")
    labels = materialize(labels, "labels")
    components = labels.groupBy("label").agg(
        F.min("node").alias("group"), F.count("*").alias("size")
    )
    return spread_join(labels, components, ["label"]).select("node", "group", "size")


def _compute_contraction_map(
    edges: DataFrame, hot_keys: HotKeys, seed: int
) -> DataFrame:
    """Map each ``node`` to the ``merged`` node reached by a few hops to the min-hash neighbour."""

    def hash_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("draw"), col(column).alias("end")
        )

    min_hash_node = least(F.min(hash_sort_key("neighbour")), hash_sort_key("node"))[
        "end"
    ]
    contraction_map = first_hops = edges.groupBy("node").agg(
        min_hash_node.alias("merged")
    )
    for _ in range(_HOPS_PER_PASS - 1):
        joined = hot_keys.join(first_hops.toDF("start", "node"), contraction_map)
        contraction_map = joined.selectExpr("start AS node", "merged")
    return contraction_map


def group_by_shared_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Group nodes that share a link, directly or transitively; other nodes form singleton groups.

    ``nodes`` has one column and ``links`` has two (node, link); neither may have duplicate rows.
    Nodes sharing a link are connected to the minimum node among them rather than pairwise, so the
    edge count stays linear. Returns ``node``, ``group`` and ``size``.
    """
    links = materialize(links.toDF("node", "link").dropna(), "links")
    shared_links = (
        links.groupBy("link")
        .agg(F.min("node").alias("neighbour"), F.count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    components = connected_components(
        spread_join(links, shared_links, ["link"]).select("node", "neighbour")
    )
    return (
        nodes.toDF("node")
        .join(components, "node", "left")
        .selectExpr(
            "node", "coalesce(group, node) AS group", "coalesce(size, 1) AS size"
        )
    )


def page_rank(
    edges: DataFrame,
    relays: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_steps: int = 500,
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` and total ``weight`` (undirected graph).

    ``edges`` lists every edge in both directions as ``node``, ``neighbour`` and ``weight``. In a
    dense many-to-many subgraph, each node may instead have one edge to a relay, a virtual node
    that redistributes its inflow. ``relays`` has the relay as ``node``, a ``neighbour`` and that
    neighbour's ``share``.

    Chebyshev acceleration needs under a third of the steps of plain power iteration. Iteration
    stops once no score's relative change in a step exceeds ``tolerance``.
    """
    nodes = materialize(
        edges.groupBy("node").agg(F.sum("weight").alias("total")), "nodes"
    )
    n_nodes = nodes.count()
    hash_node = _build_node_id_hasher(nodes.select("node"), relays)
    transitions = spread_join(edges, nodes, ["node"]).withColumn(
        "share", expr("weight / total")
    )
    hops = [_hop(transitions, nodes, hash_node, kept=0.0)]
    if relays is not None:
        hops.append(_hop(relays, nodes, hash_node, kept=1.0))

    def update_scores(scores: DataFrame, relaxation: float) -> DataFrame:
        flows = scores.withColumn("flow", col("score"))
        for hop in hops:
            flows = hop(flows)
        power_step_sql = f"{1 - damping!r}D + {damping!r}D * flow"
        return flows.selectExpr(
            "node",
            f"previous + {relaxation!r}D * ({power_step_sql} - previous) AS score",
            "score AS previous",
        )

    # Scores average 1 during iteration and are normalised to sum to 1 at the end.
    scores = nodes.select(hash_node("node"), lit(1.0), lit(1.0)).toDF(
        "node", "score", "previous"
    )
    relaxation_factors = _chebyshev_weights(damping)
    for _ in range(0, max_steps, _STEPS_PER_CHECKPOINT):
        for relaxation in islice(relaxation_factors, _STEPS_PER_CHECKPOINT):
            scores = update_scores(scores, relaxation)
        scores = materialize(scores, "scores")
        if scores.filter(f"abs(score - previous) > {tolerance!r}D * score").isEmpty():
            scores = scores.withColumnRenamed("node", "number")
            scored_nodes = nodes.join(scores, hash_node("node") == col("number"))
            return scored_nodes.selectExpr(
                "node", "total AS weight", f"score / {n_nodes} AS score"
            )
    raise RuntimeError(f"PageRank did not converge in {max_steps} steps")


def _build_node_id_hasher(
    nodes: DataFrame, relays: DataFrame | None
) -> Callable[[str], Column]:
    """Return a hash function verified to be collision-free over all nodes.

    Joins on numeric keys are much faster than joins on node names.
    """
    if relays is not None:
        nodes = nodes.union(relays.select("node").distinct())
    hash_fns = (partial(xxhash64, lit(seed)) for seed in count())
    return next(
        hash_fn
        for hash_fn in hash_fns
        if nodes.groupBy(hash_fn("node")).count().filter("count > 1").isEmpty()
    )


def _hop(
    edges: DataFrame, nodes: DataFrame, hash_node: Callable[[str], Column], kept: float
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that propagates ``flow`` along the edges and sums it per destination.

    Every node also gets a self-loop that retains the fraction ``kept`` of its flow. The self-loop
    carries the node's own scores too, so each hop reads its input once and the query plan grows
    linearly with the number of hops.
    """
    self_loops = nodes.select("node", "node", lit(kept))
    all_edges = edges.select("node", "neighbour", "share").union(self_loops)
    endpoint_ids = {endpoint: hash_node(endpoint) for endpoint in ("node", "neighbour")}
    hashed_edges = materialize(all_edges.withColumns(endpoint_ids), "links")
    hot_keys = HotKeys.find(hashed_edges, "node")
    aggregations = [
        expr("sum(flow * share) AS flow"),
        expr("max(score) FILTER (WHERE node = neighbour) AS score"),
        expr("max(previous) FILTER (WHERE node = neighbour) AS previous"),
    ]

    def propagate(flows: DataFrame) -> DataFrame:
        inflows = (
            hot_keys.join(hashed_edges, flows).groupBy("neighbour").agg(*aggregations)
        )
        return inflows.withColumnRenamed("neighbour", "node")

    return propagate


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield each step's over-relaxation factor for eigenvalues bounded by ``spectral_radius``."""
    weight = 1.0
    for step in count():
        # Round up so that weights repeat and Spark can reuse the previous step's generated code.
        yield math.ceil(weight * 500) / 500
        weight = 1 / (1 - spectral_radius**2 * (weight / 4 if step else 1 / 2))
