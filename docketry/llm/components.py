"""Connected components of a similarity graph whose nodes are structs of an id and a digest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.arrays import run_start_mask
from docketry.llm.corpus import spread_join
from docketry.llm.scratch import Scratch
from docketry.operators.graph import connected_components

LINKS_PER_TASK = 500_000


def find_connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` of a materialized edge list with its component's minimum as ``group``.

    Each task first contracts a bounded partition of the edges into star graphs. Only the centres of
    stars that share a node are passed to the general algorithm, which needs many shuffles.
    """
    edges_df, n_tasks = (
        edges_df.toDF("node", "group"),
        edges_df.count() // LINKS_PER_TASK + 1,
    )
    stars_df = edges_df.repartition(n_tasks).mapInArrow(
        _contract_to_stars, edges_df.schema.toNullable()
    )
    stars_df = scratch.write(stars_df, "stars")
    if n_tasks == 1:
        return stars_df
    centres_df = stars_df.groupBy("node").agg(F.min("group").alias("neighbour"))
    centre_edges_df = stars_df.join(centres_df, "node").filter("group <> neighbour")
    centre_components_df = connected_components(
        centre_edges_df.selectExpr("group AS node", "neighbour")
    )
    members_df = scratch.write(centres_df.toDF("member", "node"), "stars")
    labelled_df = spread_join(members_df, centre_components_df, ["node"], "left")
    components_df = labelled_df.selectExpr(
        "member AS node", "coalesce(group, node) AS group"
    )
    return scratch.write(components_df, "groups")


def union_edges(roots: np.ndarray, sources: np.ndarray, others: np.ndarray) -> None:
    """Merge the edges ``(sources[i], others[i])`` into the union-find forest ``roots``, in place.

    Every node points directly at the smallest node of its tree, both before and after the call.
    """
    while (is_unmerged := roots[sources] != roots[others]).any():
        sources = roots[sources[is_unmerged]]
        others = roots[others[is_unmerged]]
        np.minimum.at(roots, np.maximum(sources, others), np.minimum(sources, others))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    endpoints = pa.concat_arrays([batch[side] for side in (0, 1) for batch in batches])
    ids, digests = (field.to_numpy() for field in endpoints.flatten())
    sort_order = np.lexsort([digests, ids])
    is_new_node = run_start_mask(ids[sort_order]) | run_start_mask(digests[sort_order])
    node_indices = np.empty_like(sort_order)
    node_indices[sort_order] = np.cumsum(is_new_node) - 1
    nodes = endpoints.take(sort_order[is_new_node])
    roots = np.arange(len(nodes))
    union_edges(roots, *node_indices.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "group": nodes.take(roots)})
