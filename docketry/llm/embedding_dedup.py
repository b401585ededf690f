"""Find near-duplicate embeddings with the epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least ``t`` lie within ``epsilon = sqrt(2 - 2 t)`` of each
other, and so do their projections onto the top principal axes. Vectors are sorted by their cell in
a grid of that width over those axes. Ranges of the sorted vectors are joined recursively, by Spark
down to block level and within a task below that. Pairs of ranges whose bounding boxes are more than
epsilon apart are pruned.

The join is exact, but pruning depends on the data: if vectors are spread evenly over many
dimensions, no ranges are far enough apart and every pair of blocks is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil, inf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from docketry.llm.arrays import sizes_to_offsets, run_offsets, offsets_to_segment_ids
from docketry.llm.components import find_connected_components, union_edges
from docketry.llm.corpus import (
    broadcast_if_fits,
    get_parallelism,
    from_sortable_id,
    to_sortable_id,
    spread_join,
)
from docketry.llm.prefix_sums import compute_global_running_totals
from docketry.llm.scratch import Scratch
from docketry.workspace import materialize

# PCA uses at most this many leading dimensions, which bounds the covariance matrix on the driver.
MAX_ANALYSED_COMPONENTS = 2048
FAN_OUT = 16
LEAF_ROWS = 512

# Each task holds two strips of at most this many vector elements. Small inputs are still split
# into a few strips.
STRIP_VALUES = 1 << 22
MIN_STRIPS = 3

_FLOAT_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    n_axes: int = 12,
    block_rows: int = 2048,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id, embedding`` row.

    Two rows match if their cosine similarity, in double precision, is at least ``threshold``.
    ``n_links`` counts a row's direct matches, ``component_id`` is the smallest id in its connected
    component, and rows with that id are kept. Vectors that are null, empty or zero, or contain a
    null or non-finite element, never match, nor do vectors of different dimensions. Duplicate rows
    match each other, null ids sort last, other columns are ignored, and empty input returns no rows.

    Identical vectors are deduplicated before the join. Matching pairs are never materialized: each
    tile of blocks emits match counts and a spanning forest, so large clusters produce few rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    vector = _clean_embedding(dict(embeddings.dtypes)["embedding"])
    rows = embeddings.select(
        to_sortable_id("vec_id").alias("id"), vector.alias("vector")
    )
    with Scratch(embeddings.sparkSession) as scratch:
        by_vector = rows.dropna().groupBy("vector")
        points = by_vector.agg(F.min("id").alias("id"), count("*").alias("n"))
        node = struct("id", xxhash64("vector").alias("digest")).alias("node")
        points = scratch.write(points.select(node, "n", "vector"), "points")

        epsilon = sqrt(2 - 2 * threshold + _FLOAT_TOLERANCE)
        axes = _compute_principal_axes(points, n_axes)
        with Scratch(embeddings.sparkSession) as sort_scratch:
            blocks = scratch.write(
                _partition_into_blocks(points, axes, epsilon, block_rows, sort_scratch),
                "blocks",
            )
        pairs = find_candidate_block_pairs(blocks, epsilon, n_axes, scratch)
        edges = scratch.write(
            _compared(pairs, blocks, axes, threshold, epsilon), "vector-links"
        )
        scratch.discard(blocks)

        match_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        components = find_connected_components(
            edges.select("node", "neighbour"), scratch
        ).join(match_counts, "node")
        vector_results = points.join(components, "node", "left").select(
            "vector",
            (zeroifnull("n_links") + col("n") - 1).alias("n_links"),
            coalesce("group.id", "node.id").alias("first"),
        )
        valid_rows = spread_join(rows.dropna(), vector_results, ["vector"]).select(
            "id", "n_links", "first"
        )
        invalid_rows = rows.filter("vector IS NULL").select("id", lit(0), "id")
        result = valid_rows.union(invalid_rows).select(
            from_sortable_id("id").alias("vec_id"),
            "n_links",
            from_sortable_id("first").alias("component_id"),
            expr("id = first AS kept"),
        )
        return materialize(result, "vector-groups")


def find_candidate_block_pairs(
    blocks: DataFrame, epsilon: float, n_axes: int, scratch: Scratch
) -> DataFrame:
    """Return the block pairs ``one <= other`` whose bounding boxes are within ``epsilon``.

    ``blocks`` has consecutive ``block`` numbers and the box corners ``low`` and ``high``. Adjacent
    blocks are merged into parent boxes, which are joined recursively, and only the children of
    candidate parent pairs are checked.
    """
    boxes = blocks.select("block", "low", "high")
    if boxes.count() <= 1:
        return boxes.selectExpr("block AS one", "block AS other")
    by_parent = boxes.groupBy(expr(f"block DIV {FAN_OUT} AS block"))
    parent_boxes = by_parent.agg(*_bounding_box("low", "high", n_axes))
    pairs = find_candidate_block_pairs(
        scratch.write(parent_boxes, "boxes"), epsilon, n_axes, scratch
    )
    for side in ("one", "other"):
        children = sequence(col(side) * FAN_OUT, col(side) * FAN_OUT + FAN_OUT - 1)
        pairs = pairs.withColumn(side, explode(children))
        pairs = pairs.join(boxes.toDF(side, f"{side}_low", f"{side}_high"), side)
    lows = zip_with("one_low", "other_low", lambda a, b: greatest(a, b))
    highs = zip_with("one_high", "other_high", lambda a, b: least(a, b))
    gaps = zip_with(lows, highs, lambda low, high: greatest(low - high, lit(0.0)))
    within_epsilon = (
        aggregate(gaps, lit(0.0), lambda acc, gap: acc + gap * gap) <= epsilon**2
    )
    return scratch.write(
        pairs.filter("one <= other").filter(within_epsilon).select("one", "other"),
        "pairs",
    )


def _clean_embedding(kind: str) -> Column:
    """Normalize negative zeros in the embedding, or return null if it is not finite and nonzero.

    Single-precision input stays single precision for the shuffle, since widening it is lossless.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < inf)
    is_nonzero = exists(vector, lambda value: value != 0)
    cleaned = when(is_finite & is_nonzero, transform(vector, lambda value: value + 0.0))
    return cleaned.cast(kind) if kind == "array<float>" else cleaned


def _compute_principal_axes(points: DataFrame, n_axes: int) -> np.ndarray:
    """Return the top principal axes of the unit vectors as columns, zero-padded to ``n_axes``."""
    n_dims = min(
        points.agg(F.max(size("vector"))).first()[0] or 1, MAX_ANALYSED_COMPONENTS
    )

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_to_unit_matrix(batch["vector"], n_dims), np.ones(len(batch))]
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "part": moments.ravel()}
        )

    partial_sums = points.select("vector").mapInArrow(
        accumulate_moments, "cell long, part double"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    moments = np.zeros((n_dims + 1, n_dims + 1))
    moments.flat[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    scatter = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) / max(
        moments[-1, -1], 1
    )
    axes = np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :n_axes]
    return np.pad(axes, [(0, 0), (0, n_axes - axes.shape[1])])


def _partition_into_blocks(
    points: DataFrame,
    axes: np.ndarray,
    epsilon: float,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Sort points in grid order and split them into fixed-size blocks, regardless of cell skew."""
    n_axes = axes.shape[1]

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        positions = _to_unit_matrix(vectors, len(axes)) @ axes
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * n_axes, positions.ravel()
        )

    cell = transform("position", lambda value: floor(value / epsilon))
    projected = points.withColumn("position", project("vector"))
    ordered = compute_global_running_totals(
        projected, [cell, "node"], scratch, number=lit(1)
    )
    members = sort_array(collect_list(struct("number", "node", "n", "vector")))
    return ordered.groupBy(expr(f"(number - 1) DIV {block_rows} AS block")).agg(
        members.alias("members"),
        F.sum(size("vector")).alias("n_values"),
        *_bounding_box("position", "position", n_axes),
    )


def _bounding_box(low_col: str, high_col: str, n_axes: int) -> list[Column]:
    return [
        array([F.min(col(low_col)[axis]) for axis in range(n_axes)]).alias("low"),
        array([F.max(col(high_col)[axis]) for axis in range(n_axes)]).alias("high"),
    ]


def _compared(
    pairs: DataFrame,
    blocks: DataFrame,
    axes: np.ndarray,
    threshold: float,
    epsilon: float,
) -> DataFrame:
    """Return each matched ``node`` per tile, with its ``n_links`` and a connected ``neighbour``.

    A strip is a range of consecutive blocks, and a tile is a pair of strips. Each block is shuffled
    once per tile in which it has a candidate pair, rather than once per pair.
    """
    n_blocks, max_block_values = blocks.agg(count("*"), F.max("n_values")).first()
    strip_size = max(
        1, min(STRIP_VALUES // (max_block_values or 1), ceil(n_blocks / MIN_STRIPS))
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        offsets = run_offsets(tile["block"].to_numpy() // strip_size).tolist()
        strips = (tile["members"][start:end] for start, end in pairwise(offsets))
        sides = [strip.combine_chunks().flatten() for strip in strips]
        return pa.table(_TileJoin(sides, axes, threshold, epsilon).links())

    tile_id = expr(
        f"one DIV {strip_size} * {n_blocks} + other DIV {strip_size} AS tile"
    )
    tile_blocks = pairs.select(
        tile_id, explode(array("one", "other")).alias("block")
    ).distinct()
    node_type = (
        blocks.schema["members"].dataType.elementType["node"].dataType.simpleString()
    )
    return (
        blocks.select("block", "members")
        .join(broadcast_if_fits(tile_blocks), "block")
        .repartition(get_parallelism(blocks), "tile")
        .groupBy("tile")
        .applyInArrow(
            join_tile, f"node {node_type}, neighbour {node_type}, n_links long"
        )
    )


class _TileJoin:
    """In-memory similarity join of two strips, or self-join of one strip, within a task."""

    def __init__(
        self,
        sides: list[pa.StructArray],
        axes: np.ndarray,
        threshold: float,
        epsilon: float,
    ) -> None:
        members = pa.concat_arrays(sides)
        self._threshold = threshold
        self._epsilon = epsilon
        self._nodes = members.field("node")
        self._copies = members.field("n").to_numpy()
        self._sizes = members.field("vector").value_lengths().to_numpy()
        self._vectors = _to_scaled_matrix(members.field("vector"))
        self._squares = np.einsum("ij,ij->i", self._vectors, self._vectors)
        self._units = self._vectors / np.sqrt(self._squares)[:, None]
        self._positions = self._units[:, : len(axes)] @ axes[: self._units.shape[1]]
        self._n_links = np.zeros(len(members), np.int64)
        self._roots = np.arange(len(members))
        self._join(
            slice(0, len(sides[0])), slice(len(members) - len(sides[-1]), len(members))
        )

    def links(self) -> pa.RecordBatch:
        """Return each matched node with its union-find root and its number of matching rows."""
        matched = np.flatnonzero(self._n_links)
        columns = self._nodes.take(matched), self._nodes.take(self._roots[matched])
        return pa.record_batch(
            [*columns, self._n_links[matched]], ["node", "neighbour", "n_links"]
        )

    def _join(self, left: slice, right: slice) -> None:
        left_pos = self._positions[left]
        right_pos = self._positions[right]
        gaps = np.maximum(
            left_pos.min(axis=0) - right_pos.max(axis=0),
            right_pos.min(axis=0) - left_pos.max(axis=0),
        )
        if np.linalg.norm(gaps.clip(0)) > self._epsilon:
            return
        if max(len(left_pos), len(right_pos)) <= LEAF_ROWS:
            self._compare(left, right)
            return
        longer, shorter = (
            (left, right) if len(left_pos) >= len(right_pos) else (right, left)
        )
        middle = (longer.start + longer.stop) // 2
        low = slice(longer.start, middle)
        high = slice(middle, longer.stop)
        self_join_pairs = [(low, low), (low, high), (high, high)]
        for subranges in (
            self_join_pairs if left == right else [(low, shorter), (high, shorter)]
        ):
            self._join(*subranges)

    def _compare(self, left: slice, right: slice) -> None:
        is_candidate = (
            self._units[left] @ self._units[right].T
            >= self._threshold - _FLOAT_TOLERANCE
        )
        rows = np.flatnonzero(is_candidate.any(axis=1)) + left.start
        columns = np.flatnonzero(is_candidate.any(axis=0)) + right.start
        norms = np.sqrt(np.outer(self._squares[rows], self._squares[columns]))
        is_match = (
            self._vectors[rows] @ self._vectors[columns].T / norms >= self._threshold
        )
        is_match &= self._sizes[rows, None] == self._sizes[columns]
        if left == right:
            is_match &= rows[:, None] < columns
        self._n_links[rows] += is_match @ self._copies[columns]
        self._n_links[columns] += self._copies[rows] @ is_match
        row_indices, column_indices = np.nonzero(is_match)
        union_edges(self._roots, rows[row_indices], columns[column_indices])


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors as zero-padded rows, scaled by powers of two to keep their squares in range."""
    offsets = sizes_to_offsets(vectors.value_lengths().to_numpy())
    values = vectors.flatten().to_numpy().astype(float)
    n_dims = np.diff(offsets).max()
    if len(values) == len(vectors) * n_dims:
        matrix = values.reshape(-1, n_dims)
    else:
        matrix = np.zeros((len(vectors), n_dims))
        rows = offsets_to_segment_ids(offsets)
        matrix[rows, np.arange(len(values)) - offsets[rows]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``n_dims`` dimensions."""
    matrix = _to_scaled_matrix(vectors)
    normalized = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :n_dims]
    return np.pad(normalized, [(0, 0), (0, n_dims - normalized.shape[1])])
