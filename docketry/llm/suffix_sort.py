"""Distributed suffix sort using the difference-cover algorithm (Kärkkäinen and Sanders, 2003).

The triples at two of every three positions are sorted and ranked, the string of these ranks is
sorted recursively, and the remaining suffixes are merged in. Only a fixed prefix depth is compared,
and it shrinks to a third at each level, so the number of levels does not grow with the data.

Strings are stored in blocks, one block per row. Each sort range-partitions the blocks' suffix
records, and a second shuffle returns the ranks to their blocks. Records are deduplicated per block
before the shuffle, so a passage shared by many texts does not cause partition skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.arrays import (
    pack_records,
    get_bytes_and_offsets,
    merge_ranges,
    unpack_records,
)
from docketry.llm.scratch import Scratch
from docketry.llm.suffix_keys import (
    MergeOrder,
    SuffixOrder,
    PrefixOrder,
    decode_symbols,
    encode_symbols,
    deduplicate_records,
    to_sort_keys,
    compute_merged_ranks,
    read,
)

RECORDS_PER_RANGE = 1 << 19
# Limit on the records collected to the driver to choose partition bounds.
MAX_SAMPLED_RECORDS = 1 << 22
# Recursion base case: prefixes of up to this many bytes are sorted directly.
MAX_SPELLED_BYTES = 40

_SAMPLES_PER_RANGE = 64
_METADATA_KIND = -1
_BUNDLE_SCHEMA = "block long, kind long, range long, cells binary"
_INTERVAL_DTYPE = np.dtype([("start", "i8"), ("end", "i8")])
_POSITIONS_PER_GROUP = 1 << 26


@dataclass(frozen=True)
class BlockTable:
    """A materialized table of strings with a ``block`` ID and the binary columns in ``widths``.

    ``widths`` maps each column to its bytes per symbol, and ``length`` is the approximate symbol
    count of the first column. In that column, 0 terminates each text and every block.
    """

    table: DataFrame
    widths: dict[str, int]
    length: float

    def map(
        self, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's row and symbol matrices, and return the rows it yields."""
        widths = self.widths

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in (batch.slice(index, 1) for index in range(len(batch))):
                    buffers = (
                        (get_bytes_and_offsets(row[name])[0], width)
                        for name, width in widths.items()
                    )
                    yield from func(
                        row, [data.reshape(-1, width) for data, width in buffers]
                    )

        return self.table.mapInArrow(map_batches, schema)


def find_repeated_intervals(
    blocks: BlockTable, depth: int, max_position: int, scratch: Scratch
) -> DataFrame:
    """Return ``start`` to ``end`` intervals of positions whose ``depth`` symbols occur earlier.

    Besides ``symbols``, each block has the ``starts`` of its texts and their global positions in
    ``places``. Global positions are consecutive within a text, go up to ``max_position``, and
    determine which occurrence is earlier.
    """
    blocks, order = _prepare_suffix_order(blocks, depth, scratch)
    partitioner = _RangePartitioner.sampled(blocks, order)
    position_width = _byte_width(max_position)

    def partition_records(
        row: pa.RecordBatch, strings: list[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        block = row["block"][0].as_py()
        starts, global_starts = (
            row[name].flatten().to_numpy() for name in ("starts", "places")
        )
        sizes = np.diff(starts, prepend=0, append=len(strings[0]))
        global_positions = np.repeat([0, *(global_starts - starts)], sizes) + np.arange(
            len(strings[0])
        )
        is_duplicate = np.zeros(len(global_positions), bool)
        for kind, positions in enumerate(order.places(strings[0])[1]):
            records, run_ids = deduplicate_records(
                order.records(strings, positions, kind)
            )
            earliest = _min_position_per_run(
                global_positions[positions], run_ids, len(records)
            )
            is_duplicate[positions] = global_positions[positions] > earliest[run_ids]
            records = np.hstack([records, encode_symbols(earliest, position_width)])
            yield partitioner.bundles(block, kind, records)[0]
        yield partitioner.note(
            block, _positions_to_intervals(global_positions[is_duplicate])
        )

    def find_duplicates(bundles: pa.Table) -> pa.Table:
        records_by_kind = _unpack_records_by_kind(
            bundles, order, order.record_width + position_width
        )
        ranks = np.concatenate(compute_merged_ranks(order, records_by_kind))
        positions = decode_symbols(
            np.vstack(records_by_kind)[:, order.record_width :]
        ).view(np.int64)
        duplicates = positions[
            positions > _min_position_per_run(positions, ranks, len(ranks))[ranks]
        ]
        intervals = np.concatenate(
            [
                _positions_to_intervals(duplicates),
                unpack_records(_select_cells(bundles, _METADATA_KIND), _INTERVAL_DTYPE),
            ]
        )
        intervals = intervals.take(np.argsort(intervals["start"]))
        return pa.table(
            [*pack_records(intervals["start"] // _POSITIONS_PER_GROUP, intervals)],
            ["group", "cells"],
        )

    def merge_intervals(bundles: pa.Table) -> pa.Table:
        intervals = unpack_records(bundles["cells"], _INTERVAL_DTYPE)
        return pa.table(
            [*merge_ranges(intervals["start"], intervals["end"])], ["start", "end"]
        )

    partitioned = blocks.map(partition_records, _BUNDLE_SCHEMA)
    intervals = partitioned.groupBy("range").applyInArrow(
        find_duplicates, "group long, cells binary"
    )
    return intervals.groupBy("group").applyInArrow(
        merge_intervals, "start long, end long"
    )


def rank_suffixes(blocks: BlockTable, depth: int, scratch: Scratch) -> BlockTable:
    """Rank each suffix by its first ``depth`` symbols. Shorter suffixes get rank 0.

    The input table is discarded if ``scratch`` wrote it.
    """
    blocks, order = _prepare_suffix_order(blocks, depth, scratch)
    ranks = _sort_and_rank(blocks, order, scratch)
    scratch.discard(blocks.table)
    return ranks


def _prepare_suffix_order(
    blocks: BlockTable, depth: int, scratch: Scratch
) -> tuple[BlockTable, SuffixOrder]:
    """Choose a suffix order with compact records, and add any ranks it needs to the blocks."""
    width = blocks.widths["symbols"]
    if depth * width <= MAX_SPELLED_BYTES or MergeOrder.sample_depth(depth) < 1:
        return blocks, PrefixOrder(width, depth)
    triple_ranks = _rank_triples(blocks, scratch)
    ranks = rank_suffixes(triple_ranks, MergeOrder.sample_depth(depth), scratch)
    joined = blocks.table.join(
        ranks.table.toDF("block", "ranks").hint("merge"), "block"
    )
    joined = scratch.write(joined, "ranked-blocks")
    scratch.discard(blocks.table, ranks.table)
    widths = {"symbols": width, "ranks": ranks.widths["symbols"]}
    return BlockTable(joined, widths, blocks.length), MergeOrder(
        *widths.values(), depth
    )


def _rank_triples(blocks: BlockTable, scratch: Scratch) -> BlockTable:
    """Return the rank string of the sampled triples. A three-byte triple serves as its own rank."""
    order = PrefixOrder(blocks.widths["symbols"], 3, sampled=True)
    if order.width > 1:
        ranks = _sort_and_rank(blocks, order, scratch)
        return BlockTable(ranks.table, ranks.widths, blocks.length * 2 / 3)

    def pack_triples(
        row: pa.RecordBatch, strings: list[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        length, (indices,) = order.places(strings[0])
        triples = np.zeros(length, "S3")
        triples[indices] = to_sort_keys(order.records(strings, indices, 0))
        yield pa.record_batch({"block": row["block"], "symbols": [triples.tobytes()]})

    ranks = scratch.write(
        blocks.map(pack_triples, "block long, symbols binary"), "names"
    )
    return BlockTable(ranks, {"symbols": 3}, blocks.length * 2 / 3)


def _sort_and_rank(
    blocks: BlockTable, order: SuffixOrder, scratch: Scratch
) -> BlockTable:
    """Sort the records of all blocks and return each block's string of ranks."""
    partitioner = _RangePartitioner.sampled(blocks, order)

    def partition_records(
        row: pa.RecordBatch, strings: list[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        block = row["block"][0].as_py()
        length, indices_by_kind = order.places(strings[0])
        rank_indices = np.zeros(length, np.uint32)
        n_emitted = 0
        for kind, indices in enumerate(indices_by_kind):
            records, run_ids = deduplicate_records(
                order.records(strings, indices, kind)
            )
            bundles, output_indices = partitioner.bundles(block, kind, records)
            rank_indices[indices] = (output_indices + n_emitted + 1)[run_ids]
            n_emitted += len(records)
            yield bundles
        yield partitioner.note(block, rank_indices)

    def rank_partition(bundles: pa.Table) -> pa.Table:
        headers = bundles.drop_columns("cells").append_column(
            "n", pc.binary_length(bundles["cells"])
        )
        headers = headers.filter(pc.not_equal(headers["kind"], _METADATA_KIND)).sort_by(
            "kind"
        )
        ranks = compute_merged_ranks(
            order, _unpack_records_by_kind(bundles, order, order.record_width)
        )
        bundle_ids = np.repeat(
            np.arange(len(headers)), headers["n"].to_numpy() // order.record_width
        )
        _, packed_ranks = pack_records(
            bundle_ids, np.concatenate(ranks).astype(np.uint32)
        )
        ranked = (
            headers.drop_columns("n")
            .append_column("cells", packed_ranks)
            .cast(bundles.schema)
        )
        ranked = pa.concat_tables(
            [ranked, bundles.filter(pc.equal(bundles["kind"], _METADATA_KIND))]
        )
        return ranked.append_column("size", [np.full(len(ranked), len(bundle_ids))])

    partitioned = blocks.map(partition_records, _BUNDLE_SCHEMA)
    local_ranks = partitioned.groupBy("range").applyInArrow(
        rank_partition, f"{_BUNDLE_SCHEMA}, size long"
    )
    local_ranks = scratch.write(local_ranks, "ranks")
    stride = local_ranks.agg(F.max("size")).first()[0] or 0
    width = _byte_width(partitioner.count * stride)

    def assemble_block(bundles: pa.Table) -> pa.Table:
        ranked = bundles.filter(pc.not_equal(bundles["kind"], _METADATA_KIND))
        ranked = ranked.sort_by([("kind", "ascending"), ("range", "ascending")])
        ranks, bounds = get_bytes_and_offsets(ranked["cells"])
        rank_offsets = np.repeat(
            ranked["range"].to_numpy() * stride + 1, np.diff(bounds) // 4
        )
        global_ranks = encode_symbols(
            np.append(0, rank_offsets + ranks.view(np.uint32)), width
        )
        symbols = read(
            global_ranks,
            unpack_records(_select_cells(bundles, _METADATA_KIND), np.uint32),
        )
        return pa.table({"block": bundles["block"][:1], "symbols": [symbols.tobytes()]})

    rank_strings = local_ranks.groupBy("block").applyInArrow(
        assemble_block, "block long, symbols binary"
    )
    rank_strings = scratch.write(rank_strings, "names")
    scratch.discard(local_ranks)
    return BlockTable(rank_strings, {"symbols": width}, blocks.length)


@dataclass(frozen=True)
class _RangePartitioner:
    """Partitions suffix records into task-sized ranges, using records of kind 0 as bounds."""

    order: SuffixOrder
    count: int
    bounds: Broadcast

    @classmethod
    def sampled(cls, blocks: BlockTable, order: SuffixOrder) -> _RangePartitioner:
        """Choose partition bounds from a sample. They affect load balance, never the results."""
        target_partitions = max(1, ceil(blocks.length / RECORDS_PER_RANGE))
        sample_size = min(MAX_SAMPLED_RECORDS, target_partitions * _SAMPLES_PER_RANGE)
        fraction = min(1.0, order.n_kinds * sample_size / max(blocks.length, 1))

        def sample_records(
            row: pa.RecordBatch, strings: list[np.ndarray]
        ) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng(row["block"][0].as_py())
            indices = order.places(strings[0])[1][0]
            sampled_indices = rng.choice(indices, rng.binomial(len(indices), fraction))
            yield pa.record_batch(
                {"cells": [order.records(strings, sampled_indices, 0).tobytes()]}
            )

        bounds = np.zeros((0, order.record_width), np.uint8)
        if target_partitions > 1:
            sample = get_bytes_and_offsets(
                blocks.map(sample_records, "cells binary").toArrow()["cells"]
            )[0]
            sample = sample.reshape(-1, order.record_width)
            _, unique_indices = np.unique(
                to_sort_keys(order.keys(sample, 0, 0)), return_index=True
            )
            step = max(1, len(unique_indices) // target_partitions)
            bounds = sample[unique_indices[step::step]]
        return cls(
            order,
            len(bounds) + 1,
            blocks.table.sparkSession.sparkContext.broadcast(bounds),
        )

    def bundles(
        self, block: int, kind: int, records: np.ndarray
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Pack a block's records of one kind by partition, and return each one's output index."""
        bounds = to_sort_keys(self.order.keys(self.bounds.value, 0, kind))
        partition_ids = np.searchsorted(
            bounds, to_sort_keys(self.order.keys(records, kind, 0))
        )
        sort_indices = np.argsort(
            partition_ids.astype(np.min_scalar_type(self.count)), kind="stable"
        )
        output_indices = np.empty_like(sort_indices)
        output_indices[sort_indices] = np.arange(len(sort_indices))
        return (
            _to_record_batch(
                block,
                kind,
                *pack_records(partition_ids[sort_indices], read(records, sort_indices)),
            ),
            output_indices,
        )

    def note(self, block: int, values: np.ndarray) -> pa.RecordBatch:
        """Build a block's metadata row, passed to the next stage via an arbitrary partition."""
        return _to_record_batch(
            block,
            _METADATA_KIND,
            [hash((block,)) % self.count],
            pa.array([values.tobytes()]),
        )


def _to_record_batch(
    block: int, kind: int, partition_ids: np.ndarray, cells: pa.Array
) -> pa.RecordBatch:
    blocks = np.full(len(cells), block)
    kinds = np.full(len(cells), kind)
    return pa.record_batch(
        {"block": blocks, "kind": kinds, "range": partition_ids, "cells": cells}
    )


def _select_cells(bundles: pa.Table, kind: int) -> pa.ChunkedArray:
    return bundles["cells"].filter(pc.equal(bundles["kind"], kind))


def _unpack_records_by_kind(
    bundles: pa.Table, order: SuffixOrder, width: int
) -> list[np.ndarray]:
    kinds = range(order.n_kinds)
    return [
        unpack_records(_select_cells(bundles, kind), np.uint8).reshape(-1, width)
        for kind in kinds
    ]


def _min_position_per_run(
    places: np.ndarray, run_ids: np.ndarray, n_runs: int
) -> np.ndarray:
    min_positions = np.full(n_runs, np.iinfo(np.int64).max)
    np.minimum.at(min_positions, run_ids, places)
    return min_positions


def _positions_to_intervals(places: np.ndarray) -> np.ndarray:
    return (
        np.column_stack(merge_ranges(places, places + 1)).view(_INTERVAL_DTYPE).ravel()
    )


def _byte_width(max_value: int) -> int:
    return max(1, ceil(max_value.bit_length() / 8))
