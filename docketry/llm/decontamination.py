"""Detect documents that contain benchmark text, allowing for a few word substitutions.

A spaced seed hashes the words selected by a fixed mask and skips the rest. Benchmark and corpus
seeds are joined, and each hit is verified by comparing the surrounding words.

Templated benchmark items share seeds, and comparing each hit with all of them would be quadratic.
For these hot seeds, the windows on both sides are instead joined on fine seeds, which skip exactly
as many words as may differ. A shared fine seed implies an overlap, so the items are pre-aggregated
to one row per fine seed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_set,
    count,
    explode,
    expr,
    forall,
    get,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    posexplode,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zip_with,
)

from docketry.llm.arrays import (
    hash_words,
    splitmix64,
    hash_multipliers,
    with_memory_release,
    iter_slices,
)
from docketry.llm.corpus import (
    broadcast_if_fits,
    select_keyed_texts,
    let,
    look_up,
    spread_join,
    join_document_results,
    anti_join_documents,
)
from docketry.llm.scratch import Scratch
from docketry.workspace import materialize

# A seed is hot if it occurs in more than this many distinct contexts in the benchmark.
CROWD = 16

# Cap the Bloom filter of benchmark seeds at 2 ** 28 bits (32 MB).
MAX_FILTER_BITS = 1 << 28
_BLOOM_BITS_PER_SEED = 128
_PROBE_SHIFTS = (36, 18, 0)
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def _get_hashed_positions(mask: str) -> list[int]:
    return [position for position, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria, and the seed masks guaranteed to find every overlap that meets them.

    A document overlaps an item if ``window`` consecutive words of each differ in at most
    ``substitutions`` positions. A shorter item must match in full: with at most
    ``short_substitutions`` if it has at least ``short_window`` words, and exactly otherwise. All
    items are searched unless ``min_words`` is raised. In a mask, ``#`` marks a hashed word.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("###-#-##", "##-#--###")
    short_window: int = 8
    short_substitutions: int = 1
    short_masks: tuple[str, ...] = ("###-##", "##-###")
    min_words: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.window:
            raise ValueError("min_words must lie from 1 to the window")
        for size in self.sizes:
            shifted_masks = [
                {shift + position for position in _get_hashed_positions(mask)}
                for mask in self.masks_for(size)
                for shift in range(size - len(mask) + 1)
            ]
            for mismatches in self.changes_in(size):
                if not any(
                    positions.isdisjoint(mismatches) for positions in shifted_masks
                ):
                    raise ValueError(
                        f"the masks would miss {size} words changed at {mismatches}"
                    )

    @property
    def sizes(self) -> range:
        """The possible overlap lengths, in words."""
        return range(self.min_words, self.window + 1)

    def allowed(self, size: int) -> int:
        """Return the number of substitutions allowed in an overlap of ``size`` words."""
        if size == self.window:
            return self.substitutions
        return self.short_substitutions if size >= self.short_window else 0

    def masks_for(self, size: int) -> tuple[str, ...]:
        """Return the masks that find every overlap of ``size`` words."""
        if not self.allowed(size):
            return ("#" * size,)
        return self.masks if size == self.window else self.short_masks

    def changes_in(self, size: int) -> list[tuple[int, ...]]:
        """Return every maximal set of positions at which an overlap of ``size`` words may differ."""
        return list(combinations(range(size), self.allowed(size)))

    @property
    def lead(self) -> int:
        """The maximum offset, in words, of a seed from the start of an overlap containing it."""
        return max(
            size - len(mask) for size in self.sizes for mask in self.masks_for(size)
        )


DEFAULT_RULE = OverlapRule()


def flag_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Add a ``contaminated`` flag and the four detail columns from ``find_overlaps``.

    The detail columns are null for clean documents. Existing columns with these names are replaced.
    """
    overlaps_df = broadcast_if_fits(find_overlaps(documents_df, benchmark_df, rule))

    def build_columns(overlap: Column) -> dict[str, Column]:
        details = {name: overlap[name] for name in overlaps_df.columns if name != "doc"}
        return {"contaminated": overlap.isNotNull(), **details}

    return join_document_results(documents_df, overlaps_df, build_columns)


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows that overlap any benchmark item, leaving the rest unchanged."""
    return anti_join_documents(
        documents_df, find_overlaps(documents_df, benchmark_df, rule)
    )


def find_overlaps(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return each ``doc`` that overlaps a benchmark ``text``, with the lowest matching ``item_id``.

    ``first_word`` and ``last_word`` are zero-based and span all of the document's overlaps.
    ``overlap_words`` is the length of the longest overlap, capped at the window size, and can be
    used to filter out short matches. Words are runs of letters and digits, or single Chinese and
    Japanese characters, compared regardless of case and Unicode form. Long texts are not truncated.
    Null texts, empty texts and empty DataFrames on either side produce no overlaps. Duplicate rows
    do not affect the result.

    The benchmark can be any size: only a bounded Bloom filter of its seeds is broadcast, which
    prunes nearly all corpus seeds before the join. Each hit joins at most ``CROWD`` benchmark rows.
    """
    with Scratch(documents_df.sparkSession) as scratch:
        benchmark_seeds_df = scratch.write(
            _build_benchmark_seeds(benchmark_df, rule), "test-seeds"
        )
        sizes = [
            size for (size,) in benchmark_seeds_df.select("size").distinct().collect()
        ]
        bloom = _build_bloom_filter(benchmark_seeds_df)
        hits_df = scratch.write(
            _generate_seeds(select_keyed_texts(documents_df), rule, sizes, bloom),
            "seed-hits",
        )
        bloom.unpersist()

        seed_stats_df = benchmark_seeds_df.groupBy("seed").agg(
            count("*").alias("n"), collect_set("size").alias("sizes")
        )
        hot_seeds_df = scratch.write(
            seed_stats_df.filter(col("n") > CROWD), "crowded-seeds"
        )
        regular_seeds_df = look_up(
            benchmark_seeds_df, hot_seeds_df, ["seed"], "left_anti"
        )
        candidates_df = spread_join(hits_df, regular_seeds_df.hint("merge"), ["seed"])
        matches_df = candidates_df.select(
            "doc",
            "item_id",
            "size",
            explode(_overlap_start_positions(rule)).alias("start"),
        )
        if not hot_seeds_df.isEmpty():
            matches_df = matches_df.unionByName(
                _find_hot_seed_overlaps(
                    hits_df, benchmark_seeds_df, hot_seeds_df, rule, scratch
                )
            )
        overlaps_df = matches_df.groupBy("doc").agg(
            F.min("item_id").alias("item_id"),
            F.min("start").alias("first_word"),
            F.max(col("start") + col("size") - 1).alias("last_word"),
            F.max("size").alias("overlap_words"),
        )
        return materialize(overlaps_df, "overlaps")


def _build_benchmark_seeds(benchmark_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return benchmark seeds with their ``expected`` context words, deduplicated across items.

    ``size`` is the length in words of an overlap with the item.
    """
    size = least("n_words", lit(rule.window)).cast("int").alias("size")
    return (
        _generate_seeds(benchmark_df.select("item_id", "text"), rule, rule.sizes)
        .groupBy("seed", col("around").alias("expected"), size)
        .agg(F.min("item_id").alias("item_id"))
    )


def _find_hot_seed_overlaps(
    hits_df: DataFrame,
    benchmark_seeds_df: DataFrame,
    hot_seeds_df: DataFrame,
    rule: OverlapRule,
    scratch: Scratch,
) -> DataFrame:
    """Find the overlaps around hot seeds, looking up each distinct corpus window only once."""

    def explode_windows(seeds_df: DataFrame, context_column: str) -> DataFrame:
        slices = (
            F.slice(context_column, shift + 1, "size") for shift in range(rule.lead + 1)
        )
        windows_df = seeds_df.select(
            "*", posexplode(array(*slices)).alias("shift", "words")
        )
        return windows_df.filter(forall("words", isnotnull)).withColumn(
            "window", xxhash64("words")
        )

    benchmark_windows_df = explode_windows(
        look_up(benchmark_seeds_df, hot_seeds_df, ["seed"], "left_semi"), "expected"
    )
    benchmark_windows_df = benchmark_windows_df.groupBy("words").agg(
        F.min("item_id").alias("item_id")
    )
    fine_seeds = _generate_fine_seeds(
        benchmark_windows_df.select("item_id", "words"), rule
    ).groupBy("seed")
    fine_seeds = scratch.write(
        fine_seeds.agg(F.min("item_id").alias("item_id")), "fine-seeds"
    )

    hot_hits_df = look_up(hits_df, hot_seeds_df, ["seed"]).withColumn(
        "size", explode("sizes")
    )
    corpus_windows_df = explode_windows(hot_hits_df, "around")
    start = (col("word") + col("shift") - rule.lead).alias("start")
    probes_df = _generate_fine_seeds(
        corpus_windows_df.select("window", "words").distinct(),
        rule,
        _build_bloom_filter(fine_seeds),
    )
    matched_windows = look_up(
        scratch.write(probes_df, "fine-hits"), fine_seeds, ["seed"]
    ).groupBy("window")
    matched_windows = scratch.write(
        matched_windows.agg(F.min("item_id").alias("item_id")), "matched-windows"
    )
    positions_df = scratch.write(
        corpus_windows_df.select("doc", "window", "size", start), "crowded-windows"
    )
    return look_up(positions_df, matched_windows, ["window"]).drop("window")


def _generate_fine_seeds(
    windows_df: DataFrame, rule: OverlapRule, bloom: Broadcast | None = None
) -> DataFrame:
    """Emit a ``seed`` per allowed mismatch pattern of ``words``, keyed by the first input column."""
    key_field, weights = windows_df.schema[0], {}
    for size in rule.sizes:
        is_hashed = [
            [position not in gaps for gaps in rule.changes_in(size)]
            for position in range(size)
        ]
        weights[size] = _compute_mask_weights("#" * size)[:, None] * np.array(
            is_hashed, np.uint64
        )

    def generate_partition_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["words"].value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                size_batch = batch.filter(sizes == size)
                word_hashes = (
                    size_batch["words"]
                    .flatten()
                    .to_numpy()
                    .view(np.uint64)
                    .reshape(-1, size)
                )
                seeds = (word_hashes @ weights[size]).ravel()
                seed_indices = (
                    _probe_bloom_filter(seeds, bloom.value)
                    if bloom
                    else np.arange(len(seeds))
                )
                keys = size_batch[key_field.name].take(
                    seed_indices // weights[size].shape[1]
                )
                yield pa.record_batch(
                    {key_field.name: keys, "seed": seeds[seed_indices].view(np.int64)}
                )

    schema = f"{key_field.name} {key_field.dataType.simpleString()}, seed long"
    return windows_df.mapInArrow(with_memory_release(generate_partition_seeds), schema)


def _compute_mask_weights(mask: str) -> np.ndarray:
    """Return per-position hash weights that are unique to this mask."""
    return splitmix64(hash_multipliers(len(mask)) + crc32(mask.encode())) | 1


def _generate_seeds(
    texts_df: DataFrame,
    rule: OverlapRule,
    sizes: Sequence[int],
    bloom: Broadcast | None = None,
) -> DataFrame:
    """Emit each ``seed`` with its ``word`` offset and context, keyed by the first input column.

    ``around`` holds the hashes of the context words, with nulls beyond either end of the text, and
    ``n_words`` is the text length. Seeds use the masks for the given overlap sizes. Without a Bloom
    filter, the texts are treated as benchmark items and each uses only the masks for its own size.
    """
    key_field = texts_df.schema[0]
    window = rule.window
    sizes_by_mask = defaultdict(list)
    for size in sizes:
        for mask in rule.masks_for(size):
            sizes_by_mask[mask].append(size)
    mask_specs = [
        (mask, _get_hashed_positions(mask), _compute_mask_weights(mask))
        for mask in sizes_by_mask
    ]
    context_offsets = np.arange(-rule.lead, window)

    def generate_batch_seeds(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        word_hashes, row_offsets = hash_words(
            _normalise_texts(batch["text"]), _SEPARATORS
        )
        padded = np.concatenate([word_hashes, np.zeros(window, np.uint64)])
        for mask, positions, weights in mask_specs:
            seeds = sum(
                padded[position : position + len(word_hashes)] * weights[position]
                for position in positions
            )
            seed_indices = (
                _probe_bloom_filter(seeds, bloom.value)
                if bloom
                else np.arange(len(word_hashes))
            )
            row_indices = np.searchsorted(row_offsets, seed_indices, "right") - 1
            is_valid = seed_indices + len(mask) <= row_offsets[row_indices + 1]
            if not bloom:
                is_valid &= np.isin(
                    np.minimum(np.diff(row_offsets), window), sizes_by_mask[mask]
                )[row_indices]
            seed_indices = seed_indices[is_valid]
            row_indices = row_indices[is_valid]
            context_indices = seed_indices[:, None] + context_offsets
            out_of_bounds = (context_indices < row_offsets[row_indices, None]) | (
                context_indices >= row_offsets[row_indices + 1, None]
            )
            context = pa.array(
                padded.view(np.int64)[context_indices].ravel(),
                mask=out_of_bounds.ravel(),
            )
            yield pa.record_batch(
                {
                    key_field.name: batch[key_field.name].take(row_indices),
                    "seed": seeds[seed_indices].view(np.int64),
                    "word": seed_indices - row_offsets[row_indices],
                    "n_words": np.diff(row_offsets)[row_indices],
                    "around": pa.ListArray.from_arrays(
                        np.arange(len(seed_indices) + 1) * len(context_offsets), context
                    ),
                }
            )

    def generate_partition_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield from filter(len, generate_batch_seeds(batch[row_slice]))

    columns = "seed long, word long, n_words long, around array<long>"
    schema = f"{key_field.name} {key_field.dataType.simpleString()}, {columns}"
    return texts_df.withColumn("text", make_valid_utf8("text")).mapInArrow(
        with_memory_release(generate_partition_seeds), schema
    )


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lower-case and normalise texts so that only ASCII characters separate words."""
    if pc.any(pc.match_substring_regex(texts, r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]")).as_py():
        texts = pa.array(
            [text and normalize("NFKC", text) for text in texts.to_pylist()]
        )
        texts = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pN\pM]", " ")
        texts = pc.replace_substring_regex(
            texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
        )
    return pc.utf8_lower(texts)


def _build_bloom_filter(seeds_df: DataFrame) -> Broadcast:
    """Build a Bloom filter of the seeds in Spark, 64 bits per row, and broadcast it as bytes."""
    n_bits = min(MAX_FILTER_BITS, _BLOOM_BITS_PER_SEED << seeds_df.count().bit_length())
    probes = [
        shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    nonzero_blocks = (
        seeds_df.select(explode(array(probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("index"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[nonzero_blocks["index"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return seeds_df.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    indices = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS:
        bit_indices = (seeds >> shift).view(np.int64) & (8 * len(bloom) - 1)
        hit_indices = np.flatnonzero(
            bloom[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
        )
        indices = indices[hit_indices]
        seeds = seeds[hit_indices]
    return indices


def _overlap_start_positions(rule: OverlapRule) -> Column:
    """Return an array column of the word offsets at which the overlaps around a seed hit start."""
    size = col("size")
    min_matches = size - get(
        lit([rule.allowed(n) for n in range(rule.window + 1)]), size
    )

    def find_starts(match_flags: Column) -> Column:
        def get_start_if_match(shift: int) -> Column:
            # The sum is null if the window extends beyond either text.
            n_matches = aggregate(
                F.slice(match_flags, shift + 1, size), lit(0), lambda acc, x: acc + x
            )
            return when(n_matches >= min_matches, col("word") + shift - rule.lead)

        return array_compact(array(*map(get_start_if_match, range(rule.lead + 1))))

    return let(
        zip_with("around", "expected", lambda a, b: (a == b).cast("int")), find_starts
    )
