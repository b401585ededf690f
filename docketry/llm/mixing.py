"""Mix sources to target weights by systematic sampling, using only built-in functions.

Within each source, the cumulative sum of expected copies assigns every document an interval. The
intervals are shifted by a single random offset, and a document is sampled once for each integer in
its interval. Its number of copies is therefore always the floor or ceiling of the expected value.

Documents are sorted by size so that adjacent rounding errors cancel out. As a result, a source's
sampled word count differs from its target by less than the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from docketry.llm.corpus import document_key, look_up, from_sortable_id, word_count
from docketry.llm.prefix_sums import (
    in_places,
    compute_global_running_totals,
    with_running_totals,
)
from docketry.llm.scratch import Scratch
from docketry.operators.rows import repeat_rows
from docketry.workspace import materialize

# Expected copies are summed in fixed point, so the result is exact regardless of summation order.
_FIXED_POINT_SCALE = 10**12


def round_robin_weights(*weights: float) -> Column:
    """Assign weights to sources round-robin, in code point order with the null source last."""
    weight_index = ((col("source_no") - 1) % len(weights)).cast("int")
    return get(lit(list(map(float, weights))), weight_index)


def weights_by_source(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Column:
    """Look up each source's weight by name, defaulting to ``others``."""
    cases = (
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    )
    return coalesce(*cases, lit(float(others)))


def plan_mix(
    documents: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` to sample for each ``doc_id, text, source`` row.

    A row's ``size`` is its word count, split on ASCII whitespace. A budget of ``share`` times the
    total size is allocated to sources in proportion to ``weight``. Each ``target`` is capped at
    ``max_copies`` times its ``source_size``, and any shortfall is redistributed among the other
    sources in the same way. ``taken`` is size times copies. The plan is deterministic for the same
    rows and ``seed``, regardless of partitioning.

    Null and empty texts have size 0, and long texts are counted without truncation. A null source
    forms its own group. Ties on size are broken by a hash of id and text. Duplicate rows are
    counted and sampled separately, other columns are ignored, and empty input gives an empty plan.
    No text is shuffled.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    with Scratch(documents.sparkSession) as scratch:
        doc_sizes = documents.select(
            document_key().alias("doc"),
            struct("source").alias("origin"),
            word_count("text").alias("size"),
            monotonically_increasing_id().alias("row"),
        )
        doc_sizes = scratch.write(doc_sizes, "sizes")
        sources = scratch.write(
            _compute_source_targets(doc_sizes, weight, share, max_copies, scratch),
            "targets",
        )
        name_bytes = zeroifnull(octet_length("origin.source"))
        rows = look_up(doc_sizes, sources, ["origin"], payload_bytes=name_bytes)
        sorted_df = in_places(
            rows, "source_no", "size", xxhash64("doc", lit(seed)), "row"
        )

        sampling_rate = zeroifnull(try_divide("target", "source_size"))
        expected = (sampling_rate * _FIXED_POINT_SCALE).cast("decimal(22, 0)")
        sorted_df = scratch.write(sorted_df.drop("row"), "lined-up")
        cumulative_df = with_running_totals(
            sorted_df, col("source_no"), scratch, reach=expected
        )
        offset = pmod(xxhash64("origin", lit(seed)), lit(_FIXED_POINT_SCALE))
        copies = expr(
            f"reach DIV {_FIXED_POINT_SCALE} - (reach - expected) DIV {_FIXED_POINT_SCALE}"
        )
        plan = cumulative_df.withColumns(
            {"reach": col("reach") + offset, "expected": expected}
        ).select(
            from_sortable_id("doc.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            copies.alias("copies"),
            "origin.source",
            "doc",
        )
        return materialize(plan, "mix-plan")


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row, unchanged, the number of times given by its ``plan_mix`` plan.

    Rows with the same id, text and source are deduplicated, and their copies are summed.
    """
    key_col, copies_col, count_col = (f"_{uuid4().hex}" for _ in range(3))
    sampled = plan.groupBy(
        struct("doc", xxhash64("source").alias("source")).alias(key_col)
    )
    sampled = sampled.agg(
        F.sum("copies").alias(copies_col), count("*").alias(count_col)
    )
    sampled = materialize(sampled.filter(col(copies_col) > 0), "drawn")
    join_key = struct(document_key().alias("doc"), xxhash64("source").alias("source"))
    rows = look_up(documents.withColumn(key_col, join_key), sampled, [key_col])
    is_duplicate = col(count_col) > 1
    if not sampled.filter(is_duplicate).isEmpty():
        rows = rows.filter(~is_duplicate).union(
            rows.filter(is_duplicate).dropDuplicates([key_col])
        )
    return repeat_rows(rows, copies_col).drop(key_col, count_col)


def _compute_source_targets(
    doc_sizes: DataFrame,
    weight: Column,
    share: float,
    max_copies: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each source's number, size and target. Scales to any number of sources.

    Uses water-filling: each target is a common level times the source's weight, capped at its
    capacity. With sources sorted by when they reach capacity, each gives a candidate level that
    assumes only the preceding sources are capped. The final level is the maximum candidate.
    """
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    code_point_order = [col("origin.source").cast("binary").asc_nulls_last()]
    numbered = compute_global_running_totals(
        sources, code_point_order, scratch, source_no=lit(1)
    )
    named = numbered.withColumn("source", col("origin.source"))
    weighted = scratch.write(
        named.withColumn("weight", weight.cast("decimal(22, 9)")), "sources"
    )
    total_words, total_weight, min_weight = weighted.selectExpr(
        "sum(source_size)", "sum(weight)", "min(weight)"
    ).first()
    if (min_weight or 0) < 0:
        raise ValueError("weights must not be negative")

    level = 0.0
    size = col("source_size")
    source_weight = col("weight")
    if total_weight:
        order = [size / source_weight.cast("double"), "source_no"]
        cumulative_df = compute_global_running_totals(
            weighted.filter(source_weight > 0),
            order,
            scratch,
            words=size,
            used=source_weight,
        )
        remaining_words = share * total_words - max_copies * (col("words") - size)
        remaining_weight = (lit(total_weight) - col("used") + source_weight).cast(
            "double"
        )
        (level,) = cumulative_df.agg(F.max(remaining_words / remaining_weight)).first()
    target = least(size * float(max_copies), source_weight.cast("double") * level)
    return weighted.select("origin", "source_no", "source_size", target.alias("target"))
