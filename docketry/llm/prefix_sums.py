"""Skew-resistant running totals per key, computed in parallel even when one key has most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from docketry.llm.corpus import broadcast_if_fits
from docketry.llm.scratch import Scratch

# monotonically_increasing_id() stores the partition id above this many low-order bits.
_ROW_INDEX_BITS = 33


def in_places(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort the rows globally and add a monotonically increasing ``place`` column.

    Range partition boundaries are chosen by sampling, so materialise the result before using it.
    """
    return rows.orderBy(*order).withColumn("place", monotonically_increasing_id())


def with_running_totals(
    sorted_df: DataFrame, key: Column, scratch: Scratch, **amounts: Column
) -> DataFrame:
    """Add an inclusive running total of each amount per key.

    ``sorted_df`` must be a materialised result of ``in_places``, sorted first by ``key``, which
    should be a narrow value. Each range partition is summed independently. Only a partition's first
    key can continue from an earlier partition, so the carry-over is at most one row per partition.
    """
    partition_cols = ["_range", "_key"]
    start = Window.unboundedPreceding
    rows = sorted_df.withColumn("_range", shiftright("place", _ROW_INDEX_BITS))
    rows = rows.withColumns({"_key": key, **amounts})
    prior_window = Window.partitionBy("_key").orderBy("_range").rowsBetween(start, -1)
    prior_sums = struct(
        *(F.sum(F.sum(name)).over(prior_window).alias(name) for name in amounts)
    )
    carry_over = when(count("*").over(prior_window) > 0, prior_sums).alias("_sums")
    carry_over = scratch.write(
        rows.groupBy(partition_cols).agg(carry_over).dropna(), "carried-sums"
    )

    running_window = (
        Window.partitionBy(partition_cols).orderBy("place").rowsBetween(start, 0)
    )
    totals = {
        name: F.sum(name).over(running_window) + zeroifnull(col("_sums")[name])
        for name in amounts
    }
    joined = rows.join(broadcast_if_fits(carry_over), partition_cols, "left")
    return joined.withColumns(totals).drop(*partition_cols, "_sums", "place")


def compute_global_running_totals(
    rows: DataFrame, order: list[Column | str], scratch: Scratch, **amounts: Column
) -> DataFrame:
    """Add running totals over an entire DataFrame of narrow rows, in the given order."""
    sorted_df = scratch.write(in_places(rows, *order), "sorted")
    return with_running_totals(sorted_df, lit(0), scratch, **amounts)
