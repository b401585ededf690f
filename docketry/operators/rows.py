"""Order, number, rank and reshape rows without moving a whole table into a single partition."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    least,
    lit,
    map_from_entries,
    max_by,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    sequence,
    shiftright,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from docketry.functions.text import ColumnOrName
from docketry.workspace import checkpoint

ROW_ORDER = "row_order"

# monotonically_increasing_id() stores a row's index within its partition in the lower 33 bits.
_ROW_INDEX_BITS = 33

MIN_ROWS_PER_RANGE = 50_000


def build_order_key(source: Column, position: Column) -> Column:
    """Build a sort key that orders rows by source, then by position within the source."""
    return struct(
        source.cast("long").alias("source"), position.cast("long").alias("place")
    )


def stored_position(rows: DataFrame) -> Column:
    """Return a row's position in its scrape.

    Overviews have no id, so they all tie and are ordered by case code.
    """
    return col("id") if "id" in rows.columns else lit(0)


def with_row_order(rows: DataFrame) -> DataFrame:
    """Add an explicit ``row_order`` sort key to a case table, unless it already has one.

    Name lists and first hearings depend on the court's listing order, which Spark does not
    preserve. Stored rows are ordered by ``(case_year, id)``; tables that were unioned or carried
    forward keep their existing order.
    """
    if ROW_ORDER in rows.columns:
        return rows
    return rows.withColumn(
        ROW_ORDER, build_order_key(col("case_year"), stored_position(rows))
    )


def with_known(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column and keep the rows where it is not null.

    The explode blocks predicate pushdown. A plain filter would be pushed below the projection and
    evaluate an expensive expression, such as a parsed date or a name key, twice.
    """
    return rows.withColumn(name, explode(array(value))).filter(isnotnull(name))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def count_per_key(dfs: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Count each DataFrame's rows per key, in a column named after its entry in ``dfs``."""
    tagged_df = union_all(
        df.select(*keys, lit(name).alias("_of")) for name, df in dfs.items()
    )
    counts = (count_if(col("_of") == name).alias(name) for name in dfs)
    return tagged_df.groupBy(*keys).agg(*counts)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row per key in sort order. Each task shuffles only one row per key."""
    return _select_one_per_key(
        rows, keys, min_by(_pack_non_key_columns(rows, keys), struct(*order_by))
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the last row per key in sort order. Each task shuffles only one row per key."""
    return _select_one_per_key(
        rows, keys, max_by(_pack_non_key_columns(rows, keys), struct(*order_by))
    )


def _pack_non_key_columns(rows: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in rows.columns if name not in keys))


def _select_one_per_key(
    rows: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    packed_df = rows.groupBy(*keys).agg(agg_expr.alias("_row"))
    return packed_df.select(*keys, "_row.*").select(rows.columns)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], k: int, *order_by: ColumnOrName
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so large groups stay cheap.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= k)


def number_rows(rows: DataFrame, name: str, *order_by: ColumnOrName) -> DataFrame:
    """Sort the rows and prepend a column of consecutive, 1-based row numbers.

    Each sorted partition numbers its own rows, offset by the sizes of the preceding partitions.
    Spark samples to choose the partition bounds, so the checkpoint pins them to ensure that a
    retried task assigns the same numbers.
    """
    sorted_df = checkpoint(
        rows.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_INDEX_BITS).cast("int")
    row_index = col("_place").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [1, *(sizes.get(index, 0) for index in range(max(sizes, default=0)))]
    )
    row_number = get(lit(offsets), partition_id) + row_index
    return sorted_df.select(row_number.alias(name), "*").drop("_place")


def number_by_row_order(rows: DataFrame, name: str) -> DataFrame:
    """Number rows like :func:`number_rows`, for a stored table with a unique ``row_order``.

    Range bounds and sizes are computed from the sort columns alone. The bounds are fixed, so no
    checkpoint is needed, and the other columns are read and shuffled only once, on write.
    """
    max_ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    percentages = lit(np.arange(1, max_ranges + 1) / max_ranges)
    quantiles = percentile_approx("place", percentages, 10 * max_ranges)
    by_source = rows.select(f"{ROW_ORDER}.*").dropna().groupBy("source")
    source_stats = sorted(by_source.agg(count("*"), quantiles).collect())
    target_size = max(
        MIN_ROWS_PER_RANGE, sum(n_rows for _, n_rows, _ in source_stats) / max_ranges
    )
    candidate_bounds = np.array(
        [(source, pos) for source, _, positions in source_stats for pos in positions],
        np.int64,
    )
    range_ids = (
        np.repeat(
            [n_rows / max_ranges for _, n_rows, _ in source_stats], max_ranges
        ).cumsum()
        // target_size
    )
    bounds = candidate_bounds[np.diff(range_ids, prepend=0) > 0]

    bucketed_df, sizes = rows.withColumn("_range", lit(0)), {}
    if len(bounds):
        bucketed_df = rows.withColumn("_range", _find_range_index(bounds))
        sizes = dict(bucketed_df.groupBy("_range").count().collect())
    offsets = np.cumsum([1, *(sizes.get(index, 0) for index in range(len(bounds)))])
    partitioned_df = bucketed_df.repartitionById(len(offsets), "_range")
    partitioned_df = partitioned_df.sortWithinPartitions(
        f"{ROW_ORDER}.source", f"{ROW_ORDER}.place"
    )
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return partitioned_df.select(
        (get(lit(offsets), "_range") + row_index).alias(name), *rows.columns
    )


def _find_range_index(bounds: np.ndarray) -> Column:
    """Find a row's range index by binary search over sorted (source, position) bounds."""
    sources, positions = (lit(np.ascontiguousarray(column)) for column in bounds.T)

    def search_step(low: Column, step: Column) -> Column:
        index = low + step - 1
        exceeds_bound = col(ROW_ORDER) > build_order_key(
            get(sources, index), get(positions, index)
        )
        return when((index < len(bounds)) & exceeds_bound, low + step).otherwise(low)

    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    return aggregate(lit(steps), lit(0), search_step)


def repeat_rows(rows: DataFrame, count_col: str, block: int = 1 << 16) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, which must be at least 1.

    Rows are exploded in blocks to avoid building one array with an element for every copy.
    """
    block_offsets = explode(sequence(lit(0), col(count_col) - 1, lit(block)))
    copies = explode(sequence(lit(1), least(col(count_col) - col("_made"), lit(block))))
    repeated_df = rows.withColumn("_made", block_offsets).withColumn("_copy", copies)
    return repeated_df.drop("_made", "_copy", count_col)


def fill_periods(
    counts: DataFrame, keys: Sequence[str], period_col: str, periods: Column
) -> DataFrame:
    """Return one row per key and element of ``periods``, filling missing counts with 0.

    ``counts`` must have one row per key and period; its other columns are the measures. A row with
    a null period contributes no counts, but its key still appears in the output.
    """
    measures = [name for name in counts.columns if name not in (*keys, period_col)]
    map_entry = when(col(period_col).isNotNull(), struct(period_col, struct(*measures)))
    period_counts = try_element_at("_by_period", col(period_col))
    return (
        counts.groupBy(*keys)
        .agg(map_from_entries(collect_list(map_entry)).alias("_by_period"))
        .withColumn(period_col, explode(periods))
        .select(
            *keys,
            period_col,
            *(zeroifnull(period_counts[name]).alias(name) for name in measures),
        )
    )


def get_pivot_values(df: DataFrame, pivot_col: str) -> list[str]:
    """Return a column's sorted distinct values, raising if they exceed Spark's pivot limit."""
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = [
        value for (value,) in df.select(pivot_col).distinct().take(max_values + 1)
    ]
    if len(values) > max_values:
        raise ValueError(
            f"{pivot_col} has over {max_values} values; raise spark.sql.pivotMaxValues"
        )
    return sorted(values)


def pivot_counts(
    df: DataFrame, keys: Sequence[str], pivot_col: str, pivot_values: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Pivot the counts in ``n`` into one row per key and one column per pivot value.

    Pivot values can be arbitrary text, so the columns get safe generated names. Returns the pivoted
    DataFrame and a mapping from column name to pivot value. Missing counts are null.
    """
    column_mapping = {f"_{index}": value for index, value in enumerate(pivot_values)}
    pivoted_df = df.groupBy(*keys).pivot(pivot_col, list(pivot_values)).sum("n")
    return pivoted_df.toDF(*keys, *column_mapping), column_mapping
