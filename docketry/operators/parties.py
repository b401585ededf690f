"""Filter and aggregate case parties: tenants (defendants), landlords (plaintiffs) and agents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    flatten,
    lit,
    shiftright,
    substring_index,
    when,
)

from docketry.functions.lists import collect_in_order, list_text
from docketry.functions.names import head_of_household, name_key
from docketry.functions.text import NULL_TEXT, ColumnOrName
from docketry.operators.rows import ROW_ORDER, with_known, with_row_order
from docketry.operators.skew import HotKeys
from docketry.rules import AGENT, DEFENDANT, PARTY_SIDES, PLAINTIFF

_NAME_LIST_SIDES = {
    "plaintiff_name": PLAINTIFF,
    "defendant_names": DEFENDANT,
    "agent_name": AGENT,
}


def is_on_side(*sides: str) -> Column:
    """Return whether ``party_side`` exactly matches one of the given sides."""
    return col("party_side").isin(*sides)


def filter_parties_by_side(parties: DataFrame, *sides: str) -> DataFrame:
    """Keep parties on the given sides that have a non-null case code."""
    return parties.filter(col("case_code").isNotNull() & is_on_side(*sides))


def build_party_lists(parties: DataFrame, block_bits: int = 16) -> DataFrame:
    """List each case's party names by side and its distinct defendant addresses, in row order.

    Duplicate and removed parties are included; a side with no parties is null. ``zip`` is the last
    word of the address list and is not validated.

    Each row is treated as a chunk of its case's lists. Hot cases are pre-aggregated in blocks of
    ``2 ** block_bits`` consecutive ids, so the final task only concatenates partial results.
    """
    parties_df = with_row_order(filter_parties_by_side(parties, *PARTY_SIDES))
    display_name = coalesce("name", lit(NULL_TEXT))
    chunks = parties_df.select(
        "case_code",
        ROW_ORDER,
        when(is_on_side(DEFENDANT), array("addr")).otherwise(array()).alias("addrs"),
        *(
            when(is_on_side(side), display_name).alias(column)
            for column, side in _NAME_LIST_SIDES.items()
        ),
    )
    hot_cases = HotKeys.find(parties_df, "case_code")
    if hot_cases.hashes:
        block_keys = (
            f"{ROW_ORDER}.source",
            shiftright(f"{ROW_ORDER}.place", block_bits),
        )
        blocks = _concat_chunks(
            chunks.filter(hot_cases.holds()), "case_code", *block_keys
        )
        chunks = chunks.filter(~hot_cases.holds()).union(blocks)
    return (
        _concat_chunks(chunks, "case_code")
        .withColumn("defendant_addr", list_text("addrs"))
        .select(
            "case_code",
            "plaintiff_name",
            "defendant_names",
            "defendant_addr",
            "agent_name",
        )
        .withColumn("zip", substring_index("defendant_addr", " ", -1))
    )


def _concat_chunks(chunks: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Concatenate each group's chunks in row order into one chunk with the same columns."""
    # Keep the array in its own column so it is sorted once and reused by every list.
    ordered = collect_in_order([ROW_ORDER], "addrs", *_NAME_LIST_SIDES).alias("ordered")
    grouped_df = chunks.groupBy(*keys).agg(F.min(ROW_ORDER).alias(ROW_ORDER), ordered)
    list_cols = {
        column: list_text(array_compact(f"ordered.{column}"))
        for column in _NAME_LIST_SIDES
    }
    merged_df = grouped_df.withColumns(
        {"addrs": array_distinct(flatten("ordered.addrs")), **list_cols}
    )
    return merged_df.select(chunks.columns)


def with_head_of_household(cases: DataFrame) -> DataFrame:
    """Add three columns holding the first defendant's name and the remaining defendants."""
    return cases.withColumns(head_of_household("defendant_names"))


def get_named_tenants(parties: DataFrame) -> DataFrame:
    """Return defendants with names in ``Last, First`` format, adding ``tenant_key``.

    Requiring a comma excludes placeholders such as "All Occupants".
    """
    named_df = filter_parties_by_side(parties, DEFENDANT).filter(
        col("name").contains(",")
    )
    return with_known(named_df, "tenant_key", name_key("name"))


def get_case_tenants(parties: DataFrame) -> DataFrame:
    """Return the distinct (``case_code``, ``tenant_key``) pairs."""
    return get_named_tenants(parties).select("case_code", "tenant_key").distinct()


def get_named_landlords(parties: DataFrame) -> DataFrame:
    """Return plaintiffs with a non-null ``landlord_key``, including those with no case code."""
    return with_known(
        parties.filter(is_on_side(PLAINTIFF)), "landlord_key", name_key("name")
    )


def get_case_landlords(parties: DataFrame) -> DataFrame:
    """Return the distinct (``case_code``, ``landlord_key``) pairs."""
    return (
        get_named_landlords(parties)
        .select("case_code", "landlord_key")
        .dropna()
        .distinct()
    )
