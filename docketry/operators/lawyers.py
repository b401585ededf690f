"""Match lawyers to the parties they represent.

A lawyer record identifies its client only by name, so its side is found by joining to the parties
on case code and exact name. The name match is null-safe, and struck-out lawyers are included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, isnull, struct, when

from docketry.functions.lists import collect_in_order, distinct_list_text
from docketry.functions.text import any_flag
from docketry.operators.parties import is_on_side, filter_parties_by_side
from docketry.operators.rows import (
    ROW_ORDER,
    first_per_key,
    repeat_rows,
    with_row_order,
)
from docketry.operators.skew import HotKeys
from docketry.rules import AGENT, DEFENDANT, PARTY_SIDES, PLAINTIFF

REPRESENTATION_FLAGS = ("landlord_has_lawyer", "tenant_has_lawyer", "agent")

_CLIENT_SIDES = {"tenant": DEFENDANT, "landlord": PLAINTIFF}


def _client_join_key(name_col: str) -> Column:
    """Build the join key for lawyers and parties. Using a struct makes the join null-safe."""
    return struct("case_code", col(name_col).alias("name")).alias("client")


def attach_party_side(lawyers: DataFrame, parties: DataFrame) -> DataFrame:
    """Return one row per lawyer record and matching party, with that party's ``party_side``.

    Unmatched records are kept with a null side. Duplicate parties are counted before the join and
    expanded after it, so they cause no fan-out in the join itself. Names that are hot keys in
    either table are spread across tasks, as is their expansion.
    """
    keyed_lawyers = lawyers.select("*", _client_join_key("party_name"))
    side_counts = parties.groupBy(_client_join_key("name"), "party_side").agg(
        count("*").alias("n_parties")
    )
    hot_keys = HotKeys.find(
        parties.select(_client_join_key("name")).union(keyed_lawyers.select("client")),
        "client",
    )
    joined_df = hot_keys.join(keyed_lawyers, side_counts, "left")
    return repeat_rows(joined_df.drop("client").fillna(1, "n_parties"), "n_parties")


def build_lawyer_lists(lawyers: DataFrame, parties: DataFrame) -> DataFrame:
    """List the distinct represented parties and distinct lawyers on each side of each case.

    Lists are sorted by party order, then lawyer order. Both tables are deduplicated to first
    occurrences before the join. Entries of hot cases are also deduplicated before collection, so
    those cases collect only the values they output. Clients with very many lawyers are spread
    across the join's tasks to avoid skew.
    """
    hot_cases = HotKeys.find(lawyers, "case_code")
    clients = (
        with_row_order(filter_parties_by_side(parties, *_CLIENT_SIDES.values()))
        .groupBy(_client_join_key("name"))
        .agg(
            *(
                F.min(when(is_on_side(side), col(ROW_ORDER))).alias(role)
                for role, side in _CLIENT_SIDES.items()
            )
        )
    )
    distinct_lawyers = (
        with_row_order(lawyers.dropna(subset="case_code"))
        .groupBy(_client_join_key("party_name"), col("name").alias("lawyer"))
        .agg(F.min(ROW_ORDER).alias("lawyer_order"))
    )
    list_specs = {
        f"{role}_{suffix}": (role, value)
        for role in _CLIENT_SIDES
        for suffix, value in (("parties", "client.name"), ("lawyer", "lawyer"))
    }
    stack_args = ", ".join(
        f"'{name}', {role}, {value}" for name, (role, value) in list_specs.items()
    )
    entries = (
        _find_hot_clients(lawyers, hot_cases)
        .join(distinct_lawyers, clients)
        .selectExpr(
            "client.case_code",
            "lawyer_order",
            f"stack({len(list_specs)}, {stack_args}) AS (list, party_order, value)",
        )
        .dropna(subset="party_order")
    )
    order_by = ["party_order", "lawyer_order"]
    if hot_cases.hashes:
        deduped_df = first_per_key(
            entries.filter(hot_cases.holds()), ["case_code", "list", "value"], *order_by
        )
        entries = entries.filter(~hot_cases.holds()).union(deduped_df)
    list_cols = (
        distinct_list_text(
            expr(f"filter(entries, e -> e.list = '{name}').value")
        ).alias(name)
        for name in list_specs
    )
    sorted_entries = collect_in_order(order_by, "list", "value").alias("entries")
    return (
        entries.groupBy("case_code").agg(sorted_entries).select("case_code", *list_cols)
    )


def _find_hot_clients(lawyers: DataFrame, hot_cases: HotKeys) -> HotKeys:
    """Find clients with very many lawyer records.

    These can occur only in hot cases, so the scan is skipped when there are none.
    """
    if not hot_cases.hashes:
        return HotKeys(("client",), {})
    return HotKeys.find(
        lawyers.filter(hot_cases.holds()).select(_client_join_key("party_name")),
        "client",
    )


def with_representation(
    cases: DataFrame, lawyers: DataFrame, parties: DataFrame
) -> DataFrame:
    """Add the flags ``landlord_has_lawyer``, ``tenant_has_lawyer`` and ``agent``.

    The values match the flat file's, but are computed in two aggregations without building lists.
    """
    name_records = (
        filter_parties_by_side(parties, *PARTY_SIDES)
        .select("case_code", "name", "party_side")
        .unionByName(
            lawyers.select("case_code", col("party_name").alias("name")),
            allowMissingColumns=True,
        )
    )
    name_flags = name_records.groupBy("case_code", "name").agg(
        bool_or(isnull("party_side")).alias("has_lawyer"),
        bool_or(is_on_side(PLAINTIFF)).alias("is_landlord"),
        bool_or(is_on_side(DEFENDANT)).alias("is_tenant"),
        bool_or(is_on_side(AGENT)).alias("is_agent"),
    )
    case_flags = name_flags.groupBy("case_code").agg(
        any_flag(col("is_landlord") & col("has_lawyer")).alias("landlord_has_lawyer"),
        any_flag(col("is_tenant") & col("has_lawyer")).alias("tenant_has_lawyer"),
        any_flag(col("is_agent")).alias("agent"),
    )
    return cases.join(case_flags, "case_code", "left").fillna(
        0, list(REPRESENTATION_FLAGS)
    )
