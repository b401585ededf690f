"""Tenant analytics: distinct counts, household groups, addresses and displacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    median,
    struct,
    when,
    year,
)

from docketry.functions.addresses import parse_address, is_ambiguous_address
from docketry.functions.names import name_key
from docketry.operators.graph import group_by_shared_links
from docketry.operators.pairs import CasePairs
from docketry.operators.parties import (
    get_case_landlords,
    get_case_tenants,
    get_named_tenants,
)
from docketry.operators.rows import (
    ROW_ORDER,
    first_per_key,
    number_rows,
    with_known,
    with_row_order,
)
from docketry.operators.skew import HotKeys


def estimate_distinct_tenants(
    cases: DataFrame, parties: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Count cases with a tenant and estimate distinct tenants per location and year.

    Rows with a null location or year are subtotals. They merge HyperLogLog sketches, so a tenant
    sued in several groups is counted once. The standard error is under 1% at the default precision.
    """
    dimensions = ["location", "filing_year"]
    case_dims = cases.select(
        "case_code", "location", year("filed").alias("filing_year")
    ).dropna()
    tenants = get_named_tenants(parties).select("id", "case_code", "tenant_key")
    sketches = (
        HotKeys.find(parties, "case_code")
        .join(tenants, case_dims)
        .groupBy(dimensions)
        .agg(hll_sketch_agg("tenant_key", precision_bits).alias("tenants"))
    )
    cases_with_tenant = case_dims.join(
        tenants.select("case_code").distinct(), "case_code"
    )
    return (
        sketches.join(cases_with_tenant.groupBy(dimensions).count(), dimensions)
        .cube(dimensions)
        .agg(
            F.sum("count").alias("n_cases"),
            hll_sketch_estimate(hll_union_agg("tenants")).alias("n_tenants"),
        )
    )


def build_household_groups(parties: DataFrame) -> DataFrame:
    """Group cases that are connected by a shared tenant with the same address or landlord."""
    tenant_addresses = with_known(
        get_named_tenants(parties), "addr_key", name_key("addr")
    )
    address_links = tenant_addresses.select(
        "case_code", concat("tenant_key", lit(" at "), "addr_key")
    )
    landlord_links = (
        CasePairs(get_case_tenants(parties), get_case_landlords(parties))
        .recurring(all_members=False, all_partners=False)
        .select("case_code", concat("member", lit(" sued by "), "partner"))
    )
    cases = parties.select("case_code").dropna().distinct()
    groups = group_by_shared_links(
        cases, address_links.distinct().union(landlord_links)
    )
    return groups.toDF("case_code", "group_code", "n_cases")


def standard_addresses(parties: DataFrame) -> DataFrame:
    """Parse each non-null party address into components and a standardized line for geocoding.

    ``geocodable`` is true when the address parses unambiguously and has a house number, a street,
    and either a ZIP code or a town and state.
    """
    standard_address_sql = """
        nullif(concat_ws(', ',
            nullif(concat_ws(' ', house_number, street, if(unit LIKE '% %', '', '#') || unit), ''),
            town,
            nullif(concat_ws(' ', state, zip), '')), '') AS standard_address
    """
    address_parts = inline(array(parse_address("addr")))
    return (
        parties.dropna(subset="addr")
        .select("case_year", "id", "case_code", "party_side", "addr", address_parts)
        .selectExpr("*", standard_address_sql)
        .withColumn("geocodable", _is_geocodable())
    )


def build_tenant_stays(outcomes: DataFrame, parties: DataFrame) -> DataFrame:
    """Return one stay per tenant and dated case, with the ``home`` address and an eviction flag.

    ``home`` is the tenant's first address in that case that is geocodable and has a ZIP code.
    """
    key_cols = ["tenant_key", "case_code"]
    tenant_addresses = (
        with_row_order(get_named_tenants(parties).dropna(subset="addr"))
        .select(*key_cols, ROW_ORDER, inline(array(parse_address("addr"))))
        .filter(_is_geocodable() & isnotnull("zip"))
        .select(
            *key_cols,
            ROW_ORDER,
            struct("house_number", "street", "unit", "zip").alias("home"),
        )
    )
    homes = first_per_key(tenant_addresses, key_cols, ROW_ORDER).drop(ROW_ORDER)
    cases = outcomes.selectExpr("case_code", "filed", "judgment_general AS evicted")
    return HotKeys.find(parties, "case_code").join(homes, cases.dropna(subset="filed"))


def compute_displacement_flows(stays: DataFrame) -> DataFrame:
    """Count stays by transition (no later case, same home or moved), with the median gap in days.

    Stays are numbered in one distributed sort and self-joined on consecutive row numbers. This
    spreads a very common name across tasks, whereas a window partitioned by name would be skewed.
    """
    numbered_stays = number_rows(stays, "number", "tenant_key", "filed", "case_code")
    next_stays = numbered_stays.selectExpr(
        "number - 1 AS number", "tenant_key", "home AS next_home", "filed AS next_filed"
    )
    transition = (
        when(isnull("next_home"), "none")
        .when(col("next_home") == col("home"), "same_home")
        .otherwise("moved")
    )
    return (
        numbered_stays.join(next_stays, ["number", "tenant_key"], "left")
        .groupBy(
            col("home.zip").alias("from_zip"),
            col("next_home.zip").alias("to_zip"),
            "evicted",
            transition.alias("sequel"),
        )
        .agg(
            count("*").alias("n_stays"),
            median(datediff("next_filed", "filed")).alias("median_days"),
        )
    )


def _is_geocodable() -> Column:
    is_complete = expr("""
        house_number IS NOT NULL AND street IS NOT NULL
            AND (zip IS NOT NULL OR town IS NOT NULL AND state IS NOT NULL)
    """)
    return is_complete & ~is_ambiguous_address("street", "town")
