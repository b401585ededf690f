"""Jobs that analyze the landlords, tenants, lawyers and agents involved in cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketry.analytics import identity, landlords, representatives, tenants
from docketry.plans.inputs import InputTables
from docketry.rules import DEFAULT_RULES, Rules


def top_landlords(
    spark: SparkSession, data_dir: str, top: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the top landlords by filings in each county, with their filing share and evictions.

    Names that differ only in letter case, whitespace or punctuation count as one landlord.
    """
    inputs = InputTables(spark, data_dir, rules)
    return landlords.rank_top_landlords(inputs.outcomes, inputs.parties, top)


def serial_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases in which a landlord repeatedly sues the same tenant.

    Such filings are used to collect rent rather than to remove the tenant. Each case includes its
    sequence number, the days since the previous case, and the pair's cases in the preceding year.
    """
    inputs = InputTables(spark, data_dir)
    return landlords.find_serial_filings(inputs.cases, inputs.parties)


def representative_caseloads(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the cases, courts, landlords and outcomes for each lawyer and agent.

    A lawyer who represents both tenants and landlords has one row per role.
    """
    inputs = InputTables(spark, data_dir, rules)
    return representatives.compute_representative_caseloads(
        inputs.outcomes, inputs.parties, inputs.lawyers
    )


def landlord_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group landlord names by shared office address to find owners who file under many names.

    Links are transitive, so a shared mail drop or property manager can merge unrelated owners.
    Review large portfolios manually.
    """
    return landlords.build_landlord_portfolios(InputTables(spark, data_dir).parties)


def landlord_name_variants(
    spark: SparkSession, data_dir: str, min_length: int = 10
) -> DataFrame:
    """Find pairs of landlord names that are likely misspellings of each other.

    Typos split a landlord's cases across several keys. Returns all pairs at edit distance 1 or 2.
    Names shorter than ``min_length`` are excluded because they often match by chance.
    """
    return landlords.find_name_variants(
        InputTables(spark, data_dir).parties, min_length
    )


def filing_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank landlords, lawyers and agents by centrality in the co-filing graph.

    Scores are PageRank values and sum to 1. Unlike case counts, they highlight lawyers and agents
    who serve many landlords.
    """
    inputs = InputTables(spark, data_dir)
    return representatives.compute_network_pagerank(inputs.parties, inputs.lawyers)


def approx_frequent_parties(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the most frequent names per side: high-volume filers, agents and placeholder defendants.

    A name is reported if it accounts for roughly ``share`` or more of its side's rows. This is a
    cheap way to profile new data.
    """
    return landlords.find_frequent_parties(InputTables(spark, data_dir).parties, share)


def approx_distinct_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tenants sued per county and year, with subtotals.

    Filing counts overstate the number of people affected. A tenant sued in several years or
    counties counts once in each subtotal.
    """
    inputs = InputTables(spark, data_dir)
    return tenants.estimate_distinct_tenants(inputs.cases, inputs.parties)


def household_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cases by household so that households can be counted instead of filings.

    Cases are linked if they share a tenant name and either an address or a landlord.
    """
    return tenants.build_household_groups(InputTables(spark, data_dir).parties)


def tenant_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve defendant records to individuals despite typos, initials, reversed names and moves.

    Intended for aggregate counts. Matches are likely rather than certain, so they must not be used
    to make decisions about an individual.
    """
    inputs = InputTables(spark, data_dir)
    return identity.resolve_tenants(inputs.cases, inputs.parties)


def tenant_displacement_flows(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute how often and how soon tenants are next sued at a new address, by ZIP code pair.

    Flows that follow an eviction judgment are reported separately. Tenants are identified by name
    key only, and a move is observed only if they are sued again.
    """
    inputs = InputTables(spark, data_dir, rules)
    return tenants.compute_displacement_flows(
        tenants.build_tenant_stays(inputs.outcomes, inputs.parties)
    )


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each party's address into standardized components for geocoding.

    Variants of an address normalize to the same value, so it needs to be geocoded only once.
    """
    return tenants.standard_addresses(InputTables(spark, data_dir).parties)
