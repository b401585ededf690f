"""Landlord analytics: top filers, serial filings, name variants and ownership portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    lag,
    length,
    spark_partition_id,
    unix_date,
    zeroifnull,
)

from docketry.functions.names import name_key
from docketry.operators.graph import group_by_shared_links
from docketry.operators.pairs import CasePairs
from docketry.operators.parties import (
    get_case_landlords,
    get_case_tenants,
    get_named_landlords,
    is_on_side,
)
from docketry.operators.rows import number_rows, top_per_key
from docketry.operators.similarity import find_pairs_within_two_edits
from docketry.operators.skew import HotKeys, spread_join
from docketry.rules import PARTY_SIDES
from docketry.workspace import materialize

# Merge sketches with a two-level tree aggregation so no task receives one from every partition.
_SKETCH_MERGE_FANOUT = 256


def rank_top_landlords(
    outcomes: DataFrame, parties: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` landlords per location by filings, with evictions and share of cases."""
    cases_with_location = outcomes.select(
        "case_code", "location", "judgment_general"
    ).dropna(subset="location")
    counts = (
        HotKeys.find(parties, "case_code")
        .join(get_case_landlords(parties), cases_with_location)
        .groupBy("location", "landlord_key")
        .agg(
            count("*").alias("n_cases"), F.sum("judgment_general").alias("n_evictions")
        )
    )
    return (
        top_per_key(counts, ["location"], top_n, desc("n_cases"), "landlord_key")
        .join(cases_with_location.groupBy("location").count(), "location")
        .withColumn("share", col("n_cases") / col("count"))
        .select(
            "location", "position", "landlord_key", "n_cases", "n_evictions", "share"
        )
    )


def find_serial_filings(cases: DataFrame, parties: DataFrame) -> DataFrame:
    """Return the cases of each landlord-tenant pair with multiple cases, numbered in filing order.

    Window functions run over one row per pair and filing date, so partition size is bounded by the
    date range. Same-day order comes from a single distributed sort, so a pair's cases never have
    to fit in one task.
    """
    filing_dates = cases.select("case_code", "filed").dropna()
    pair_cols = ["landlord_key", "tenant_key"]
    hot_keys = HotKeys.find(parties, "case_code")
    tenants = hot_keys.join(get_case_tenants(parties), filing_dates, "left_semi")
    recurring_pairs = CasePairs(tenants, get_case_landlords(parties)).recurring()
    filings = hot_keys.join(recurring_pairs, filing_dates).selectExpr(
        "partner AS landlord_key", "member AS tenant_key", "case_code", "filed"
    )
    filings = number_rows(filings, "place", *pair_cols, "filed", "case_code")
    pair_window = Window.partitionBy(*pair_cols).orderBy(unix_date("filed"))
    daily_stats = (
        filings.groupBy(*pair_cols, "filed")
        .agg(count("*").alias("count"), F.min("place").alias("first_place"))
        .select(
            *pair_cols,
            "filed",
            "first_place",
            (F.sum("count").over(pair_window) - col("count")).alias("n_before"),
            zeroifnull(F.sum("count").over(pair_window.rangeBetween(-365, -1))).alias(
                "n_in_year"
            ),
            lag("filed").over(pair_window).alias("day_before"),
        )
    )
    return (
        spread_join(filings, daily_stats, [*pair_cols, "filed"])
        .withColumn("nth", col("place") - col("first_place") + 1)
        .selectExpr(
            *pair_cols,
            "case_code",
            "filed",
            "int(n_before + nth) AS filing_no",
            "if(nth > 1, 0, datediff(filed, day_before)) AS days_since_previous",
            "n_in_year + nth - 1 AS n_prior_year",
        )
    )


def find_frequent_parties(parties: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find name keys that account for at least ``min_share`` of a party side's rows.

    Uses a single-pass top-k sketch. The count error is under 10% of ``min_share`` and the threshold
    is set 10% below it, so there are no false negatives and no name under 80% of ``min_share`` is
    reported.
    """
    threshold = 0.9 * min_share
    sketch_size = int(50 / min_share)
    top_k = int(1 / threshold) + 2
    sketch = expr(f"approx_top_k_accumulate(name_key, {sketch_size})")
    top_k_estimate = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {top_k})"
    )
    return (
        parties.filter(is_on_side(*PARTY_SIDES))
        .select("party_side", name_key("name").alias("name_key"))
        .withColumn("branch", spark_partition_id() % _SKETCH_MERGE_FANOUT)
        .groupBy("party_side", "branch")
        .agg(count("name_key").alias("n_rows"), sketch.alias("sketch"))
        .groupBy("party_side")
        .agg(F.sum("n_rows").alias("n_side"), top_k_estimate.alias("frequent"))
        .selectExpr("party_side", "inline(frequent) AS (name_key, n_rows)", "n_side")
        .filter(isnotnull("name_key") & (col("n_rows") >= col("n_side") * threshold))
    )


def find_name_variants(parties: DataFrame, min_length: int = 10) -> DataFrame:
    """Find all pairs of landlord keys at edit distance 1 or 2, with each key's case count."""
    landlord_counts = materialize(
        get_named_landlords(parties)
        .filter(length("landlord_key") >= min_length)
        .groupBy(col("landlord_key").alias("key"))
        .agg(count_distinct("case_code").alias("n_cases")),
        "landlords",
    )
    # Each key explodes into hundreds of signatures, so even a small table is worth repartitioning.
    n_partitions = int(parties.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        find_pairs_within_two_edits(
            landlord_counts.select("key").repartition(n_partitions, "key")
        )
        .join(landlord_counts.toDF("key_a", "n_cases_a"), "key_a")
        .join(landlord_counts.toDF("key_b", "n_cases_b"), "key_b")
        .select("key_a", "key_b", "distance", "n_cases_a", "n_cases_b")
    )


def build_landlord_portfolios(parties: DataFrame) -> DataFrame:
    """Group landlords into portfolios: connected components of names linked by shared addresses."""
    plaintiffs = get_named_landlords(parties).withColumn("office", name_key("addr"))
    filings = materialize(
        plaintiffs.select("id", "landlord_key", "office", "case_code"), "filings"
    )
    offices = filings.select("landlord_key", "office").distinct()
    components = group_by_shared_links(
        filings.select("landlord_key").distinct(), offices
    )
    members = materialize(
        components.toDF("landlord_key", "portfolio_key", "n_landlords"), "portfolios"
    )
    case_counts = (
        spread_join(filings.drop("office"), members, ["landlord_key"])
        .groupBy("portfolio_key")
        .agg(count_distinct("case_code").alias("n_cases"))
    )
    return spread_join(members, case_counts, ["portfolio_key"]).select(
        *members.columns, "n_cases"
    )
