"""Jobs that expose the intermediate stages of the flat file as standalone tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketry.functions.dates import month_start, parse_date
from docketry.operators import (
    cases,
    events,
    flat_file,
    judgments,
    lawyers,
    parties,
    search,
)
from docketry.operators.rows import pivot_counts, get_pivot_values
from docketry.plans import defaults
from docketry.rules import DEFAULT_RULES, PARTY_SIDES, Rules
from docketry.session import case_sensitive_names
from docketry.sources.tables import read_table, read_tables, write_table
from docketry.workspace import new_scratch_dir


def case_party_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each case's parties into ordered lists, with its ZIP code and head of household.

    The head of household is the first defendant listed. The ZIP code is the last token of the
    address list and is not validated; the ``zip_filings`` job uses a validated one.
    """
    party_lists = parties.build_party_lists(read_table(spark, data_dir, "case_parties"))
    return parties.with_head_of_household(party_lists)


def lawyers_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lawyer record to the side of every party it names.

    The court lists only a lawyer's client, so this join distinguishes tenant lawyers from landlord
    lawyers. Records with no matching party are kept with a null side.
    """
    lawyers_with_side = lawyers.attach_party_side(
        read_table(spark, data_dir, "lawyers"),
        read_table(spark, data_dir, "case_parties"),
    )
    return lawyers_with_side.selectExpr(
        "case_year",
        "id AS lawyer_id",
        "case_code",
        "party_name",
        "party_side",
        "name AS lawyer_name",
        "status",
    )


def case_lawyer_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each case's tenant and landlord lawyers and the parties they represent.

    These lists determine whether the flat file counts a side as represented. Struck-out lawyers
    are included; lawyers of agents are excluded.
    """
    return lawyers.build_lawyer_lists(
        read_table(spark, data_dir, "lawyers"),
        read_table(spark, data_dir, "case_parties"),
    )


def base_flat_file(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the listing, party and lawyer columns of the flat file without reading docket data."""
    tables = read_tables(spark, data_dir, ("case_overviews", "case_parties", "lawyers"))
    return flat_file.base_flat_file(tables, rules)


def moratorium_flags(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag listings filed during each moratorium, with and without applying its end date.

    Filings during a moratorium are rare and atypical, so analyses need to separate them. The
    open-ended flags match the legacy flat file. A flag is null if a missing date or court makes it
    indeterminate.
    """
    moratoria = {
        "oregon_moratorium": rules.state_moratorium,
        "multnomah_moratorium": rules.county_moratorium,
        "oregon_open_ended": rules.state_moratorium.open_ended(),
        "multnomah_open_ended": rules.county_moratorium.open_ended(),
    }
    flags = (
        cases.moratorium_flag(col("date"), moratorium).alias(name)
        for name, moratorium in moratoria.items()
    )
    overviews = read_table(spark, data_dir, "case_overviews").withColumn(
        "date", parse_date("date")
    )
    return overviews.select(
        "case_code", "case_year", "date", month_start("date").alias("month"), *flags
    )


def final_judgments(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each case's latest judgments that are not supplemental, vacated or set aside.

    Judgments can be amended or reversed, so only those on the latest date determine the outcome.
    Cases with an undated judgment are excluded.
    """
    return judgments.get_final_judgments(
        read_table(spark, data_dir, "judgments"), rules
    )


def evidence_flags(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag each case's liens, first appearances, stipulated agreements, writs and defaults.

    A flag is 1 if any event or judgment of the case matches; ``evidence_trail`` lists those rows.
    """
    return cases.compute_evidence_flags(
        read_table(spark, data_dir, "case_events"),
        read_table(spark, data_dir, "judgments"),
        rules,
    )


def evidence_trail(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the events and judgments supporting each flat file label, for manual review."""
    return cases.get_evidence_rows(
        read_table(spark, data_dir, "case_events"),
        read_table(spark, data_dir, "judgments"),
        rules,
    )


def case_outcomes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each listing's final judgment with outcome flags and open/pending/closed flags.

    The court's status says little about the outcome, so a case it reports as closed is treated as
    pending until a judgment evicts, dismisses or creates a lien.
    """
    case_parties = parties.filter_parties_by_side(
        read_table(spark, data_dir, "case_parties"), *PARTY_SIDES
    )
    return (
        cases.with_unlisted_cases(
            read_table(spark, data_dir, "case_overviews"), case_parties
        )
        .transform(cases.with_outcome, read_table(spark, data_dir, "judgments"), rules)
        .transform(cases.with_status_flags, rules)
        .select(
            "case_code",
            "case_year",
            "status",
            "judgment",
            "judgment_general",
            "judgment_dismissal",
            "judgment_creates_lien",
            "open",
            "pending",
            "closed",
        )
    )


def judgment_type_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write judgment counts per case pivoted by type, and return the nonzero counts in long format.

    Types that differ only in letter case get separate columns, so reading the table may require
    ``spark.sql.caseSensitive``.
    """
    out_dir = out_dir or new_scratch_dir(spark, "judgment_type_counts")
    counts = judgments.count_judgment_types(read_table(spark, data_dir, "judgments"))
    pivot_values = get_pivot_values(counts, "column_name")
    pivoted, _ = pivot_counts(counts, ["case_code"], "column_name", pivot_values)
    with case_sensitive_names(spark):
        write_table(
            pivoted.fillna(0).toDF("case_code", *pivot_values),
            out_dir,
            "judgment_type_counts",
        )
    return counts


def any_judgment_flags(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the legacy flags for whether a case has any general, lien or dismissal judgment.

    Unlike ``case_outcomes``, this includes vacated and superseded judgments, so several flags may
    be set at once.
    """
    return judgments.compute_any_judgment_flags(
        read_table(spark, data_dir, "judgments"), rules
    )


def fta_flags(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the legacy failure-to-appear (FTA) flags for each case.

    They indicate whether a party missed any hearing, was defaulted for it, or missed the first
    hearing, which is how many tenants lose without being heard.
    """
    return events.compute_fta_flags(read_table(spark, data_dir, "case_events"), rules)


def search_cases(
    spark: SparkSession,
    data_dir: str,
    prefix: str = search.case_prefix(defaults.CURRENT_YEAR),
    location: str = defaults.REPORT_COUNTY,
    first_day: date = defaults.REPORT_START,
    last_day: date = date(defaults.CURRENT_YEAR, 12, 30),
) -> DataFrame:
    """Filter listings by case number prefix, court and filing date range, sorted by filing date.

    This reproduces the court portal's search on the stored listings, without a result limit.
    """
    overviews = read_table(spark, data_dir, "case_overviews")
    matches = search.search_cases(overviews, prefix, location, first_day, last_day)
    return search.sort_by_filing_date(
        matches.select(
            "case_code", "case_year", "filed", "style", "case_type", "status"
        )
    )


def search_window_grid(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] = defaults.CASE_YEARS
) -> DataFrame:
    """Build the crawl's grid of courts by filing windows, with the listings each search finds.

    Empty searches are included, so the grid shows both where a crawl wastes requests and where a
    window may have too many results. It covers both 15-day and monthly windows.
    """
    return search.build_search_grid(
        read_table(spark, data_dir, "case_overviews"), years
    )
