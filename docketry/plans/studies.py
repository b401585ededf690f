"""Analytics jobs for filings, outcomes and dockets.

Cases are deduplicated to their latest listing, so a case stored under two years is counted once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketry.analytics import dockets, filings, outcomes
from docketry.operators.cases import with_evidence
from docketry.plans import defaults
from docketry.plans.inputs import InputTables
from docketry.rules import DEFAULT_RULES, Rules
from docketry.sources.tables import read_tables, write_table
from docketry.workspace import new_scratch_dir


def monthly_filing_rates(
    spark: SparkSession,
    data_dir: str,
    first_month: date = defaults.FIRST_DAY,
    last_month: date = defaults.RUN_DATE.replace(day=1),
) -> DataFrame:
    """Compute monthly filings, year-over-year change and the trailing annual rate per county.

    Months with no filings are included. The trailing 12-month rate smooths out seasonality.
    """
    inputs = InputTables(spark, data_dir)
    return filings.compute_monthly_filing_rates(
        inputs.cases, inputs.census, first_month, last_month
    )


def open_case_backlog(
    spark: SparkSession,
    data_dir: str,
    first_week: date = date(2019, 12, 29),
    last_week: date = defaults.RUN_DATE,
) -> DataFrame:
    """Compute each court's weekly backlog of filed cases with no judgment yet.

    The backlog is derived from filing and judgment dates, so it covers weeks before the first
    scrape. ``first_week`` and ``last_week`` are both Sundays.
    """
    inputs = InputTables(spark, data_dir)
    return filings.compute_weekly_backlog(
        inputs.cases, inputs.judgments, first_week, last_week
    )


def demographic_correlation(
    spark: SparkSession,
    data_dir: str,
    years: tuple[int, ...] = defaults.CASE_YEARS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Correlate county filing rates with poverty, renting and the share of people of colour.

    Counties are weighted equally and each year is computed separately. These are county-level
    correlations and do not show which households are sued.
    """
    inputs = InputTables(spark, data_dir)
    return filings.compute_demographic_correlation(
        inputs.cases, inputs.census, years, rules
    )


def zip_filings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count filings and eviction judgments per ZIP code and year, for use in maps.

    Each case is counted once, using the first defendant address that ends in a well-formed ZIP
    code.
    """
    inputs = InputTables(spark, data_dir, rules)
    return filings.count_filings_by_zip(inputs.outcomes, inputs.parties)


def building_hotspots(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the buildings with the most filings in each county.

    Buildings are identified by address without the apartment number. The result shows where
    outreach would reach the most tenants.
    """
    inputs = InputTables(spark, data_dir)
    return filings.find_building_hotspots(inputs.cases, inputs.parties, top)


def review_sample(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Draw a reproducible sample of cases with documents for manual review.

    The sample is stratified by county and year. Small counties get as many cases as large ones, so
    use ``weight`` for statewide estimates.
    """
    inputs = InputTables(spark, data_dir)
    return filings.draw_stratified_sample(inputs.cases, inputs.files, size)


def moratorium_period_outcomes(
    spark: SparkSession,
    data_dir: str,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize county filing rates and outcomes before, during and after the state moratorium.

    The periods differ in length, so rates are reported as filings per day and relative to the
    pre-moratorium baseline.
    """
    inputs = InputTables(spark, data_dir, rules)
    return outcomes.summarize_outcomes_by_period(
        inputs.outcomes, first_day, last_day, rules
    )


def outcomes_by_representation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize case outcomes by tenant and landlord representation.

    Returns the shares of evictions, dismissals, defaults, agreements and writs per filing year.
    See ``odds.estimate_odds_ratios`` for the relative effects of the same factors.
    """
    inputs = InputTables(spark, data_dir, rules)
    cases_df = with_evidence(inputs.represented(inputs.outcomes), inputs.events, rules)
    return outcomes.summarize_outcomes_by_representation(cases_df)


def outcome_cube(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the dashboard's counts for every combination of county, month and case type.

    All subtotals are precomputed, so the dashboard only needs row lookups.
    """
    inputs = InputTables(spark, data_dir, rules)
    cube_df = outcomes.build_outcome_cube(
        with_evidence(inputs.outcomes, inputs.events, rules)
    )
    return write_table(
        cube_df, out_dir or new_scratch_dir(spark, "outcome_cube"), "outcome_cube"
    )


def rule_version_comparison(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the listings per county that the legacy and current flat files classify differently.

    Use this to check whether figures published under the legacy rules are comparable with current
    ones.
    """
    tables = read_tables(
        spark, data_dir, ("case_overviews", "judgments", "case_events")
    )
    return outcomes.compare_rule_versions(tables, rules)


def judgment_survival(
    spark: SparkSession, data_dir: str, as_of: date = defaults.RUN_DATE
) -> DataFrame:
    """Estimate Kaplan-Meier curves of time to judgment, with and without a tenant lawyer.

    Undecided cases are right-censored. Averaging over decided cases alone would understate the
    duration of recent filings.
    """
    inputs = InputTables(spark, data_dir)
    cases_df = inputs.represented(inputs.cases)
    return outcomes.estimate_judgment_survival(
        cases_df, inputs.judgments, "tenant_has_lawyer", as_of
    )


def money_awards(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the amounts awarded by judgments per county and year.

    Amounts are parsed from the text of decisions still in effect and summed as exact decimals.
    """
    inputs = InputTables(spark, data_dir)
    return outcomes.summarize_money_awards(inputs.cases, inputs.judgments, rules)


def officer_default_rates(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the failure-to-appear rate for each judicial officer and their court.

    Only hearings that were held and have a result are counted. The court's own rate is the
    baseline, since courts serve different populations.
    """
    inputs = InputTables(spark, data_dir)
    return dockets.compute_officer_default_rates(inputs.cases, inputs.events, rules)


def hearing_calendar(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count hearings, cancellations and failures to appear by court, weekday and hour.

    This shows when legal aid is needed at the courthouse and when tenants struggle to attend.
    """
    inputs = InputTables(spark, data_dir)
    return dockets.build_hearing_calendar(inputs.cases, inputs.events, rules)


def case_timelines(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build case timelines: filing, first hearing, final judgment, first writ and last activity.

    Days since filing show how much time a tenant had at each stage. Mistyped dates are not
    corrected, so durations may be negative.
    """
    inputs = InputTables(spark, data_dir, rules)
    return dockets.build_case_timelines(inputs.outcomes, inputs.events, rules)


def docket_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of transitions between consecutive docket entries.

    This shows the paths that cases take through the court. The shares of each step's outgoing
    transitions sum to 1.
    """
    return dockets.compute_docket_transitions(InputTables(spark, data_dir).events)


def stipulation_outcomes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report whether each stipulated agreement was followed by a breach claim and by eviction.

    This shows whether agreements that initially look like good outcomes hold over time.
    """
    inputs = InputTables(spark, data_dir)
    return dockets.compute_stipulation_outcomes(inputs.events, inputs.judgments, rules)


def writ_judgment_match(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each writ to its case's latest judgment on or before the writ date (an as-of join).

    A writ orders the tenant's removal and should be backed by a judgment still in effect. This
    identifies writs whose judgment is missing or was overturned.
    """
    inputs = InputTables(spark, data_dir)
    return dockets.match_writs(inputs.events, inputs.judgments, rules)


def approx_event_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of days from filing to each docket entry type, per county.

    Percentiles are used because outliers from mistyped years would distort the mean.
    """
    inputs = InputTables(spark, data_dir)
    return dockets.compute_event_delay_percentiles(inputs.cases, inputs.events)
