"""Filing counts and rates by time period and geography.

``cases`` must have one row per case, as returned by
:func:`docketry.operators.cases.get_latest_cases`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    min_by,
    row_number,
    sha2,
    struct,
    when,
)

from docketry.functions.addresses import extract_building_address, extract_zip
from docketry.functions.dates import date_series, month_start, week_start
from docketry.functions.text import rate_per_100
from docketry.operators.judgments import with_first_judgment
from docketry.operators.parties import filter_parties_by_side
from docketry.operators.rows import (
    ROW_ORDER,
    fill_periods,
    top_per_key,
    with_known,
    with_row_order,
)
from docketry.operators.skew import HotKeys
from docketry.rules import DEFAULT_RULES, DEFENDANT, Rules
from docketry.sources.census import with_census

CENSUS_MEASURES = ("allpov", "rentruntsp", "poc")


def count_monthly_filings(
    cases: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count ``filings`` per location and ``month`` in the range, filling missing months with 0."""
    month = month_start("filed")
    counts = (
        cases.dropna(subset="location")
        .groupBy(
            "location",
            when(month.between(first_month, last_month), month).alias("month"),
        )
        .agg(count("*").alias("filings"))
    )
    months = date_series(first_month, last_month, "1 month")
    return fill_periods(counts, ["location"], "month", months)


def compute_monthly_filing_rates(
    cases: DataFrame, census: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return monthly filings with their year-over-year change and trailing 12-month rate."""
    month_window = Window.partitionBy("location").orderBy("month")
    has_full_year = row_number().over(month_window) >= 12
    trailing_12m_total = F.sum("filings").over(month_window.rowsBetween(-11, 0))
    trends = count_monthly_filings(cases, first_month, last_month).withColumns(
        {
            "filings_12m": when(has_full_year, trailing_12m_total),
            "year_change": col("filings") - lag("filings", 12).over(month_window),
        }
    )
    annual_rate = rate_per_100("filings_12m", "rentrunts").alias("annual_rate")
    return with_census(trends, census).select(*trends.columns, annual_rate)


def compute_weekly_backlog(
    cases: DataFrame, judgments: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Count filed, decided and pending cases per court and week.

    Both bounds must be Sundays. Activity before ``first_week`` is rolled into the week preceding
    it, so the backlog starts from the correct opening balance.
    """
    if first_week.isoweekday() != 7:
        raise ValueError(f"weeks start on Sunday, and {first_week} is not one")
    opening_week = first_week - timedelta(weeks=1)
    week = greatest(week_start("day"), lit(opening_week))
    weekly_counts = (
        with_first_judgment(cases.dropna(subset=["location", "filed"]), judgments)
        .selectExpr(
            "location", "stack(2, filed, true, decided_on, false) AS (day, is_filing)"
        )
        .dropna(subset="day")
        .groupBy("location", when(week <= lit(last_week), week).alias("week"))
        .agg(
            count_if("is_filing").alias("n_filed"),
            count_if(~col("is_filing")).alias("n_decided"),
        )
    )
    cumulative_window = Window.partitionBy("location").orderBy("week")
    return (
        fill_periods(
            weekly_counts,
            ["location"],
            "week",
            date_series(opening_week, last_week, "7 days"),
        )
        .withColumn(
            "backlog", F.sum(col("n_filed") - col("n_decided")).over(cumulative_window)
        )
        .filter(col("week") >= lit(first_week))
    )


def compute_demographic_correlation(
    cases: DataFrame,
    census: DataFrame,
    years: Sequence[int],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the correlation and regression slope of county filing rates per year and measure.

    Counties are weighted equally, and those without cases have a rate of 0. Both statistics are
    null if the census measure is constant; the correlation is also null if the rate is constant.
    """
    filings = cases.groupBy("location").agg(
        *(count_if(F.year("filed") == year).alias(f"filed_{year}") for year in years)
    )
    counties = census.filter((col("rentrunts") > 0) & (col("nam") != rules.state))
    rates = counties.join(filings, col("nam") == col("location"), "left").selectExpr(
        *CENSUS_MEASURES,
        *(
            f"100D * zeroifnull(filed_{year}) / rentrunts AS rate_{year}"
            for year in years
        ),
    )

    def build_regression_sql(year: int, x: str) -> str:
        y = f"if({x} IS NULL, NULL, rate_{year})"
        covariance = f"if(min({x}) < max({x}), covar_pop({x}, {y}), NULL)"
        stddev_product = (
            f"if(min({y}) < max({y}), stddev_pop({x}) * stddev_pop({y}), NULL)"
        )
        return f"""struct(
            {year} AS filing_year, '{x}' AS measure, count({x}) AS n_counties,
            try_divide({covariance}, {stddev_product}) AS correlation,
            try_divide({covariance}, var_pop({x})) AS slope)"""

    regression_exprs = ", ".join(
        build_regression_sql(year, measure)
        for year in years
        for measure in CENSUS_MEASURES
    )
    return rates.selectExpr(f"array({regression_exprs}) AS fits").selectExpr(
        "inline(fits)"
    )


def get_case_zip_codes(parties: DataFrame) -> DataFrame:
    """Return each case's ``zip``, taken from its first defendant with a well-formed ZIP code."""
    return (
        with_row_order(filter_parties_by_side(parties, DEFENDANT))
        .withColumn("zip", extract_zip("addr"))
        .groupBy("case_code")
        .agg(min_by("zip", when(isnotnull("zip"), col(ROW_ORDER))).alias("zip"))
    )


def count_filings_by_zip(outcomes: DataFrame, parties: DataFrame) -> DataFrame:
    """Count cases and evictions per filing year and ZIP code."""
    return (
        outcomes.join(get_case_zip_codes(parties), "case_code", "left")
        .groupBy("zip", F.year("filed").alias("filing_year"))
        .agg(
            count("*").alias("n_cases"),
            F.sum("judgment_general").alias("n_evictions"),
            count_distinct("location").alias("n_locations"),
        )
    )


def find_building_hotspots(
    cases: DataFrame, parties: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` buildings per location by number of cases against their tenants."""
    defendants = filter_parties_by_side(parties, DEFENDANT)
    case_buildings = with_known(
        defendants, "building", extract_building_address("addr")
    ).select("case_code", "building")
    counts = (
        HotKeys.find(defendants, "case_code")
        .join(case_buildings.distinct(), cases.select("case_code", "location").dropna())
        .groupBy("location", "building")
        .agg(count("*").alias("n_cases"))
    )
    ranked = top_per_key(counts, ["location"], top_n, desc("n_cases"), "building")
    return ranked.select("location", "position", "building", "n_cases")


def draw_stratified_sample(
    cases: DataFrame, files: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` cases with documents per location and case year, with weights.

    Cases are selected by lowest SHA-256 hash of the case code, so the sample stays largely stable
    as new cases arrive.
    """
    document_counts = (
        files.dropna(subset=["case_code", "path"])
        .groupBy("case_code")
        .agg(count_distinct("path").alias("n_documents"))
    )
    eligible_cases = cases.join(document_counts, "case_code").select(
        "case_code", struct("location", "case_year").alias("stratum"), "n_documents"
    )
    stratum_sizes = eligible_cases.groupBy("stratum").agg(
        count("n_documents").alias("n_stratum")
    )
    weight = (col("n_stratum") / least("n_stratum", lit(sample_size))).alias("weight")
    return (
        top_per_key(eligible_cases, ["stratum"], sample_size, sha2("case_code", 256))
        .join(stratum_sizes, "stratum")
        .select("case_code", "stratum.*", "n_documents", "n_stratum", weight)
    )
