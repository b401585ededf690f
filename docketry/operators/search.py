"""Reproduce the court portal's case search from stored listings."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    format_string,
    from_json,
    last_day,
    lit,
    make_date,
    pmod,
    struct,
    when,
)

from docketry.functions.dates import (
    SEARCH_WINDOW_DAYS,
    format_date,
    month_start,
    parse_date,
    search_window_start,
)
from docketry.operators.rows import fill_periods, number_rows, with_known

FORTNIGHTLY, MONTHLY = "15_day", "month"
_WINDOWS_PER_YEAR = 25
_CASE_PREFIX = "%02dLT"


def case_prefix(case_year: int) -> str:
    """Return the case number prefix for a year's landlord/tenant cases, such as ``22LT``."""
    return _CASE_PREFIX % (case_year % 100)


def search_cases(
    overviews: DataFrame, prefix: str, location: str, start_date: date, end_date: date
) -> DataFrame:
    """Filter listings by case code prefix, court and inclusive ``filed`` date range."""
    return (
        overviews.filter(
            col("case_code").startswith(prefix) & (col("location") == location)
        )
        .transform(with_known, "filed", parse_date("date"))
        .filter(col("filed").between(start_date, end_date))
    )


def sort_by_filing_date(cases: DataFrame) -> DataFrame:
    """Sort cases by filing date and code, and add a 1-based ``position``."""
    return number_rows(cases, "position", "filed", "case_code", "case_year")


def build_search_grid(overviews: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return every search needed to crawl the given years, with its count of matching listings.

    Each search covers one court, one filing window (15 days or a calendar month) and one year's
    case prefix. Windows are derived from each listing's filing date to avoid a range join.
    """
    search_year = coalesce(
        *(when(col("case_code").startswith(case_prefix(year)), year) for year in years)
    )
    year_start = make_date("search_year", lit(1), lit(1))
    listing_windows = array(
        _window_struct(FORTNIGHTLY, search_window_start("filed", year_start)),
        _window_struct(MONTHLY, month_start("filed")),
    )
    counts = (
        overviews.withColumns({"search_year": search_year, "filed": parse_date("date")})
        .select("location", explode(listing_windows).alias("window"))
        .groupBy("location", "window")
        .agg(count("*").alias("n_cases"))
        .dropna(subset="location")
    )
    window_end = when(
        col("window.scheme") == MONTHLY, last_day("window.start")
    ).otherwise(date_add("window.start", SEARCH_WINDOW_DAYS - 1))
    return fill_periods(
        counts, ["location"], "window", _build_search_windows(years)
    ).select(
        "window.scheme",
        "window.search_year",
        "location",
        col("window.start").alias("window_start"),
        window_end.alias("window_end"),
        "n_cases",
    )


def with_search_form_fields(windows: DataFrame) -> DataFrame:
    """Add the portal's search form fields, derived from ``case_year`` and ``window_start``."""
    return windows.withColumns(
        {
            "case_number": format_string(f"{_CASE_PREFIX}*", pmod("case_year", 100)),
            "filed_from": format_date("window_start"),
            "filed_until": format_date(
                date_add("window_start", SEARCH_WINDOW_DAYS - 1)
            ),
        }
    )


def _window_struct(scheme: str, start: Column) -> Column:
    return struct(lit(scheme).alias("scheme"), "search_year", start.alias("start"))


def _build_search_windows(years: Sequence[int]) -> Column:
    step = timedelta(SEARCH_WINDOW_DAYS)
    windows = [
        {"scheme": scheme, "search_year": year, "start": str(start)}
        for year in years
        for scheme, start_dates in (
            (
                FORTNIGHTLY,
                [date(year, 1, 1) + index * step for index in range(_WINDOWS_PER_YEAR)],
            ),
            (MONTHLY, [date(year, month, 1) for month in range(1, 13)]),
        )
        for start in start_dates
    ]
    schema = "array<struct<scheme: string, search_year: int, start: date>>"
    return from_json(lit(json.dumps(windows)), schema)
