"""Parsing and formatting of court dates, and calendar helpers for reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_sub,
    datediff,
    dayofweek,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    trunc,
    when,
)

from docketry.functions.text import ColumnOrName, extract_group

SEARCH_WINDOW_DAYS = 15

# Always matches the whole string; the groups capture only if it starts with a date.
_LEADING_DATE_PATTERN = r"(?s)\A(?: *([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}))?.*"
_LEADING_TIME_PATTERN = r"\A(0?[1-9]|1[0-2]):[0-9]{2} ([AP]M)"


def parse_date(text: ColumnOrName) -> Column:
    """Parse an M/D/YYYY date at the start of the text, ignoring leading spaces.

    Trailing text is ignored. Other formats and invalid dates return null.
    """
    return regexp_replace(text, _LEADING_DATE_PATTERN, "$3-$1-$2").try_cast("date")


def format_date(date_col: ColumnOrName) -> Column:
    """Format a date as MM/dd/yyyy, the format used by the court's portal."""
    return date_format(date_col, "MM/dd/yyyy")


def date_label(run_date: date) -> str:
    """Format a run date as YYYYMMDD for directory and report names."""
    return run_date.strftime("%Y%m%d")


def parse_hour(text: ColumnOrName) -> Column:
    """Parse the hour (0-23) from a leading time such as ``9:00 AM``, or null if there is none."""
    is_pm = regexp_extract(text, _LEADING_TIME_PATTERN, 2) == "PM"
    return extract_group(text, _LEADING_TIME_PATTERN).cast("int") % 12 + when(
        is_pm, 12
    ).otherwise(0)


def month_start(date_col: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(date_col, "month")


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Sunday on or before the date."""
    return date_sub(date_col, dayofweek(date_col) - 1)


def search_window_start(date_col: ColumnOrName, anchor_date: ColumnOrName) -> Column:
    """Return the start of the date's 15-day search window, aligned to ``anchor_date``."""
    return date_sub(
        date_col, pmod(datediff(date_col, anchor_date), lit(SEARCH_WINDOW_DAYS))
    )


def date_series(start_date: date, end_date: date, step: str) -> Column:
    """Build an inclusive range of dates as an array, with a ``step`` such as ``'1 month'``."""
    return sequence(lit(start_date), lit(end_date), expr(f"INTERVAL {step}"))
