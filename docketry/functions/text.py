"""Matching, flag and conversion helpers with consistent null handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    regexp_like,
    substring_index,
    translate,
    try_divide,
    zeroifnull,
)

ColumnOrName = Column | str

# String representation of null in lists, headers and CSV files.
NULL_TEXT = "NA"


def matches(text: ColumnOrName, pattern: str, ignore_case: bool = True) -> Column:
    """Check whether the pattern occurs in the text. False on null, so it is safe to negate."""
    if ignore_case:
        pattern = ("(?i)" if pattern.isascii() else "(?iu)") + pattern
    return coalesce(regexp_like(text, lit(pattern)), lit(False))


def is_one_of(column: str, values: Sequence[str]) -> Column:
    """Check whether the column equals any of the values. False on null."""
    return coalesce(col(column).isin(*values), lit(False))


def extract_group(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match; null if nothing matches or it is empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def to_flag(condition: Column) -> Column:
    """Cast a boolean to 1 or 0, preserving nulls."""
    return condition.cast("int")


def any_flag(condition: Column) -> Column:
    """Aggregate to 1 if the condition is true for any row in the group, else 0."""
    return coalesce(F.max(to_flag(condition)), lit(0))


def null_to_zero(column: str) -> Column:
    """Replace nulls, such as those from an outer join, with 0, keeping the column name."""
    return zeroifnull(column).alias(column)


def replace_newlines(text: ColumnOrName) -> Column:
    """Replace each line feed with a space."""
    return translate(text, "\n", " ")


def base_name(path: ColumnOrName) -> Column:
    """Return the part of a path after the last slash, or the whole path if it has none."""
    return substring_index(path, "/", -1)


def rate_per_100(numerator: str, denominator: str) -> Column:
    """Compute the rate per 100 units, or null if the denominator is 0 or null."""
    return try_divide(col(numerator) * 100.0, denominator)
