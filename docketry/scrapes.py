"""Scrape identifiers, made up of a case year and a snapshot date."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

SNAPSHOT_COLUMNS = ("case_year", "snapshot_date")


class Scrape(NamedTuple):
    """A snapshot of all cases for one year, collected on a given date."""

    case_year: int
    snapshot_date: date

    @classmethod
    def from_folder(cls, partition_path: str) -> Scrape:
        """Parse a scrape from a path that starts with its two partition directories."""
        year, day = (part.split("=")[1] for part in partition_path.split("/")[:2])
        return cls(int(year), date.fromisoformat(day))

    @property
    def folder(self) -> str:
        """The scrape's partition path, relative to an archive table."""
        return f"case_year={self.case_year}/snapshot_date={self.snapshot_date}"

    def holds(self) -> Column:
        """Return a predicate that matches the rows of this scrape."""
        matches_date = col("snapshot_date") == lit(self.snapshot_date)
        return (col("case_year") == self.case_year) & matches_date
