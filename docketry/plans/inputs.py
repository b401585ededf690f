"""Accessors for the input tables and the derived per-case tables used by most analyses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docketry.operators.cases import get_latest_cases, with_outcome
from docketry.operators.lawyers import with_representation
from docketry.rules import DEFAULT_RULES, Rules
from docketry.sources.tables import read_table


def _table_property(name: str) -> property:
    return property(
        lambda self: read_table(self.spark, self.folder, name), doc=f"``{name}``."
    )


@dataclass(frozen=True)
class InputTables:
    """Lazily loaded input tables. The data directory needs only the tables that a job reads."""

    spark: SparkSession
    folder: str
    rules: Rules = DEFAULT_RULES

    overviews = _table_property("case_overviews")
    parties = _table_property("case_parties")
    lawyers = _table_property("lawyers")
    judgments = _table_property("judgments")
    events = _table_property("case_events")
    files = _table_property("case_files")
    census = _table_property("census")

    @property
    def cases(self) -> DataFrame:
        """The latest listing for each case, with its filing date."""
        return get_latest_cases(self.overviews)

    @property
    def outcomes(self) -> DataFrame:
        """Cases with their final judgment and outcome flags."""
        return with_outcome(self.cases, self.judgments, self.rules)

    def represented(self, cases: DataFrame) -> DataFrame:
        """Add lawyer and agent representation flags to ``cases``."""
        return with_representation(cases, self.lawyers, self.parties)
