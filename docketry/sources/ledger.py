"""Run history and scrape lineage for the exports under an output directory."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketry.scrapes import Scrape
from docketry.sources import filesystem
from docketry.sources.exports import is_whole, is_withdrawn
from docketry.sources.manifests import Manifest, read_manifest

# Glob patterns for the series of dated exports that jobs write under an output directory.
_EXPORT_DIR_PATTERNS = (
    "exports",
    "legacy_exports",
    "defendant_exports",
    "yearly_exports/*",
)
_DATE_GLOB = "[0-9]" * 8

_LINEAGE_SCHEMA = (
    "run_date date, state string, case_year int, snapshot_date date, carried boolean"
)


@dataclass(frozen=True)
class Run:
    """One dated export. ``manifest`` is None if the export was not written by a job."""

    folder: str
    series: str
    run_date: date
    manifest: Manifest | None


class RunLedger:
    """The runs under an output directory and their manifests, in date order within each series."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._spark, self.runs = spark, []
        for pattern in _EXPORT_DIR_PATTERNS:
            for relative_path in filesystem.find(
                spark, out_dir, f"{pattern}/{_DATE_GLOB}"
            ):
                run_dir, (series, date_str) = (
                    f"{out_dir}/{relative_path}",
                    relative_path.rsplit("/", 1),
                )
                manifest = read_manifest(spark, run_dir)
                self.runs.append(
                    Run(run_dir, series, date.fromisoformat(date_str), manifest)
                )

    def made_from(self, scrape: Scrape) -> list[Run]:
        """Return the runs whose manifest lists the scrape, regardless of date or completion."""
        return [
            run for run in self.runs if run.manifest and scrape in run.manifest.scrapes
        ]

    def sources_of(self, scrape: Scrape, is_archived: bool) -> list[Run]:
        """Return runs built from the scrape and, if archived, same-day runs with no manifest."""
        untracked_runs = (run for run in self.runs if is_archived and not run.manifest)
        same_day_runs = [
            run for run in untracked_runs if run.run_date == scrape.snapshot_date
        ]
        return self.made_from(scrape) + same_day_runs

    def sound_ancestor(self, run: Run) -> date | None:
        """Return the date of the run's latest non-withdrawn ancestor to restore from, if any."""
        ancestor_dates = set(run.manifest.restored_from)
        for other in reversed(self.runs):
            is_ancestor = (
                other.series == run.series and other.run_date in ancestor_dates
            )
            if is_ancestor and is_withdrawn(self._spark, other.folder):
                ancestor_dates.remove(other.run_date)
                ancestor_dates |= (
                    other.manifest.restored_from
                    if other.manifest
                    else self._before(other)
                )
        return max(ancestor_dates, default=None)

    def heirs(self, runs: list[Run]) -> list[Run]:
        """Return the downstream runs that restored cases from these, directly or transitively."""
        visited = {(run.series, run.run_date) for run in runs}
        descendants = []
        for run in self.runs:
            parent_dates = run.manifest.restored_from if run.manifest else ()
            if run not in runs and any(
                (run.series, run_date) in visited for run_date in parent_dates
            ):
                visited.add((run.series, run.run_date))
                descendants.append(run)
        return descendants

    def lineage(self, series: str = "exports") -> DataFrame:
        """Return one row for each run in a series and each scrape it may contain rows from.

        ``carried`` is true if those rows can only have come from an earlier export. ``state`` is
        ``standing``, ``unfinished`` or ``withdrawn``.
        """
        runs = [run for run in self.runs if run.series == series and run.manifest]
        states = {run: self._state(run) for run in runs}
        rows = []
        for scrape in sorted(
            {scrape for run in runs for scrape in run.manifest.scrapes}
        ):
            direct_runs = [run for run in self.made_from(scrape) if run in states]
            affected_runs = (*direct_runs, *self.heirs(direct_runs))
            rows += [
                (run.run_date, states[run], *scrape, run not in direct_runs)
                for run in affected_runs
            ]
        return self._spark.createDataFrame(rows, _LINEAGE_SCHEMA)

    def _before(self, run: Run) -> set[date]:
        series_dates = (
            other.run_date for other in self.runs if other.series == run.series
        )
        return {run_date for run_date in series_dates if run_date < run.run_date}

    def _state(self, run: Run) -> str:
        if is_withdrawn(self._spark, run.folder):
            return "withdrawn"
        return "standing" if is_whole(self._spark, run.folder) else "unfinished"
