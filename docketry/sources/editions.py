"""Multi-table datasets versioned by date, with each version committed atomically."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketry.sources import filesystem
from docketry.sources.exports import export_folder
from docketry.sources.tables import table_path


@dataclass(frozen=True)
class VersionedDataset:
    """An initial version in ``root/first`` (date None) and later versions in ``root/YYYYMMDD``.

    A version becomes visible once committed by :meth:`release` and is never rewritten, so an
    interrupted run leaves the previous version current.
    """

    spark: SparkSession
    root: str

    def folder(self, version_date: date | None) -> str:
        """Return the directory that contains a version's tables."""
        return (
            export_folder(self.root, version_date)
            if version_date
            else f"{self.root}/first"
        )

    def release(self, version_date: date | None) -> None:
        """Commit a version. Call this only after all its tables are written."""
        filesystem.mark_complete(self.spark, self.folder(version_date))

    def has(self, version_date: date | None) -> bool:
        """Return whether the version is committed."""
        return filesystem.is_complete(self.spark, self.folder(version_date))

    def dates(self) -> list[date]:
        """Return the sorted dates of committed versions, excluding the initial version."""
        dir_names = filesystem.find(self.spark, self.root, "[0-9]" * 8)
        return list(filter(self.has, map(date.fromisoformat, dir_names)))

    def latest(self) -> date | None:
        """Return the date of the latest committed version, or None for the initial version."""
        if not self.has(None):
            raise FileNotFoundError(f"{self.root} has no first edition")
        return max(self.dates(), default=None)

    def read(self, name: str, *version_dates: date | None) -> DataFrame:
        """Read the union of a table across the given versions, defaulting to the latest."""
        paths = (
            table_path(self.folder(version_date), name)
            for version_date in version_dates or [self.latest()]
        )
        return self.spark.read.parquet(*paths)
