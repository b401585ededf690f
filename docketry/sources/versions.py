"""Tables with numbered, atomically committed versions, so readers never see a partial write."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docketry.sources import filesystem

VERSION = "version"
_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class VersionedTable:
    """Parquet directories ``version=N``, each visible only after its commit marker is written.

    An interrupted write leaves no marker, so the previous version remains current.
    Old versions are never deleted here; expire them with the storage system's retention policy.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None

    def versions(self, before: int | None = None) -> list[int]:
        """Return committed versions in ascending order, optionally only those below ``before``."""
        markers = filesystem.find(
            self.spark, self.path, f"{VERSION}=*/{_COMMIT_MARKER}"
        )
        committed = sorted(
            int(marker.split("/")[0].split("=")[1]) for marker in markers
        )
        return [version for version in committed if before is None or version < before]

    def has(self, version: int) -> bool:
        """Return whether the version is committed."""
        return bool(filesystem.find(self.spark, self._folder(version), _COMMIT_MARKER))

    def folders(self, version: int) -> dict[str | None, str]:
        """Return a committed version's directories keyed by partition (None if unpartitioned)."""
        if not self.has(version):
            return {}
        version_dir = self._folder(version)
        if not self.partition_by:
            return {None: version_dir}
        partitions = filesystem.find(self.spark, version_dir, f"{self.partition_by}=*")
        return {partition: f"{version_dir}/{partition}" for partition in partitions}

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write and commit the given version, defaulting to the next one, and read it back."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        df.write.parquet(self._folder(version), "overwrite", self.partition_by)
        filesystem.touch(self.spark, f"{self._folder(version)}/{_COMMIT_MARKER}")
        return self.spark.read.schema(df.schema).parquet(self._folder(version))

    def current(
        self, before: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest committed version, optionally the latest below ``before``.

        If ``like`` is given, its schema is used and a table with no version yet reads as empty.
        ``before - 1`` is checked first, so a batch finds the previous batch's version without
        listing all earlier ones.
        """
        versions = (
            [before - 1] if before and self.has(before - 1) else self.versions(before)
        )
        if not versions:
            if like is None:
                raise FileNotFoundError(f"{self.path} has no complete version")
            return like.limit(0)
        reader = (
            self.spark.read if like is None else self.spark.read.schema(like.schema)
        )
        return reader.parquet(self._folder(versions[-1]))

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION}={version}"
