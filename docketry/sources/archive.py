"""Typed archive of scrapes, partitioned by case year and snapshot date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from docketry.schemas import CASE_YEAR, SCRAPE_SCHEMAS, SNAPSHOT_DATE, Tables
from docketry.scrapes import SNAPSHOT_COLUMNS, Scrape
from docketry.sources import filesystem
from docketry.sources.tables import replace_partitions
from docketry.workspace import run_concurrently_by_key

_WITHDRAWN_MARKER = "_WITHDRAWN"


@dataclass(frozen=True)
class SnapshotArchive:
    """Parquet tables under ``root/<table>/case_year=Y/snapshot_date=D``.

    Each snapshot is a partition that can be read, overwritten or withdrawn independently.
    """

    spark: SparkSession
    root: str

    @classmethod
    def under(cls, spark: SparkSession, out_dir: str) -> SnapshotArchive:
        """Return the archive at its standard location in an output directory."""
        return cls(spark, f"{out_dir}/archive")

    def add(self, tables: Tables) -> None:
        """Archive tables that have the snapshot columns, overwriting only affected partitions."""
        tables_by_path = {f"{self.root}/{name}": df for name, df in tables.items()}
        replace_partitions(self.spark, tables_by_path, *SNAPSHOT_COLUMNS)

    def replace(self, scrape: Scrape, tables: Tables) -> dict[str, DataFrame]:
        """Overwrite a scrape's snapshot with the tables, even empty ones, and read them back."""

        def write_snapshot(name: str) -> DataFrame:
            df = tables[name].drop(*SNAPSHOT_COLUMNS)
            partition_dir = f"{self.root}/{name}/{scrape.folder}"
            df.write.mode("overwrite").parquet(partition_dir)
            archived_df = self.spark.read.schema(df.schema).parquet(partition_dir)
            return archived_df.withColumn("case_year", lit(scrape.case_year))

        return run_concurrently_by_key(self.spark, tables, write_snapshot)

    def read(self, name: str) -> DataFrame:
        """Read a case table's non-withdrawn snapshots. Filters on the scrape prune partitions."""
        schema = StructType([*SCRAPE_SCHEMAS[name], CASE_YEAR, SNAPSHOT_DATE])
        df = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        for marker in filesystem.find(
            self.spark, f"{self.root}/{name}", f"*/*/{_WITHDRAWN_MARKER}"
        ):
            df = df.filter(~Scrape.from_folder(marker).holds())
        return df

    def holds(self, scrape: Scrape) -> bool:
        """Return whether any table has a non-withdrawn snapshot of the scrape."""
        partition_dirs = filesystem.find(self.spark, self.root, f"*/{scrape.folder}")
        withdrawn = filesystem.find(
            self.spark, self.root, f"*/{scrape.folder}/{_WITHDRAWN_MARKER}"
        )
        return len(partition_dirs) > len(withdrawn)

    def withdraw(self, scrape: Scrape) -> None:
        """Soft-delete a scrape from every table, leaving other scrapes untouched.

        A marker file in the partition immediately hides it from :meth:`read`. Archiving the scrape
        again overwrites both partition and marker. No files are deleted, so an accidental
        withdrawal loses no data. Withdrawing a missing or already withdrawn scrape is a no-op.
        """
        for partition_dir in filesystem.find(
            self.spark, self.root, f"*/{scrape.folder}"
        ):
            filesystem.touch(
                self.spark, f"{self.root}/{partition_dir}/{_WITHDRAWN_MARKER}"
            )
