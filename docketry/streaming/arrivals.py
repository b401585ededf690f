"""Streaming sources for incoming Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketry.schemas import SCHEMAS
from docketry.sources import filesystem
from docketry.sources.tables import read_table, table_path


def read_file_stream(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using the named table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def read_backfill_stream(
    spark: SparkSession, data_dir: str, name: str, work_dir: str, n_batches: int = 3
) -> DataFrame:
    """Stream a stored table in about ``n_batches`` micro-batches to backfill a job.

    A table with enough files is streamed in place. A micro-batch reads at least one whole file, so
    any other table is first split into files under ``work_dir``, which are reused on restart.
    """
    stored_df = read_table(spark, data_dir, name)
    source_dir = table_path(data_dir, name)
    n_files = len(stored_df.inputFiles())
    if n_files < max(n_batches, 2):
        source_dir = f"{work_dir}/backfill/{name}"
        if not filesystem.is_complete(spark, source_dir):
            rows_per_file = -(-stored_df.count() // n_batches)
            stored_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                source_dir, "overwrite"
            )
            filesystem.mark_complete(spark, source_dir)
        n_files = len(filesystem.find(spark, source_dir, "*.parquet"))
    return read_file_stream(spark, source_dir, name, max(1, n_files // n_batches))
