"""Parquet tables stored as ``<folder>/<name>.parquet``, so jobs can read each other's output."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from docketry.schemas import CASE_TABLES, SCHEMAS, Tables
from docketry.sources import filesystem
from docketry.workspace import run_concurrently_by_key


def table_path(folder: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = CASE_TABLES
) -> dict[str, DataFrame]:
    """Read input tables by name, defaulting to the five case tables."""
    return {name: read_table(spark, folder, name) for name in names}


def require_distinct_dirs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Raise if the input and output directories match, to avoid overwriting input tables."""
    if filesystem.qualify_path(spark, data_dir) == filesystem.qualify_path(
        spark, out_dir
    ):
        raise ValueError(
            f"this job would replace the stored tables in {data_dir}; write elsewhere"
        )


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a table and read it back from the written files."""
    path = table_path(folder, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Tables, folder: str
) -> dict[str, DataFrame]:
    """Overwrite several tables concurrently and read them back from the written files."""
    return run_concurrently_by_key(
        spark, tables, lambda name: write_table(tables[name], folder, name)
    )


def replace_partitions(
    spark: SparkSession, tables_by_path: Tables, *partition_columns: str
) -> None:
    """Write identically partitioned tables, overwriting only partitions present in any of them.

    A scrape's tables must stay consistent: if one has no new rows for that scrape, its existing
    partition is overwritten with an empty one.
    """
    for path, partition in _find_stale_partitions(
        spark, tables_by_path, partition_columns
    ):
        empty_df = tables_by_path[path].drop(*partition_columns).limit(0)
        empty_df.write.parquet(f"{path}/{partition}", "overwrite")

    def write_partitions(path: str) -> None:
        writer = tables_by_path[path].write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path, "overwrite", list(partition_columns))

    run_concurrently_by_key(spark, tables_by_path, write_partitions)


def _find_stale_partitions(
    spark: SparkSession, tables_by_path: Tables, partition_columns: Sequence[str]
) -> list[tuple[str, str]]:
    """Find existing partitions that have no incoming rows in their own table but do in another.

    The partition columns are years and dates, so there are few values to collect to the driver.
    """
    pattern = "/".join(f"{column}=*" for column in partition_columns)
    existing = {
        (path, partition)
        for path in tables_by_path
        for partition in filesystem.find(spark, path, pattern)
    }
    if not existing or len(tables_by_path) == 1:
        return []
    partition_values = (col(column).cast("string") for column in partition_columns)
    partition_expr = format_string(pattern.replace("*", "%s"), *partition_values)
    partition_dfs = (
        df.select(lit(path), partition_expr) for path, df in tables_by_path.items()
    )
    incoming = set(
        map(
            tuple,
            reduce(lambda acc, df: acc.union(df), partition_dfs).distinct().collect(),
        )
    )
    to_overwrite = {partition for _, partition in incoming}
    return [
        (path, partition)
        for path, partition in existing - incoming
        if partition in to_overwrite
    ]
