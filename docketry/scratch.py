"""Intermediate tables that are deleted as soon as an operator no longer needs them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from docketry.workspace import new_scratch_dir

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_ref_counts: dict[tuple[SparkSession, str], int] = {}
_ref_counts_lock = Lock()


@contextmanager
def holding(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config, unless it is already set on the session.

    The override is reference-counted across concurrent operators; the last one to exit unsets it.
    """
    key = spark, setting
    with _ref_counts_lock:
        if acquired := key in _ref_counts or spark.conf.get(setting, None) is None:
            _ref_counts[key] = _ref_counts.get(key, 0) + 1
            spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _ref_counts_lock:
            if acquired:
                _ref_counts[key] -= 1
                if not _ref_counts[key]:
                    del _ref_counts[key]
                    spark.conf.unset(setting)


class Scratch:
    """Context manager that writes intermediate tables to shared storage and deletes them on exit.

    A written table survives executor loss, so its upstream shuffle files are released immediately.
    Use ``materialize`` for results that must outlive the context.
    """

    parquet_options: ClassVar = {
        "compression": "zstd",
        "parquet.block.size": str(16 << 20),
    }

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self._settings = spark, ExitStack()
        self._tables: dict[str, DataFrame] = {}

    def __enter__(self) -> Scratch:
        self._settings.enter_context(holding(self.spark, _SHUFFLE_CLEANUP, "true"))
        return self

    def __exit__(self, *_) -> None:
        self._settings.close()
        self.discard(*self._tables.values())

    def write(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize a DataFrame in a new scratch directory and read it back."""
        path = new_scratch_dir(self.spark, label)
        df.write.options(**self.parquet_options).parquet(path)
        self._tables[path] = self.spark.read.schema(df.schema).parquet(path)
        return self._tables[path]

    def discard(self, *tables: DataFrame) -> None:
        """Delete the given tables, ignoring any that this context did not write."""
        for path, scratch_df in list(self._tables.items()):
            if any(scratch_df is table for table in tables):
                hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(
                    hadoop_path, True
                )
                del self._tables[path]
