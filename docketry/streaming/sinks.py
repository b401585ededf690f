"""Exactly-once table sinks for micro-batches.

Each batch writes the version matching its batch id, so a batch replayed after a restart overwrites
its own output. Batches do no key lookups in these tables. Apart from small running totals for
reports, all job state lives in Spark's state store; see :mod:`docketry.streaming.state`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from docketry.operators.rows import last_per_key, union_all
from docketry.sources import filesystem
from docketry.sources.versions import VERSION, VersionedTable

BATCHES_PER_COMPACTION = 20
ROWS_PER_TASK = 25_000
_BATCH_ID_COLUMN = "batch_id"


def start(
    name: str,
    stream: DataFrame,
    out_dir: str,
    write_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``.

    Without a ``trigger_interval``, the query processes all available input and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{out_dir}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist ``rows`` for reuse within a batch and unpersist them on exit.

    The result is coalesced based on its row count, so a small batch writes few files.
    """
    try:
        yield rows.coalesce(rows.persist().count() // ROWS_PER_TASK + 1)
    finally:
        rows.unpersist()


class BatchLog:
    """An append-only table with tiered compaction to keep the number of directories read small.

    Every ``BATCHES_PER_COMPACTION`` batches are compacted into one version, that many of those are
    compacted again, and so on, so each row is rewritten only a few times. In a partitioned log, a
    batch compacts only the partitions it appends to and reads no files from the others.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self._spark, self._path = spark, path
        self._changes = VersionedTable(spark, f"{path}/changes", partition_by)
        self._compacted = VersionedTable(spark, f"{path}/compacted", partition_by)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's rows and run compaction if it is due."""
        if not filesystem.is_complete(self._spark, self._path):
            # An empty partitioned table has no files to infer the schema from.
            filesystem.write_text(
                self._spark, f"{self._path}/_SCHEMA", rows.schema.toDDL()
            )
            filesystem.mark_complete(self._spark, self._path)
        self._changes.write(rows, batch_id)
        if (span := _get_compaction_span(batch_id)) > 1:
            batch_folders = self._changes.folders(batch_id)
            folders = self._folders(range(batch_id + 1 - span, batch_id), batch_folders)
            folders[self._changes] += batch_folders.values()
            self._compacted.write(self._scan(folders).hint("rebalance"), batch_id)

    def last_batch(self) -> int:
        """Return the id of the latest complete batch."""
        if not (versions := self._changes.versions()):
            raise FileNotFoundError(f"{self._changes.path} has no complete version")
        return versions[-1]

    def read(self, as_of_batch: int | None = None) -> DataFrame:
        """Read the table as of the given batch, defaulting to the latest."""
        return self._scan(
            self._folders(
                range((self.last_batch() if as_of_batch is None else as_of_batch) + 1)
            )
        )

    def _folders(
        self, batch_ids: range, partitions: Collection[str | None] | None = None
    ) -> dict[VersionedTable, list[str]]:
        """Return the fewest directories covering ``batch_ids``, optionally for given partitions."""
        folders = defaultdict(list)
        covered_from = defaultdict(lambda: batch_ids.stop)
        for batch_id in (i for i in reversed(batch_ids) if i < covered_from[None]):
            for table, span in (
                (self._compacted, _get_compaction_span(batch_id)),
                (self._changes, 1),
            ):
                for partition, folder in table.folders(batch_id).items():
                    is_selected = partitions is None or partition in partitions
                    if is_selected and batch_id < covered_from[partition]:
                        folders[table].append(folder)
                        covered_from[partition] = batch_id + 1 - span
        return folders

    def _scan(self, folders: dict[VersionedTable, list[str]]) -> DataFrame:
        reader = self._spark.read.schema(
            filesystem.read_text(self._spark, f"{self._path}/_SCHEMA")
        )
        scans = [
            reader.option("basePath", table.path).parquet(*paths).drop(VERSION)
            for table, paths in folders.items()
            if paths
        ]
        return self._merged(union_all([reader.parquet().limit(0), *scans]))

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows


class KeyedTable(BatchLog):
    """A merge-on-read table: batches write changed keys and reads return the latest row per key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        super().__init__(spark, path)
        self._keys = list(keys)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace the row for each key in ``rows``."""
        self.append(
            rows.withColumn(_BATCH_ID_COLUMN, lit(batch_id).cast("long")), batch_id
        )

    def read(self, as_of_batch: int | None = None) -> DataFrame:
        """Return the latest row for each key, optionally as of the given batch."""
        return super().read(as_of_batch).drop(_BATCH_ID_COLUMN)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self._keys, _BATCH_ID_COLUMN)


class RunningTotals:
    """A small table of counts per key, rewritten in full after each batch."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self._totals = VersionedTable(spark, path)
        self._keys = list(keys)

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add a batch's deltas, which may be negative, to the previous batch's totals."""
        sums = (
            F.sum(name).alias(name) for name in deltas.columns if name not in self._keys
        )
        previous_totals = self._totals.current(before=batch_id, like=deltas)
        self._totals.write(
            previous_totals.unionByName(deltas).groupBy(self._keys).agg(*sums), batch_id
        )

    def read(self) -> DataFrame:
        """Return the totals as of the last complete batch."""
        return self._totals.current()


def _get_compaction_span(batch_id: int) -> int:
    """Return the number of batches, ending with ``batch_id``, to compact into one version."""
    span = 1
    while (batch_id + 1) % (span * BATCHES_PER_COMPACTION) == 0:
        span *= BATCHES_PER_COMPACTION
    return span
