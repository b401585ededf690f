"""Helpers for materializing intermediate results and running Spark actions concurrently.

Intermediate results are written to ``spark.checkpoint.dir``, which is accessible to all executors,
so they survive executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 8

Key = TypeVar("Key")
Result = TypeVar("Result")

# Writes a labelled intermediate result and reads it back: ``materialize`` or ``Scratch.write``.
MaterializeFn = Callable[[DataFrame, str], DataFrame]


def is_local_session(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local mode may fall back to a temp directory."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not is_local_session(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="docketry-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{get_scratch_root(spark)}/docketry/{label}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, preserving partitioning and ordering."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Write ``rows`` to Parquet in shared storage and read them back.

    Unlike a checkpoint, this allows column pruning in later steps and gives the planner accurate
    size statistics, which determine whether the table can be broadcast.
    """
    path = new_scratch_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, so none is left running.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_concurrently_by_key(
    spark: SparkSession, keys: Collection[Key], action: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run ``action`` concurrently for each key and return the results by key."""
    return dict(
        zip(keys, run_concurrently(spark, (partial(action, key) for key in keys)))
    )
