from __future__ import annotations

import pytest
from pyspark.sql import GroupedData, SparkSession

from docketry.llm import corpus


@pytest.fixture
def small_is_hot(small_is_hot, monkeypatch) -> None:
    """Lower the hot-key threshold so joins are salted even on a tiny corpus."""
    monkeypatch.setattr(corpus, "MIN_HOT_ROWS", 3)


@pytest.fixture(scope="session")
def many_ranges(spark) -> SparkSession:
    """Return a session in which even a tiny sort produces multiple range partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture
def rows_from_groups(monkeypatch) -> list[int]:
    """Record the output row count of each `applyInArrow` call."""
    row_counts = []

    def apply_and_count(grouped, func, schema, original_apply=GroupedData.applyInArrow):
        result_df = original_apply(grouped, func, schema)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_and_count)
    return row_counts
