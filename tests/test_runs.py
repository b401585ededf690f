"""Test incremental runs and rollback. All records are synthetic."""

from __future__ import annotations

import gzip
import random
from datetime import date
from pathlib import Path

import pytest

from docketry.plans import snapshots
from docketry.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    records,
)

FIRST = date(2022, 12, 25)
BAD = date(2023, 1, 1)
THIRD = date(2023, 1, 8)


def feed(*observations: tuple[date, str]) -> list[dict]:
    rows = [
        (record_id, *observation) for record_id, observation in enumerate(observations)
    ]
    return records("record_id snapshot_date case_code", *rows, kind="overview")


def test_rollback_removes_self_archived_rows_from_raw_parquet_read(
    spark, typical_dir, tmp_path
):
    inventory_df = snapshots.rollback_last_run(spark, typical_dir, str(tmp_path))
    raw_df = spark.read.parquet(str(tmp_path / "archive/case_overviews"))
    partition_cols = ["case_year", "snapshot_date"]
    assert_rows_equal(
        raw_df.groupBy(partition_cols).count(),
        inventory_df.select(*partition_cols, "n_cases"),
    )
    assert raw_df.count() < read_table(spark, typical_dir, "overview_history").count()
