from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from docketry.operators import pairs, skew
from docketry.session import build_session
from tests.support import get_test_data_dir, write_test_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Fail on an implicit cross join (missing join keys) in any step of a job.
            "spark.sql.crossJoin.enabled": "false",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def typical_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_test_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_is_hot(monkeypatch) -> None:
    """Lower the skew thresholds so tiny tables exercise the hot-key and large-case code paths."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 3)
    monkeypatch.setattr(pairs, "CROWD", 1)
