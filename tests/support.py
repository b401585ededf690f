"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import io
import math
import os
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from docketry.schemas import SCHEMAS


def get_test_data_dir(scale: str) -> str:
    """Return the directory of the shared test tables for the given scale."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def records(columns: str, *rows: Sequence, **defaults) -> list[dict]:
    """Convert tuples to dicts keyed by ``columns``, with IDs from 1 and a default case year."""
    return [
        {
            "id": row_id,
            "case_year": 2022,
            **defaults,
            **dict(zip(columns.split(), row, strict=True)),
        }
        for row_id, row in enumerate(rows, start=1)
    ]


def write_test_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(path: str | Path) -> list[dict]:
    """Read the rows of a Parquet file or directory without Spark."""
    return pq.read_table(path).to_pylist()


def read_csv_rows(directory: Path) -> list[list[str]]:
    """Read a directory's CSV part files in order, returning the header followed by the records."""
    rows = []
    for part_file in sorted(directory.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += list(csv.reader(file))[bool(rows) :]
    return rows


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    values = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*values), key=_sort_key)


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return each column's name and type, omitting time zones and nested element types."""
    return [
        (field.name, re.sub(r"<.*|, tz=[^]]*", "", str(field.type)))
        for field in table.schema
    ]


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows, ignoring order and floating-point error."""
    if isinstance(expected, DataFrame | pa.Table):
        expected = collect_sorted_rows(expected)
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows_equal(df, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def edit_distance(one: str, other: str) -> int:
    """Return the Levenshtein distance between two strings."""
    previous_row = list(range(len(other) + 1))
    for i, char in enumerate(one, start=1):
        row = [i]
        for j, other_char in enumerate(other):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (char != other_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        (value is None, repr(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(one) is type(other) and one == other
