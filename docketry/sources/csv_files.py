"""Readers and writers for the CSV format used by analysts.

Files have a header, and the first column is an unnamed row number. Nulls are written as ``NA``.
Quotes are escaped by doubling, backslashes are literal, and whitespace and line breaks are
preserved. A round trip is lossless, except that the string "NA" is read back as null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, upper
from pyspark.sql.types import LongType, StructField, StructType

from docketry.functions.text import NULL_TEXT, ColumnOrName
from docketry.operators.rows import ROW_ORDER, number_by_row_order, number_rows
from docketry.sources import filesystem

ROW_NUMBER = "row_no"

_CSV_OPTIONS = {
    "nullValue": NULL_TEXT,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    *order_by: ColumnOrName,
    aliases: Mapping[str, str] | None = None,
    **options: str,
) -> DataFrame:
    """Sort and number a table of any size, and overwrite ``path`` with CSV part files.

    ``aliases`` maps column names to their names in the header. ``options``, such as
    ``compression``, are passed to Spark's writer. Returns the written rows without recomputing
    them.
    """
    numbered_df = number_rows(df, ROW_NUMBER, *order_by).drop(ROW_ORDER)
    _write_numbered_csv(numbered_df, path, aliases, **options)
    return numbered_df.drop(ROW_NUMBER)


def write_csv_in_row_order(df: DataFrame, path: str, **options: str) -> None:
    """Like :func:`write_csv` for a stored table with row IDs, shuffling its wide rows only once."""
    _write_numbered_csv(
        number_by_row_order(df, ROW_NUMBER).drop(ROW_ORDER), path, None, **options
    )


def write_plain_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV part files, without adding row numbers."""
    _write_csv_parts(df, path, header=True)


def write_report(numbered_df: DataFrame, path: str, aliases: Mapping[str, str]) -> None:
    """Write an aggregated report, whose first column is the row number, as one CSV part file.

    The header is written as row 0 because header names derived from the data may differ only in
    case, which column names cannot.
    """
    header_df = numbered_df.sparkSession.range(1).select(
        "id", *map(lit, _build_header(numbered_df, aliases))
    )
    string_columns = (col(name).cast("string") for name in numbered_df.columns)
    report_df = header_df.union(
        numbered_df.select(numbered_df.columns[0], *string_columns)
    )
    sorted_df = (
        report_df.toDF("_line", *numbered_df.columns)
        .coalesce(1)
        .sortWithinPartitions("_line")
    )
    _write_csv_parts(sorted_df.drop("_line"), path, header=False)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory as ``row_no`` followed by the columns in ``schema``.

    The header must match the schema, and a malformed record fails the read.
    """
    filesystem.require_complete(spark, path)
    df = spark.read.csv(
        path,
        schema=StructType([StructField("", LongType()), *schema]),
        header=True,
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
    return df.toDF(ROW_NUMBER, *df.columns[1:])


def _write_numbered_csv(
    numbered_df: DataFrame, path: str, aliases: Mapping[str, str] | None, **options: str
) -> None:
    columns = (
        upper(name) if dtype == "boolean" else name
        for name, dtype in numbered_df.dtypes
    )
    _write_csv_parts(
        numbered_df.select(*columns).toDF(*_build_header(numbered_df, aliases)),
        path,
        header=True,
        **options,
    )


def _build_header(
    numbered_df: DataFrame, aliases: Mapping[str, str] | None
) -> list[str]:
    return ["", *((aliases or {}).get(name, name) for name in numbered_df.columns[1:])]


def _write_csv_parts(df: DataFrame, path: str, header: bool, **options: str) -> None:
    df.write.csv(
        path, mode="overwrite", header=header, lineSep="\n", **_CSV_OPTIONS, **options
    )
    filesystem.mark_complete(df.sparkSession, path)
