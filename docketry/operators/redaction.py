"""Redact party names and addresses from cases that the court is presumed to have sealed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, lit, struct, when, zeroifnull

from docketry.operators.rows import (
    ROW_ORDER,
    count_per_key,
    number_rows,
    union_all,
    with_row_order,
)
from docketry.operators.skew import spread_join
from docketry.schemas import Tables
from docketry.workspace import materialize, run_concurrently_by_key

# Columns that contain a party name or address, or link to a page that does.
_NULLED_COLUMNS = {
    "case_overviews": ("style", "url"),
    "case_parties": ("addr",),
    "lawyers": (),
    "judgments": ("party",),
    "case_events": ("link",),
}
# Join keys between lawyers and their clients, so distinct values must stay distinct.
_PSEUDONYMIZED_COLUMNS = {"case_parties": "name", "lawyers": "party_name"}


def find_sealed_cases(
    missing_cases: DataFrame, stored_tables: Tables, min_missed: int
) -> DataFrame:
    """Return codes of cases missing from at least ``min_missed`` scrapes with no stored rows."""
    stored_codes = union_all(
        df.select("case_code") for df in stored_tables.values()
    ).distinct()
    candidate_codes = missing_cases.filter(col("n_missed") >= min_missed).select(
        "case_code"
    )
    return candidate_codes.join(stored_codes, "case_code", "left_anti")


def redact_cases(tables: Tables, sealed_cases: DataFrame) -> dict[str, DataFrame]:
    """Redact the sealed cases' party details in all five case tables, keeping every row.

    Party names are replaced with "Party 1", "Party 2" and so on, in row order within each case. A
    lawyer's client gets the same label, or "Party 0" if no party has that name, so each side keeps
    its lawyers. Null names stay null, and the operation is idempotent.
    """
    labels = materialize(
        _number_party_names(tables["case_parties"], sealed_cases), "labels"
    )
    sealed_flags = sealed_cases.select("case_code", lit(True).alias("sealed"))

    def mask_if_sealed(column: str, replacement: Column | None = None) -> Column:
        return when(col("sealed") & isnotnull(column), replacement).otherwise(
            col(column)
        )

    def redact_table(table: str) -> DataFrame:
        df = spread_join(tables[table], sealed_flags, ["case_code"], "left")
        masked_cols = {
            column: mask_if_sealed(column) for column in _NULLED_COLUMNS[table]
        }
        if column := _PSEUDONYMIZED_COLUMNS.get(table):
            keyed_df = df.withColumn(
                "who", struct("case_code", col(column).alias("name"))
            )
            df = spread_join(materialize(keyed_df, table), labels, ["who"], "left")
            masked_cols[column] = mask_if_sealed(
                column, concat(lit("Party "), zeroifnull("label"))
            )
        return materialize(
            df.withColumns(masked_cols).select(tables[table].columns), "redacted"
        )

    return run_concurrently_by_key(sealed_cases.sparkSession, tables, redact_table)


def count_rows_per_case(tables: Tables, cases: DataFrame) -> DataFrame:
    """Count each case's rows in each table. The result contains no party details."""
    counts = count_per_key(tables, ["case_code"])
    return (
        cases.select("case_code")
        .join(counts, "case_code", "left")
        .fillna(0, list(tables))
    )


def _number_party_names(parties: DataFrame, sealed_cases: DataFrame) -> DataFrame:
    """Number the distinct names within each sealed case, using a single distributed sort."""
    named_df = (
        with_row_order(parties)
        .select("case_code", "name", ROW_ORDER)
        .dropna(subset="name")
    )
    first_occurrences = (
        spread_join(named_df, sealed_cases, ["case_code"], "left_semi")
        .groupBy("case_code", "name")
        .agg(F.min(ROW_ORDER).alias(ROW_ORDER))
    )
    numbered_df = number_rows(
        first_occurrences, "number", "case_code", ROW_ORDER, "name"
    )
    case_offsets = numbered_df.groupBy("case_code").agg(F.min("number").alias("start"))
    return spread_join(numbered_df, case_offsets, ["case_code"]).selectExpr(
        "struct(case_code, name) AS who", "number - start + 1 AS label"
    )
