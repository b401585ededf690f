"""Incrementally update the case tables and their flat file from a partial scrape."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    octet_length,
    struct,
    when,
)

from docketry.operators.rows import count_per_key
from docketry.operators.skew import spread_join
from docketry.schemas import Tables
from docketry.workspace import MaterializeFn

MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 64


@dataclass(frozen=True)
class ScrapedCases:
    """The case ``codes`` in a scrape, with their row counts in each scraped table.

    If ``small`` is true, the codes are broadcast so stored rows are filtered without a shuffle.
    """

    codes: DataFrame
    small: bool

    @classmethod
    def of(cls, scraped_tables: Tables, materialize_fn: MaterializeFn) -> ScrapedCases:
        """Build an instance from the cases that have a row in any scraped table."""
        codes = materialize_fn(
            count_per_key(scraped_tables, ["case_code"]).dropna(subset="case_code"),
            "codes",
        )
        (n_bytes,) = codes.agg(
            F.sum(octet_length("case_code") + _BYTES_PER_ENTRY)
        ).first()
        return cls(codes, (n_bytes or 0) <= MAX_BROADCAST_BYTES)

    def present_in(self, table: str) -> ScrapedCases:
        """Return the cases with scraped rows in the given table."""
        return replace(self, codes=self.codes.filter(col(table) > 0))

    def absent_from(self, table: str) -> ScrapedCases:
        """Return the cases with scraped rows only in other tables."""
        return replace(self, codes=self.codes.filter(col(table) == 0))

    def rows_in(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows for these cases."""
        return self._join(df, "left_semi")

    def replace_rows(self, df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Replace all rows for these cases in ``df`` with ``new_df``."""
        return self._join(df, "left_anti").unionByName(new_df).select(df.columns)

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        codes = self.codes.select("case_code")
        if self.small:
            return df.join(broadcast(codes), "case_code", how)
        return spread_join(df, codes, ["case_code"], how)


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ``inserted``, ``updated`` and ``deleted`` cases, using null-safe comparison.

    Both inputs must have one row per case. Updates list their ``changed_columns``. Each change
    contains the new row, or the old row for deletes.
    """
    value_cols = [name for name in new_df.columns if name != "case_code"]
    before, after = col("before"), col("after")
    change_type = when(before.isNull(), "inserted").when(after.isNull(), "deleted")
    is_update = col("change") == "updated"
    changed_cols = (
        when(is_update & ~before[name].eqNullSafe(after[name]), name)
        for name in value_cols
    )
    return (
        old_df.select("case_code", struct(value_cols).alias("before"))
        .join(
            new_df.select("case_code", struct(value_cols).alias("after")),
            "case_code",
            "full",
        )
        .filter(~before.eqNullSafe(after))
        .withColumns(
            {"change": change_type.otherwise("updated"), "row": coalesce(after, before)}
        )
        .withColumn("changed_columns", array_compact(array(*changed_cols)))
        .select("change", "changed_columns", "case_code", "row.*")
    )
