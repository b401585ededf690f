"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "id",
    "size",
    "count",
    "spans",
    "chunks",
    "score",
    "start",
    "a.b",
    "c d",
)
BLANK_ROWS = [
    (901, None),
    (902, None),
    (903, ""),
    (904, ""),
    (905, " \n\t"),
    (906, " \n\t"),
]


def words(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéñ"
) -> list[str]:
    """Generate `count` random words. Duplicates are possible but rare."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)]


def random_text(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéñ"
) -> str:
    """Generate a string of `count` space-separated random words."""
    return " ".join(words(rng, count, alphabet))


def replace_random_words(rng: Random, tokens: list[str], count: int) -> list[str]:
    """Return a copy of `tokens` with `count` of them replaced by random words."""
    tokens = list(tokens)
    for index in rng.sample(range(len(tokens)), count):
        (tokens[index],) = words(rng, 1)
    return tokens


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition DataFrame of (doc_id, text) rows plus `CONFLICTING_COLUMNS`."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    table = pa.Table.from_pylist(
        rows, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that the result has the input's columns and the conflicting ones are unmodified."""
    assert result_df.columns == input_df.columns
    assert {
        row[name] for row in result_df.collect() for name in CONFLICTING_COLUMNS
    } <= {"mine"}
