"""Salted joins and partitioning helpers for skewed data.

A consolidated case or a high-volume filer can account for a third of a table. Aggregations
tolerate this because of map-side partial aggregation. Row-preserving joins do not, and Spark's AQE
skew join optimization does not apply when the other side is an aggregate on the same key. These
joins therefore detect the hot keys first and salt only those.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from docketry.workspace import checkpoint

# A key is hot if it has at least MIN_HOT_ROWS rows. Only the top MAX_HOT_KEYS are salted; any
# other key has less than 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MIN_HOT_ROWS = 5000
MAX_HOT_KEYS = 1000
_SAMPLES_PER_HOT_KEY = 50


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent values of a set of key columns.

    Each hash maps to its skew factor: the estimated row count divided by the hot key threshold.
    """

    keys: tuple[str, ...]
    hashes: Mapping[int, float]

    @classmethod
    def find(cls, df: DataFrame, *keys: str, min_rows: int | None = None) -> HotKeys:
        """Detect hot keys by sampling. The keys found affect performance only, never results."""
        min_rows = min_rows or MIN_HOT_ROWS
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
        counts = (
            df.select(*keys).sample(fraction, seed=0).groupBy(xxhash64(*keys)).count()
        )
        skew_factors = counts.withColumn("count", col("count") / (min_rows * fraction))
        hot_keys_df = skew_factors.filter("count >= 1").orderBy(desc("count"))
        return cls(keys, dict(hot_keys_df.take(MAX_HOT_KEYS)))

    def holds(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self._is_among(self.hashes) if self.hashes else lit(False)

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run ``df.join(lookup, keys, how)``, salting hot keys to spread them across partitions.

        The more skewed a key is, the more its lookup rows are replicated, so ``lookup`` should be
        the side with few rows per key. The salt is a hash of the row, which keeps it deterministic
        across task retries; rows should therefore be distinct, even if only by an ID.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would repeat the copied lookup rows")
        if not self.hashes:
            return df.join(lookup, list(self.keys), how)
        if df.select(*self.keys).dtypes != lookup.select(*self.keys).dtypes:
            raise TypeError(
                "the keys must have the same types on both sides to hash alike"
            )
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_salts = self._n_salts(most=4 * n_partitions)
        salted = df.withColumn("_salt", pmod(F.hash(*df.columns), n_salts))
        replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")

    def _n_salts(self, most: int) -> Column:
        hashes_by_salt_count = defaultdict(list)
        for key_hash, skew_factor in self.hashes.items():
            hashes_by_salt_count[min(most, 4 << int(skew_factor).bit_length())].append(
                key_hash
            )
        branches = (
            when(self._is_among(hashes), n_salts)
            for n_salts, hashes in hashes_by_salt_count.items()
        )
        return coalesce(*branches, lit(1))

    def _is_among(self, hashes: Collection[int]) -> Column:
        quoted_keys = ", ".join(f"`{key}`" for key in self.keys)
        return expr(f"xxhash64({quoted_keys}) IN ({', '.join(map(str, hashes))})")


def spread_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect the hot keys of ``df`` and run a salted join. ``df`` should be cheap to scan."""
    return HotKeys.find(df, *keys).join(df, lookup, how)


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two cheap-to-scan DataFrames, salting each hot key on its more skewed side."""
    hot_left = HotKeys.find(left, *keys)
    hot_right = HotKeys.find(right, *keys)
    right_skewed_hashes = {
        key: n for key, n in hot_right.hashes.items() if n > hot_left.hashes.get(key, 0)
    }
    right_skewed = HotKeys(tuple(keys), right_skewed_hashes)
    if not right_skewed.hashes:
        return hot_left.join(left, right)
    is_right_skewed = right_skewed.holds()
    return hot_left.join(
        left.filter(~is_right_skewed), right.filter(~is_right_skewed)
    ).unionByName(
        right_skewed.join(right.filter(is_right_skewed), left.filter(is_right_skewed))
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Rows should be fixed-width. A larger DataFrame gets no hint and uses a regular shuffle join.
    """
    df = checkpoint(df)
    return broadcast(df) if df.count() <= max_rows else df


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a batch scan by ``key`` if it has fewer partitions than there are cores.

    Intended for highly compressed text, where a few megabytes can take many seconds to process.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
