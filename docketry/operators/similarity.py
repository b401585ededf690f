"""Edit-distance similarity joins that use blocking signatures to avoid an all-pairs comparison."""

from __future__ import annotations

from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, levenshtein

from docketry.operators.rows import union_all
from docketry.operators.skew import spread_join
from docketry.workspace import materialize

# The number of two-character deletion variants is quadratic in the string length, so longer
# strings mask two of a fixed number of segments instead.
_MAX_DELETION_KEY_LENGTH = 40
_N_SEGMENTS = 8
_MAX_EDIT_DISTANCE = 2

# Maximum keys per segment signature. Larger blocks are subdivided using the masked text.
CROWD = 16


def with_typo_signatures(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each row by ``signature``, a hash of its text with at most one character deleted.

    Two strings share a signature if they differ by a single deletion, insertion, substitution or
    transposition of adjacent characters.
    """
    return (
        df.withColumn("_at", expr(f"explode(sequence(0, length({text_col})))"))
        .filter(
            f"_at = 0 OR substr({text_col}, _at, 1) <> substr({text_col}, _at + 1, 1)"
        )
        .withColumn(
            "signature",
            expr(f"xxhash64(left({text_col}, _at) || substr({text_col}, _at + 2))"),
        )
        .drop("_at")
    )


def find_pairs_within_two_edits(keys: DataFrame) -> DataFrame:
    """Return all pairs of distinct ``key`` values whose Levenshtein ``distance`` is 1 or 2.

    A self-join on :func:`compute_edit_signatures` generates candidate pairs, which are then
    filtered by exact distance.
    """
    signatures = compute_edit_signatures(keys)
    distance = levenshtein("key_a", "key_b", _MAX_EDIT_DISTANCE)
    return (
        signatures.toDF("key_a", "signature")
        .join(signatures.toDF("key_b", "signature").hint("merge"), "signature")
        .filter("key_a < key_b")
        .select("key_a", "key_b", distance.alias("distance"))
        .filter("distance > 0")
        .distinct()
    )


def compute_edit_signatures(keys: DataFrame) -> DataFrame:
    """Return the distinct ``signature`` values of each ``key``; keys within two edits share one.

    Short keys delete up to two characters and long keys mask two segments. Names with a common
    suffix may differ only in the masked segments, so oversized blocks are subdivided iteratively by
    computing signatures of the masked text. As a result, many keys share a signature only if they
    are nearly identical.
    """
    texts = keys.selectExpr("key", "key AS text", "0L AS context")
    signature_dfs = []
    while True:
        signature_dfs.append(
            _deletion_signatures(
                texts.filter(length("text") <= _MAX_DELETION_KEY_LENGTH)
            )
        )
        long_texts = texts.filter(
            length("text") > _MAX_DELETION_KEY_LENGTH - _MAX_EDIT_DISTANCE
        )
        if long_texts.isEmpty():
            return union_all(signature_dfs).repartition("signature").distinct()
        masked = materialize(_segment_signatures(long_texts).distinct(), "signatures")
        block_sizes = masked.groupBy("context").count().filter("count > 1")
        candidates = materialize(
            spread_join(masked, block_sizes, ["context"]), "signatures"
        )
        small_blocks = candidates.filter(col("count") <= CROWD)
        signature_dfs.append(small_blocks.selectExpr("key", "context AS signature"))
        texts = candidates.filter(col("count") > CROWD).drop("count")


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash each key's context with every variant of its text with up to two characters deleted."""
    return (
        texts.selectExpr("*", "explode(sequence(0, length(text))) AS i")
        .selectExpr(
            "key", "context", "i", "concat(left(text, i), substr(text, i + 2)) AS rest"
        )
        .selectExpr("key", "context", "rest", "explode(sequence(i, length(rest))) AS j")
        .selectExpr(
            "key",
            "xxhash64(context, left(rest, j) || substr(rest, j + 2)) AS signature",
        )
    )


def _segment_signatures(texts: DataFrame) -> DataFrame:
    """Return each pair of masked segments as ``text``, with a hash of the rest as ``context``.

    Segment boundaries are based on the length ``n`` of the shorter string in a pair. Two edits
    affect at most two segments, leaving the prefix, middle and suffix unchanged. The other string
    is ``extra`` characters longer, and its middle is offset by ``shift`` characters.
    """
    masks = ", ".join(
        f"struct({first} AS first, {second} AS second, {extra} AS extra, {shift} AS shift)"
        for first, second in combinations(range(_N_SEGMENTS), 2)
        for extra in range(_MAX_EDIT_DISTANCE + 1)
        for shift in range(-1, _MAX_EDIT_DISTANCE + 1)
        if abs(shift) + abs(extra - shift) <= _MAX_EDIT_DISTANCE
    )

    def offset_expr(segment: str) -> str:
        return f"int(n * ({segment}) div {_N_SEGMENTS})"

    def substring_expr(begin: str, end: str) -> str:
        return f"substr(text, {begin} + 1, {end} - ({begin}))"

    boundaries = [
        "0",
        offset_expr("first"),
        f"{offset_expr('first + 1')} + shift",
        f"{offset_expr('second')} + shift",
        f"{offset_expr('second + 1')} + extra",
        "n + extra",
    ]
    prefix, first_masked, middle, second_masked, suffix = (
        substring_expr(*span) for span in pairwise(boundaries)
    )
    return (
        texts.selectExpr("*", f"inline(array({masks}))")
        .withColumn("n", length("text") - col("extra"))
        .selectExpr(
            "key",
            f"{first_masked} || {second_masked} AS text",
            f"xxhash64(context, n, first, second, {prefix}, {middle}, {suffix}) AS context",
        )
    )
