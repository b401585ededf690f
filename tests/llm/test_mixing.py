from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import cycle
from math import ceil, floor
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from docketry.llm import corpus, queries
from docketry.llm.mixing import (
    weights_by_source,
    round_robin_weights,
    apply_mix_plan,
    plan_mix,
)
from tests.llm.samples import (
    assert_columns_preserved,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_rows, collect_sorted_rows


def make_sourced_df(spark, rows):
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )
    return df.withColumns(
        {name: lit("mine") for name in ("copies", "weight", "origin")}
    )


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_target_sizes(source_sizes: Counter) -> dict[str | None, Fraction]:
    """Allocate 150% of the corpus size across sources using round-robin weights 5, 2, 1.

    Cap each source at twice its size and redistribute the excess until none exceeds its cap.
    """
    sources = sorted(source_sizes, key=lambda source: (source is None, source or ""))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    capped_targets = {}
    while True:
        size_per_weight = (
            Fraction(3, 2) * source_sizes.total() - sum(capped_targets.values())
        ) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if size_per_weight * weight > 2 * source_sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_valid_mixing_plan(plan, rows: list[tuple]) -> None:
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += count_words(text)
    targets = compute_target_sizes(source_sizes)
    expected = [
        (doc_id, count_words(text), src, source_sizes[src], float(targets[src]))
        for doc_id, text, src in rows
    ]
    assert_rows_equal(
        plan.select("doc_id", "size", "source", "source_size", "target"), expected
    )
    plan_rows = plan.collect()
    for source, target in targets.items():
        source_rows, rate = [
            row for row in plan_rows if row.source == source
        ], target / (source_sizes[source] or 1)
        assert all(floor(rate) <= row.copies <= ceil(rate) <= 2 for row in source_rows)
        assert all(row.taken == row.copies * row.size for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def make_edge_case_corpus() -> list[tuple]:
    rng = Random(3)
    sources = ["hot"] * 8 + ["", "B", "a", "é", "￿", "𝒳", None]
    doc_sizes = enumerate(rng.choices([1, 5, 5, 90], k=400))
    rows = [
        (doc_id, random_text(rng, size), rng.choice(sources))
        for doc_id, size in doc_sizes
    ]
    rows += [(500, None, "blank"), (501, "", "blank"), (502, " \v\f\r\n\t", "a")]
    rows += [(503, "one\xa0word", "z")]
    return [*rows, *[rows[0]] * 60, (None, "no id", None), (504, "long " * 4000, "hot")]


def test_plan_matches_systematic_sampling_per_source(
    many_ranges, small_is_hot, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    rows = make_edge_case_corpus()
    plan = plan_mix(
        make_sourced_df(many_ranges, rows),
        round_robin_weights(5, 2, 1),
        share=1.5,
        seed=7,
    )
    assert_valid_mixing_plan(plan, rows)

    hashed_df = plan.select(
        "*",
        xxhash64("doc", lit(7)).alias("draw"),
        pmod(xxhash64("source", lit(7)), lit(10**12)).alias("offset"),
    )
    running_totals, expected = {}, []
    for row in sorted(hashed_df.collect(), key=lambda row: (row.size, row.draw)):
        start = running_totals.get(row.source, Fraction(row.offset, 10**12))
        running_totals[row.source] = start + Fraction(row.target) / (
            row.source_size or 1
        )
        expected.append((row.doc_id, floor(running_totals[row.source]) - floor(start)))
    assert_rows_equal(plan.select("doc_id", "copies"), expected)


def test_mix_replicates_rows_as_planned_and_skips_unweighted_sources(spark):
    input_df = make_sourced_df(
        spark, [*make_edge_case_corpus(), (600, "very long " * 500_000, "huge")]
    )
    plan = plan_mix(
        input_df, weights_by_source({"hot": 3, None: 0.5}), share=0.03, max_copies=3
    )
    planned_counts_df = (
        plan.groupBy("doc_id", "source").agg(F.sum("copies").alias("n")).filter("n > 0")
    )
    assert {
        source for (source,) in collect_sorted_rows(planned_counts_df, "source")
    } == {"hot", None}
    assert plan.filter("doc_id = 600").first().size == 1_000_000
    mixed_df = apply_mix_plan(input_df, plan)
    assert_rows_equal(mixed_df.groupBy("doc_id", "source").count(), planned_counts_df)
    assert_columns_preserved(mixed_df, input_df)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_corpus_without_words_has_zero_targets(spark, rows):
    plan = plan_mix(make_sourced_df(spark, rows), round_robin_weights(1))
    assert_rows_equal(
        plan.select("doc_id", "target", "taken"), [(row[0], 0.0, 0) for row in rows]
    )


def test_source_mix_query_meets_every_target(spark, typical_dir):
    records = read_rows(f"{typical_dir}/documents.parquet")
    rows = [(row["doc_id"], row["text"], row["source"]) for row in records]
    assert_valid_mixing_plan(queries.source_mix(spark, typical_dir), rows)
