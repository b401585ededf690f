from __future__ import annotations

import re
from itertools import combinations
from random import Random
from unicodedata import normalize

import pytest

from docketry.llm import decontamination, queries
from docketry.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.samples import (
    BLANK_ROWS,
    assert_columns_preserved,
    replace_random_words,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, read_rows

COLUMNS = (
    "doc_id",
    "contaminated",
    "item_id",
    "first_word",
    "last_word",
    "overlap_words",
)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force(doc_id: int | None, text: str | None, items: list[tuple]) -> tuple:
    doc_words, matches = tokenize_words(text), []
    for item_id, item in ((item_id, tokenize_words(item)) for item_id, item in items):
        size = min(len(item), 13)
        max_mismatches = (size >= 8) + (size == 13)
        for start in range(len(doc_words) - size + 1 if size else 0):
            for item_start in range(len(item) - size + 1):
                if (
                    sum(
                        a != b
                        for a, b in zip(
                            doc_words[start : start + size], item[item_start:]
                        )
                    )
                    <= max_mismatches
                ):
                    matches.append((item_id, start, start + size - 1, size))
    if not matches:
        return doc_id, False, None, None, None, None
    item_ids, starts, ends, sizes = zip(*matches)
    return doc_id, True, min(item_ids), min(starts), max(ends), max(sizes)


@pytest.mark.parametrize(
    ("filter_bits", "crowd"), [(64, 16), (1 << 28, 16), (1 << 28, 0)]
)
def test_flags_match_brute_force(spark, monkeypatch, filter_bits, crowd):
    monkeypatch.setattr(decontamination, "CROWD", crowd)
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = Random(1)
    items = [words(rng, size) for size in (1, 2, 5, 7, 8, 9, 12, 13, 14, 30, 45)]
    texts = []
    for item in items * 25:
        start = rng.choice([0, 0, rng.randrange(max(len(item) - 4, 1))])
        excerpt = replace_random_words(
            rng, item[start:], rng.randint(0, min(len(item), 4))
        )
        prefix, suffix = (words(rng, rng.choice([0, 1, 15])) for _ in range(2))
        texts.append(
            rng.choice([" ", ", ", "\n", " — "]).join(prefix + excerpt + suffix).title()
        )
    rows = [*enumerate(texts), (7, texts[7]), (None, " ".join(items[-1])), *BLANK_ROWS]
    items = [*enumerate(map(" ".join, [*items, items[-1]])), (50, None), (51, "")]
    expected = [brute_force(*row, items) for row in rows]
    assert 40 < sum(row[1] for row in expected) < 160
    result_df = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert_rows_equal(result_df.select(*COLUMNS), expected)


@pytest.mark.parametrize(("size", "allowed"), [(13, 2), (8, 1)])
def test_detects_overlaps_only_within_substitution_limit(spark, size, allowed):
    item = words(Random(2), size)
    patterns = [
        *combinations(range(size), allowed),
        *combinations(range(size), allowed + 1),
    ]
    texts = [
        " ".join("x" if n in positions else w for n, w in enumerate(item))
        for positions in patterns
    ]
    input_df = make_documents_df(spark, enumerate(texts))
    result_df = drop_contaminated(
        input_df, make_benchmark_df(spark, [(None, " ".join(item))])
    )
    assert_rows_equal(
        result_df.select("doc_id"),
        [(n,) for n, p in enumerate(patterns) if len(p) > allowed],
    )
    assert_columns_preserved(result_df, input_df)


def test_min_words_skips_short_benchmark_items(spark):
    input_df = make_documents_df(spark, [(1, "well, yes"), (2, "it is blue")])
    benchmark_df = make_benchmark_df(spark, [(1, "Yes."), (2, "It is blue")])
    assert_rows_equal(
        drop_contaminated(input_df, benchmark_df, OverlapRule(min_words=3)).select(
            "doc_id"
        ),
        [(1,)],
    )


def test_join_output_scales_linearly_for_templated_benchmark(spark, monkeypatch):
    rng, join_row_counts = Random(6), []
    prefix = "which of the following is the best answer to".split()

    def spy_on_join(join):
        def wrapper(*args):
            joined_df = join(*args)
            join_row_counts[-1] += joined_df.count()
            return joined_df

        return wrapper

    for name in ("spread_join", "look_up"):
        monkeypatch.setattr(
            decontamination, name, spy_on_join(getattr(decontamination, name))
        )
    for n_items in (1000, 4000):
        join_row_counts.append(0)
        suffixes = [
            [f"w{n}x{position}" for position in range(5)] for n in range(n_items)
        ]
        items = [(n, " ".join(prefix + suffix)) for n, suffix in enumerate(suffixes)]
        texts = [
            prefix + replace_random_words(rng, suffix, rng.randint(1, 5))
            for suffix in suffixes
        ]
        rows = [(n, " ".join([f"own{n}", *text])) for n, text in enumerate(texts)]
        # Checking each document's source item is enough: others share only the nine-word prefix.
        expected = [brute_force(*row, [item]) for row, item in zip(rows, items)]
        assert expected[:9] == [brute_force(*row, items) for row in rows[:9]]
        result_df = flag_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        )
        assert_rows_equal(result_df.select(*COLUMNS), expected)
    assert join_row_counts[1] < 4.4 * join_row_counts[0] < 500_000


def test_detects_overlaps_in_non_ascii_text_and_at_end_of_long_text(spark):
    rng = Random(3)
    accented = f"{random_text(rng, 14, 'éñüa')}"
    cjk_text = "春眠不覺曉處處聞啼鳥夜來風雨聲"
    rows = [
        (1, normalize("NFD", accented.upper())),
        (2, f"他說{cjk_text[:5]}，{cjk_text[5:]}。"),
        (3, f"{random_text(rng, 200_000)} {accented}"),
        (3, "another text under the same id"),
    ]
    benchmark_df = make_benchmark_df(spark, [(1, accented), (2, cjk_text)])
    result_df = flag_contaminated(make_documents_df(spark, rows), benchmark_df)
    expected = [(1, 1, 0), (2, 2, 2), (3, 1, 200_000), (3, None, None)]
    assert_rows_equal(result_df.select("doc_id", "item_id", "first_word"), expected)


@pytest.mark.parametrize("rows", [[], [(1, random_text(Random(4), 30))]])
def test_empty_benchmark_flags_nothing(spark, rows):
    result_df = drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    )
    assert_rows_equal(result_df.select("doc_id", "text"), rows)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("######",))


def test_benchmark_overlaps_job_flags_all_documents_containing_an_item(
    spark, typical_dir
):
    items = [
        " ".join(tokenize_words(r["text"]))
        for r in read_rows(f"{typical_dir}/benchmark.parquet")
    ]
    rows = read_rows(f"{typical_dir}/documents.parquet")
    texts = {row["doc_id"]: " ".join(tokenize_words(row["text"])) for row in rows}
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result_rows = queries.benchmark_overlaps(spark, typical_dir).collect()
    flagged_ids = {row.doc_id for row in result_rows if row.contaminated}
    assert (
        len(result_rows) == len(texts)
        and exact_match_ids
        and exact_match_ids <= flagged_ids
    )
    assert all(
        brute_force(n, texts[n], list(enumerate(items)))[1]
        for n in flagged_ids - exact_match_ids
    )
