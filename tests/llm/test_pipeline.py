from __future__ import annotations

from contextlib import ExitStack
from itertools import combinations
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from docketry.llm import corpus
from docketry.llm.scratch import Scratch, holding
from docketry.workspace import materialize
from tests.llm.samples import (
    assert_columns_preserved,
    replace_random_words,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.llm.test_decontamination import brute_force as overlap
from tests.llm.test_line_dedup import remove_duplicate_passages
from tests.llm.test_packing import encode_text
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def write_data_folder(data_dir: Path, rows: list[tuple], benchmark_text: str) -> str:
    rows = [{"doc_id": doc_id, "text": text, "lang": "xx"} for doc_id, text in rows]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    rng = Random(8)
    base = words(rng, 200)
    benchmark_text = random_text(rng, 20)
    page = "\n".join(random_text(rng, 6) for _ in range(30))
    rows = [(1, " ".join(base)), (2, page), (None, random_text(rng, 50_000))]
    rows += [
        (3, f"{page}\n{random_text(rng, 60)} my own"),
        (31, f"{page}\nlittle else"),
    ]
    rows += [(10, None), (11, ""), (12, "12 34"), (20, page), rows[0]]
    rows += [
        (30, " ".join(replace_random_words(rng, base, 2))),
        (40, f"{random_text(rng, 50)} {benchmark_text}"),
    ]
    data_dir = write_data_folder(tmp_path, rows, benchmark_text)
    input_df = docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    remaining_ids = {doc_id for doc_id, _ in rows}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{10, 11, 12}, {20}, {30, 31}, {40}]
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        } == remaining_ids
        assert_columns_preserved(docs_df, input_df)

    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert docs_df.count() == 4 and all(
        row.n_chars == len(row.text) for row in rows_by_id.values()
    )
    assert (
        rows_by_id[2].text == page
        and rows_by_id[3].text.endswith("my own")
        and rows_by_id[3].n_chars < 600
    )
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert {
        doc_id for (doc_id,) in collect_sorted_rows(pieces_df, "doc_id")
    } == remaining_ids


def test_line_dedup_keeps_shared_passage_only_in_first_document(spark, tmp_path):
    rng, texts, expected = Random(4), [], []
    for n_lines in range(3, 7):
        passage = [random_text(rng, 20) for _ in range(n_lines)]
        for copy_index in range(5):
            before, after = (
                [random_text(rng, 25) for _ in range(n)] for n in (1 + copy_index, 2)
            )
            texts.append("\n".join(before + passage + after))
            expected.append("\n".join(before + after) if copy_index else texts[-1])
    data_dir = write_data_folder(tmp_path, [*enumerate(texts)], "an item")
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    actual = collect_sorted_rows(
        corpus_pipeline.line_dedup(spark, input_df, data_dir),
        "doc_id",
        "text",
        "n_chars",
    )
    assert sorted(actual) == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(expected)
    ]


def get_cluster_min_ids(*versions: dict[int, str]) -> set[int]:
    """Return the minimum ID of each near-duplicate cluster, using edges from all text versions."""
    labels = {doc_id: doc_id for doc_id in versions[0]}
    for texts in versions:
        shingle_sets = {
            doc_id: set(zip(*(texts[doc_id].split()[k:] for k in range(5))))
            or {texts[doc_id]}
            for doc_id in labels
        }
        for left_id, right_id in combinations(shingle_sets, 2):
            if 5 * len(shingle_sets[left_id] & shingle_sets[right_id]) >= 4 * len(
                shingle_sets[left_id] | shingle_sets[right_id]
            ):
                merged_labels = {labels[left_id], labels[right_id]}
                labels = {
                    doc_id: min(merged_labels) if label in merged_labels else label
                    for doc_id, label in labels.items()
                }
    return set(labels.values())


def test_end_to_end_run_matches_chained_reference_stages(spark, tmp_path):
    rng = Random(11)
    benchmark_words = words(rng, 20)
    footer = [random_text(rng, 20) for _ in range(3)]
    pages = [
        [random_text(rng, 40) for _ in range(rng.choice([1, 8]))] for _ in range(30)
    ]
    pages += [
        [*page[:3], f"{page[3]} x", *page[4:]] for page in pages[:12] if len(page) > 1
    ]
    pages += [[*page, *footer] for page in pages[12:20]]
    pages += [
        [random_text(rng, 9), " ".join(replace_random_words(rng, benchmark_words, n))]
        for n in (0, 2, 9)
    ]
    rows = list(enumerate(map("\n".join, rng.sample(pages, len(pages)))))
    rows += [(100, None), (101, "1 2 3"), (102, rows[0][1])]
    data_dir = write_data_folder(tmp_path, rows, " ".join(benchmark_words))

    original_texts = {
        doc_id: text for doc_id, text in rows if any(map(str.isalpha, text or ""))
    }
    deduped_texts = {
        doc_id: text
        for doc_id, text in remove_duplicate_passages(list(original_texts.items()))
        if text
    }
    canonical_ids = get_cluster_min_ids(deduped_texts, original_texts)
    assert canonical_ids < get_cluster_min_ids(deduped_texts)
    clean_ids = {
        doc_id
        for doc_id in canonical_ids
        if not overlap(doc_id, deduped_texts[doc_id], [(1, " ".join(benchmark_words))])[
            1
        ]
    }
    assert len(clean_ids) == len(canonical_ids) - 2

    original_conf = spark.conf.getAll
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "docketry")
    pieces_df = corpus_pipeline.run(spark, data_dir)
    assert_rows_equal(
        pieces_df.groupBy("doc_id").sum("length"),
        [(doc_id, len(encode_text(deduped_texts[doc_id]))) for doc_id in clean_ids],
    )
    assert spark.conf.getAll == original_conf
    assert not any(
        list(scratch_dir.glob(f"{name}-*")) for name, _ in corpus_pipeline.STAGES[:-1]
    )


def test_config_override_lasts_until_last_context_exits(spark):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(holding(session, conf_key, "7"))
        second.enter_context(holding(session, conf_key, "7"))
        first.close()
        assert session.conf.get(conf_key) == "7"
    assert session.conf.get(conf_key, None) is None
    session.conf.set(conf_key, "9")
    with holding(session, conf_key, "7"):
        assert session.conf.get(conf_key) == "9"


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_folder(tmp_path, [], "an item")
    ).isEmpty()


def test_broadcasts_only_tables_within_size_limit(spark):
    small_df = materialize(spark.range(10))
    for payload_bytes, join_strategy in (
        (0, "BroadcastHashJoin"),
        (corpus.MAX_BROADCAST_BYTES, "SortMergeJoin"),
    ):
        assert join_strategy in get_physical_plan(
            spark.range(10).join(
                corpus.broadcast_if_fits(small_df, payload_bytes), "id"
            )
        )


def test_scratch_cleans_up_only_its_own_tables_on_failure(spark):
    external_df = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), Scratch(spark) as scratch:
        files = scratch.write(external_df, "copy").inputFiles()
        scratch.discard(external_df)
        raise ZeroDivisionError
    assert files and not any(Path.from_uri(file).exists() for file in files)
    assert external_df.count() == 3


def test_near_dedup_counts_shingles_using_two_rows_per_text(
    spark, tmp_path, rows_from_groups
):
    rng = Random(9)
    bases = [words(rng, 200) for _ in range(40)]
    texts = [*bases, *(replace_random_words(rng, base, 1) for base in bases)]
    data_dir = write_data_folder(
        tmp_path, list(enumerate(map(" ".join, texts))), "item"
    )
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    deduped_df = corpus_pipeline.near_dedup(spark, input_df, data_dir)
    assert_rows_equal(
        deduped_df.select("doc_id"), [(doc_id,) for doc_id in range(len(bases))]
    )
    assert max(rows_from_groups) == 2 * len(texts)
