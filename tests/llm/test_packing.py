from __future__ import annotations

import os
from collections import defaultdict
from functools import cache
from itertools import accumulate, batched
from pathlib import Path
from random import Random
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docketry.llm import queries
from docketry.llm.packing import (
    HarmonicPacker,
    assemble_padded_sequences,
    pack_documents,
)
from docketry.llm.tokens import TextEncoder, pack_token_ids
from tests.llm.samples import BLANK_ROWS, make_documents_df, random_text
from tests.support import assert_rows_equal, read_rows

FRAGMENTS = [*"aZ é É ß µ ª Σ İ ſ 7 . , ! ' < 日 😀".split(), *" \t\n\v\x1c\x85\xa0́\0"]
FRAGMENTS += ["'s", "'ll", "the", "<|endoftext|>", "x" * 70, "?" * 9]


@cache
def tokenizer(name: str = queries.TOKENIZER_NAME) -> tuple[Tokenizer, TextEncoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), TextEncoder(tokenizer_json)


def encode_text(text: str | None) -> list[int]:
    return [*tokenizer()[0].encode(text or "", add_special_tokens=False).ids, 2]


def group_contiguous_pieces(
    pieces: list, key_col: str, offset_col: str
) -> dict[int, list]:
    """Group pieces by document or sequence and assert that each group is contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        assert [p[offset_col] for p in group] == [
            0,
            *accumulate(p["length"] for p in group),
        ][:-1]
    return groups


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_encoder_matches_reference_tokenizer(name, texts):
    reference, encoder = tokenizer(name)
    assert encoder.goes_by_word == (name == queries.TOKENIZER_NAME)
    expected = [
        pack_token_ids(reference.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert encoder.encode(pa.array(["cut off", *texts])[1:]) == expected


@given(st.lists(st.integers(1, 128), max_size=300))
def test_unsplit_documents_match_standard_harmonic_bin_packing(lengths):
    expected = []
    for k in range(1, 129):
        class_doc_ids = [
            i for i, length in enumerate(lengths) if 128 / (k + 1) < length <= 128 / k
        ]
        expected += [
            list(batch) for batch in batched(class_doc_ids, k) if len(batch) == k
        ]
    packer = HarmonicPacker(128, max_padding=1)
    sequences = defaultdict(list)
    for i, length in enumerate(lengths):
        for sequence_id, _, _, doc_id, *_ in packer.add(
            i, pack_token_ids([7] * length)
        ):
            sequences[sequence_id].append(doc_id)
    assert sorted(sequences.values()) == sorted(expected)


@given(st.lists(st.integers(1, 300), max_size=200), st.sampled_from([0.0, 0.1, 1.0]))
def test_sequence_of_size_class_k_contains_k_pieces_of_that_class(lengths, max_padding):
    packer = HarmonicPacker(128, max_padding)
    sequences = defaultdict(list)
    for doc_id, length in enumerate(lengths):
        for sequence_id, _, size, *_ in packer.add(
            doc_id, pack_token_ids([7] * length)
        ):
            sequences[sequence_id].append(size)
    assert all(
        {128 // size for size in sizes} == {len(sizes)} for sizes in sequences.values()
    )
    flushed_lengths = defaultdict(int)
    for sequence_id, _, size, *_ in packer.finish():
        flushed_lengths[sequence_id] += size
    assert all(
        total <= 128 and total.bit_count() == 1 for total in flushed_lengths.values()
    )
    assert sum(map(sum, sequences.values())) + sum(flushed_lengths.values()) == sum(
        lengths
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = Random(10)
    rows = [(doc_id, random_text(rng, rng.randint(1, 90))) for doc_id in range(300)]
    rows += [(None, random_text(rng, 20_000)), *BLANK_ROWS]
    packed_df = pack_documents(
        make_documents_df(spark, rows), queries.get_tokenizer_path(), 2, capacity=500
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_padded_sequences(packed_df, 9, 500).collect()
    }
    pieces = packed_df.collect()

    def read_piece_bytes(piece) -> bytes:
        return sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]

    actual = {
        doc_id: b"".join(map(read_piece_bytes, group))
        for doc_id, group in group_contiguous_pieces(pieces, "doc_id", "start").items()
    }
    assert actual == {
        doc_id: pack_token_ids(encode_text(text)) for doc_id, text in rows
    }
    for sequence_id, group in group_contiguous_pieces(
        pieces, "sequence_id", "offset"
    ).items():
        _, n_tokens, offsets, token_ids = sequences[sequence_id]
        n_padding = 0 if n_tokens.bit_count() == 1 else 500 - n_tokens
        assert offsets == [piece.offset for piece in group] and n_tokens <= 500
        assert token_ids[4 * n_tokens :] == pack_token_ids([9] * n_padding)


def test_packing_is_independent_of_row_order_within_partition(spark):
    rng = Random(11)
    input_df = make_documents_df(
        spark, [(n % 7, random_text(rng, n)) for n in range(40)] * 2
    ).coalesce(1)
    result, reordered_result = (
        pack_documents(df.checkpoint(), queries.get_tokenizer_path(), 2, capacity=64)
        for df in (input_df, input_df.sortWithinPartitions("text", ascending=False))
    )
    assert_rows_equal(result, reordered_result)
    assert result.filter("start = 0").count() == 80
    assert pack_documents(
        make_documents_df(spark, []), queries.get_tokenizer_path(), 2
    ).isEmpty()


def test_packed_pieces_query_packs_every_token_once_with_low_padding(
    spark, typical_dir
):
    tokens_by_doc = {
        r["doc_id"]: encode_text(r["text"])
        for r in read_rows(f"{typical_dir}/documents.parquet")
    }
    pieces = queries.packed_pieces(spark, typical_dir).collect()
    doc_lengths = {
        doc_id: sum(p.length for p in group)
        for doc_id, group in group_contiguous_pieces(pieces, "doc_id", "start").items()
    }
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for piece in pieces:
        assert piece.ids_crc32 == crc32(
            pack_token_ids(tokens_by_doc[piece.doc_id][piece.start :][: piece.length])
        )
        assert piece.doc_tokens == doc_lengths[piece.doc_id]
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    sequence_lengths = [sum(piece.length for piece in group) for group in sequences]
    padding = sum(
        4096 - length for length in sequence_lengths if length.bit_count() > 1
    )
    assert max(sequence_lengths) <= 4096 and padding < 0.01 * sum(sequence_lengths)
