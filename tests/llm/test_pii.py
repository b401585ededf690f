"""All addresses and numbers in these tests, including their obfuscated forms, are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm import pii, queries
from docketry.llm.pii import PII_KINDS, detect_pii, redact_pii, find_pii_spans
from tests.llm.samples import BLANK_ROWS, assert_columns_preserved, make_documents_df
from tests.support import assert_rows_equal, read_rows

FRAGMENTS = [
    *"a._%+-@ ()01é\n",
    "255",
    "256",
    ".1",
    "b.c",
    "4111111111111111",
    "+1 555",
    "0000",
]
FRAGMENTS += [
    " dot ",
    "[at]",
    " at ",
    "one ",
    "５",
    "​",
    "²",
    "\xa0",
    "plus ",
    "ﬁ",
    "\xad",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        luhn_terms = [
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(match)))
        ]
        return (
            16 <= len(luhn_terms) <= 19
            and sum(d - 9 * (d > 9) for d in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(TEXTS)
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if not span[3]] == find_reference_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)
    (batch_spans,) = pii._find_spans_batch(pa.array(["x", text])[1:]).to_pylist()
    assert [tuple(span.values()) for span in batch_spans] == spans


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo [at] example [dot] com"),
        ("email", "jo(AT)example.com"),
        ("email", "john  [at]  example  [dot]  com"),
        ("email", "jo at example dot co dot uk"),
        ("ip", "l92.O.2.1O"),
        ("card", "4lll 1111 llI1 1111"),
        ("phone", "plus one five five five five five five oh one oh oh"),
        ("email", "jo dot ann at mail dot example dot org"),
        ("email", "jo @ example[.]com"),
        ("email", "jо＠ехample．com"),
        ("email", "j​o@exam\xadple.com"),
        ("email", "oﬃce@exampﬂe.com"),
        ("ip", "192[.]0[.]2[.]7"),
        ("ip", "one nine two dot zero dot 2 dot Seven"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "four 111 1111-1111 one-one one one"),
        ("card", "𝟒111\xa01111–1111 111١"),
        ("phone", "plus one five five five 555 zero one zero zero"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguise):
    text = f"😀 ﬁrst, three dot com: {disguise}, and​ so on"
    assert [
        (k, text[start:end])
        for k, start, end, is_obfuscated in find_pii_spans(text)
        if is_obfuscated
    ] == [(kind, disguise)]


def get_unicode_variants(character: str) -> list[str]:
    if character in "@.":
        word = {"@": "at", ".": "dot"}[character]
        return [character, f" [{word}] ", f"({word.upper()})", f"  {{ {character} }}  "]
    homoglyphs = {"a": "а", "e": "е", "o": "о", "0": "O", "1": "l"}.get(character, "")
    return [character, chr(ord(character) + 0xFEE0), *homoglyphs]


@settings(max_examples=200, deadline=None)
@given(st.data())
def test_obfuscated_spans_match_plain_spans_with_remapped_offsets(data):
    plain_text = "jo.ann@mail.example.org;192.20.2.17;4012-8888-8888-1881;+49-555-2301"
    variants = [
        data.draw(st.sampled_from(get_unicode_variants(character)))
        for character in plain_text
    ]
    offsets = [0, *accumulate(map(len, variants))]
    expected = {
        (kind, offsets[start], offsets[end])
        for kind, start, end in find_reference_spans(plain_text)
    }
    text = "".join(variants)
    assert len(expected) == 4
    assert {span[:3] for span in find_pii_spans(text)} == expected | set(
        find_reference_spans(text)
    )


@pytest.mark.parametrize(
    "text",
    [
        "we met at example.com at noon, one or two of us",
        "version 1.2.3 and 1.2.3.256, card 4111 1111 1111 1112, plus one two",
        "someone said the dot product is zero",
        "look at this dot product, and at the dot on the map",
        "oh, I lol at lo.l.l.o",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_pii_spans(text) == []


@pytest.mark.parametrize("stop", ["[.]", " (.) ", "{ . }", "<.>", "[\xa0.\xa0]"])
def test_prefilter_keeps_email_whose_only_marker_is_a_bracketed_dot(stop):
    text = f"john at example{stop}com"  # Synthetic address.
    (batch_spans,) = pii._find_spans_batch(pa.array([text])).to_pylist()
    assert find_pii_spans(text) == [("email", 0, len(text), True)]
    assert [tuple(span.values()) for span in batch_spans] == find_pii_spans(text)


def test_long_character_runs_take_linear_time(spark):
    runs = [
        "a" * 2_000_000 + "@",
        "7" * 1_000_000,
        "+1" + " " * 500_000,
        "0" * 9000 + ".1.1.1",
    ]
    rows = [(doc_id, f"{run}; jo@example.com") for doc_id, run in enumerate(runs)]
    result = detect_pii(make_documents_df(spark, rows)).select("doc_id", "spans.kind")
    assert_rows_equal(
        result, [(0, ["email"]), (1, ["email"]), (2, ["email"]), (3, ["email", "ip"])]
    )


def test_redaction_merges_overlapping_spans_and_keeps_edge_case_rows(spark):
    text = "é jo dot ann@example.com or +1 (555) 555-0100."
    input_df = make_documents_df(
        spark, [(1, text), (1, text), (None, text), *BLANK_ROWS]
    )
    result = redact_pii(input_df)
    redacted_text = "é [EMAIL] or [PHONE]."
    assert_rows_equal(
        result.select("doc_id", "text"),
        [(1, redacted_text)] * 2 + [(None, redacted_text), *BLANK_ROWS],
    )
    assert_columns_preserved(result, input_df)
    assert detect_pii(make_documents_df(spark, [])).isEmpty()


def test_personal_data_query_matches_reference_spans(spark, typical_dir):
    expected = []
    for row in read_rows(f"{typical_dir}/documents.parquet"):
        spans = find_reference_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows_equal(queries.personal_data(spark, typical_dir), expected)
