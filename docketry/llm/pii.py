"""Detect email addresses, IP addresses, card numbers and phone numbers, even when obfuscated.

A chain of transducers normalises homoglyphs, spelled-out digits, and "at" and "dot". Each records
its edits so that matches in the normalised text can be mapped back to offsets in the original.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import itemgetter
from unicodedata import category, decimal, normalize

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from docketry.llm.arrays import apply_in_slices

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)

# Map Cyrillic and Greek letters, plus a few symbols, to their ASCII lookalikes.
_HOMOGLYPHS = str.maketrans(
    "аеіјкмопрсѕухАВЕІЈКМНОРСЅТУХαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ。−",
    "aeijkmonpcsyxABEIJKMHOPCSTYXaikvopuABEZHIKMNOPTYX.-",
)
# English digit names in numeric order. "oh" is added as a common spoken form of zero.
_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_WORD_TO_DIGIT = {name: str(digit) for digit, name in enumerate(_DIGIT_WORDS)} | {
    "oh": "0"
}
# Map letters to the digits they are commonly substituted for.
_LETTER_TO_DIGIT = str.maketrans("OoIl", "0011")

# Common and reserved top-level domains, plus country codes that are not English words.
_TLD = (
    "(?:com|org|net|edu|gov|mil|int|info|biz|app|dev|xyz|example|invalid|test"
    "|(?!a[mnst]|b[ey]|[dgnst]o|[hw]e|i[fnst]|m[ey]|o[fnr]|up)[a-z]{2})"
)

_DIGIT_WORD_PATTERN = rf"(?:{'|'.join(_WORD_TO_DIGIT)})"
_OPEN = r" *+[(\[{<] *+"
_CLOSE = r" *+[)\]}>] *+"
_LABEL = "[a-z0-9-]++"
_BRACKETED_DOT = rf"{_OPEN}(?:dot|\.){_CLOSE}"
_DOT = rf"{_BRACKETED_DOT}| ++dot ++"
# A bare "at" is common in English, so it only matches before a domain whose dot is also obfuscated.
# A bare "dot" is common too, so the domain must then end in a plausible TLD.
_DOMAIN = rf"{_LABEL}(?:{_BRACKETED_DOT}|(?:(?:{_DOT}){_LABEL})*?(?:{_DOT}){_TLD}\b)"
_AT = rf"{_OPEN}(?:at|@){_CLOSE}| ++@ ++| ++at ++(?={_DOMAIN})"

# Every identifier, obfuscated or not, contains a match for this. Texts with no match are skipped.
_PII_PREFILTER = (
    rf"[0-9@ª\xad²³¹º]|[^\x00-\xff]|(?i:\b(?:dot|{_DIGIT_WORD_PATTERN})\b|at[ \xa0]*[)\]}}>])"
    r"|[(\[{<][ \xa0]*\.[ \xa0]*[)\]}>]"
)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


# Pattern and validator per PII kind. (*SKIP) avoids rescanning a failed run, keeping time linear.
_DETECTORS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)+"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PII_KINDS = tuple(_DETECTORS)


@dataclass(frozen=True)
class RewriteResult:
    """A transducer's output, with each edit's start and end offsets in the output and the input."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the output back to the corresponding span of the input."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, offset: int) -> tuple[int, int]:
        n_preceding = bisect_right(self.edits, offset, key=itemgetter(0))
        _, end, source_start, source_end = (
            self.edits[n_preceding - 1] if n_preceding else (0, 0, 0, 0)
        )
        if offset < end:
            return source_start, source_end
        return offset - end + source_end, offset - end + source_end + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces every match of a pattern, leaving the rest of the text unchanged."""

    pattern: regex.Pattern
    replacement: Callable[[regex.Match], str]

    def rewrite(self, text: str) -> RewriteResult:
        """Return the rewritten text and the edits needed to map offsets back to the input."""
        edits = []

        def replace_and_record(match: regex.Match) -> str:
            new_text = self.replacement(match)
            if new_text != match[0]:
                start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
                edits.append((start, start + len(new_text), *match.span()))
            return new_text

        return RewriteResult(self.pattern.sub(replace_and_record, text), edits)


def _normalize_to_ascii(match: regex.Match) -> str:
    character = match[0]
    if character.isdecimal():
        return str(decimal(character))
    normalized = normalize("NFKC", character).translate(_HOMOGLYPHS)
    return {"Cf": "", "Pd": "-"}.get(
        category(character), normalized if normalized.isascii() else character
    )


def _normalize_digits(match: regex.Match) -> str:
    has_digit = any(map(str.isdigit, match[0]))
    return match[0].translate(_LETTER_TO_DIGIT) if has_digit else match[0]


TRANSDUCERS = (
    Transducer(regex.compile(r"[^\x00-\x7f\xc0-\xff]"), _normalize_to_ascii),
    Transducer(
        regex.compile(
            rf"(?ai)(?:(?<=[0-9])[ -])?\b({_DIGIT_WORD_PATTERN})\b(?:(?: ++|-)(?=[0-9]|{_DIGIT_WORD_PATTERN}\b))?"
        ),
        lambda match: _WORD_TO_DIGIT[match[1].lower()],
    ),
    Transducer(
        regex.compile(r"(?a)\b[0-9OoIl]++\b(?:[.-][0-9OoIl]++\b)*+"), _normalize_digits
    ),
    Transducer(
        regex.compile(rf"(?ai)\b(?:(?:({_AT})|({_DOT}))(?=\w)|(plus ?)(?=[0-9]))"),
        lambda match: "@.+"[match.lastindex - 1],
    ),
)


def detect_pii(documents: DataFrame) -> DataFrame:
    """Add or replace a ``spans`` column of PII matches, without a shuffle.

    Each span has a ``kind``, ``start`` and exclusive ``end`` code point offsets into ``text``, and
    a ``disguised`` flag that is set if it matched only after normalisation. Spans are ordered by
    ``PII_KINDS`` and then by position, and may overlap. Null and empty texts have no spans. Rows
    are scanned independently and without truncation, and empty input gives empty output.
    """

    @arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def find_spans(texts: pa.Array) -> pa.Array:
        return apply_in_slices(_find_spans_batch, texts)

    return documents.withColumn("spans", find_spans(make_valid_utf8("text")))


def redact_pii(documents: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts stay null.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        text_spans = zip(
            texts.to_pylist(), apply_in_slices(_find_spans_batch, texts).to_pylist()
        )
        return pa.array(
            [text and _redact_text(text, spans) for text, spans in text_spans],
            pa.string(),
        )

    return documents.withColumn("text", redact(make_valid_utf8("text")))


def find_pii_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans in a text, including those that match only after normalisation."""
    spans = dict.fromkeys(_detect(text), False)
    rewrites = []
    for transducer in TRANSDUCERS:
        rewrites.append(transducer.rewrite(rewrites[-1].text if rewrites else text))
    if any(rewrite.edits for rewrite in rewrites):
        for kind, start, end in _detect(rewrites[-1].text):
            for rewrite in reversed(rewrites):
                start, end = rewrite.source_span(start, end)
            spans.setdefault((kind, start, end), True)
    return [
        (PII_KINDS[kind], start, end, obfuscated)
        for (kind, start, end), obfuscated in sorted(spans.items())
    ]


def _detect(text: str) -> Iterator[tuple[int, int, int]]:
    for kind, (pattern, is_valid) in enumerate(_DETECTORS.values()):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    flagged_texts = zip(
        texts, pc.match_substring_regex(texts, _PII_PREFILTER).to_pylist()
    )
    spans = [
        find_pii_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in flagged_texts
    ]
    return pa.array(spans, pa.list_(_SPAN_TYPE))


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=itemgetter("start")):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
