"""Parse and normalize person and company names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    when,
)

from docketry.functions.text import ColumnOrName

# Delimiters after the last name and the first name in a list like "Roe, Sam; Doe, Alex".
_NAME_SEPARATORS = ", |; "

# Words that mark a party as a placeholder or a company.
_NON_PERSON_PATTERNS = (
    "occupants?",
    "others",
    "tenants?",
    "unknown",
    "corp",
    "inc",
    "llc",
    "lp",
    "trust",
)


def name_key(text: ColumnOrName) -> Column:
    """Normalize a name or address to a lowercase alphanumeric match key, or null if empty.

    Values that differ only in case, whitespace or punctuation share a key.
    """
    return nullif(lower(regexp_replace(text, r"[^\p{L}\p{N}]+", "")), lit(""))


def head_of_household(names: ColumnOrName) -> dict[str, Column]:
    """Split a defendant list into the first defendant's last and first name, and the remainder."""
    pieces = split(names, _NAME_SEPARATORS, 3)
    return {
        "head_last_name": get(pieces, 0),
        "head_first_name": coalesce(get(pieces, 1), lit("")),
        "other_party": coalesce(get(pieces, 2), lit("")),
    }


def parse_person_name(name: ColumnOrName) -> Column:
    """Parse a name into a struct of lowercase ``last_name``, ``first_name`` and middle ``initial``.

    Accepts both "Roe, Sam T" and "Sam T Roe". Accents, punctuation, nicknames, aliases and suffixes
    are removed. Placeholders, companies and single words return null.
    """
    text = translate(lower(name), *_build_accent_translation())
    for pattern, replacement in (
        (r'"[^"]*"|\([^)]*\)|\b(?:also known as|aka)\b.*|\b(?:jr|sr|ii|iii|iv)\b', " "),
        (r"(?U)\s+", " "),
        (r"[^\p{L} ,]", ""),
        (rf"^.*\b(?:{'|'.join(_NON_PERSON_PATTERNS)})\b.*", ""),
        (r"^ *(\p{L}+(?: +\p{L}(?= ))?) +([^,]*\p{L})[ ,]*$", "$2,$1"),
        (r"^(?: *(\p{L}[^,]*),[ ,]*(\p{L}+)(?: +(\p{L}))?)?.*", "$1,$2,$3"),
        (" ", ""),
    ):
        text = regexp_replace(text, pattern, replacement)
    return transform(array(split(text, ",")), _name_parts)[0]


def _name_parts(pieces: Column) -> Column:
    initial = when(pieces[2] != "", pieces[2]).alias("initial")
    name_struct = struct(
        pieces[0].alias("last_name"), pieces[1].alias("first_name"), initial
    )
    return when(pieces[1] != "", name_struct)


def _build_accent_translation() -> tuple[str, str]:
    """Return lowercase accented Latin letters and their ASCII equivalents for ``F.translate``."""
    accent_map = {"ø": "o", "đ": "d", "ł": "l"}
    for letter in filter(str.islower, map(chr, range(0xE0, 0x250))):
        base_letter = unicodedata.normalize("NFD", letter)[0]
        if base_letter.isascii():
            accent_map[letter] = base_letter
    return "".join(accent_map), "".join(accent_map.values())
