"""Parse and standardize free-text postal addresses."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    isnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    split,
    str_to_map,
    struct,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)

from docketry.functions.text import extract_group, matches

# Common spellings and their standard postal abbreviations.
STREET_TYPES = {
    "ALLEY": "ALY",
    "AV": "AVE",
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "CIRCLE": "CIR",
    "COURT": "CT",
    "DRIVE": "DR",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "LOOP": "LOOP",
    "PARKWAY": "PKWY",
    "PLACE": "PL",
    "ROAD": "RD",
    "SQUARE": "SQ",
    "STREET": "ST",
    "TERRACE": "TER",
    "TRAIL": "TRL",
    "WAY": "WAY",
}
DIRECTIONS = {
    "NORTH": "N",
    "NORTHEAST": "NE",
    "EAST": "E",
    "SOUTHEAST": "SE",
    "SOUTH": "S",
    "SOUTHWEST": "SW",
    "WEST": "W",
    "NORTHWEST": "NW",
}
STATES = {
    "ALABAMA": "AL",
    "ALASKA": "AK",
    "ARIZONA": "AZ",
    "ARKANSAS": "AR",
    "CALIFORNIA": "CA",
    "COLORADO": "CO",
    "CONNECTICUT": "CT",
    "DELAWARE": "DE",
    "DISTRICT OF COLUMBIA": "DC",
    "FLORIDA": "FL",
    "GEORGIA": "GA",
    "HAWAII": "HI",
    "IDAHO": "ID",
    "ILLINOIS": "IL",
    "INDIANA": "IN",
    "IOWA": "IA",
    "KANSAS": "KS",
    "KENTUCKY": "KY",
    "LOUISIANA": "LA",
    "MAINE": "ME",
    "MARYLAND": "MD",
    "MASSACHUSETTS": "MA",
    "MICHIGAN": "MI",
    "MINNESOTA": "MN",
    "MISSISSIPPI": "MS",
    "MISSOURI": "MO",
    "MONTANA": "MT",
    "NEBRASKA": "NE",
    "NEVADA": "NV",
    "NEW HAMPSHIRE": "NH",
    "NEW JERSEY": "NJ",
    "NEW MEXICO": "NM",
    "NEW YORK": "NY",
    "NORTH CAROLINA": "NC",
    "NORTH DAKOTA": "ND",
    "OHIO": "OH",
    "OKLAHOMA": "OK",
    "OREGON": "OR",
    "PENNSYLVANIA": "PA",
    "RHODE ISLAND": "RI",
    "SOUTH CAROLINA": "SC",
    "SOUTH DAKOTA": "SD",
    "TENNESSEE": "TN",
    "TEXAS": "TX",
    "UTAH": "UT",
    "VERMONT": "VT",
    "VIRGINIA": "VA",
    "WASHINGTON": "WA",
    "WEST VIRGINIA": "WV",
    "WISCONSIN": "WI",
    "WYOMING": "WY",
}
BUILDING_PARTS = {"BUILDING": "BLDG", "FLOOR": "FL"}
UNIT_DESIGNATORS = (
    "APARTMENT",
    "APT",
    "LOT",
    "ROOM",
    "RM",
    "SPACE",
    "SPC",
    "SUITE",
    "STE",
    "UNIT",
)

ADDRESS_PARTS = ("house_number", "street", "unit", "town", "state", "zip", "zip_plus4")


def _regex_alternation(words: Iterable[str]) -> str:
    return "(?:{})".format("|".join(dict.fromkeys(words)))


_STREET_TYPE = _regex_alternation([*STREET_TYPES, *STREET_TYPES.values()])
_SHORT_DIRECTION = _regex_alternation(DIRECTIONS.values())
_DIRECTION = _regex_alternation([*DIRECTIONS, *DIRECTIONS.values()])
_UNIT_DESIGNATOR = rf"(?:{_regex_alternation(UNIT_DESIGNATORS)}(?: #? ?|#)|# ?)"
_WORD_END = "(?![^ ,|])"
_BUILDING_PART = rf"{_regex_alternation([*BUILDING_PARTS, *BUILDING_PARTS.values()])} (?!{_STREET_TYPE}\b)[^ ,|]+"
_UNIT_START = rf"(?:{_UNIT_DESIGNATOR}|{_BUILDING_PART})"

# With consecutive street types ("Old Court Road"), the last one ends the street. "St" is the
# exception, since it may start a town name.
_LAST_STREET_TYPE = rf"{_STREET_TYPE}(?! (?!ST ){_STREET_TYPE}{_WORD_END})"
# A spelled-out direction may also start a town name, so require a delimiter or unit after it.
_LAST_DIRECTION = rf" (?:{_SHORT_DIRECTION}|{_DIRECTION}(?=[,|]| {_UNIT_START}))"

# Treat two letters as a state code after a comma, or before a ZIP code unless they are a street
# type or direction.
_STATE = rf"{_regex_alternation(STATES)}|(?<=, )[A-Z]{{2}}|(?!{_STREET_TYPE} |{_SHORT_DIRECTION} )[A-Z]{{2}}(?=,? \d)"
_STATE_ZIP_PATTERN = (
    rf"^(.*?)(?:,? ({_STATE}))?(?:,? (?<!BOX )(\d{{5}})(?:-(\d{{4}}))?)?$"
)
_STREET = (
    rf"PO BOX \w+|(?:{_DIRECTION} )?(?:HIGHWAY|HWY) \d\w*"
    rf"|(?:{_SHORT_DIRECTION} )?[^,|#]+? {_LAST_STREET_TYPE}(?:{_LAST_DIRECTION})?{_WORD_END}"
    rf"|[^,|]*?(?= {_UNIT_START}|[,|])"
)
_HOUSE_NUMBER = r"\d+[A-Z]?(?:-\d+)?(?: \d/\d)?"
_UNITS = rf"(?:(?:, | )?(?:{_BUILDING_PART}|{_UNIT_DESIGNATOR}[^ ,|]+))++"
_UNIT_FIRST_PATTERN = rf"^({_UNITS}),? ({_HOUSE_NUMBER} (?:{_STREET}))"
_STREET_ADDRESS_PATTERN = (
    rf"^(?:({_HOUSE_NUMBER}) )?({_STREET})((?:,? {_BUILDING_PART})*+)"
    rf"(?:,? {_UNIT_DESIGNATOR}([^ ,|]+))?((?:,? {_BUILDING_PART})*+)[, ]*([^|]*)"
)
# Capture directions separately for abbreviation, unless one is the street name ("North Street").
_STREET_PARTS_PATTERN = rf"^([^|]*)\|(?:({_DIRECTION}) (?!{_STREET_TYPE}\|))?([^|]*?)(?: ({_STREET_TYPE}))?(?: ({_DIRECTION}))?\|"


def extract_zip(address: str) -> Column:
    """Extract the five-digit ZIP code from the end of the address, or null if absent."""
    return extract_group(address, r" ([0-9]{5})(?:-[0-9]{4})? *\z")


def extract_building_address(address: str) -> Column:
    """Lowercase the address and remove its apartment or unit. Return null if nothing remains."""
    normalized = concat(lit(" "), regexp_replace(lower(address), "[ \t\r\n ]+", " "))
    unit_pattern = r"(?: (?:apt|unit)(?![^ ]))++(?: [^ ]+)?| #[^ ]*"
    return nullif(trim(regexp_replace(normalized, unit_pattern, "")), lit(""))


def parse_address(address: str) -> Column:
    """Parse an address into a struct of ``ADDRESS_PARTS``, with null for missing parts.

    Values are uppercased and use postal abbreviations. ``unit`` omits the designator, so "Apt 4",
    "Unit 4" and "#4" compare equal; with a building or floor it has the form "BLDG 2 #4". Phone
    numbers, which extraction can leave in front of an address, are removed.
    """
    text = upper(address)
    for pattern, replacement in (
        (r"[\d-]{8,14}\([A-Z]\)|[.|]", ""),
        (r"[\h\v]{2,}|[\h\v&&[^ ]]", " "),
        (" ?,[ ,]*", ", "),
        (r"^[ ,]+|[ ,]+$", ""),
        (r"^(?:P O|POST OFFICE) BOX", "PO BOX"),
        (_STATE_ZIP_PATTERN, "$1|$2|$3|$4"),
        (_UNIT_FIRST_PATTERN, "$2 $1"),
        (_STREET_ADDRESS_PATTERN, "$1|$2|$3$5|$4|$6"),
        (_STREET_PARTS_PATTERN, "$1|$2|$3|$4|$5|"),
    ):
        text = regexp_replace(text, pattern, replacement)
    return transform(array(split(text, r"\|")), _standardize_parts)[0]


def is_ambiguous_address(street: str, town: str) -> Column:
    """Check whether the town contains more than a name, or may have been parsed into the street."""
    street_end_pattern = rf"(?: {_STREET_TYPE}|\d|^(?:{_SHORT_DIRECTION} )?[^ ]+)(?: {_SHORT_DIRECTION})?$"
    return matches(town, r"[,#\d]") | isnull(town) & ~matches(
        street, street_end_pattern
    )


def _standardize_parts(pieces: Column) -> Column:
    (
        house_number,
        predir,
        street_name,
        street_type,
        postdir,
        building,
        unit,
        town,
        state,
        *zip_parts,
    ) = (pieces[i] for i in range(11))
    predir, postdir = (
        _abbreviate(direction, DIRECTIONS) for direction in (predir, postdir)
    )
    street = _join_non_empty(
        " ", predir, street_name, _abbreviate(street_type, STREET_TYPES), postdir
    )
    for search, replacement in {",": "", **BUILDING_PARTS}.items():
        building = replace(building, lit(search), lit(replacement))
    unit = _join_non_empty(" #", trim(building), unit)
    parts = zip(
        ADDRESS_PARTS,
        (house_number, street, unit, town, _abbreviate(state, STATES), *zip_parts),
    )
    return struct(
        *(when(part != "", part).alias(field_name) for field_name, part in parts)
    )


def _join_non_empty(separator: str, *words: Column) -> Column:
    return array_join(array_remove(array(*words), ""), separator)


def _abbreviate(word: Column, abbreviations: Mapping[str, str]) -> Column:
    entries = ",".join(
        f"{full_form}:{abbreviation}"
        for full_form, abbreviation in abbreviations.items()
    )
    return coalesce(try_element_at(str_to_map(lit(entries)), word), word)
