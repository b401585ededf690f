"""Generators for small random tables of edge-case values.

All names, addresses and records are synthetic, and many are deliberately malformed.
The child tables are skewed: a single case accounts for a third of the rows in each.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta

from docketry.rules import DEFAULT_RULES
from docketry.schemas import RECORD_FIELDS, TABLE_BY_KIND

EDGE_CASE_STRINGS = [
    None,
    "",
    "NA",
    " ",
    "a; b",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "é𝒳",
]
EDGE_CASE_DATES = [
    None,
    "",
    "unknown",
    "02/30/2022",
    "2022-01-05",
    "1/5/22",
    "01/05/2202",
    "\t1/5/2022",
]
BOUNDARY_DATES = [
    *("03/16/2020", "03/17/2020", "03/21/2020", "03/22/2020", "02/01/2021", "2/2/2021"),
    *(
        "06/30/2021",
        "7/1/2021",
        "12/31/2021",
        " 01/01/2022",
        "09/08/2022 x",
        "09/09/20221",
    ),
    *(
        "12/18/2022",
        "12/19/2022",
        "12/25/2022",
        "12/30/2022",
        "12/31/2022",
        "01/05/2023",
    ),
    *("12/28/2019", "12/29/2019", "02/29/2020"),
]
NAMES = [
    *(
        "Roe, Sam",
        "ROE,  SAM",
        "Doe, Alex",
        "Poe, Lee T",
        "Zoë, Ann",
        "Zoé, Ann",
        ", ",
        "Ox,Al",
    ),
    *(
        "All Occupants",
        "Acme Homes LLC",
        "Acme Homes, LLC",
        "Acme Hmoes LLC",
        "Birch Court LP",
    ),
    *(
        "Birch Courts LP",
        "Key Agency",
        "Ølund Realty",
        "---",
        None,
        "",
        "NA",
        "Vale; Pat, Jr",
    ),
]
ADDRESSES = [
    *(
        "1 Elm St Town, OR 97201",
        "1 ELM ST Apt 2 Town, OR 97201-1234 ",
        "2 Oak Rd #4 Unit",
    ),
    *(
        "apt unit 5 x",
        "Unit 7",
        "3 Ash Ln\n97401",
        "97401",
        "4 Fir Ave 972011",
        "aptos #",
        None,
        "",
    ),
    *("NA", "5 Elm St 00100", "6 Elm St 00100", "7 Elm St 00101", None, None, None),
]
JUDGMENT_TYPES = [
    *DEFAULT_RULES.legacy_general_judgments,
    *DEFAULT_RULES.legacy_lien_judgments[::2],
    *DEFAULT_RULES.legacy_dismissal_judgments * 3,
    *(
        "Judgment - General dismissal",
        "Judgment - General; Costs",
        "J.`x`",
        "week",
        "NA",
        "",
        None,
    ),
]
DECISIONS = [
    *(
        None,
        None,
        None,
        "Default",
        "STIPULATED",
        "Vacated",
        "set-aside",
        "Set Aside: FTA",
        "Trial",
    ),
    *(
        "$1,234.50 and $7",
        "$1234,56",
        "$0",
        "$ 5 or $12.5",
        "$999,999,999,999.99",
        "$1000000000000",
    ),
    *("$1234.50", "$75.10", "$80", "$5 vacated", *EDGE_CASE_STRINGS),
]
TITLES = [
    *DEFAULT_RULES.first_appearance_titles,
    *DEFAULT_RULES.stipulation_titles,
    *(
        "Writ - Execution",
        "WRIT - x",
        "Written Notice",
        "Notice - Hearing",
        " hearing ",
        "",
        None,
    ),
]
RESULTS = [None, None, "Held", "FTA - Default", "Failure to Appear", "fta", ""]
TIMES = [
    None,
    "9:00 AM",
    "12:30 AM",
    "12:00 PM",
    "01:15 PM) (Judicial",
    "13:00 PM",
    "0:10 AM",
    "9 AM",
]
STATUSES = [
    "Open",
    "Closed",
    "Closed",
    "Closed ",
    "closed",
    "On Appeal",
    "Inactive",
    "",
]
LOCATIONS = [
    "Multnomah",
    "Multnomah",
    "Multnomah",
    "Lane",
    "lane",
    "Polk",
    "Zero",
    "Ünïon",
    None,
]
SCRAPE_DATES = {
    2020: [date(2022, 6, 4), date(2022, 9, 3), date(2022, 12, 10)],
    2021: [date(2022, 2, 5), date(2022, 6, 4), date(2022, 10, 8)],
    2022: [
        date(2022, 10, 8),
        date(2022, 11, 12),
        date(2022, 12, 3),
        date(2022, 12, 10),
    ],
}
FILE_CONTENTS = [
    *(
        None,
        b"",
        b"%PD",
        b"%PDF-1",
        b"%PDF-1",
        b" %PDF",
        b"II*\x00",
        b"MM\x00*.",
        b"\xff\xd8\xff",
    ),
    *(b"\x89PNG\r\n\x1a\n", b"\x89PNG\r\n", b"PK\x03\x04zip", b"<html>error</html>"),
]
PATHS = [
    f"{folder}doc{number}" for folder in ("full/", "retry/", "") for number in range(8)
]
CASE_CODES = [f"{20 + number % 3}LT{number:03d}" for number in range(70)] + [
    "22lt900",
    "22LTé",
    "NA",
]


def _random_date(rng: random.Random) -> str | None:
    day = date(2022, 1, 1) + timedelta(rng.randrange(12) * 30 + rng.randrange(2))
    return rng.choice(
        [
            rng.choice(EDGE_CASE_DATES),
            *rng.sample(BOUNDARY_DATES, 4),
            *[f"{day:%m/%d/%Y}"] * 7,
        ]
    )


def _random_case_code(rng: random.Random, codes: list[str]) -> str | None:
    return codes[0] if rng.random() < 1 / 3 else rng.choice([*codes, None, None])


def _random_fields(rng: random.Random, table: str) -> dict:
    values_by_field = {
        "name": NAMES,
        "party_name": NAMES,
        "addr": ADDRESSES,
        "party_side": ["Defendant"] * 5
        + ["Plaintiff"] * 4
        + ["Agent", "Agent", "defendant", None],
        "striked": [True, False, None],
        "case_type": (
            JUDGMENT_TYPES if table == "judgments" else ["Residential", "", None]
        ),
        "decision": DECISIONS,
        "title": TITLES,
        "result": RESULTS,
        "time": TIMES,
        "canceled": [None, None, None, "CANCELED", ""],
        "status": STATUSES * 5 + [None],
        "location": LOCATIONS,
        "path": [*PATHS, None, "full/"],
    }
    return {
        name: (
            _random_date(rng)
            if name == "date"
            else rng.choice(values_by_field.get(name, EDGE_CASE_STRINGS))
        )
        for name in RECORD_FIELDS[table].names
    }


def _random_child_rows(rng: random.Random, table: str, codes: list[str]) -> list[dict]:
    n_rows = 200 if table == "judgments" else 450
    rows = [
        {"case_code": _random_case_code(rng, codes), **_random_fields(rng, table)}
        for _ in range(n_rows)
    ]
    rows += rng.sample(rows, 30)
    ids = [-(2**63), 2**63 - 1, *range(-3, 100), *range(2**16, 2**26, 2**19)]
    keys = rng.sample(
        [(year, row_id) for year in SCRAPE_DATES for row_id in ids], len(rows)
    )
    return [
        {**row, "case_year": year, "id": row_id}
        for row, (year, row_id) in zip(rows, keys)
    ]


def _random_history_rows(rng: random.Random) -> list[dict]:
    rows = []
    for code in CASE_CODES[:40]:
        for year in rng.sample(list(SCRAPE_DATES), rng.choice([1, 2])):
            overview = _random_fields(rng, "case_overviews")
            for snapshot_date in SCRAPE_DATES[year]:
                new_fields = _random_fields(rng, "case_overviews").items()
                overview |= {
                    name: value for name, value in new_fields if rng.random() < 0.2
                }
                if rng.random() < 0.6:
                    rows.append(
                        {
                            **overview,
                            "case_code": code,
                            "case_year": year,
                            "snapshot_date": snapshot_date,
                        }
                    )
    return rows


def _random_feed_records(rng: random.Random) -> list[dict]:
    urls = [None, "u1", "u2", "U2"]
    records = []
    for record_id in [-5, 2**62, *range(400)]:
        kind = rng.choice(
            [*TABLE_BY_KIND, "overview", "overview", "event", "Overview", None]
        )
        snapshot_date = date(2022, 12, 25) + timedelta(weeks=rng.randrange(3))
        time_offset = timedelta(
            minutes=5 * rng.randrange(9) + 2, microseconds=rng.randrange(2)
        )
        downloads = [None, *({"url": url, "path": rng.choice(PATHS)} for url in urls)]
        record = {
            "record_id": record_id,
            "snapshot_date": snapshot_date,
            "scraped_at": datetime(2023, 1, 1, tzinfo=UTC) + time_offset,
            "kind": kind,
            "case_code": _random_case_code(rng, CASE_CODES[:14]),
            "file_urls": rng.choice(
                [None, *(rng.choices(urls, k=size) for size in range(4))]
            ),
            "files": rng.choice(
                [None, *(rng.choices(downloads, k=size) for size in range(4))]
            ),
        }
        if kind in TABLE_BY_KIND and kind != "file" and rng.random() < 0.9:
            record[kind] = _random_fields(rng, TABLE_BY_KIND[kind])
        records.append(record)
    records += rng.sample(records, 60)
    rng.shuffle(records)
    return records
