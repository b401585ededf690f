"""Generators for synthetic court pages whose cells contain random and malformed markup."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

BASE_URL = "https://court.example/"

WORDS = [
    *(
        "x",
        " ",
        "\n",
        "O&#x27;NEIL mc-GEE",
        "Zoéy &eacute;",
        "1 < 2",
        "Retained",
        "CANCELED",
    ),
    *(
        "Judgment - General",
        "Et Al",
        "Removed:&nbsp;1/2/2022",
        "Removed:",
        "Created: 1/3/2022",
    ),
    *(
        "Result: Held",
        "Result:\nFTA",
        "Signed:",
        "Issued:",
        "Landlord/Tenant - General",
        "Complaint",
    ),
    *(
        " (9:00 AM) (Judicial Officer Poe, Lee)",
        "(:)\n(Officer:&nbsp;Roe\n)",
        "Officer )",
    ),
]
HTML_NOISE = [
    "<br>",
    "<!-- <table> -->",
    "<script>'<td>'</script>",
    "<img alt='a>b'>",
    "</u>",
    "<span/>",
]
TAG_PATHS = [
    *(
        "b",
        "b",
        "i",
        "s",
        "a",
        "nobr",
        "div",
        "div",
        "b/a",
        "a/b",
        "b/s",
        "i/s",
        "div/i",
        "table",
    ),
    *("table/tr/td", "table/tr/th/i", "div/table/tr/th", "div/table/tr/td"),
    *("div/table/tr/td/nonobr/table/tr/td", "div/table/tr/td/nonobr/table/tr/td/nobr"),
]
HEADINGS = [
    "Defendant",
    "Plaintiff",
    "Agent",
    "OTHER EVENTS AND HEARINGS",
    "1/2/2022",
    "a<br>Agent",
]


def random_crawl(rng: random.Random, size: int = 90) -> list[dict]:
    """Generate interlinked pages of every kind, with some missing, duplicated or invalid."""
    pages = []
    for page_id in rng.sample([-1, 2**62, *range(size)], size):
        kind = rng.choice(
            ["search", "detail", "detail", "detail", "documents", "documents"]
        )
        html = _random_page(rng, kind)
        invalid_html = [
            None,
            " \t\r\n",
            html[:-3],
            "<html><!-- <table> --><p title='<table>'></HTML>",
        ]
        pages.append(
            {
                "page_id": page_id,
                "url": f"{BASE_URL}{kind}?id={rng.randrange(12)}&v",
                "kind": rng.choice([kind] * 20 + ["Search", None]),
                "location": rng.choice(["Multnomah", "Lane", None]),
                "html": rng.choice([html] * 24 + invalid_html),
                "fetched_at": datetime(2023, 1, 15, tzinfo=UTC)
                + timedelta(minutes=rng.randrange(200)),
            }
        )
    return pages


def _random_page(rng: random.Random, kind: str) -> str:
    if kind == "search":
        tables = [
            _random_element(
                rng, "table", "".join(_random_listing(rng) for _ in range(5))
            )
        ]
    elif kind == "documents":
        links = (
            _random_element(rng, "a", rng.choice(["Complaint", "complaint", ""]))
            for _ in range(4)
        )
        rows = (f"<tr><td>{link}{_random_markup(rng, 1)}</tr>" for link in links)
        tables = [_random_element(rng, "table", "".join(rows))]
    else:
        related_table = (
            "<table><caption><div>Related Case Information</div></caption></table>"
        )
        bodies = ("\n".join(_random_row(rng) for _ in range(8)) for _ in range(2))
        tables = [
            rng.choice(["", related_table]),
            *(_random_element(rng, "table", body) for body in bodies),
        ]
    return f"<!DOCTYPE html><html><body>{'<table></table>' * 3}{''.join(tables)}</body></html>"


def _random_listing(rng: random.Random) -> str:
    case_code = rng.choice(
        ["", *(f"{year}LT{number}" for year in (21, 22, 22) for number in range(9))]
    )
    link = f'<a href="detail?id={rng.randrange(14)}&amp;v">{case_code}</a>'
    first_cell = rng.choice([link] * 8 + [case_code, f"<a>{case_code}</a>"])
    other_cells = [
        rng.choice(WORDS),
        "<div>1/5/2022</div>",
        _random_markup(rng, 1) + "<div>Open</div>",
    ]
    return (
        "<tr>"
        + "".join(_random_cell(rng, "td", text) for text in [first_cell, *other_cells])
        + "</tr>"
    )


def _random_row(rng: random.Random) -> str:
    cells = [
        _random_cell(rng, "th", rng.choice(HEADINGS)),
        _random_cell(rng, "th", _random_markup(rng, 1)),
    ]
    cells += [
        _random_cell(rng, "td", _random_markup(rng, depth)) for depth in (1, 0, 2)
    ]
    return (
        "<tr>"
        + "".join(cells[rng.choice([0, 0, 0, 2]) :])
        + rng.choice(["</tr>", "</TR>", ""])
    )


def _random_cell(rng: random.Random, tag: str, content: str) -> str:
    return rng.choice([_random_element(rng, tag, content), f"<{tag} nowrap>{content}"])


def _random_markup(rng: random.Random, depth: int) -> str:
    fragments = []
    for _ in range(rng.randrange(2 + 4 * depth)):
        if depth and rng.random() < 0.6:
            fragment = rng.choice(
                [rng.choice(WORDS), rng.choice(WORDS), _random_markup(rng, depth - 1)]
            )
            for tag in reversed(rng.choice(TAG_PATHS).split("/")):
                fragment = _random_element(rng, tag, fragment)
                fragment = (
                    rng.choice([fragment, fragment * 2, f" {fragment}"])
                    if tag == "tr"
                    else fragment
                )
            fragments.append(fragment)
        else:
            fragments.append(rng.choice(WORDS + HTML_NOISE))
    return "".join(fragments)


def _random_element(rng: random.Random, tag: str, content: str) -> str:
    href = f"documents?id={rng.randrange(14)}&amp;v"
    href_variants = [
        "",
        f" href={href}",
        f' title=">" HREF = "{href}"',
        f" href='{href}'",
    ]
    attributes = rng.choice(href_variants) if tag == "a" else ""
    return f"<{rng.choice([tag, tag, tag.upper()])}{attributes}>{content}</{tag}>"
