"""Slow reference implementation of court page extraction, built on an ``html.parser`` tree."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import count

from tests.random_pages import BASE_URL

_VOID_TAGS = {"br", "img", "input", "meta"}


class Node:
    """An element, comment or text node. Text nodes have the tag ``text()``."""

    def __init__(
        self, tag: str, parent: Node | None, order: int, value: str | None = None
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.order = order
        self.value = value
        self.children = []

    def walk(self) -> Iterator[Node]:
        yield self
        for child in self.children:
            yield from child.walk()

    def find(self, path: str) -> list[Node]:
        """Return the nodes matching an XPath-like path, in document order.

        Steps look like ``td[3]``; ``**`` matches any depth and ``+tag`` a following sibling.
        """
        nodes = [self]
        for step in path.split("/"):
            nodes = {match.order: match for node in nodes for match in node._step(step)}
            nodes = [nodes[order] for order in sorted(nodes)]
        return nodes

    def texts(self, path: str) -> list[str]:
        last_step = "" if "text()" in path else "/text()"
        return [node.value for node in self.find(path + last_step)]

    def hrefs(self, path: str) -> list[str]:
        return [node.value for node in self.find(path) if node.value is not None]

    def _step(self, step: str) -> list[Node]:
        if step == "**":
            return list(self.walk())
        sibling_axis, tag, nth = re.fullmatch(
            r"(\+?)([^\[]+)(?:\[(\d+)\])?", step
        ).groups()
        candidates = self.children
        if sibling_axis:
            candidates = [
                node for node in self.parent.children if node.order > self.order
            ]
        matches = [
            node
            for node in candidates
            if node.tag == tag or tag == "*" and node.tag != "text()"
        ]
        return matches[int(nth) - 1 : int(nth)] if nth else matches


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.orders = count()
        self.root = self.current = Node("", None, next(self.orders))

    def add(self, tag: str, value: str | None = None) -> Node:
        self.current.children.append(Node(tag, self.current, next(self.orders), value))
        return self.current.children[-1]

    def leave(self, *tags: str) -> None:
        node = self.current
        while node.parent and node.tag not in (*tags, "table"):
            node = node.parent
        if node.tag in tags:
            self.current = node.parent

    def handle_starttag(self, tag, attrs) -> None:
        if tag in ("td", "th", "tr"):
            self.leave(*(["tr"] if tag == "tr" else ["td", "th"]))
        element = self.add(tag, dict(attrs).get("href"))
        if tag not in _VOID_TAGS:
            self.current = element

    def handle_endtag(self, tag) -> None:
        self.leave(tag)

    def handle_comment(self, data) -> None:
        self.add("comment")

    def handle_data(self, data) -> None:
        if self.current.children and self.current.children[-1].tag == "text()":
            self.current.children[-1].value += data
        else:
            self.add("text()", data)


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def get_page_error(page: dict) -> str | None:
    if page["kind"] not in ("search", "detail", "documents"):
        return "unknown_kind"
    if not (page["html"] or "").strip(" \t\r\n"):
        return "empty"
    if "</html>" not in page["html"].lower():
        return "truncated"
    return None if parse(page["html"]).find("**/table") else "no_table"


def _join_texts(texts: list[str]) -> str | None:
    return " ".join(texts) if texts else None


def _first_text(*alternatives: list[str]) -> str | None:
    return next((texts[0] for texts in alternatives if texts), None)


def _text_after_label(label: str, texts: list[str]) -> str | None:
    return _join_texts(
        [rest for text in texts for rest in re.split(label, text, maxsplit=1)[1:]]
    )


def overviews(page: Node) -> list[tuple]:
    return [
        (
            _join_texts(row.texts("**/td/a")),
            _join_texts(row.texts("**/td[2]")),
            _text_after_label("Landlord/Tenant - ", row.texts("**/td[4]/div[1]")),
            _join_texts(row.texts("**/td[3]/div[1]")),
            _join_texts(row.hrefs("**/td/a")),
            _join_texts(row.texts("**/td[4]/div[2]")),
        )
        for row in page.find("**/table[4]/tr")
        if row.find("td[1]/a")
    ]


def layout(page: Node) -> tuple[int, int, str | None]:
    table_index = 4 + (
        _first_text(page.texts("**/table[4]/caption/div")) == "Related Case Information"
    )
    return (
        table_index,
        table_index + 1,
        _first_text(page.hrefs(f"**/table[{table_index + 1}]/tr/td/b/a")),
    )


def parties(page: Node) -> list[tuple]:
    rows = page.find(f"**/table[{layout(page)[0]}]/tr")

    def get_party_rows(*sides: str) -> list[tuple[str, Node]]:
        return [
            (side, row) for side in sides for row in rows if side in row.texts("th[1]")
        ]

    legacy_order = get_party_rows("Agent", "Defendant", "Plaintiff")
    return [
        (
            legacy_order.index((side, row)) + 1,
            side,
            "".join(row.texts("th[2]/**")),
            _join_texts(row.texts("**/+tr[1]/td")),
            _join_texts(
                [text for text in row.texts("**/+tr[1]/td/nobr") if "Et Al" in text]
            ),
            _text_after_label(r"Removed:\s", row.texts("**/+tr[1]/td/nobr")),
        )
        for side, row in get_party_rows("Defendant", "Agent", "Plaintiff")
    ]


def lawyers(page: Node) -> list[tuple]:
    selectors = (
        (False, "b", "table/+text()[1]", "i"),
        (True, "b/s", "table/+s[1]", "i/s"),
    )
    return [
        ("".join(row.texts("th[2]/**")), name.title(), status, is_struck)
        for row in page.find(f"**/table[{layout(page)[0]}]/tr")
        if {"Plaintiff", "Defendant"} & set(row.texts("th[1]"))
        for cell in row.find("td[3]")
        for is_struck, lead_path, co_counsel_path, status_path in selectors
        for name, status in zip(
            cell.texts(lead_path) + cell.texts(co_counsel_path), cell.texts(status_path)
        )
    ]


def judgments(page: Node) -> list[tuple]:
    outer_path = "td[3]/div/table/tr/td"
    inner_path = f"{outer_path}/nonobr/table/tr/td"
    return [
        (
            title,
            _join_texts(row.texts("**/th")),
            _join_texts(row.texts(f"{inner_path}/nobr")),
            _first_text(row.texts(inner_path), row.texts(outer_path)),
            "Judgment -" in (_first_text(row.texts("td[3]/b")) or ""),
        )
        for row in page.find(f"**/table[{layout(page)[1]}]/tr")
        for title in row.texts("td[3]/*/**")[:1]
        if "Judgment -" in title
    ]


def events(page: Node) -> list[tuple]:
    headings = [
        row
        for row in page.find("**/tr")
        if "OTHER EVENTS AND HEARINGS" in row.texts("th")
    ]
    event_positions = {row.order for heading in headings for row in heading.find("+tr")}
    return [
        _parse_event(row) for row in page.find("**/tr") if row.order in event_positions
    ]


def _parse_event(row: Node) -> tuple:
    def cell_texts(path: str) -> list[str]:
        return row.texts(f"td[3]/{path}")

    label = _first_text(cell_texts("div/table/tr/th")) or ""
    date_text = _join_texts(cell_texts("div/table/tr/td"))
    hearing_text = _first_text(cell_texts("a/+text()"), cell_texts("b/+text()")) or ""
    return (
        _join_texts(row.texts("th[1]")),
        _first_text(cell_texts("b"), cell_texts("b/a"), cell_texts("a/b")),
        date_text if "Issued" in label and "Signed" not in label else None,
        date_text if "Signed" in label else None,
        _text_after_label(r"Created:\s", cell_texts("div")),
        _join_texts(cell_texts("table/tr/th/i")),
        _first_text(cell_texts("div[1]/i"), cell_texts("table/tr/th/i")),
        _first_text(
            [name.strip() for name in re.findall(r"Officer:?([\s\S]*)\)", hearing_text)]
        ),
        _first_text(re.findall(r"\((\d*:.*)\)", hearing_text)),
        _text_after_label(r"Result:\s", cell_texts("table/+text()")),
        _join_texts(row.hrefs("td[3]/b/a")),
        _join_texts([text for text in cell_texts("i") if text == "CANCELED"]),
    )


def file_urls(page: Node) -> list[str]:
    links = zip(page.hrefs("**/table/tr/td/a"), page.texts("**/table/tr/td/a"))
    return [BASE_URL + href for href, text in links if "Complaint" in text]


def link_cases(pages: list[dict]) -> dict[str, dict]:
    """Map each case code to its first listing, listing count, and linked detail/documents pages."""
    valid_pages = sorted(
        (page for page in pages if not get_page_error(page)),
        key=lambda page: page["page_id"],
    )
    valid_pages = [{**page, "tree": parse(page["html"])} for page in valid_pages]
    pages_by_kind_and_url = {
        (page["kind"], page["url"]): page for page in reversed(valid_pages)
    }
    cases = {}
    for page in valid_pages:
        for listing in overviews(page["tree"]) if page["kind"] == "search" else ():
            new_case = {
                "overview": (*listing, page["location"]),
                "search": page,
                "n_listings": 0,
            }
            cases.setdefault(listing[0], new_case)["n_listings"] += 1
    cases.pop(None, None)
    for case in cases.values():
        link = case["overview"][4]
        for kind in ("detail", "documents"):
            case[kind] = (
                None
                if link is None
                else pages_by_kind_and_url.get((kind, BASE_URL + link))
            )
            if link is not None and not case[kind]:
                case["refetch_url"] = BASE_URL + link
            link = case[kind] and layout(case[kind]["tree"])[2]
    return cases
