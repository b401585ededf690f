"""Field extraction rules for court pages.

Each function returns a SQL expression that extracts one value from a flattened page. Records are
extracted as an array in page order. Rules for detail pages may reference the ``party_table`` column.
"""

from __future__ import annotations

from docketry.extraction.paths import (
    is_at_path,
    extract_all_matches,
    row_nodes,
    element_after_each,
    first_text,
    map_rows,
    has_element,
    hrefs,
    hrefs_where,
    join_text,
    labelled_value,
    let,
    named_struct,
    rows_of_table,
    strip_whitespace,
    text_after_each,
    texts,
    texts_after,
    cell_texts,
    texts_where,
    title_case,
)
from docketry.rules import AGENT, DEFENDANT, PARTY_SIDES, PLAINTIFF

# Every page has three banner and menu tables before its content.
FIRST_CONTENT_TABLE = 4

# Captions, labels and patterns as they appear on the court's pages.
RELATED_CASES_CAPTION = "Related Case Information"
EVENTS_HEADING = "OTHER EVENTS AND HEARINGS"
JUDGMENT_MARKER = "Judgment -"
CASE_TYPE_LABEL = "Landlord/Tenant - "
REMOVED_LABEL = r"Removed:\s"
CREATED_LABEL = r"Created:\s"
RESULT_LABEL = r"Result:\s"
TIME_PATTERN = r"\((\d*:.*)\)"
OFFICER_PATTERN = r"Officer:?([\s\S]*)\)"

# Order of party sides in the 2018 dataset.
PARTY_SIDES_2018 = (AGENT, DEFENDANT, PLAINTIFF)

_PARTY_ROWS = rows_of_table("party_table")
_DOCKET_ROWS = rows_of_table("party_table + 1")


def overviews() -> str:
    """Extract a search page's listings from the result rows whose first cell has a link."""
    listing = named_struct(
        case_code=join_text(texts("//td/a")),
        style=join_text(texts("//td[2]")),
        case_type=labelled_value(texts("//td[4]/div[1]"), CASE_TYPE_LABEL),
        date=join_text(texts("//td[3]/div[1]")),
        url=join_text(hrefs("//td/a")),
        status=join_text(texts("//td[4]/div[2]")),
        location="location",
    )
    return map_rows(
        rows_of_table(FIRST_CONTENT_TABLE), listing, where=has_element("td[1]/a")
    )


def party_table_number() -> str:
    """Find the position of a detail page's party table, which may follow a related-cases table."""
    captions = map_rows(rows_of_table(FIRST_CONTENT_TABLE, "caption"), texts("div"))
    has_related_cases = (
        f"{first_text(f'flatten({captions})')} = '{RELATED_CASES_CAPTION}'"
    )
    return f"if({has_related_cases}, {FIRST_CONTENT_TABLE + 1}, {FIRST_CONTENT_TABLE})"


def first_docket_link() -> str:
    """Extract the docket's first link in bold text, which points to the case's documents page."""
    return first_text(f"flatten({map_rows(_DOCKET_ROWS, hrefs('td/b/a'))})")


def parties() -> str:
    """Extract defendants, agents and plaintiffs, in that order, each with its ``position_2018``."""
    party = named_struct(
        party_side="side",
        name=_party_name(),
        addr=join_text(_party_details("td")),
        others=join_text("filter(notes, text -> contains(text, 'Et Al'))"),
        removed=labelled_value("notes", REMOVED_LABEL),
    )
    row_parties = let(
        "notes",
        _party_details("td/nobr"),
        f"transform({_matching_sides()}, side -> {party})",
    )

    def filter_by_side(*sides: str) -> str:
        return f"filter(listed, p -> array_contains({_string_array_literal(sides)}, p.party_side))"

    def with_position_2018(side: str) -> str:
        preceding = filter_by_side(*PARTY_SIDES_2018[: PARTY_SIDES_2018.index(side)])
        columns = "p.party_side, p.name, p.addr, p.others, p.removed"
        entry = f"struct(n_before + i + 1 AS position_2018, {columns})"
        return let(
            "n_before",
            f"size({preceding})",
            f"transform({filter_by_side(side)}, (p, i) -> {entry})",
        )

    all_parties = f"flatten({map_rows(_PARTY_ROWS, row_parties, where=f'size({_matching_sides()}) > 0')})"
    return let(
        "listed",
        all_parties,
        f"concat({', '.join(map(with_position_2018, PARTY_SIDES))})",
    )


def lawyers() -> str:
    """Extract each plaintiff's and defendant's active lawyers, followed by their struck-out ones.

    The first lawyer's name is bold, and each later name follows the previous lawyer's phone table.
    Names and statuses are zipped by position, and unmatched entries are dropped.
    """

    def zip_lawyers(names: str, statuses: str, is_struck: str) -> str:
        lawyer = named_struct(
            party_name=_party_name(),
            name=title_case("who"),
            status="status",
            striked=is_struck,
        )
        lawyer_or_null = (
            f"CASE WHEN who IS NOT NULL AND status IS NOT NULL THEN {lawyer} END"
        )
        return f"array_compact(zip_with({names}, {statuses}, (who, status) -> {lawyer_or_null}))"

    active_names = f"concat({texts('td[3]/b')}, {text_after_each('td[3]', 'table')})"
    struck_names = (
        f"concat({texts('td[3]/b/s')}, {element_after_each('td[3]', 'table', 's')})"
    )
    active = zip_lawyers(active_names, texts("td[3]/i"), "false")
    struck = zip_lawyers(struck_names, texts("td[3]/i/s"), "true")
    is_client = f"size({_matching_sides((PLAINTIFF, DEFENDANT))}) > 0"
    return f"flatten({map_rows(_PARTY_ROWS, f'concat({active}, {struck})', where=is_client)})"


def judgments() -> str:
    """Extract the docket rows whose first marked-up text contains the judgment marker.

    ``bold_title`` flags the rows that the 2018 dataset kept, since it matched only bold text.
    """
    title = first_text(cell_texts("td[3]", direct=False))
    remark_path = "td[3]/div/table/tr/td"
    ruling_path = f"{remark_path}/nonobr/table/tr/td"
    judgment = named_struct(
        case_type=title,
        date=join_text(texts("//th")),
        party=join_text(texts(f"{ruling_path}/nobr")),
        decision=first_text(texts(ruling_path), texts(remark_path)),
        bold_title=f"contains({first_text(texts('td[3]/b'))}, '{JUDGMENT_MARKER}') IS TRUE",
    )
    return map_rows(
        _DOCKET_ROWS, judgment, where=f"contains({title}, '{JUDGMENT_MARKER}')"
    )


def events() -> str:
    """Extract every row that follows the events heading in the same table.

    Two quirks match the stored data: ``status_date`` holds the text of a dated status rather than
    its date, and ``time`` also captures the officer's name when both are on the same line.
    """

    def date_for_label(label: str) -> str:
        return f"CASE WHEN stamp = '{label}' THEN {join_text(texts('td[3]/div/table/tr/td'))} END"

    dated_status = texts("td[3]/table/tr/th/i")
    event = named_struct(
        date=join_text(texts("th[1]")),
        title=first_text(texts("td[3]/b"), texts("td[3]/b/a"), texts("td[3]/a/b")),
        issued_date=date_for_label("Issued"),
        signed_date=date_for_label("Signed"),
        creation_date=labelled_value(texts("td[3]/div"), CREATED_LABEL),
        status_date=join_text(dated_status),
        status=first_text(texts("td[3]/div[1]/i"), dated_status),
        officer=strip_whitespace(
            first_text(extract_all_matches("hearing", OFFICER_PATTERN))
        ),
        time=first_text(extract_all_matches("hearing", f"(?d){TIME_PATTERN}")),
        result=labelled_value(texts_after("td[3]", "table"), RESULT_LABEL),
        link=join_text(hrefs("td[3]/b/a")),
        canceled=join_text(f"filter({texts('td[3]/i')}, text -> text = 'CANCELED')"),
    )
    date_label = let(
        "label",
        first_text(texts("td[3]/div/table/tr/th")),
        first_text("filter(array('Signed', 'Issued'), word -> contains(label, word))"),
    )
    hearing_text = first_text(texts_after("td[3]", "a"), texts_after("td[3]", "b"))
    headings = f"""
        transform(
            filter(nodes, n -> n.text = '{EVENTS_HEADING}' AND {_is_at_path_in_row("th")}),
            n -> rows[n.row])
    """
    follows_heading = "r.tag = 'tr' AND exists(headings, h -> h.parent = r.parent AND h.index < r.index)"
    event_rows = let("headings", headings, f"filter(rows, r -> {follows_heading})")
    return map_rows(
        event_rows, let("stamp", date_label, let("hearing", hearing_text, event))
    )


def document_links() -> str:
    """Extract the links on a documents page as structs of ``href`` and ``text``.

    URLs and texts are zipped by position, so a link without text misaligns all later pairs.
    """
    is_table_link = f"{_is_at_path_in_row('td/a')} AND rows[n.row].table_no IS NOT NULL"
    link = "CASE WHEN href IS NOT NULL AND text IS NOT NULL THEN struct(href, text) END"
    urls = hrefs_where(is_table_link, "nodes")
    labels = texts_where(is_table_link, "nodes")
    return f"array_compact(zip_with({urls}, {labels}, (href, text) -> {link}))"


def _string_array_literal(values: tuple[str, ...]) -> str:
    return "CAST(array({}) AS ARRAY<STRING>)".format(
        ", ".join(f"'{value}'" for value in values)
    )


def _matching_sides(sides: tuple[str, ...] = PARTY_SIDES) -> str:
    """Select the ``sides`` that appear in the row's first header cell."""
    return f"array_intersect({_string_array_literal(sides)}, {texts('th[1]')})"


def _party_name() -> str:
    return f"array_join({cell_texts('th[2]')}, '')"


def _party_details(path: str) -> str:
    """Extract the texts at ``path`` in the row that follows a party's row.

    Stored addresses also include matches from non-leading rows of tables nested in the party's
    row, such as a lawyer's second phone number, so those are prepended.
    """
    nested_texts = texts_where(
        f"{is_at_path(f'//tr/{path}')} AND NOT rows[n.row].leading"
    )
    next_row_texts = texts(path, row_nodes("get(rows, row.next)"))
    return f"concat({nested_texts}, coalesce({next_row_texts}, array()))"


def _is_at_path_in_row(path: str) -> str:
    """Check whether page node ``n`` matches ``path`` relative to its innermost row."""
    return f"rows[n.row].tag = 'tr' AND ({is_at_path(path)} OR {is_at_path(f'//tr/{path}')})"
