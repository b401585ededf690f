"""Tests for page extraction against handwritten pages and a tree-based reference parser."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.extraction.markup import flatten
from docketry.extraction.pages import (
    explode_page_records,
    parse_pages,
    get_rejected_pages,
)
from docketry.plans import pages as jobs
from tests import page_model
from tests.random_pages import BASE_URL
from tests.support import assert_rows_equal, make_df, write_test_tables

# These pages and the people named in them are synthetic test data.
PAGE_PREFIX = "<html><body><table></table><table></table><table></table>"
SEARCH_PAGE = (
    f"{PAGE_PREFIX}<table><tr><th>Case</th></tr>"
    '<tr><td><a href="detail?id=1">22LT00001</a></td><td>Acme LLC<br>vs. Sam Roe</td>'
    "<td><div>01/03/2022</div></td>"
    "<td><div>Landlord/Tenant - Residential</div><div>Closed</div></td></tr></table></body></html>"
)
DETAIL_PAGE = (
    f"{PAGE_PREFIX}<table><tr><th>Defendant</th><th>Roe, Sam</th><td></td><td></td>"
    "<td><b><s>PAT VALE</s></b><i><s>Retained</s></i></td></tr>"
    "<tr><td>1 Elm St<br>Town, OR 97201<nobr>Et Al</nobr><nobr>Removed: 02/01/2022</nobr></td></tr>"
    "<tr><th>Plaintiff</th><th>Acme LLC</th><td><td><td><b>KIM O'NEIL</b><i>Retained</i>"
    "<table><tr><td>555-0100(W)</td></tr><tr><td>555-0101(F)</td></tr></table><br>MAX GRAY</tr>"
    "<tr><td></td></tr>"
    "<TR><TH>Agent</TH><TH>Key&nbsp;Agency</TH></TR></table>"
    "<table><tr><th>01/20/2022</th><td></td><td></td><td><b>Judgment - General</b>"
    "<div><table><tr><td>Default</td></tr></table></div></td></tr>"
    "<tr><th>01/21/2022</th><td><td><td><a href=order><b>Judgment - Limited</b></a></tr>"
    "<tr><th>OTHER EVENTS AND HEARINGS</th></tr>"
    '<tr><th>01/03/2022</th><td></td><td></td><td><b><a href="docs?id=1">Complaint</a></b>'
    "<div>Created: 01/03/2022</div></td></tr>"
    "<tr><th>01/18/2022</th><td></td><td></td><td><b>Hearing</b> (9:00 AM) (Judicial Officer "
    "Poe, Lee)<table></table>Result: FTA - Default</td></tr></table></body></html>"
)
DOCUMENTS_PAGE = (
    '<html><body><table><tr><td><a href="file?id=7">Complaint</a></td></tr>'
    '<tr><td><a href="file?id=8">Summons</a></td></tr></table></body></html>'
)
CRAWL = [
    {
        "page_id": 1,
        "url": "search",
        "kind": "search",
        "location": "Lane",
        "html": SEARCH_PAGE,
    },
    {
        "page_id": 2,
        "url": f"{BASE_URL}detail?id=1",
        "kind": "detail",
        "html": DETAIL_PAGE,
    },
    {
        "page_id": 3,
        "url": f"{BASE_URL}docs?id=1",
        "kind": "documents",
        "html": DOCUMENTS_PAGE,
    },
]


@pytest.fixture(scope="module", params=["typical_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crawl(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/court_pages.parquet").to_pylist()


@pytest.fixture(scope="module")
def cases(crawl) -> dict[str, dict]:
    return page_model.link_cases(crawl)


def parse_complete_pages(
    crawl: list[dict], kind: str
) -> list[tuple[dict, page_model.Node]]:
    pages = (page for page in crawl if page["kind"] == kind and page["html"])
    return [
        (page, page_model.parse(page["html"]))
        for page in pages
        if "</html>" in page["html"].lower()
    ]


def expected_detail_rows(case: dict) -> dict[str, list[tuple]]:
    """Return the case's expected rows for the four detail tables, in stored column order."""
    tree = case["detail"]["tree"] if case["detail"] else page_model.parse("")
    return {
        "case_parties": [
            (*party[2:5], party[1], party[5]) for party in page_model.parties(tree)
        ],
        "lawyers": page_model.lawyers(tree),
        "judgments": [
            (row[0], row[2], row[3], row[1]) for row in page_model.judgments(tree)
        ],
        "case_events": page_model.events(tree),
    }


def test_extracts_records_from_handwritten_pages(spark):
    parsed_df = parse_pages(make_df(spark, "court_pages", CRAWL)).checkpoint()
    listing = (
        "22LT00001",
        "Acme LLC vs. Sam Roe",
        "Residential",
        "01/03/2022",
        "detail?id=1",
    )
    assert_rows_equal(
        explode_page_records(parsed_df, "case_overviews"),
        [(1, *listing, "Closed", "Lane")],
    )
    assert_rows_equal(
        explode_page_records(parsed_df, "case_parties"),
        [
            (
                1,
                2,
                "Defendant",
                "Roe, Sam",
                "1 Elm St Town, OR 97201",
                "Et Al",
                "02/01/2022",
            ),
            (2, 1, "Agent", "Key Agency", None, None, None),
            (3, 3, "Plaintiff", "Acme LLC", "555-0101(F)", None, None),
        ],
    )
    assert_rows_equal(
        explode_page_records(parsed_df, "lawyers"),
        [
            (1, "Roe, Sam", "Pat Vale", "Retained", True),
            (2, "Acme LLC", "Kim O'Neil", "Retained", False),
        ],
    )
    assert_rows_equal(
        explode_page_records(parsed_df, "judgments"),
        [
            (1, "Judgment - General", "01/20/2022", None, "Default", True),
            (2, "Judgment - Limited", "01/21/2022", None, None, False),
        ],
    )
    assert_rows_equal(
        explode_page_records(parsed_df, "case_events").select(
            "title", "creation_date", "link", "officer", "time", "result"
        ),
        [
            ("Complaint", "01/03/2022", "docs?id=1", None, None, None),
            (
                "Hearing",
                None,
                None,
                "Poe, Lee",
                "9:00 AM) (Judicial Officer Poe, Lee",
                "FTA - Default",
            ),
        ],
    )
    assert_rows_equal(
        parsed_df.select("file_urls").dropna(), [([f"{BASE_URL}file?id=7"],)]
    )


def test_2018_layout_orders_agents_first_and_omits_linked_judgments(spark, tmp_path):
    data_dir = write_test_tables(tmp_path / "in", court_pages=CRAWL)
    assert (
        jobs.ingest_pages(spark, data_dir, str(tmp_path), as_in_2018=True)
        .first()
        .n_judgments
        == 1
    )
    sides = pq.read_table(tmp_path / "case_parties.parquet").sort_by("id")["party_side"]
    assert sides.to_pylist() == ["Agent", "Defendant", "Plaintiff"]


def test_handles_pathological_pages_without_errors_or_truncation(spark):
    event_row = "<tr><th>1/2/2022<td><td><td><b>Letter</b>"
    pages = [
        f"{PAGE_PREFIX}{'<table><tr><td><div>' * 3000}deep</html>",
        f"<html>{'<' * 200_000}{'<a b=' * 20_000}></html>",
        f"{PAGE_PREFIX}<table><tr><th>OTHER EVENTS AND HEARINGS{event_row * 5000}</html>",
    ]
    rows = [
        {"page_id": page_id, "kind": "detail", "html": html}
        for page_id, html in enumerate(pages)
    ]
    pages_df = make_df(spark, "court_pages", rows)
    assert_rows_equal(
        get_rejected_pages(pages_df).select("page_id", "error"), [(1, "no_table")]
    )
    assert (
        explode_page_records(parse_pages(pages_df), "case_events")
        .filter("title = 'Letter'")
        .count()
        == 5000
    )


def test_deeply_nested_unclosed_tags_do_not_affect_records(spark):
    unclosed_tags = "<font>" * 5000
    pages = [
        DETAIL_PAGE,
        DETAIL_PAGE.replace("<body>", f"<body>{unclosed_tags}{'</u>' * 5000}"),
        DETAIL_PAGE.replace("<body>", f"<body><table><tr><td>{unclosed_tags}"),
        DETAIL_PAGE.replace("Roe, Sam", f"Roe,{unclosed_tags} Sam"),
    ]
    rows = [
        {"page_id": n, "kind": "detail", "html": html} for n, html in enumerate(pages)
    ]
    baseline, *variants = (
        parse_pages(make_df(spark, "court_pages", rows)).drop("page_id").collect()
    )
    assert len(set(pages)) == 4 and baseline.case_events and variants == [baseline] * 3


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<table> </table> <tr> </tr> <td> <b> </b> <a href= ' \" < > <!-- x &".split()
        )
    )
)
def test_flatten_returns_in_bounds_indices_for_arbitrary_markup(fragments):
    nodes, rows = flatten("".join(fragments))
    assert all(
        1 <= row["start"] <= row["start"] + row["size"] <= len(nodes) + 1
        for row in rows
    )
    assert all(
        0 <= row < len(rows) and depth >= rows[row]["depth"] for *_, row, depth in nodes
    )
