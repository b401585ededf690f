"""Jobs that parse and ingest the pages stored by a crawl."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from docketry.extraction import ingest, pages
from docketry.extraction.pages import (
    DEFAULT_BASE_URL,
    DETAIL,
    DOCUMENTS,
    SEARCH,
    TARGET_DOCUMENT,
)
from docketry.sources.tables import (
    read_table,
    require_distinct_dirs,
    write_table,
    write_tables,
)
from docketry.workspace import materialize, new_scratch_dir, run_concurrently


def extract_case_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one case listing from each result row of the search pages.

    Like the other extraction jobs, this keeps duplicates and identifies records by page and
    position, so the parsing rules can be checked against the source pages. Use ``ingest_pages`` to
    build the case tables.
    """
    return pages.explode_page_records(
        _read_parsed_pages(spark, data_dir, SEARCH), "case_overviews", "page_id"
    )


def page_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detail page's party and docket table positions and its first document link.

    A related-cases table shifts the other tables by one. Counts per layout and of pages without a
    link give an early warning that the portal has changed.
    """
    return _read_parsed_pages(spark, data_dir, DETAIL).selectExpr(
        "page_id", "party_table", "party_table + 1 AS docket_table", "first_link"
    )


def extract_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract defendants, agents and plaintiffs from the detail pages.

    Each record includes the address and any note that the party was removed or stands in for
    others. ``position_2018`` is its position in the legacy ordering, which lists agents first.
    """
    return pages.explode_page_records(
        _read_parsed_pages(spark, data_dir, DETAIL), "case_parties", "page_id"
    )


def extract_lawyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract active and struck-out lawyers from the detail pages.

    Each record includes the client's name. The lawyer's name is normalized to title case because
    the court's capitalization is inconsistent.
    """
    return pages.explode_page_records(
        _read_parsed_pages(spark, data_dir, DETAIL), "lawyers", "page_id"
    )


def extract_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract judgments from the dockets on the detail pages.

    Each record includes the type, date, party ruled against and decision. ``bold_title`` flags the
    judgments that the 2018 collection would have captured.
    """
    return pages.explode_page_records(
        _read_parsed_pages(spark, data_dir, DETAIL), "judgments", "page_id"
    )


def extract_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract events and hearings from the dockets on the detail pages.

    Each record includes dates and a status. Hearings also include the officer, time and result.
    """
    return pages.explode_page_records(
        _read_parsed_pages(spark, data_dir, DETAIL), "case_events", "page_id"
    )


def extract_document_links(
    spark: SparkSession,
    data_dir: str,
    base_url: str = DEFAULT_BASE_URL,
    wanted: str = TARGET_DOCUMENT,
) -> DataFrame:
    """Extract the URLs whose link text contains ``wanted`` from each documents page.

    These are the files for the crawler to download (complaints by default).
    """
    complete_pages = pages.get_complete_pages(
        read_table(spark, data_dir, "court_pages"), DOCUMENTS
    )
    return pages.parse_pages(complete_pages, base_url, wanted).select(
        "page_id", "file_urls"
    )


def rejected_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid pages with their HTML, and return each page with its error.

    Pages that are of unknown kind, empty, truncated or missing a table would otherwise yield no
    records, silently dropping their cases.
    """
    rejected = pages.get_rejected_pages(read_table(spark, data_dir, "court_pages"))
    written = write_table(
        rejected, out_dir or new_scratch_dir(spark, "rejected_pages"), "rejected_pages"
    )
    return written.select("page_id", "url", "kind", "error")


def link_case_pages(
    spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Join each listed case to its detail and documents pages, and identify pages still to fetch.

    Rows with a ``refetch_url`` form the work queue for resuming an interrupted crawl.
    """
    valid_pages = pages.get_valid_pages(read_table(spark, data_dir, "court_pages"))
    required_cols = ("page_id", "url", "kind", "case_overviews", "first_link")
    parsed = materialize(pages.parse_pages(valid_pages).select(*required_cols), "pages")
    return ingest.link_pages(parsed, base_url).select(
        "case_code",
        "n_listings",
        "search_page_id",
        "detail_page_id",
        "documents_page_id",
        "refetch_url",
    )


def ingest_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_url: str = DEFAULT_BASE_URL,
    as_in_2018: bool = False,
) -> DataFrame:
    """Parse stored pages, write the six case tables, and return record counts per case.

    ``as_in_2018`` makes the tables comparable with the 2018 collection, which stored agents first
    and missed judgments whose title is a link.
    """
    out_dir = out_dir or new_scratch_dir(spark, "ingest_pages")
    require_distinct_dirs(spark, data_dir, out_dir)
    raw_pages = read_table(spark, data_dir, "court_pages")
    tables = ingest.build_case_tables(
        *store_parsed_pages(raw_pages, out_dir, base_url), as_in_2018
    )
    return ingest.build_ingest_summary(write_tables(spark, tables, out_dir))


def store_parsed_pages(
    raw_pages: DataFrame, out_dir: str, base_url: str
) -> tuple[DataFrame, DataFrame]:
    """Parse a crawl once, quarantine invalid pages, and return the valid pages and their links."""
    written = write_table(
        pages.parse_crawl(raw_pages, base_url), out_dir, "parsed_pages"
    )
    parsed, rejected = pages.split_crawl(written)
    tasks = [
        partial(ingest.link_pages, parsed, base_url),
        partial(write_table, rejected, out_dir, "rejected_pages"),
    ]
    return parsed, run_concurrently(raw_pages.sparkSession, tasks)[0]


def _read_parsed_pages(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return pages.parse_pages(
        pages.get_complete_pages(read_table(spark, data_dir, "court_pages"), kind)
    )
