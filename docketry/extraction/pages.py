"""Validate stored pages and extract their records. Large inputs are never shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from docketry.extraction import fields
from docketry.extraction.markup import TOKEN_PATTERN, parse_html_column
from docketry.functions.text import is_one_of, matches
from docketry.operators.skew import repartition_if_small

SEARCH, DETAIL, DOCUMENTS = PAGE_KINDS = ("search", "detail", "documents")

# Page links are relative to the portal's base URL. This default is a placeholder.
DEFAULT_BASE_URL = "https://court.example/"
TARGET_DOCUMENT = "Complaint"

_CLOSING_TAG = "</html>"
_REJECTED_COLUMN = "rejected"
_PAGE_FIELDS = ("page_id", "url", "kind", "location")

# Skips text, comments, scripts and other tags until a table starts.
_HAS_TABLE_PATTERN = (
    rf"(?is)\A(?:[^<]++|(?!<table(?![^\s/>]))(?:{TOKEN_PATTERN}|<))*+<table"
)


def is_complete() -> Column:
    """Check that a page has its closing tag. A substring check avoids the regex for most pages."""
    has_lowercase_tag = coalesce(col("html").contains(_CLOSING_TAG), lit(False))
    return has_lowercase_tag | matches("html", _CLOSING_TAG)


def page_error() -> Column:
    """Return a page's validation error, or null if the page is valid."""
    return (
        when(~is_one_of("kind", PAGE_KINDS), "unknown_kind")
        .when(is_complete(), when(~col("html").rlike(_HAS_TABLE_PATTERN), "no_table"))
        .when(col("html").rlike(r"[^ \t\r\n]"), "truncated")
        .otherwise("empty")
    )


def get_rejected_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that fail validation, with an added ``error`` column."""
    return pages.withColumn("error", page_error()).dropna(subset="error")


def get_valid_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that pass validation, the complement of :func:`get_rejected_pages`."""
    return pages.filter(page_error().isNull())


def get_complete_pages(pages: DataFrame, kind: str) -> DataFrame:
    """Return the non-truncated pages of the given kind, whether or not they contain tables."""
    return pages.filter((col("kind") == kind) & is_complete())


def absolute_url(base_url: str, link: Column | str) -> Column:
    """Build an absolute URL. Portal links only need to be concatenated to the base URL."""
    return concat(lit(base_url), link)


def parse_crawl(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Validate and parse all pages in one pass. Use :func:`split_crawl` on the written result."""
    is_valid = isnull("error")
    validated_df = repartition_if_small(pages, "page_id").withColumn(
        "error", page_error()
    )
    routed_df = validated_df.select(
        *_PAGE_FIELDS,
        when(is_valid, col("html")).alias("html"),
        when(~is_valid, struct(*pages.columns, "error")).alias(_REJECTED_COLUMN),
    )
    return _parse(routed_df, base_url, TARGET_DOCUMENT, _REJECTED_COLUMN)


def split_crawl(crawl: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a parsed crawl into valid and rejected pages.

    The schemas match those of :func:`parse_pages` and :func:`get_rejected_pages`, respectively.
    """
    rejected_df = crawl.filter(isnotnull(_REJECTED_COLUMN)).select(
        f"{_REJECTED_COLUMN}.*"
    )
    return (
        crawl.filter(isnull(f"{_REJECTED_COLUMN}.error")).drop(_REJECTED_COLUMN),
        rejected_df,
    )


def parse_pages(
    pages: DataFrame, base_url: str = DEFAULT_BASE_URL, link_text: str = TARGET_DOCUMENT
) -> DataFrame:
    """Parse each page into one row with an array per record type, null where not applicable.

    Search pages populate ``case_overviews``. Detail pages populate ``party_table``,
    ``first_link``, ``case_parties``, ``lawyers``, ``judgments`` and ``case_events``. Documents
    pages populate ``file_urls`` with the links whose text contains ``link_text``. Spark prunes
    unused columns. The input may be a streaming DataFrame.
    """
    return _parse(
        repartition_if_small(pages.select(*_PAGE_FIELDS, "html"), "page_id"),
        base_url,
        link_text,
    )


def _parse(
    pages: DataFrame, base_url: str, link_text: str, *passthrough_cols: str
) -> DataFrame:
    flattened_df = parse_html_column(pages)
    links = F.filter(
        expr(fields.document_links()), lambda link: link.text.contains(link_text)
    )
    file_urls = transform(links, lambda link: absolute_url(base_url, link.href))
    return flattened_df.withColumn(
        "party_table", _when_page_kind(DETAIL, fields.party_table_number())
    ).select(
        "page_id",
        "url",
        "kind",
        _when_page_kind(SEARCH, fields.overviews()).alias("case_overviews"),
        "party_table",
        _when_page_kind(DETAIL, fields.first_docket_link()).alias("first_link"),
        _when_page_kind(DETAIL, fields.parties()).alias("case_parties"),
        _when_page_kind(DETAIL, fields.lawyers()).alias("lawyers"),
        _when_page_kind(DETAIL, fields.judgments()).alias("judgments"),
        _when_page_kind(DETAIL, fields.events()).alias("case_events"),
        when(col("kind") == DOCUMENTS, file_urls).alias("file_urls"),
        *passthrough_cols,
    )


def explode_page_records(
    parsed_df: DataFrame, array_col: str, *passthrough_cols: str
) -> DataFrame:
    """Explode an array column into one row per record, with a 1-based ``position`` per page."""
    exploded_df = parsed_df.select(
        *passthrough_cols, posexplode(array_col).alias("index", "record")
    )
    return exploded_df.select(
        *passthrough_cols, (col("index") + 1).alias("position"), "record.*"
    )


def _when_page_kind(kind: str, expression: str) -> Column:
    return expr(f"CASE WHEN kind = '{kind}' THEN {expression} END")
