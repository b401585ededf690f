"""Resolve the links between parsed pages to assign their records to cases.

Deduplication always keeps the lowest ``page_id``, so results do not depend on arrival order.
The parsed pages are scanned several times and should be read from a materialized table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    min_by,
    posexplode,
    regexp_extract,
    struct,
    when,
)

from docketry.extraction.pages import (
    DEFAULT_BASE_URL,
    DETAIL,
    DOCUMENTS,
    absolute_url,
    explode_page_records,
)
from docketry.operators.rows import count_per_key, number_rows
from docketry.operators.skew import HotKeys
from docketry.schemas import OVERVIEW_FIELDS, RECORD_FIELDS, Tables
from docketry.workspace import run_concurrently_by_key

DETAIL_TABLES = ("case_parties", "lawyers", "judgments", "case_events")
DOCUMENT_LINKS = "document_links"

# Child row ID = case_no * IDS_PER_CASE + position. The position is an INT, so IDs cannot collide.
IDS_PER_CASE = 1 << 31


def extract_case_listings(
    parsed: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Return search listings that have a case code, with their page, position and ``detail_url``."""
    return (
        explode_page_records(parsed, "case_overviews", "page_id")
        .dropna(subset="case_code")
        .withColumn("detail_url", absolute_url(base_url, "url"))
    )


def refetch_url() -> Column:
    """Return the detail URL if its page is missing, else the documents URL if its page is missing."""
    return when(isnull("detail_page_id"), col("detail_url")).when(
        isnull("documents_page_id"), col("documents_url")
    )


def link_pages(parsed: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Return one row per listed case, with its first listing and the IDs of its linked pages.

    ``refetch_url`` is the first link with no stored page, checking the detail link and then the
    documents link.
    """
    listings = extract_case_listings(parsed, base_url)
    listing = struct(
        col("page_id").alias("search_page_id"), "detail_url", *OVERVIEW_FIELDS
    )
    cases = (
        listings.groupBy("case_code")
        .agg(
            count("*").alias("n_listings"),
            min_by(listing, struct("page_id", "position")).alias("first"),
        )
        .select("case_code", "n_listings", "first.*")
    )
    detail_fetches = parsed.filter(col("kind") == DETAIL).select(
        col("url").alias("detail_url"),
        "page_id",
        absolute_url(base_url, "first_link").alias("documents_url"),
    )
    detail_pages = detail_fetches.groupBy("detail_url").agg(
        F.min("page_id").alias("detail_page_id"),
        min_by("documents_url", "page_id").alias("documents_url"),
    )
    document_pages = (
        parsed.filter(col("kind") == DOCUMENTS)
        .groupBy(col("url").alias("documents_url"))
        .agg(F.min("page_id").alias("documents_page_id"))
    )
    dfs_by_key = {"documents_url": detail_fetches, "detail_url": listings}
    hot_keys = run_concurrently_by_key(
        parsed.sparkSession, dfs_by_key, lambda key: HotKeys.find(dfs_by_key[key], key)
    )
    linked_pages = hot_keys["documents_url"].join(detail_pages, document_pages, "left")
    return (
        hot_keys["detail_url"]
        .join(cases, linked_pages, "left")
        .withColumn("refetch_url", refetch_url())
        .drop("detail_url", "documents_url")
    )


def build_case_tables(
    parsed: DataFrame, links: DataFrame, as_in_2018: bool = False
) -> dict[str, DataFrame]:
    """Build the overview table, four child tables and document links for the linked cases.

    Child IDs are unique and follow page order. They are derived from ``case_no`` rather than the
    page ID, because two cases may link to the same page.
    """
    cases = assign_case_numbers(links)

    def join_case_pages(page_id_col: str) -> DataFrame:
        case_page_ids = cases.select(
            "case_no", "case_code", col(page_id_col).alias("page_id")
        )
        case_page_ids = case_page_ids.dropna(subset="page_id")
        return HotKeys.find(case_page_ids, "page_id").join(case_page_ids, parsed)

    case_pages = run_concurrently_by_key(
        parsed.sparkSession, ("detail_page_id", "documents_page_id"), join_case_pages
    )
    return {
        "case_overviews": build_overview_table(cases),
        **build_child_tables(*case_pages.values(), as_in_2018),
    }


def assign_case_numbers(links: DataFrame) -> DataFrame:
    """Assign each linked case a sequential ``case_no``, ordered by detail page ID."""
    return number_rows(links, "case_no", "detail_page_id", "case_code")


def build_overview_table(cases: DataFrame) -> DataFrame:
    """Project the deduplicated listings onto the stored overview schema."""
    return cases.select("case_code", *OVERVIEW_FIELDS, _year_from_case_code())


def build_child_tables(
    detail_pages: DataFrame, document_pages: DataFrame, as_in_2018: bool = False
) -> dict[str, DataFrame]:
    """Explode parsed pages into child tables. Pages must have ``case_no`` and ``case_code``."""
    case_cols, tables = ("case_no", "case_code"), {}

    def to_child_table(records: DataFrame, *fields: str) -> DataFrame:
        row_id = (col("case_no") * IDS_PER_CASE + col("position")).alias("id")
        return records.select(row_id, "case_code", *fields, _year_from_case_code())

    for name in DETAIL_TABLES:
        records = explode_page_records(detail_pages, name, *case_cols)
        if as_in_2018 and name == "case_parties":
            records = records.withColumn("position", col("position_2018"))
        if as_in_2018 and name == "judgments":
            records = records.filter("bold_title")
        tables[name] = to_child_table(records, *RECORD_FIELDS[name].names)
    urls = document_pages.select(
        *case_cols, posexplode("file_urls").alias("position", "url")
    )
    return {**tables, DOCUMENT_LINKS: to_child_table(urls, "url")}


def build_ingest_summary(tables: Tables) -> DataFrame:
    """Return each case overview with its row counts in the other five tables."""
    tables_to_count = {
        "n_parties": tables["case_parties"],
        "n_lawyers": tables["lawyers"],
        "n_judgments": tables["judgments"],
        "n_events": tables["case_events"],
        "n_file_urls": tables[DOCUMENT_LINKS],
    }
    overviews = tables["case_overviews"].select("case_code", *OVERVIEW_FIELDS)
    counts = count_per_key(tables_to_count, ["case_code"])
    return overviews.join(counts, "case_code", "left").fillna(0, list(tables_to_count))


def _year_from_case_code() -> Column:
    """Derive the year from the case code prefix (2022 for ``22LT...``), or null if it has none."""
    two_digit_year = regexp_extract("case_code", "^([0-9]{2})", 1).try_cast("int")
    return (two_digit_year + 2000).alias("case_year")
