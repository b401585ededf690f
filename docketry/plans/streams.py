"""Streaming backfills: each job streams a stored table in micro-batches and returns the result.

To run a job continuously on incoming files instead, pass the stream from
:func:`docketry.streaming.arrivals.read_file_stream` to its ``start_*`` function.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketry.extraction.ingest import build_ingest_summary
from docketry.extraction.pages import DEFAULT_BASE_URL
from docketry.plans import defaults
from docketry.sources.tables import read_table, require_distinct_dirs, write_tables
from docketry.streaming import cases, links, pages, records
from docketry.streaming.arrivals import read_backfill_stream
from docketry.workspace import new_scratch_dir


def stream_ingest_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_url: str = DEFAULT_BASE_URL,
    finish: bool = False,
) -> DataFrame:
    """Parse and store pages as they arrive, producing the same tables as the batch ingest.

    Pages are parsed while the crawl is running and may arrive out of order. Once it completes, set
    ``finish`` to copy the tables into ``out_dir`` with the batch ingest's layout and row IDs.
    """
    out_dir = out_dir or new_scratch_dir(spark, "stream_ingest_pages")
    require_distinct_dirs(spark, data_dir, out_dir)
    stream_df = read_backfill_stream(spark, data_dir, "court_pages", out_dir)
    links.ingest_available_pages(stream_df, out_dir, base_url)
    if finish:
        return build_ingest_summary(
            write_tables(spark, links.read_finalized_tables(spark, out_dir), out_dir)
        )
    return build_ingest_summary(links.read_ingested_tables(spark, out_dir))


def stream_link_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Link each listed case to its pages as they arrive, and report any URL still pending.

    Rows with a ``refetch_url`` tell a running crawl which pages to refetch.
    """
    out_dir = out_dir or new_scratch_dir(spark, "stream_link_pages")
    stream_df = read_backfill_stream(spark, data_dir, "court_pages", out_dir)
    links.ingest_available_pages(stream_df, out_dir, base_url)
    return links.read_page_links(spark, out_dir)


def stream_crawl_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the number of fetched pages and the broken-page rate per hour and page kind.

    A rising rate reveals a failing crawl early enough to stop it.
    """
    out_dir = out_dir or new_scratch_dir(spark, "stream_crawl_progress")
    stream_df = read_backfill_stream(spark, data_dir, "court_pages", out_dir)
    pages.start_crawl_progress(stream_df, out_dir).awaitTermination()
    return pages.read_crawl_progress(spark, out_dir)


def stream_store_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each feed record exactly once, and return row counts per scrape and case.

    The final tables match the batch job's even if the crawler delivers late or duplicate records.
    """
    out_dir = out_dir or new_scratch_dir(spark, "stream_store_records")
    stream_df = read_backfill_stream(spark, data_dir, "scraped_records", out_dir)
    records.start_record_store(stream_df, out_dir).awaitTermination()
    return records.summarize_stored_cases(records.read_record_store(spark, out_dir))


def stream_rejected_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the feed as it arrives, and return the rejected records with their rejection reasons.

    This includes stored overviews that were superseded by a late-arriving one with a lower ID.
    """
    out_dir = out_dir or new_scratch_dir(spark, "stream_rejected_records")
    stream_df = read_backfill_stream(spark, data_dir, "scraped_records", out_dir)
    records.start_record_store(stream_df, out_dir).awaitTermination()
    rejected_df = records.read_rejected_records(spark, out_dir)
    return rejected_df.select(
        "record_id", "snapshot_date", "case_code", "target", "outcome"
    )


def stream_status_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return case status changes between scrapes, such as closings and reinstatements.

    A late-arriving record can add, update or retract a change.
    """
    out_dir = out_dir or new_scratch_dir(spark, "stream_status_changes")
    stream_df = read_backfill_stream(spark, data_dir, "scraped_records", out_dir)
    records.start_status_changes(stream_df, out_dir).awaitTermination()
    return records.read_status_changes(spark, out_dir)


def stream_missing_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the cases whose detail page produced no records, so that they can be refetched.

    Details count as missing if none were scraped within ten minutes after the listing.
    """
    out_dir = out_dir or new_scratch_dir(spark, "stream_missing_details")
    stream_df = read_backfill_stream(spark, data_dir, "scraped_records", out_dir)
    records.start_missing_details(stream_df, out_dir).awaitTermination()
    return records.read_missing_details(spark, out_dir)


def stream_county_filings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = defaults.REPORT_START,
) -> DataFrame:
    """Count filings and open cases per county as new scrapes update earlier ones.

    Cases are deduplicated to their latest listing, so a late-arriving stale row has no effect.
    """
    out_dir = out_dir or new_scratch_dir(spark, "stream_county_filings")
    stream_df = read_backfill_stream(spark, data_dir, "overview_history", out_dir)
    cases.start_county_filings(stream_df, out_dir, since).awaitTermination()
    return cases.read_county_filings(
        spark, out_dir, read_table(spark, data_dir, "census")
    )


def stream_weekly_judgments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = defaults.REPORT_START,
) -> DataFrame:
    """Count judgments per county, week and type as they arrive.

    This keeps the weekly report's metrics up to date between runs and covers all counties.
    """
    out_dir = out_dir or new_scratch_dir(spark, "stream_weekly_judgments")
    stream_df = read_backfill_stream(spark, data_dir, "judgments", out_dir)
    overviews_df = read_table(spark, data_dir, "case_overviews")
    cases.start_weekly_judgments(
        stream_df, overviews_df, out_dir, since
    ).awaitTermination()
    return cases.read_weekly_judgments(spark, out_dir)


def stream_docket_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_gap_days: int = 30,
) -> DataFrame:
    """Sessionize each case's docket events to detect dormant cases that become active again.

    A session (spell) ends after more than ``max_gap_days`` days without an event.
    """
    out_dir = out_dir or new_scratch_dir(spark, "stream_docket_spells")
    stream_df = read_backfill_stream(spark, data_dir, "case_events", out_dir)
    cases.start_docket_spells(stream_df, out_dir, max_gap_days).awaitTermination()
    return cases.read_docket_spells(spark, out_dir)
