"""Streaming page extraction and crawl progress monitoring."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, window, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from docketry.extraction.ingest import DETAIL_TABLES, extract_case_listings
from docketry.extraction.pages import (
    DEFAULT_BASE_URL,
    DETAIL,
    DOCUMENTS,
    SEARCH,
    absolute_url,
    is_complete,
    parse_crawl,
    parse_pages,
    get_valid_pages,
    split_crawl,
)
from docketry.operators.rows import first_per_key
from docketry.schemas import SCHEMAS
from docketry.sources import filesystem
from docketry.streaming.sinks import BatchLog, KeyedTable, start
from docketry.streaming.state import start_with_summary
from docketry.workspace import run_concurrently


def start_page_extraction(
    pages: DataFrame,
    out_dir: str,
    base_url: str = DEFAULT_BASE_URL,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that extracts records from deduplicated pages and quarantines invalid pages.

    The state store holds the lowest ``page_id`` per listed case and per fetched URL. A relisted
    case or refetched page is therefore ignored unless it arrives late with a lower id. The output
    is consumed by :mod:`docketry.streaming.links`.
    """
    spark = pages.sparkSession
    valid_pages = get_valid_pages(pages)

    def write_batch(
        batch_df: DataFrame, min_page_ids: DataFrame, batch_id: int
    ) -> None:
        parsed_df, rejected_df = split_crawl(batch_df)
        # A replayed batch appends duplicate records, which does not affect any link.
        writes = [
            partial(records.write.parquet, _extracted_path(out_dir, kind), "append")
            for kind, records in _select_lowest_id_records(
                parsed_df, min_page_ids, base_url
            ).items()
        ]
        write_rejected = partial(
            _rejected_pages_log(spark, out_dir).append, rejected_df, batch_id
        )
        run_concurrently(spark, [*writes, write_rejected])

    is_search = col("kind") == SEARCH
    listings = extract_case_listings(parse_pages(valid_pages.filter(is_search)))
    min_page_ids = (
        valid_pages.filter(~is_search)
        .selectExpr("kind", "url AS key", "page_id")
        .union(listings.select(lit(SEARCH), "case_code", "page_id"))
        .groupBy("kind", "key")
        .agg(F.min("page_id").alias("page_id"))
    )
    crawl_df = parse_crawl(pages, base_url)
    return start_with_summary(
        "page_ingest", crawl_df, min_page_ids, out_dir, write_batch, trigger_interval
    )


def read_extracted_streams(
    spark: SparkSession, out_dir: str, files_per_batch: int = 1000
) -> dict[str, DataFrame]:
    """Return a stream of the :func:`start_page_extraction` output for each page kind."""
    empty_df = parse_pages(spark.createDataFrame([], SCHEMAS["court_pages"]))
    streams = {}
    for kind, template_df in _select_lowest_id_records(
        empty_df, empty_df.withColumnRenamed("url", "key"), ""
    ).items():
        filesystem.mark_complete(spark, _extracted_path(out_dir, kind))
        reader = spark.readStream.schema(template_df.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        streams[kind] = reader.parquet(_extracted_path(out_dir, kind))
    return streams


def read_rejected_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the pages quarantined so far, with their ``error``."""
    return _rejected_pages_log(spark, out_dir).read()


def start_crawl_progress(
    pages: DataFrame, out_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that counts fetched and broken pages per UTC hour and page kind."""
    progress = (
        pages.groupBy(window("fetched_at", "1 hour"), "kind")
        .agg(
            count("*").alias("n_pages"),
            count_if(~is_complete()).alias("n_broken"),
            F.sum(zeroifnull(length("html"))).alias("n_chars"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .selectExpr(
            "window.start AS window_start",
            "kind",
            "n_pages",
            "n_broken",
            "n_broken / n_pages AS broken_share",
            "n_chars",
            "last_fetched_at",
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _crawl_progress_table(batch_df.sparkSession, out_dir).upsert(batch_df, batch_id)

    return start(
        "crawl_progress", progress, out_dir, write_batch, trigger_interval, "update"
    )


def read_crawl_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the crawl progress metrics, including the current partial hour."""
    return _crawl_progress_table(spark, out_dir).read()


def _select_lowest_id_records(
    parsed_df: DataFrame, min_page_ids: DataFrame, base_url: str
) -> dict[str, DataFrame]:
    """Return the batch's listings and pages that have the lowest id so far, keyed by page kind."""
    listings = first_per_key(
        extract_case_listings(parsed_df, base_url), ["case_code"], "page_id", "position"
    )
    case_page_ids = min_page_ids.filter(col("kind") == SEARCH).selectExpr(
        "key AS case_code", "page_id"
    )
    pages = parsed_df.join(
        min_page_ids.selectExpr("key AS url", "page_id"), ["url", "page_id"], "semi"
    )
    return {
        SEARCH: listings.join(case_page_ids, ["case_code", "page_id"], "left_semi"),
        DETAIL: pages.filter(col("kind") == DETAIL).select(
            col("url").alias("detail_url"),
            col("page_id").alias("detail_page_id"),
            absolute_url(base_url, "first_link").alias("documents_url"),
            *DETAIL_TABLES,
        ),
        DOCUMENTS: pages.filter(col("kind") == DOCUMENTS).selectExpr(
            "url AS documents_url", "page_id AS documents_page_id", "file_urls"
        ),
    }


def _extracted_path(out_dir: str, kind: str) -> str:
    return f"{out_dir}/extracted/{kind}"


def _rejected_pages_log(spark: SparkSession, out_dir: str) -> BatchLog:
    return BatchLog(spark, f"{out_dir}/rejected_pages")


def _crawl_progress_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/progress", ["window_start", "kind"])
