"""Incrementally link extracted records to their cases, regardless of page arrival order.

Listings and pages are matched by stream-stream joins on URL. The join state indexes each URL to
the cases that reference it and to the page fetched from it. A batch therefore links only the cases
affected by its own pages and never rereads earlier pages.

Each link gets a unique number, from which its child row ids are derived. A row's id is stable as
long as its case links to that page. If a page with a lower id supersedes it, the rows of the old
link are filtered out of all later reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from docketry.extraction.ingest import (
    DETAIL_TABLES,
    DOCUMENT_LINKS,
    IDS_PER_CASE,
    build_child_tables,
    assign_case_numbers,
    build_overview_table,
    refetch_url,
)
from docketry.extraction.pages import DEFAULT_BASE_URL, PAGE_KINDS
from docketry.operators.rows import first_per_key, number_rows
from docketry.sources import filesystem
from docketry.sources.versions import VersionedTable
from docketry.streaming.pages import read_extracted_streams, start_page_extraction
from docketry.streaming.sinks import BatchLog, cached, start
from docketry.workspace import materialize, run_concurrently_by_key

_CHILD_TABLES = (*DETAIL_TABLES, DOCUMENT_LINKS)
_LINK_COLUMNS = (
    "case_code",
    "detail_url",
    "detail_page_id",
    "documents_url",
    "documents_page_id",
)
_LINK_JOIN_CONDITION = f"id DIV {IDS_PER_CASE} = link_no"


def ingest_available_pages(
    pages: DataFrame, out_dir: str, base_url: str = DEFAULT_BASE_URL, spread: int = 1
) -> None:
    """Extract and link all currently available pages, resuming from the last checkpoint.

    To run continuously, start extraction and linking concurrently, each with ``trigger_interval``.
    """
    start_page_extraction(pages, out_dir, base_url).awaitTermination()
    start_page_linking(pages.sparkSession, out_dir, spread=spread).awaitTermination()


def start_page_linking(
    spark: SparkSession,
    out_dir: str,
    trigger_interval: str | None = None,
    spread: int = 1,
) -> StreamingQuery:
    """Start a query that maintains the six case tables from the extraction output in ``out_dir``.

    ``spread`` is the number of salt buckets, used to mitigate skew when many cases share a URL.
    Pages are replicated to every bucket. It cannot be changed once the job has started.
    """
    _require_consistent_salting(spark, out_dir, spread)
    listings, details, documents = map(
        read_extracted_streams(spark, out_dir).get, PAGE_KINDS
    )
    link_count_table = VersionedTable(spark, f"{out_dir}/link_count")

    def salted_join(left_df: DataFrame, pages_df: DataFrame, url_col: str) -> DataFrame:
        salted_df = left_df.withColumn(
            "salt", pmod(F.hash(*left_df.columns), lit(spread))
        )
        replicated_df = pages_df.withColumn(
            "salt", explode(sequence(lit(0), lit(spread - 1)))
        )
        return (
            salted_df.dropna(subset=url_col)
            .join(replicated_df, [url_col, "salt"])
            .drop("salt")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            new_links = cached_df.filter(isnull("listing"))
            count_df = new_links.agg(count("*").alias("n"))
            (link_offset,) = link_count_table.current(
                before=batch_id, like=count_df
            ).first() or (0,)
            new_links = number_rows(
                new_links, "case_no", "detail_page_id", "case_code", "documents_page_id"
            )
            new_links = new_links.withColumn("case_no", col("case_no") + link_offset)
            tables = build_child_tables(new_links, new_links)
            tables["listings"] = cached_df.dropna(subset="listing").select("listing.*")
            logs = {name: _batch_log(spark, out_dir, name) for name in tables}
            run_concurrently_by_key(
                spark, tables, lambda name: logs[name].append(tables[name], batch_id)
            )
            link_count_table.write(
                count_df.withColumn("n", col("n") + link_offset), batch_id
            )
            # Readers use this table as the commit marker, so a batch becomes visible atomically.
            links = new_links.selectExpr("case_no AS link_no", *_LINK_COLUMNS)
            _batch_log(spark, out_dir, "links").append(links, batch_id)

    document_links = salted_join(
        details.drop(*DETAIL_TABLES), documents, "documents_url"
    )
    fetched_pages = details.unionByName(document_links, allowMissingColumns=True)
    linked_cases = salted_join(
        listings.select("case_code", "detail_url"), fetched_pages, "detail_url"
    )
    listing_structs = listings.select(struct("*").alias("listing"))
    changes = linked_cases.unionByName(listing_structs, allowMissingColumns=True)
    return start("page_linking", changes, out_dir, write_batch, trigger_interval)


def read_ingested_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Return the case tables as of the last batch, without rereading pages or renumbering rows.

    They match the output of a batch ingest, except that ids follow the order of linking.
    """
    cases, links, child_tables = _read_link_snapshot(spark, out_dir)
    current_links = cases.select(explode("link_numbers").alias("link_no"))
    superseded_links = materialize(
        links.select("link_no").join(current_links, "link_no", "left_anti")
    )
    return {"case_overviews": build_overview_table(cases)} | {
        name: df.join(superseded_links, expr(_LINK_JOIN_CONDITION), "left_anti")
        for name, df in child_tables.items()
    }


def read_finalized_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Return the case tables with the same ids as a batch ingest. New pages may shift these ids."""
    cases, _, child_tables = _read_link_snapshot(spark, out_dir)
    case_numbers = assign_case_numbers(cases).select(
        "case_no", explode("link_numbers").alias("link_no")
    )
    row_id = col("case_no") * IDS_PER_CASE + col("id") % IDS_PER_CASE
    return {"case_overviews": build_overview_table(cases)} | {
        name: df.join(case_numbers, expr(_LINK_JOIN_CONDITION)).withColumn(
            "id", row_id
        )[df.columns]
        for name, df in child_tables.items()
    }


def read_page_links(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return each listed case with its three page ids and the ``refetch_url`` of a missing page."""
    cases, _, _ = _read_link_snapshot(spark, out_dir)
    return cases.select(
        "case_code",
        col("page_id").alias("search_page_id"),
        "detail_page_id",
        "documents_page_id",
        refetch_url().alias("refetch_url"),
    )


def _read_link_snapshot(
    spark: SparkSession, out_dir: str
) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Read a consistent snapshot of cases with their current links, all links and all child rows.

    Duplicate links resolve to the first one, so relisting a case does not change any ids.
    """
    batch_id = _batch_log(spark, out_dir, "links").last_batch()
    table_names = ("listings", "links", *_CHILD_TABLES)
    tables = run_concurrently_by_key(
        spark, table_names, lambda name: _batch_log(spark, out_dir, name).read(batch_id)
    )
    listings = tables.pop("listings")
    links = tables.pop("links")

    link_struct = struct(
        "detail_page_id", "documents_page_id", "link_no", "documents_url"
    )
    current_links = links.groupBy("case_code", "detail_url").agg(
        F.min(when(isnull("documents_page_id"), link_struct)).alias("details"),
        F.min(when(isnotnull("documents_page_id"), link_struct)).alias("documents"),
    )
    is_same_detail_page = col("documents.detail_page_id") == col(
        "details.detail_page_id"
    )
    cases = (
        first_per_key(listings, ["case_code"], "page_id", "position")
        .join(current_links, ["case_code", "detail_url"], "left")
        .withColumn("documents", when(is_same_detail_page, col("documents")))
        .select(
            *listings.columns,
            "details.detail_page_id",
            "details.documents_url",
            "documents.documents_page_id",
            array_compact(array("details.link_no", "documents.link_no")).alias(
                "link_numbers"
            ),
        )
    )
    return cases, links, tables


def _batch_log(spark: SparkSession, out_dir: str, name: str) -> BatchLog:
    return BatchLog(spark, f"{out_dir}/{name}")


def _require_consistent_salting(spark: SparkSession, out_dir: str, spread: int) -> None:
    """Validate and record ``spread``. Changing it would make pending cases miss their pages."""
    marker = f"_SPREAD_{spread}"
    if spread < 1 or set(filesystem.find(spark, out_dir, "_SPREAD_*")) - {marker}:
        raise ValueError(
            f"spread must be positive, and stay as it was first set in {out_dir}"
        )
    filesystem.touch(spark, f"{out_dir}/{marker}")
