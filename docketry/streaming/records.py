"""Streaming jobs that consume the crawler's record feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from docketry.operators.feed import (
    DUPLICATE_KEY,
    OVERVIEW_KEY,
    STORED,
    distinct_records,
    filled_records,
    is_stored,
    stored_rows,
    with_file_ids,
    with_route,
)
from docketry.operators.rows import count_per_key, first_per_key
from docketry.operators.skew import HotKeys, spread_join
from docketry.schemas import TABLE_BY_KIND, Tables
from docketry.streaming.merges import first_per_scrape
from docketry.streaming.sinks import BatchLog, KeyedTable, start
from docketry.streaming.state import merge_state_per_case, start_with_summary
from docketry.workspace import run_concurrently_by_key

_CHILD_KINDS = tuple(kind for kind in TABLE_BY_KIND if kind != "overview")
_DETAIL_KINDS = ("party", "lawyer", "judgment", "event")
_SLOT_KEY = [*OVERVIEW_KEY, "slot"]
_MISSING_DETAILS_CONDITION = (
    "(last_here >= moment OR first_next <= deadline) IS NOT TRUE"
)


def start_record_store(
    records: DataFrame, out_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that writes each record to its table exactly once and quarantines rejects.

    The state store tracks the record ids seen so far and the lowest overview id per scrape and
    case. An overview is stored if it has the lowest id on arrival. If one with a lower id later
    supersedes it, it is reported as quarantined. All tables are partitioned by snapshot date.
    """
    spark = records.sparkSession

    def write_batch(
        batch_df: DataFrame, min_record_ids: DataFrame, batch_id: int
    ) -> None:
        batch_overviews = batch_df.filter(is_stored("overview"))
        retained_ids = min_record_ids.select("record_id")
        duplicates = _mark_as_duplicates(
            batch_overviews.join(retained_ids, "record_id", "left_anti")
        )
        tables = {
            "case_overviews": batch_overviews.join(
                retained_ids, "record_id", "left_semi"
            ),
            **{
                TABLE_BY_KIND[kind]: stored_rows(batch_df, kind)
                for kind in _CHILD_KINDS
            },
            "rejected_records": batch_df.filter(col("outcome") != STORED).unionByName(
                duplicates
            ),
        }
        logs = {
            name: _snapshot_partitioned_log(spark, out_dir, name) for name in tables
        }
        run_concurrently_by_key(
            spark, tables, lambda name: logs[name].append(tables[name], batch_id)
        )

    overviews = with_route(records).filter(is_stored("overview"))
    min_record_ids = overviews.groupBy(*OVERVIEW_KEY).agg(
        F.min("record_id").alias("record_id")
    )
    routed_df = with_route(distinct_records(records))
    return start_with_summary(
        "record_store",
        routed_df,
        min_record_ids,
        out_dir,
        write_batch,
        trigger_interval,
    )


def read_record_store(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Return the six tables as stored so far, matching the output of the batch job."""
    tables = {
        name: _snapshot_partitioned_log(spark, out_dir, name).read()
        for name in TABLE_BY_KIND.values()
    }
    deduped_overviews = first_per_key(
        tables["case_overviews"], OVERVIEW_KEY, "record_id"
    )
    return {
        **tables,
        "case_overviews": stored_rows(deduped_overviews, "overview"),
        "case_files": with_file_ids(tables["case_files"]),
    }


def read_rejected_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the quarantined records, including superseded overviews, with their ``outcome``."""
    overviews = _snapshot_partitioned_log(spark, out_dir, "case_overviews").read()
    min_record_ids = overviews.groupBy(*OVERVIEW_KEY).agg(
        F.min("record_id").alias("record_id")
    )
    superseded_df = _mark_as_duplicates(
        overviews.join(min_record_ids.select("record_id"), "record_id", "left_anti")
    )
    return (
        _snapshot_partitioned_log(spark, out_dir, "rejected_records")
        .read()
        .unionByName(superseded_df)
    )


def summarize_stored_cases(tables: Tables) -> DataFrame:
    """Return the overview status and child table row counts for each scrape and case code."""
    child_tables = {
        "n_parties": tables["case_parties"],
        "n_lawyers": tables["lawyers"],
        "n_judgments": tables["judgments"],
        "n_events": tables["case_events"],
        "n_files": tables["case_files"],
    }
    overviews = tables["case_overviews"]
    return (
        count_per_key({"n_overviews": overviews, **child_tables}, OVERVIEW_KEY)
        .join(overviews, list(OVERVIEW_KEY), "left")
        .selectExpr(
            *OVERVIEW_KEY, "n_overviews > 0 AS has_overview", "status", *child_tables
        )
    )


def start_status_changes(
    records: DataFrame, out_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that tracks status changes between consecutive scrapes of each case.

    The state store holds the first overview per case and scrape. A case's changes are recomputed
    whenever an overview is added or superseded by one with a lower id, so a late record can add,
    update or retract a change.
    """
    changes_expr = """
        filter(
            transform(sightings, (seen, i) -> struct(
                seen.snapshot_date,
                get(sightings, i - 1).snapshot_date AS previous_date,
                get(sightings, i - 1).status AS old_status,
                seen.status AS new_status)),
            step -> step.previous_date IS NOT NULL AND NOT step.old_status <=> step.new_status)
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _status_changes_table(batch_df.sparkSession, out_dir).upsert(batch_df, batch_id)

    listings = filled_records(records, "overview").select(
        *OVERVIEW_KEY, "record_id", "status"
    )
    history_df = merge_state_per_case(listings, first_per_scrape).withColumnRenamed(
        "after", "sightings"
    )
    changes_df = history_df.selectExpr("case_code", f"{changes_expr} AS changes")
    return start(
        "status_changes", changes_df, out_dir, write_batch, trigger_interval, "update"
    )


def read_status_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the status changes detected so far."""
    return (
        _status_changes_table(spark, out_dir)
        .read()
        .select("case_code", inline("changes"))
    )


def start_missing_details(
    records: DataFrame,
    out_dir: str,
    timeout: timedelta = timedelta(minutes=10),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that tracks overviews not followed by a detail record within ``timeout``.

    Event time is bucketed into slots of that length. An overview is matched if its case's last
    detail in the same slot is not earlier than it, or the first in the next slot meets the
    deadline. Only those two timestamps are kept in the state store per case and slot, which turns
    the range join into an equi-join. Overviews that are unmatched on arrival are logged. Details
    that arrive in a later batch have their timestamps logged separately and are matched on read.
    """
    spark = records.sparkSession
    timeout_micros = timeout // timedelta(microseconds=1)

    def write_batch(overviews: DataFrame, slot_stats: DataFrame, batch_id: int) -> None:
        joined_df = HotKeys.find(overviews, *_SLOT_KEY).join(
            distinct_records(overviews), slot_stats
        )
        batch_counts = overviews.groupBy(_SLOT_KEY).agg(count("*").alias("n_listed"))
        existing_slots = slot_stats.filter("n_listed > 0").join(
            batch_counts, [*_SLOT_KEY, "n_listed"], "left_anti"
        )
        tables = {
            "unanswered": joined_df.filter(_MISSING_DETAILS_CONDITION).select(
                overviews.columns
            ),
            "late_answers": existing_slots.dropna(
                how="all", subset=["last_here", "first_next"]
            ),
        }
        logs = {
            name: _snapshot_partitioned_log(spark, out_dir, name) for name in tables
        }
        run_concurrently_by_key(
            spark, tables, lambda name: logs[name].append(tables[name], batch_id)
        )

    slotted_df = (
        records.filter(
            isnotnull("case_code") & col("kind").isin("overview", *_DETAIL_KINDS)
        )
        .select("record_id", *OVERVIEW_KEY, "scraped_at", "kind", "overview.url")
        .withColumn("moment", unix_micros("scraped_at"))
        .withColumn(
            "slot",
            expr(f"(moment - pmod(moment, {timeout_micros})) div {timeout_micros}"),
        )
    )
    is_overview = col("kind") == "overview"
    target_slots = when(is_overview, array("slot")).otherwise(
        array("slot", col("slot") - 1)
    )
    slot_stats = (
        slotted_df.select(
            *OVERVIEW_KEY,
            "kind",
            "moment",
            posexplode(target_slots).alias("back", "slot"),
        )
        .groupBy(_SLOT_KEY)
        .agg(
            count_if(is_overview).alias("n_listed"),
            expr(
                "max(moment) FILTER (WHERE kind <> 'overview' AND back = 0) AS last_here"
            ),
            expr("min(moment) FILTER (WHERE back = 1) AS first_next"),
        )
    )
    overviews = slotted_df.filter(is_overview).withColumn(
        "deadline", col("moment") + timeout_micros
    )
    return start_with_summary(
        "missing_details", overviews, slot_stats, out_dir, write_batch, trigger_interval
    )


def read_missing_details(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the overviews that still have no matching detail record."""
    overviews = _snapshot_partitioned_log(spark, out_dir, "unanswered").read()
    late_details = (
        _snapshot_partitioned_log(spark, out_dir, "late_answers")
        .read()
        .groupBy(_SLOT_KEY)
    )
    time_aggs = F.max("last_here").alias("last_here"), F.min("first_next").alias(
        "first_next"
    )
    joined_df = spread_join(overviews, late_details.agg(*time_aggs), _SLOT_KEY, "left")
    unmatched_df = distinct_records(joined_df.filter(_MISSING_DETAILS_CONDITION))
    return unmatched_df.select(
        "record_id", "case_code", "snapshot_date", "scraped_at", "url"
    )


def _snapshot_partitioned_log(spark: SparkSession, out_dir: str, name: str) -> BatchLog:
    return BatchLog(spark, f"{out_dir}/{name}", "snapshot_date")


def _mark_as_duplicates(routed_df: DataFrame) -> DataFrame:
    return routed_df.withColumn("outcome", lit(DUPLICATE_KEY))


def _status_changes_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/status_changes", ["case_code"])
