"""Streaming aggregations and activity timelines over the case tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from docketry.analytics.reports import weekly_judgment_counts
from docketry.functions.dates import parse_date
from docketry.functions.text import rate_per_100
from docketry.operators.events import is_hearing
from docketry.operators.rows import with_known
from docketry.rules import DEFAULT_RULES, OPEN_STATUS, Rules
from docketry.scrapes import SNAPSHOT_COLUMNS
from docketry.sources import filesystem
from docketry.sources.census import with_census
from docketry.streaming.merges import joined_spells, latest_listing
from docketry.streaming.sinks import KeyedTable, RunningTotals, cached, start
from docketry.streaming.state import merge_state_per_case, start_with_summary


def start_county_filings(
    overviews: DataFrame, out_dir: str, since: date, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each case's latest listing and filing counts per location.

    The state store holds the latest listing. Filing and open case counts are updated by the delta
    between a case's new and old row, so a correction can move it to another court or exclude it.
    """
    latest_table = _latest_cases_table(overviews.sparkSession, out_dir)
    totals_table = _county_filings_table(overviews.sparkSession, out_dir)

    def get_count_deltas(cases: DataFrame, sign: int) -> DataFrame:
        return cases.filter(col("filed") >= lit(since)).selectExpr(
            "location",
            f"{sign}L AS filings",
            f"if(status = '{OPEN_STATUS}', {sign}L, 0) AS open_cases",
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as changed_df:
            old_df, new_df = (
                changed_df.select("case_code", inline(name))
                for name in ("before", "after")
            )
            latest_table.upsert(new_df, batch_id)
            totals_table.add(
                get_count_deltas(new_df, 1).union(get_count_deltas(old_df, -1)),
                batch_id,
            )

    listings = overviews.select(
        "case_code",
        *SNAPSHOT_COLUMNS,
        "location",
        "status",
        parse_date("date").alias("filed"),
    )
    changes = merge_state_per_case(listings, latest_listing)
    return start(
        "county_filings", changes, out_dir, write_batch, trigger_interval, "update"
    )


def read_county_filings(
    spark: SparkSession, out_dir: str, census: DataFrame
) -> DataFrame:
    """Return the current filings, open cases and filing rate for each location with cases."""
    counts = _county_filings_table(spark, out_dir).read().filter("filings > 0")
    filing_rate = rate_per_100("filings", "rentrunts").alias("filing_rate")
    return with_census(counts, census).select(*counts.columns, filing_rate)


def start_weekly_judgments(
    judgments: DataFrame,
    overviews: DataFrame,
    out_dir: str,
    since: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that counts judgments per location, week and type, using static overviews.

    All case locations are loaded into the state store in the first batch and are not reloaded on
    restart. Each later batch looks up only the locations of its own cases.
    """
    spark = judgments.sparkSession
    locations_path = f"{out_dir}/case_locations"
    case_locations = overviews.select("case_code", struct("location").alias("listing"))
    if not filesystem.is_complete(spark, locations_path):
        case_locations.write.parquet(locations_path, "overwrite")
        filesystem.mark_complete(spark, locations_path)

    def write_batch(batch_df: DataFrame, cases: DataFrame, batch_id: int) -> None:
        batch_locations = cases.select("case_code", inline("listings"))
        counts = weekly_judgment_counts(batch_df, batch_locations, since)
        _weekly_judgments_table(spark, out_dir).add(counts, batch_id)

    judgment_rows = judgments.select("case_code", "case_type", "date")
    listings = (
        spark.readStream.schema(case_locations.schema)
        .parquet(locations_path)
        .unionByName(judgment_rows.select("case_code"), allowMissingColumns=True)
        .groupBy("case_code")
        .agg(collect_list("listing").alias("listings"))
    )
    return start_with_summary(
        "weekly_judgments",
        judgment_rows,
        listings,
        out_dir,
        write_batch,
        trigger_interval,
    )


def read_weekly_judgments(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the current weekly judgment counts."""
    return _weekly_judgments_table(spark, out_dir).read()


def start_docket_spells(
    events: DataFrame,
    out_dir: str,
    max_gap_days: int = 30,
    rules: Rules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that sessionizes each case's events into spells of activity.

    A spell is a run of events at most ``max_gap_days`` apart. Each event becomes a one-day spell
    and is merged with its case's spells in the state store, so a late event can extend a spell or
    merge two. Spark's session windows would require a watermark.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _spells_table(batch_df.sparkSession, out_dir).upsert(batch_df, batch_id)

    dated_events = with_known(
        events.dropna(subset="case_code"), "first_date", parse_date("date")
    )
    one_day_spells = dated_events.select(
        "case_code",
        "first_date",
        col("first_date").alias("last_date"),
        lit(1).cast("long").alias("n_events"),
        is_hearing(rules).cast("long").alias("n_hearings"),
    )
    merged_df = merge_state_per_case(
        one_day_spells, partial(joined_spells, max_gap_days=max_gap_days)
    )
    spells = merged_df.selectExpr("case_code", "after AS spells")
    return start(
        "docket_spells", spells, out_dir, write_batch, trigger_interval, "update"
    )


def read_docket_spells(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return all spells so far, including those that are still open."""
    return _spells_table(spark, out_dir).read().select("case_code", inline("spells"))


def _latest_cases_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/latest_cases", ["case_code"])


def _county_filings_table(spark: SparkSession, out_dir: str) -> RunningTotals:
    return RunningTotals(spark, f"{out_dir}/county_filings", ["location"])


def _weekly_judgments_table(spark: SparkSession, out_dir: str) -> RunningTotals:
    group_keys = ["location", "week", "judgment_type"]
    return RunningTotals(spark, f"{out_dir}/weekly_judgments", group_keys)


def _spells_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/spells", ["case_code"])
