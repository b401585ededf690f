"""Incrementally update the published flat file from partial rescrapes between weekly runs."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from docketry.operators.cases import get_latest_cases
from docketry.operators.flat_file import build_flat_file
from docketry.operators.rescrapes import ScrapedCases, diff_rows
from docketry.plans import defaults
from docketry.plans.routines import scrapes_of_feed
from docketry.rules import DEFAULT_RULES, Rules
from docketry.schemas import CASE_TABLES, Tables
from docketry.scratch import Scratch
from docketry.sources.editions import VersionedDataset
from docketry.sources.tables import read_tables, write_table, write_tables
from docketry.workspace import (
    new_scratch_dir,
    run_concurrently_by_key,
    run_concurrently,
)

# These tables skip the scratch write: the flat file reads only a few of their columns in a single
# pass, so copying their rows would not save any work.
_MATERIALIZED_TABLES = ("judgments", "case_events")


def publish_case_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    case_year: int = defaults.CURRENT_YEAR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply each scrape in the feed to the published flat file, and return every run's changes.

    A web app that loaded the initial flat file can stay in sync by applying the changes in order.
    The initial version is built from the stored tables, and already applied scrapes are skipped.
    """
    editions = VersionedDataset(
        spark, f"{out_dir or new_scratch_dir(spark, 'publish_case_changes')}/editions"
    )
    publish_initial = partial(
        publish_first_edition, editions, read_tables(spark, data_dir), rules
    )
    _, scrapes = run_concurrently(
        spark, [publish_initial, partial(scrapes_of_feed, spark, data_dir, case_year)]
    )
    for day, scraped_tables in scrapes.items():
        apply_scrape(editions, day, scraped_tables, rules)
    return editions.read("changes", None, *editions.dates())


def publish_first_edition(
    editions: VersionedDataset, stored: Tables, rules: Rules = DEFAULT_RULES
) -> None:
    """Publish the initial version of the five tables and the flat file, unless it already exists.

    Overviews are deduplicated to the latest listing per case.
    """
    if editions.has(None):
        return
    spark = editions.spark
    version_dir = editions.folder(None)
    child_tables = dict(stored)
    listings_df = get_latest_cases(child_tables.pop("case_overviews")).drop("filed")

    def publish_flat_file() -> None:
        tables = {
            **child_tables,
            "case_overviews": write_table(listings_df, version_dir, "case_overviews"),
        }
        flat_df = write_table(build_flat_file(tables, rules), version_dir, "flat_file")
        write_table(_changes(None, flat_df, flat_df).limit(0), version_dir, "changes")

    run_concurrently(
        spark,
        [publish_flat_file, partial(write_tables, spark, child_tables, version_dir)],
    )
    editions.release(None)


def apply_scrape(
    editions: VersionedDataset,
    day: date,
    scraped_tables: Tables,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Upsert a scrape and publish a new version of the tables, flat file and change log.

    Each table is updated independently: a case's scraped rows replace all its existing rows. The
    flat file is rebuilt only for the scraped cases, and all other rows are copied unchanged.
    Reapplying a scrape is a no-op; a new one older than the current version raises ``ValueError``.
    """
    spark = editions.spark
    previous_date = editions.latest()
    if editions.has(day):
        return
    if previous_date and previous_date > day:
        raise ValueError(
            f"the scrape of {day} is older than the edition of {previous_date}"
        )
    version_dir = editions.folder(day)
    previous_tables = read_tables(spark, editions.folder(previous_date))
    new_rows = {
        name: scraped_tables[name].dropna(subset="case_code") for name in CASE_TABLES
    }

    def upsert_table(name: str) -> DataFrame:
        return scraped_cases.present_in(name).replace_rows(
            previous_tables[name], new_rows[name]
        )

    def get_affected_rows(name: str) -> DataFrame:
        affected_df = (
            scraped_cases.absent_from(name)
            .rows_in(previous_tables[name])
            .unionByName(new_rows[name])
        )
        return (
            affected_df
            if name in _MATERIALIZED_TABLES
            else scratch.write(affected_df, name)
        )

    def publish_flat_file() -> None:
        rebuilt_df = build_flat_file(
            run_concurrently_by_key(spark, CASE_TABLES, get_affected_rows), rules
        )
        previous_flat_df = editions.read("flat_file", previous_date)
        rebuilt_df = scratch.write(rebuilt_df, "flat")
        outputs = {
            "flat_file": scraped_cases.replace_rows(previous_flat_df, rebuilt_df),
            "changes": _changes(
                day, scraped_cases.rows_in(previous_flat_df), rebuilt_df
            ),
        }
        write_tables(spark, outputs, version_dir)

    with Scratch(spark) as scratch:
        scraped_cases = ScrapedCases.of(new_rows, scratch.write)
        tables = run_concurrently_by_key(spark, CASE_TABLES, upsert_table)
        run_concurrently(
            spark,
            [publish_flat_file, partial(write_tables, spark, tables, version_dir)],
        )
    editions.release(day)


def _changes(day: date | None, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return diff_rows(old_df, new_df).select(
        lit(day).cast("date").alias("snapshot_date"), "*"
    )
