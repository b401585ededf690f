"""Jobs that import external sources into a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from docketry.operators.rows import count_per_key
from docketry.operators.snapshots import stack_years
from docketry.plans import defaults
from docketry.rules import DEFAULT_RULES, Rules
from docketry.schemas import SCHEMAS, STORED_TABLES
from docketry.sources.census import read_census, with_units_gap
from docketry.sources.database import Database
from docketry.sources.document_files import read_document_files
from docketry.sources.tables import write_table, write_tables

_log = logging.getLogger(__name__)


def import_databases(
    spark: SparkSession,
    data_dir: str,
    url: str,
    years: tuple[int, ...] = defaults.CASE_YEARS,
) -> DataFrame:
    """Import each case year's database into the six case tables.

    ``url`` is a JDBC URL with a ``{year}`` placeholder. Returns row counts per year and table.
    """

    def read_all_years(name: str) -> DataFrame:
        yearly_dfs = [
            Database.of_year(spark, url, year)
            .read_table(name)
            .withColumn("case_year", lit(year))
            for year in years
        ]
        return stack_years(yearly_dfs).select(SCHEMAS[name].names)

    tables = write_tables(
        spark, {name: read_all_years(name) for name in STORED_TABLES}, data_dir
    )
    return count_per_key(tables, ["case_year"])


def import_census(
    spark: SparkSession, data_dir: str, csv_path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Import the census CSV, and warn if county renter units do not sum to the state total."""
    census = with_units_gap(
        write_table(read_census(spark, csv_path), data_dir, "census"), rules
    )
    if state := census.filter("units_gap <> 0").first():
        _log.warning(
            "%s has %d more renter units than its counties", state.nam, state.units_gap
        )
    return census


def import_documents(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Load a directory of downloaded files into the documents table and return their paths."""
    documents = read_document_files(spark, store_dir)
    return write_table(documents, data_dir, "court_documents").select("path")
