"""Test that job output round-trips intact and that reruns and interrupted writes are safe."""

from __future__ import annotations

import hashlib
import logging
from datetime import date
from itertools import accumulate

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from docketry.operators.history import replay_exports
from docketry.operators.parties import build_party_lists
from docketry.plans import cases, imports
from docketry.scrapes import Scrape
from docketry.sources.archive import SnapshotArchive
from docketry.sources.database import Database
from docketry.sources.document_files import write_document_files
from docketry.sources.tables import read_table
from docketry.sources.versions import VersionedTable
from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    make_df,
    get_physical_plan,
    records,
    collect_sorted_rows,
)


def make_listings(*case_codes: str, **common_fields) -> list[dict]:
    return records("case_code", *zip(case_codes), **common_fields)


def test_census_import_preserves_leading_zeros_and_logs_total_mismatch(
    spark, tmp_path, caplog
):
    path = tmp_path / "census.csv"
    path.write_text(
        '"","GEOID","NAM","AllPov","NHWhite","RentrUntsP","RentrUnts","POC"\n'
        '"1","007","Lane",1.5,NA,3,40,5\n"2","008","Polk",1,2,3,NA,5\n'
        '"3","00","Oregon",1,2,3,42,5\n'
    )
    census_df = imports.import_census(spark, str(tmp_path), str(path))
    assert caplog.messages == ["Oregon has 2 more renter units than its counties"]
    assert_rows_equal(
        census_df.select("geoid", "nhwhite", "units_gap"),
        [("007", None, None), ("008", 2.0, None), ("00", 2.0, 2)],
    )


def test_withdrawn_scrape_is_excluded_until_archived_again(spark, tmp_path):
    archive = SnapshotArchive(spark, str(tmp_path))
    snapshot_date = date(2022, 12, 10)

    def archive_scrape(year: int, case_code: str) -> None:
        tables = {
            name: make_df(spark, name, make_listings(case_code))
            for name in ("case_overviews", "lawyers")
        }
        archive.replace(Scrape(year, snapshot_date), tables)

    archive_scrape(2021, "kept")
    archive_scrape(2022, "bad")
    mtimes_before = get_file_mtimes(tmp_path)
    for scrape in (
        Scrape(2022, snapshot_date),
        Scrape(2022, snapshot_date),
        Scrape(1999, snapshot_date),
    ):
        archive.withdraw(scrape)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert_rows_equal(archive.read("lawyers").select("case_code"), [("kept",)])
    assert "PartitionFilters" in get_physical_plan(archive.read("lawyers"))
    archive_scrape(2022, "good")
    assert_rows_equal(
        archive.read("case_overviews").select("case_code"), [("kept",), ("good",)]
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.write(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.write(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stop')) AS id")
        )
    assert_rows_equal(table.current(), [(0,), (1,)])
    table.write(spark.range(1))
    assert_rows_equal(table.current(), [(0,)])


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database(
        spark, f"jdbc:derby:{tmp_path}/cases;create=true", min_rows_per_scan=5
    )


def test_database_rejects_duplicate_key(spark, database):
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.replace_tables(
            {
                "case_overviews": make_df(
                    spark, "case_overviews", make_listings("A", "A")
                )
            }
        )


def test_document_files_preserve_valid_paths_and_prevent_path_traversal(
    spark, tmp_path
):
    valid_paths = ["22LT1/a b+c.gz", "22LT1/Peña (1)", "_a/.b", "100%", "é" * 127]
    invalid_paths = ["../../x", "/_y", "a//b", "nul\0", "é" * 128]
    contents = {path: b"x" * i for i, path in enumerate(valid_paths + invalid_paths)}
    documents_df = spark.createDataFrame(
        [*contents.items(), ("gone", None)], ["path", "content"]
    )
    for _ in range(2):
        manifest_df = write_document_files(documents_df, str(tmp_path / "by case"))
    file_paths = dict(collect_sorted_rows(manifest_df, "path", "file_path"))
    assert [path for path in contents if file_paths[path] == path] == valid_paths
    assert [path.name for path in tmp_path.iterdir()] == ["by case"]
    imports.import_documents(spark, str(tmp_path), str(tmp_path / "by case"))
    imported_df = read_table(spark, str(tmp_path), "court_documents")
    assert_rows_equal(
        imported_df, [(file_paths[path], content) for path, content in contents.items()]
    )
