"""Test that micro-batch cost scales with batch size, not stored data. All inputs are synthetic."""

from __future__ import annotations
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from docketry.extraction.pages import DEFAULT_BASE_URL
from docketry.plans.pages import ingest_pages
from docketry.sources.versions import VersionedTable
from docketry.streaming import cases, links, merges, records, sinks
from tests.support import assert_rows_equal

N_STORED, N_TOUCHED = 5000, 100
SNAPSHOT_DATE_EXPR = "DATE '2023-01-01' AS snapshot_date"
SINCE = date(2022, 1, 1)


@pytest.fixture(scope="module")
def spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


def make_overview_exprs(
    record_id: str, status: str, date_expr: str = SNAPSHOT_DATE_EXPR
) -> list[str]:
    field_exprs = (
        f"struct('{status}' AS status) AS overview",
        "timestamp_seconds(590) AS scraped_at",
    )
    return [f"{record_id} AS record_id", "'overview' AS kind", date_expr, *field_exprs]


def test_running_totals_do_not_list_previous_versions(spark, tmp_path, monkeypatch):
    totals = sinks.RunningTotals(spark, str(tmp_path), ["id"])
    batch_df = spark.range(2).withColumn("n", lit(5).cast("long"))
    totals.add(batch_df, 0)
    with monkeypatch.context() as patch:
        patch.delattr(VersionedTable, "versions")
        for batch_id in (1, 2, 2):
            totals.add(batch_df, batch_id)
    assert_rows_equal(totals.read(), [(0, 15), (1, 15)])


@given(st.lists(st.integers(0, 200), min_size=2, max_size=20), st.randoms())
def test_merges_are_commutative_and_associative(days, rng):
    spell_counts = {"n_events": 1, "n_hearings": 0}
    for merge, items in (
        (
            merges.latest_listing,
            [{"snapshot_date": day // 9, "case_year": day} for day in days],
        ),
        (
            merges.first_per_scrape,
            [{"snapshot_date": day % 3, "record_id": day} for day in days],
        ),
        (
            partial(merges.joined_spells, max_gap_days=30),
            [{"first_date": day, "last_date": day, **spell_counts} for day in days],
        ),
    ):
        shuffled = rng.sample(items, len(items))
        split_index = rng.randrange(1, len(items))
        assert merge(
            merge(shuffled[:split_index]) + merge(shuffled[split_index:])
        ) == merge(items)


def make_page(page_id: int, kind: str, relative_url: str, table_html: str) -> dict:
    html = (
        f"<html><body>{'<table></table>' * 3}<table>{table_html}</table></body></html>"
    )
    return {
        "page_id": page_id,
        "kind": kind,
        "url": DEFAULT_BASE_URL + relative_url,
        "html": html,
    }


def make_search_page(page_id: int, **links_by_case: str) -> dict:
    rows = (
        f'<tr><td><a href="{href}">{case_code}</a></td></tr>'
        for case_code, href in links_by_case.items()
    )
    return make_page(page_id, "search", f"search{page_id}", "".join(rows))


def make_detail_page(page_id: int, relative_url: str) -> dict:
    rows = (f"<tr><th>Defendant</th><th>{page_id}{letter}</th></tr>" for letter in "ab")
    return make_page(page_id, "detail", relative_url, "".join(rows))
