"""Test redactions, rescrapes and two studies against hand-computed results on synthetic data."""

from __future__ import annotations
from datetime import date
from statistics import median

import pytest

from docketry.operators import rescrapes
from docketry.plans import people, releases
from tests.support import (
    assert_rows_equal,
    records,
    write_test_tables,
)

FIRST = date(2022, 12, 25)
SECOND = date(2023, 1, 1)


def test_default_eviction_audit(spark, tmp_path):
    case_codes = ["none", "short", "failed", "late", "contested"]
    events = records(
        "case_code date title status result",
        ("none", "1/3/2022", " SERVICE ", "served", None),
        ("none", "1/10/2022", "Hearing", None, "FTA - Default"),
        ("short", "1/14/2022", "Service", "Served", None),
        ("short", "1/2/2022", "Service", "Unserved", None),
        *[("failed", "1/1/2022", "Service", "Unserved", None)] * 2,
        ("failed", "1/2/2022", "Service", "Served", None),
        ("late", "1/21/2022", "Service", "Served", None),
        ("late", None, "Service", "Served", None),
    )
    decisions = [
        (code, "Trial" if code == "contested" else "Default") for code in case_codes
    ]
    general_judgment_fields = {"case_type": "Judgment - General", "date": "1/20/2022"}
    data_dir = write_test_tables(
        tmp_path,
        case_overviews=records("case_code", *zip(case_codes)),
        judgments=records("case_code decision", *decisions, **general_judgment_fields),
        case_events=events,
    )
    audit_df = releases.default_eviction_audit(spark, data_dir)
    assert_rows_equal(
        audit_df["case_code", "notice_days", "n_unserved", "finding"],
        [
            ("none", 7, 0, "none"),
            ("short", 6, 1, "short_notice"),
            ("failed", 18, 2, "failed_service"),
            ("late", None, 0, "not_served"),
        ],
    )
