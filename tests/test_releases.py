"""Test the tenant outreach list and the public case file using synthetic cases and people."""

from __future__ import annotations

from datetime import date

from docketry.plans.releases import public_case_file, tenant_outreach_list
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    get_file_mtimes,
    records,
    write_test_tables,
)


def test_outreach_list_selects_eligible_tenants(spark, tmp_path):
    data_dir = write_test_tables(
        tmp_path / "in",
        case_overviews=records("case_code", ("A",), ("B",), location="Lane"),
        case_events=records(
            "case_code title date canceled",
            ("A", "Hearing", "12/18/2022", None),
            ("A", "Hearing", "12/19/2022", "CANCELED"),
            ("A", "Notice - Hearing", "12/20/2022", None),
            ("A", "Appearance", "1/5/2023", None),
            ("A", "TRIAL - Court", "12/21/2022", None),
            ("B", "Hearing", "12/18/2022", None),
        ),
        case_parties=records(
            "case_code name addr removed",
            ("A", "Roe, Sam", None, None),
            ("A", "ROE, SAM", "1 Elm St", None),
            ("A", "Doe, Al", None, None),
            ("A", "Poe, Jo", "1 Elm St", None),
            ("A", "Moe, Di", "1 Elm St", "12/01/2022"),
            ("A", "All Occupants", "1 Elm St", None),
            ("B", "Lee, Bo", "2 Oak Rd", None),
            party_side="Defendant",
        ),
        lawyers=records(
            "party_name striked", ("POE JO", None), ("Doe, Al", True), case_code="A"
        ),
    )
    output_dir = tmp_path / "out"
    outreach_df = tenant_outreach_list(spark, data_dir, str(output_dir))
    next_hearing = ("Lane", date(2022, 12, 21))
    expected = [
        ("A", "doeal", "Doe, Al", None, *next_hearing),
        ("A", "roesam", "ROE, SAM", "1 Elm St", *next_hearing),
    ]
    assert_rows_equal(outreach_df, expected)
    assert len(read_csv_rows(output_dir / "outreach/tenants_20221218.csv")) == 3
    mtimes_before = get_file_mtimes(output_dir)
    assert (
        tenant_outreach_list(
            spark, data_dir, str(output_dir), date(2022, 12, 17)
        ).count()
        == 3
    )
    assert mtimes_before.items() < get_file_mtimes(output_dir).items()


def test_small_groups_are_progressively_generalized_or_suppressed(spark, tmp_path):
    quasi_identifiers = [
        *[("Lane", "1/5/2022", "x 97401")] * 2,
        *[("Lane", "1/6/2022", "x 97402"), ("Lane", "1/7/2022", None)],
        *[("Lane", "2/1/2022", "x 97401"), ("Lane", "3/1/2022", "x 97401")],
        *[("Polk", "1/5/2022", "x 97401"), (None, "4/1/2022", None)],
        ("Lane", "1/5/2021", "x 97401"),
    ]
    rows = [(f"C{i}", *values) for i, values in enumerate(quasi_identifiers)]
    cases = records("case_code location date addr", *rows, party_side="Defendant")
    data_dir = write_test_tables(
        tmp_path / "in", case_overviews=cases, case_parties=cases
    )
    release_df = public_case_file(spark, data_dir, str(tmp_path), min_group=2)
    expected = [
        (0, "Lane", "97401", 2022, date(2022, 1, 1), 2),
        (1, "Lane", None, 2022, date(2022, 1, 1), 2),
        (2, "Lane", None, 2022, None, 2),
        (3, None, None, 2022, None, 2),
    ]
    assert_rows_equal(release_df.select(release_df.columns[:6]), expected * 2)
    header, *csv_rows = read_csv_rows(tmp_path / "public/cases.csv")
    assert header == release_df.columns and [row[0] for row in csv_rows] == list(
        "00112233"
    )
    assert read_csv_rows(tmp_path / "public/released_counts.csv")[1] == [
        "1",
        "2",
        "2",
        "2",
        "2",
        "1",
    ]
