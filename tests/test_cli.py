"""Tests for the command-line interface."""

from __future__ import annotations
from docketry.cli import build_parser, main
from tests.support import read_rows


def test_weekly_run_compression_is_opt_in():
    parse_args = build_parser().parse_args
    command = ["catch_up_weekly_runs", "in", "out"]
    assert parse_args(command).compression is None
    assert parse_args([*command, "--compression", "gzip"]).compression == "gzip"


def test_passes_cli_options_to_job(spark, typical_dir, tmp_path):
    options = (
        "--prefix 21LT --first-day 2021-03-01 --last-day 2021-03-31 --result".split()
    )
    main(["search_cases", typical_dir, *options, str(tmp_path / "found")])
    assert {f"{row['filed']:%Y-%m}" for row in read_rows(tmp_path / "found")} == {
        "2021-03"
    }
