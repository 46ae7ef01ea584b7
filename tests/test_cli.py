"""Tests for the command-line interface."""

from datetime import date

import pytest

from bellgap.cli import JOBS, build_parser, main
from tests.markets import make_gap_day


def test_every_job_has_a_help_page(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_option_types_match_job_parameter_types():
    argv = [
        "intraday_bars_backfill",
        "raw",
        "--days-per-range",
        "4",
        "--redo",
        "2024-12-27",
    ]
    options = build_parser().parse_args(argv)
    assert (options.days_per_range, options.redo) == (4, [date(2024, 12, 27)])
    assert options.output_dir is None
    assert (
        build_parser()
        .parse_args(["gap_fill_report", "raw", "--report-all-win"])
        .report_all_win
    )


def test_job_applies_rule_options_and_saves_result(spark, market, tmp_path):
    data_dir = market(
        daily_bars=make_gap_day("DEEP.NS", 80.0) + make_gap_day("USUAL.NS")
    )
    rule_args = ["--band-low", "-30", "--band-high", "-10", "--target-fraction", "0.5"]

    assert (
        main(["gap_down_days", data_dir, *rule_args, "--save-to", f"{tmp_path}/days"])
        == 0
    )

    days_df = spark.read.parquet(f"{tmp_path}/days").select("ticker", "gap_target")
    assert days_df.collect() == [("DEEP.NS", 90.0)]


def test_missing_table_prints_one_line_error(spark, tmp_path, capsys):
    assert main(["gap_down_days", str(tmp_path)]) == 1
    assert capsys.readouterr().err.startswith("bellgap: table daily_bars not found")
