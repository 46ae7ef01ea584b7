"""Tests for the main report: hand-computed cases, CSV output and the end-to-end pipeline."""

from datetime import date, time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bellgap import GapRule, plans
from bellgap.columns import SchemaError
from bellgap.sources.journal import Journal
from tests.comparison import assert_matches_definition, assert_same_rows
from tests.markets import (
    BAR_HEADER,
    DAY,
    make_bar,
    daily,
    make_gap_day,
    make_equity_list,
    local_datetime,
    lookup,
)
from tests.outputs import read_csv_records, data_files, stopped_at

REPORT_HEADER = (
    "ticker,Date,final_outcome,gap_percent,gap_target,pre_close_price,Open,Close,avg_volume_30,"
    "5minsTickerTime,5minsOpen,5minsClose,Volume,Market Cap,Sector,Company Short Name,timestamp"
)

# Open price and bar closes per symbol, given a previous close of 100. The targets are 98.4 for an
# open of 92, 99 for 95 and 99.6 for 98. As a 32-bit float, 98.4 is rounded up.
MORNINGS = {
    "MIXED": (95.0, {"09:15": 98.0, "09:20": 99.5, "09:25": 99.8}),
    "LOST": (95.0, {"09:15": 97.0, "09:20": 98.2, "09:25": 98.0}),
    "ALLWIN": (95.0, {"09:15": 99.5, "09:20": 99.8}),
    "EQUAL": (95.0, {"09:15": 99.0}),
    "CUTOFF": (95.0, {"09:15": 98.0, "12:25": 98.1, "12:30": 99.9}),
    "NULLCLOSE": (95.0, {"09:15": None, "09:20": 99.5}),
    "ROUNDED": (92.0, {"09:15": 98.0, "09:20": 98.4}),
    "SHALLOWEST": (98.0, {"09:15": 99.0}),
    "DEEPEST": (92.0, {"09:15": 98.0}),
    "OUTSIDE": (98.01, {"09:15": 99.0}),
    "TIE": (95.0, {"09:15": 98.0, "09:20": 98.0}),
    "AFTERNOON": (95.0, {"12:30": 99.5}),
    "NOBARS": (95.0, {}),
}
EXPECTED_REPORT_ROWS = [
    ("MIXED.NS", "Win", local_datetime("09:20"), 99.5),
    ("LOST.NS", "lose", local_datetime("09:20"), 98.2),
    ("CUTOFF.NS", "lose", local_datetime("12:25"), 98.1),
    ("NULLCLOSE.NS", "Win", local_datetime("09:20"), 99.5),
    ("SHALLOWEST.NS", "lose", local_datetime("09:15"), 99.0),
    ("DEEPEST.NS", "lose", local_datetime("09:15"), 98.0),
    ("TIE.NS", "lose", local_datetime("09:15"), 98.0),
]


@pytest.fixture
def mornings(market) -> str:
    daily_bars = [daily("FIRSTDAY.NS", DAY, 95.0)]
    bars = [make_bar("FIRSTDAY.NS", "09:15", 98.0)]
    for symbol, (open_price, closes) in MORNINGS.items():
        daily_bars += make_gap_day(f"{symbol}.NS", open_price)
        bars += [
            make_bar(f"{symbol}.NS", bar_time, close)
            for bar_time, close in closes.items()
        ]
    return market(
        equity_list=make_equity_list(*MORNINGS, "FIRSTDAY"),
        daily_bars=daily_bars,
        intraday_bars=bars,
        ticker_info=[
            lookup(
                "MIXED.NS", market_cap=5000, sector="Food, Drink", short_name='A "B"'
            )
        ],
    )


def select_outcome_columns(report):
    return report.select("ticker", "final_outcome", "bar_time", "bar_close")


def test_report_selects_first_win_or_closest_miss(spark, mornings, tmp_path):
    report = plans.gap_fill_end_to_end(spark, mornings, output_dir=tmp_path)

    assert_same_rows(select_outcome_columns(report), EXPECTED_REPORT_ROWS)
    [[header, *records]] = read_csv_records(tmp_path / "gap_fill_end_to_end" / "csv")
    assert ",".join(header) == REPORT_HEADER
    assert next(record for record in records if record[0] == "MIXED.NS") == [
        *(
            "MIXED.NS",
            "2024-12-27",
            "Win",
            "-5.0",
            "99.0",
            "100.0",
            "95.0",
            "100.0",
            "1000.0",
        ),
        *("2024-12-27 09:20:00", "99.5", "99.5", "10", "5000", "Food, Drink", 'A "B"'),
        "2024-12-27 09:20:00",
    ]


def test_every_unreported_gap_day_has_a_reason(spark, mornings):
    unreported = plans.unreported_gap_days(spark, mornings)
    assert dict(unreported.select("ticker", "reason").collect()) == {
        "ALLWIN.NS": "all_win",
        "EQUAL.NS": "no_close_below",
        "ROUNDED.NS": "rounded_win",
        "AFTERNOON.NS": "no_morning_bars",
        "NOBARS.NS": "no_bars",
    }


def test_mixed_and_all_winning_days_have_different_labels(spark, mornings):
    outcomes = plans.gap_day_outcomes(spark, mornings)
    labels = dict(outcomes.select("ticker", "final_outcome").collect())
    expected = {
        "MIXED.NS": "Win",
        "ROUNDED.NS": "Win",
        "ALLWIN.NS": "win",
        "EQUAL.NS": "lose",
    }
    assert expected.items() <= labels.items()


def test_first_target_hit_keeps_all_winning_days_and_overwrites_output(
    spark, mornings, tmp_path
):
    plans.first_target_hit(
        spark, mornings, rule=GapRule(target_fraction=1), output_dir=tmp_path
    )
    plans.first_target_hit(spark, mornings, output_dir=tmp_path)

    [[header, *records]] = read_csv_records(tmp_path / "first_target_hit" / "csv")
    assert [(record[0], record[header.index("bar_time")]) for record in records] == [
        ("ALLWIN.NS", "2024-12-27 09:15:00"),
        ("MIXED.NS", "2024-12-27 09:20:00"),
        ("NULLCLOSE.NS", "2024-12-27 09:20:00"),
        ("ROUNDED.NS", "2024-12-27 09:20:00"),
    ]


def test_report_is_single_file_sorted_by_date(spark, sample_dir, tmp_path):
    report = plans.gap_fill_report(spark, sample_dir, output_dir=tmp_path)

    [[_, *records]] = read_csv_records(tmp_path / "gap_fill_report" / "csv")
    expected = sorted((str(row.trade_date), row.ticker) for row in report.collect())
    assert len({day for day, _ in expected}) > 1
    assert [(record[1], record[0]) for record in records] == expected


def test_lookup_returns_full_day_for_ticker(spark, mornings):
    df = plans.ticker_day_lookup(spark, mornings, ticker="CUTOFF.NS", trade_date=DAY)
    assert_same_rows(
        df.select("bar_time", "before_cutoff", "gap_target"),
        [
            (local_datetime("09:15"), True, 99.0),
            (local_datetime("12:25"), True, 99.0),
            (local_datetime("12:30"), False, 99.0),
        ],
    )


def test_report_reads_external_csv_files(spark, empty_dir, tmp_path):
    # Synthetic files, each with the extra header row found in some downloads.
    files = {
        "daily/A.NS.csv": [
            "ticker,Date,gap_percent,gap_target,pre_close_price,Open,Close,avg_volume_30",
            ",,,,,A.NS,A.NS,",
            "A.NS,2024-12-26,,,,100.0,100.0,7.0",
            "A.NS,2024-12-27,-5.0,99.0,100.0,95.0,97.0,7.5",
        ],
        "bars/A.NS.csv": [
            BAR_HEADER,
            ",,A.NS,A.NS,A.NS,,,",
            "A.NS,2024-12-27 09:15:00+00:00,95.0,98.0,1200,5000,IT,Alpha",
            "A.NS,2024-12-27 09:20:00+00:00,98.0,99.5,1300.0,5000,IT,Alpha",
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("\r\n".join(lines))

    report = plans.gap_fill_report_from_csv(
        spark,
        empty_dir,
        daily_csv=str(tmp_path / "daily"),
        bars_csv=str(tmp_path / "bars"),
    )
    assert_same_rows(
        report.select(
            "final_outcome", "avg_volume_30", "bar_time", "bar_volume", "short_name"
        ),
        [("Win", 7.5, local_datetime("09:20"), 1300, "Alpha")],
    )


def test_report_reads_reordered_columns_and_saves_rejected_records(
    spark, empty_dir, tmp_path, out
):
    # Synthetic files, each with one intentionally malformed record.
    files = {
        "daily/A.csv": "gap_target,Date,gap_percent,ticker\n99,2024-12-27,-5,A.NS\n99,soon,-5,A.NS",
        "bars/A.csv": f"{BAR_HEADER}\nA.NS,{DAY} 09:15:00,95,98,1,2,IT,Alpha\nA.NS,{DAY} 09:20",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(content)
    input_dirs = {"daily_csv": (out / "daily").uri, "bars_csv": (out / "bars").uri}

    report = plans.gap_fill_report_from_csv(
        spark, empty_dir, **input_dirs, output_dir=out.uri
    )

    assert_same_rows(
        select_outcome_columns(report),
        [("A.NS", "lose", local_datetime("09:15"), 98.0)],
    )
    rejected_days, rejected_bars = (
        spark.read.parquet((out / "gap_fill_report_from_csv" / name).uri)
        for name in ["rejected_days", "rejected_bars"]
    )
    assert_same_rows(
        rejected_days.drop("file_path"), [(3, "99,soon,-5,A.NS", "bad_date")]
    )
    assert_same_rows(
        rejected_bars.drop("file_path"), [(f"A.NS,{DAY} 09:20", "field_count")]
    )


def test_report_from_csv_preserves_line_breaks_and_empty_strings(spark, market):
    attributes = {"A.NS": ("Food\nDrink", 'One\r\n"Two"\r'), "B.NS": ("", None)}
    data_dir = market(
        equity_list=make_equity_list("A", "B"),
        daily_bars=make_gap_day("A.NS") + make_gap_day("B.NS"),
        intraday_bars=[make_bar(ticker, "09:15", 96.0) for ticker in attributes],
        ticker_info=[
            lookup(key, sector=s, short_name=n) for key, (s, n) in attributes.items()
        ],
    )
    report = plans.gap_fill_report_from_csv(spark, data_dir).collect()
    assert {row.ticker: (row.sector, row.short_name) for row in report} == attributes


def test_pipeline_reruns_daily_stage_for_longer_lookback(spark, market, tmp_path):
    daily_bars = [daily("A.NS", date(2024, 8, day), 95.0) for day in (1, 2)] + [
        daily("A.NS", DAY)
    ]
    bars = [make_bar("A.NS", "09:15", 96.0, date(2024, 8, 2))]
    data_dir = market(
        equity_list=make_equity_list("A"), daily_bars=daily_bars, intraday_bars=bars
    )
    for months, expected_count in [(3, 0), (5, 1)]:
        report = plans.gap_fill_end_to_end(
            spark, data_dir, months=months, output_dir=tmp_path
        )
        assert report.count() == expected_count


@pytest.mark.parametrize("finished_steps", [1, 3, 4, 5])
def test_pipeline_skips_finished_stages_on_resume(
    spark, unruly_dir, tmp_path, finished_steps
):
    # Steps: equity list, daily metrics, two bar ranges, completion of the bar stage, and report.
    with stopped_at(Journal, "update", call=finished_steps + 1):
        plans.gap_fill_end_to_end(spark, unruly_dir, output_dir=tmp_path)
    job_dir = tmp_path / "gap_fill_end_to_end"
    last_steps = {"equity_list": 1, "daily": 2, "intraday/bars": 4}
    finished_dirs = [
        job_dir / name for name, step in last_steps.items() if step <= finished_steps
    ]
    files_before = list(map(data_files, finished_dirs))

    report = plans.gap_fill_end_to_end(spark, unruly_dir, output_dir=tmp_path)

    assert_matches_definition(report, plans.gap_fill_end_to_end, unruly_dir)
    assert all(files_before) and list(map(data_files, finished_dirs)) == files_before


def test_pipeline_reruns_only_stages_affected_by_rule_change(spark, mornings, tmp_path):
    def run_pipeline(**rule_kwargs):
        rule = GapRule(**rule_kwargs)
        report = plans.gap_fill_end_to_end(
            spark, mornings, rule=rule, output_dir=tmp_path
        )
        return dict(report.select("ticker", "final_outcome").collect())

    metrics_dir = tmp_path / "gap_fill_end_to_end" / "daily" / "metrics"
    run_pipeline()
    files_before = data_files(metrics_dir)

    relaxed_outcomes = run_pipeline(cutoff=time(13), band_high=-1.0)
    assert (relaxed_outcomes["CUTOFF.NS"], relaxed_outcomes["OUTSIDE.NS"]) == (
        "Win",
        "lose",
    )
    assert data_files(metrics_dir) == files_before
    assert run_pipeline(report_all_win=True)["ALLWIN.NS"] == "win"
    assert run_pipeline(target_fraction=0.5)["LOST.NS"] == "Win"


def test_pipeline_validates_all_input_schemas_before_writing(spark, mornings, tmp_path):
    pq.write_table(pa.table({"ticker": ["A.NS"]}), f"{mornings}/ticker_info.parquet")
    with pytest.raises(SchemaError, match="ticker_info: missing column fetched_at"):
        plans.gap_fill_end_to_end(spark, mornings, output_dir=tmp_path)
    assert not list(tmp_path.iterdir())


def test_rule_rejects_reversed_band_bounds():
    with pytest.raises(ValueError, match="band_low"):
        GapRule(band_low=-2, band_high=-8)
