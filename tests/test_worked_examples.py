"""Tests on small datasets, with results calculated by hand independently of the jobs and their SQL."""

from datetime import date, datetime

import pytest

from bellgap import plans
from tests.comparison import assert_same_rows
from tests.markets import (
    BAR_HEADER,
    DAY,
    DAY_BEFORE,
    make_bar,
    daily,
    make_gap_day,
    make_daily_history,
    make_lines,
    make_equity_list,
    local_datetime,
    lookup,
    october,
    make_trade,
)

EARLIER = datetime(2024, 12, 27)
BEFORE_OPEN = datetime(2024, 12, 27, 3, 44)


def parametrize_cases(expected_by_job: dict[str, list[tuple]]):
    return pytest.mark.parametrize(
        ("name", "rows"), expected_by_job.items(), ids=list(expected_by_job)
    )


# A single morning with a previous close of 100. A hits its target of 99 at 09:25, B misses its
# target of 99.2 after a refetch corrects its first bar, C has no intraday bars, U gaps up with a
# target of 101, and X gaps down outside the screened range.
OPENS = {"A.NS": 95.0, "B.NS": 96.0, "C.NS": 95.0, "U.NS": 105.0, "X.NS": 90.0}
ONE_MORNING = {
    "equity_list": make_equity_list("A", "B", "C", "U", "NEW"),
    "daily_bars": [
        row for ticker, price in OPENS.items() for row in make_gap_day(ticker, price)
    ],
    "intraday_bars": [
        make_bar("A.NS", "09:15", 98.0, open_price=95.0),
        make_bar("A.NS", "09:25", 99.75),
        make_bar("A.NS", "12:30", 100.0, volume=980),
        make_bar("B.NS", "09:15", 99.9, fetched=EARLIER),
        make_bar("B.NS", "09:15", 93.12),
        make_bar("B.NS", "09:20", None),
        make_bar("U.NS", "09:15", 102.0),
        make_bar("U.NS", "09:20", 100.5),
        make_bar("X.NS", "10:30", 97.0),
    ],
    "ticker_info": [
        lookup("A.NS", BEFORE_OPEN, market_cap=5, sector="Old", short_name="Alpha"),
        lookup("A.NS", datetime(2024, 12, 27, 3, 45), market_cap=5000, sector=" IT "),
        lookup("B.NS", market_cap=50, sector="it"),
        lookup("C.NS", EARLIER, fetch_error="timed out"),
    ],
}


@parametrize_cases(
    {
        "download_error_log": [
            ("C.NS", "lookup_failed", "timed out"),
            ("C.NS", "no_intraday_bars", None),
            ("U.NS", "no_lookup", None),
            ("X.NS", "not_listed", None),
            *(
                ("NEW.NS", f"no_{dataset}", None)
                for dataset in ["daily_bars", "intraday_bars", "lookup"]
            ),
        ],
        "gap_bar_outcomes": [
            ("A.NS", local_datetime("09:15"), DAY, -5.0, 99.0, 98.0, "lose"),
            ("A.NS", local_datetime("09:25"), DAY, -5.0, 99.0, 99.75, "win"),
            ("B.NS", local_datetime("09:15"), DAY, -4.0, 99.2, 93.12, "lose"),
            ("B.NS", local_datetime("09:20"), DAY, -4.0, 99.2, None, "lose"),
        ],
        "two_sided_gap_report": [
            ("A.NS", DAY, "down", -5.0, 99.0, "win", local_datetime("09:25"), 99.75),
            ("B.NS", DAY, "down", -4.0, 99.2, "lose", local_datetime("09:15"), 93.12),
            ("U.NS", DAY, "up", 5.0, 101.0, "win", local_datetime("09:20"), 100.5),
        ],
        "intraday_coverage": [
            ("A.NS", DAY, 2, 36, local_datetime("09:20")),
            ("B.NS", DAY, 1, 38, local_datetime("09:20")),
            ("C.NS", DAY, 0, 39, local_datetime("09:15")),
        ],
        "daily_intraday_reconciliation": [
            ("A.NS", DAY, 95.0, 100.0, 1000, 95.0, 100.0, 1000, "match"),
            ("B.NS", DAY, 93.12, 93.12, 20, 96.0, 100.0, 1000, "price_differs"),
            ("U.NS", DAY, 102.0, 100.5, 20, 105.0, 100.0, 1000, "price_differs"),
            ("X.NS", DAY, 97.0, 97.0, 10, 90.0, 100.0, 1000, "price_differs"),
        ],
        "fill_rate_by_ticker": [
            ("A.NS", 1, -5.0, 1, 1, 1.0, 10.0),
            ("B.NS", 1, -4.0, 1, 0, 0.0, None),
            ("C.NS", 1, -5.0, 0, 0, None, None),
        ],
        "fill_rate_by_sector_and_cap": [
            ("sector_cap", "it", 4, 1, 1, 1, 1.0),
            ("sector_cap", "it", 2, 1, 1, 0, 0.0),
            ("sector", "it", -1, 2, 2, 1, 0.5),
            ("cap", "*", 4, 1, 1, 1, 1.0),
            ("cap", "*", 2, 1, 1, 0, 0.0),
            ("all", "*", -1, 2, 2, 1, 0.5),
        ],
        "fill_rate_by_gap_and_volume": [
            (-5, "raised", 1, 1, 1.0),
            (-4, "raised", 1, 0, 0.0),
        ],
        "time_to_fill_curve": [
            *((-4, slot, 1, 0, 0, 0.0) for slot in range(39)),
            *((-5, slot, 1, 0, 0, 0.0) for slot in range(2)),
            (-5, 2, 1, 1, 1, 1.0),
            *((-5, slot, 1, 0, 1, 1.0) for slot in range(3, 39)),
        ],
        "market_gap_breadth": [(DAY, 5, 3, 1, 1, 0.6, -5.0)],
        "sector_relative_gaps": [
            ("A.NS", DAY, "it", -5.0, 2, -4.5, 1),
            ("B.NS", DAY, "it", -4.0, 2, -4.5, 2),
            ("C.NS", DAY, "unknown", -5.0, 3, -5.0, 2),
        ],
        "gap_day_attributes_as_of": [
            ("A.NS", DAY, -5.0, 5, "Old", "Alpha", BEFORE_OPEN),
            ("B.NS", DAY, -4.0, None, None, None, None),
            ("C.NS", DAY, -5.0, None, None, None, None),
        ],
        "deepest_gaps_per_day": [
            (DAY, 1, "A.NS", -5.0, 99.0, 95.0, 3),
            (DAY, 2, "C.NS", -5.0, 99.0, 95.0, 3),
            (DAY, 3, "B.NS", -4.0, 99.2, 96.0, 3),
        ],
    }
)
def test_jobs_on_single_morning(spark, market, name, rows):
    assert_same_rows(getattr(plans, name)(spark, market(**ONE_MORNING)), rows)


def test_parameter_sweep_on_single_morning(spark, market):
    rows = plans.gap_parameter_sweep(spark, market(**ONE_MORNING)).collect()
    assert len(rows) == 48 and set(rows) >= {
        (-8, -2, 0, "15:30", 2, 0, 0.0),
        (-8, -2, 20, "10:00", 2, 1, 0.5),
        (-8, -4, 60, "12:30", 2, 1, 0.5),
        (-4, -2, 60, "15:30", 1, 0, 0.0),
        (-20, -8, 40, "10:00", 0, 0, None),
        (-20, -8, 20, "12:30", 1, 0, 0.0),
        (-20, -8, 40, "12:30", 1, 1, 1.0),
    }


# One ticker gaps down from 100 to 95 in three consecutive weeks. The first morning passes 97.85
# and reaches 99.75, the second passes 97.85 and falls to 85.5, and the third has no intraday bars.
GAP_DATES = [2, 8, 15]
THREE_WEEKS = {
    "daily_bars": make_daily_history(
        "A.NS",
        open_price=[95.0 if day in GAP_DATES else 120.0 for day in range(1, 17)],
        close=[{3: 110.0, 13: 90.0, 16: 105.0}.get(day, 100.0) for day in range(1, 17)],
    ),
    "intraday_bars": [
        make_bar("A.NS", bar_time, close, october(day))
        for day, closes in {2: [97.85, 99.75, 95.0], 8: [97.85, 90.0, 85.5]}.items()
        for bar_time, close in zip(["09:15", "09:20", "09:25"], closes)
    ],
}


@parametrize_cases(
    {
        "ticker_track_record": [
            ("A.NS", october(2), 0, 0, None, None, None),
            ("A.NS", october(8), 1, 1, 1.0, october(2), 1.0),
            ("A.NS", october(15), 2, 1, 0.5, october(2), 0.5),
        ],
        "gap_equity_curve": [
            (october(2), 1, 1.05, 1.05, 1.05, 1.0),
            (october(8), 1, 0.9, 0.945, 1.05, 0.9),
        ],
        "gap_forward_returns": [
            ("hit", 1, 1, 1, 10.0),
            ("hit", 5, 1, 0, 0.0),
            ("hit", 10, 1, 0, 0.0),
            ("miss", 1, 1, 0, 0.0),
            ("miss", 5, 1, 0, -10.0),
            ("unobserved", 1, 1, 1, 5.0),
        ],
        "walk_forward_target_choice": [(october(7), 20, 1, 1.05, 1, 0.9)],
        "weekly_gap_metrics": [
            ("A.NS", date(2024, 9, 30), 120.0, 100.0, 6000, 6, None, None, None),
            ("A.NS", october(7), 120.0, 90.0, 7000, 7, 100.0, 20.0, 104.0),
            ("A.NS", october(14), 120.0, 105.0, 3000, 3, 90.0, 100 / 3, 96.0),
        ],
    }
)
def test_jobs_on_three_week_history(spark, market, name, rows):
    assert_same_rows(getattr(plans, name)(spark, market(**THREE_WEEKS)), rows)


# After three of its opens are restated, A gaps down on two consecutive days. B is missing two
# sessions.
FIRST_OPENS = {2: 100.0, 3: 96.0, 4: 95.0}
FLAWED_HISTORY = {
    "daily_bars": [
        *make_daily_history(
            "A.NS", open_price=[100.0, 95.0, 93.0, 100.0], volume=[None, 0, 30, None]
        ),
        *(
            daily("A.NS", october(day), FIRST_OPENS[day], fetched=EARLIER)
            for day in FIRST_OPENS
        ),
        *(daily("B.NS", october(day), 95.0) for day in (1, 4)),
    ]
}


@parametrize_cases(
    {
        "gap_day_restatements": [
            ("A.NS", october(2), 0.0, -5.0, "appeared"),
            ("A.NS", october(3), -4.0, -7.0, "moved"),
            ("A.NS", october(4), -5.0, 0.0, "vanished"),
        ],
        "volume_null_report": [
            ("A.NS", october(1), None, None, "null_average"),
            ("A.NS", october(2), 0, 0.0, "zero_average"),
            ("A.NS", october(4), None, 15.0, "null_volume"),
        ],
        "stale_previous_close": [("B.NS", october(4), october(1), 2, -5.0, True)],
        "gap_down_streaks": [("A.NS", october(2), october(3), 2, -7.0, 100.0, 100.0)],
    }
)
def test_jobs_on_restated_and_incomplete_history(spark, market, name, rows):
    assert_same_rows(getattr(plans, name)(spark, market(**FLAWED_HISTORY)), rows)


# Two days of flat bars on the boundaries of the morning and midday windows.
TWO_SESSIONS = {
    "daily_bars": [
        daily("A.NS", DAY_BEFORE, volume=200),
        daily("A.NS", DAY, volume=9000),
    ],
    "intraday_bars": [
        make_bar("A.NS", "12:15", 50.0, DAY_BEFORE),
        make_bar("A.NS", "09:25", 100.0),
        make_bar("A.NS", "09:30", 40.0, volume=None),
        make_bar("A.NS", "12:00", 40.0),
    ],
}


@parametrize_cases(
    {
        "intraday_bar_metrics": [
            ("A.NS", local_datetime("12:15", DAY_BEFORE), None, 50.0, 40.0),
            ("A.NS", local_datetime("09:25"), 100.0, 50.0, 40.0),
            ("A.NS", local_datetime("09:30"), -60.0, 50.0, 40.0),
            ("A.NS", local_datetime("12:00"), 0.0, 50.0, 40.0),
        ],
        "midday_highs_by_day": [
            ("A.NS", DAY_BEFORE, 50.0, None, None),
            ("A.NS", DAY, 40.0, 40.0, local_datetime("09:30")),
        ],
        "intraday_relative_volume": [
            ("A.NS", local_datetime("12:15", DAY_BEFORE), 10, None, None),
            ("A.NS", local_datetime("09:25"), 10, 200.0, 0.05),
            ("A.NS", local_datetime("09:30"), 10, 200.0, 0.05),
            ("A.NS", local_datetime("12:00"), 20, 200.0, 0.1),
        ],
    }
)
def test_jobs_on_two_sessions(spark, market, name, rows):
    assert_same_rows(getattr(plans, name)(spark, market(**TWO_SESSIONS)), rows)


def test_hourly_resample_aligns_to_market_open(spark, market):
    assert_same_rows(
        plans.intraday_resample(spark, market(**TWO_SESSIONS), intervals=[60]),
        [
            (
                "A.NS",
                60,
                local_datetime("12:15", DAY_BEFORE),
                50.0,
                50.0,
                50.0,
                50.0,
                10,
                1,
            ),
            ("A.NS", 60, local_datetime("09:15"), 100.0, 100.0, 40.0, 40.0, 10, 2),
            ("A.NS", 60, local_datetime("11:15"), 40.0, 40.0, 40.0, 40.0, 10, 1),
        ],
    )


def test_grid_does_not_forward_fill_across_sessions(spark, market):
    rows = sorted(
        plans.intraday_grid_fill(spark, market(**TWO_SESSIONS)).drop("ticker").collect()
    )
    assert len(rows) == 150 and rows[74:80] == [
        (local_datetime("15:25", DAY_BEFORE), 50.0, 0, True),
        (local_datetime("09:15"), None, 0, True),
        (local_datetime("09:20"), None, 0, True),
        (local_datetime("09:25"), 100.0, 10, False),
        (local_datetime("09:30"), 40.0, None, False),
        (local_datetime("09:35"), 40.0, 0, True),
    ]


# Every trade is duplicated. One arrives late and one has zero quantity.
SHORT_FEED = {
    "trade_ticks": 2
    * [
        make_trade(9, "A.NS", "15:00", 100.0, day=DAY_BEFORE),
        make_trade(2, "A.NS", "09:16", 96.0, 4, received="09:40"),
        make_trade(1, "A.NS", "09:16", 95.0, 8),
        make_trade(3, "A.NS", "09:17", 500.0, 0),
        make_trade(4, "A.NS", "11:00", 120.0),
    ],
    "intraday_bars": [make_bar("A.NS", "09:15", 95.0), make_bar("A.NS", "09:20", 95.0)],
}


@parametrize_cases(
    {
        "daily_gaps_from_ticks": [
            ("A.NS", DAY_BEFORE, 100.0, 100.0, 100.0, 100.0, 1, None, None, None),
            ("A.NS", DAY, 95.0, 120.0, 95.0, 120.0, 13, 100.0, -5.0, 99.0),
        ],
        "tick_price_jumps": [
            (1, "A.NS", local_datetime("09:16"), 95.0, 100.0, -5.0, True),
            (4, "A.NS", local_datetime("11:00"), 120.0, 96.0, 25.0, False),
        ],
        "tick_bar_reconciliation": [("A.NS", DAY, 1, 1, 1, 1, 1)],
        "feed_lateness_profile": [
            *(
                (DAY_BEFORE, minutes, 1, 0, 0.0)
                for minutes in (6, 10, 15, 30, 60, 1440)
            ),
            *((DAY, minutes, 3, 1, 1 / 3) for minutes in (6, 10, 15)),
            *((DAY, minutes, 3, 0, 0.0) for minutes in (30, 60, 1440)),
        ],
    }
)
def test_jobs_on_small_tick_feed(spark, market, name, rows):
    assert_same_rows(getattr(plans, name)(spark, market(**SHORT_FEED)), rows)


def test_gap_beta_in_two_ticker_market(spark, market):
    # The market gap m alternates between 1 and -1. A gaps by 1.5 * m + 1 and B by 0.5 * m - 1.
    bars = make_daily_history("A.NS", open_price=[102.5, 99.5] * 16)
    bars += make_daily_history("B.NS", open_price=[99.5, 98.5] * 16)
    assert_same_rows(
        plans.gap_market_beta(spark, market(daily_bars=bars)),
        [("A.NS", 31, 1.5, 1.0, 1.0), ("B.NS", 31, 0.5, -1.0, 1.0)],
    )


def test_csv_quarantine_reports_first_rejection_reason_per_line(spark, market):
    # Synthetic CSV file with deliberately malformed lines.
    reasons = {
        "  ": "blank",
        "A.NS,2024-12-27": "field_count",
        BAR_HEADER: "header",
        ",never,,,,,,": "no_ticker",
        "A.NS,2024-02-30 09:15:00,,,,,,": "bad_time",
    }
    csv_lines = make_lines(
        "A.csv", BAR_HEADER, f"A.NS,{DAY} 09:15:00,nan,,N/A,,,", *reasons
    )
    assert_same_rows(
        plans.bar_csv_quarantine(spark, market(bar_csv_lines=csv_lines)),
        [
            ("A.csv", line_number, *entry)
            for line_number, entry in enumerate(reasons.items(), start=3)
        ],
    )


def test_preview_totals_include_rows_beyond_limit(spark, market):
    closes = [("A", "15", 98), ("A", "20", 99.5), ("C", "15", 96), ("B", "15", 97)]
    csv_lines = (
        f"{symbol}.NS,{DAY} 09:{minute}:00,,{close},,,,"
        for symbol, minute, close in closes
    )
    data_dir = market(**ONE_MORNING, bar_csv_lines=make_lines("all.csv", *csv_lines))
    assert_same_rows(
        plans.gap_report_preview(spark, data_dir, rows=1),
        [
            ("Win", 1, "A.NS", DAY, 99.0, local_datetime("09:20"), 99.5, 1),
            ("lose", 1, "B.NS", DAY, 99.2, local_datetime("09:15"), 97.0, 2),
        ],
    )
