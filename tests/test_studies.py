"""Tests for the screens, data quality reports and backtests, with hand-calculated results."""

import math
from datetime import datetime
from itertools import chain

import pytest

from bellgap import plans
from bellgap.columns import SchemaError
from bellgap.operators import gaps
from bellgap.sources.journal import read_metrics
from tests.comparison import assert_same_rows
from tests.markets import (
    DAY,
    make_bar,
    daily,
    make_gap_day,
    make_daily_history,
    local_datetime,
    lookup,
    make_corporate_action,
    october,
    make_trade,
)


def test_rolling_average_keeps_null_volume_rows_but_ignores_their_values(spark, market):
    bars = make_daily_history("A.NS", volume=[10, None, 30]) + make_daily_history(
        "B.NS", volume=range(1, 32)
    )
    rows = sorted(plans.relative_volume(spark, market(daily_bars=bars)).collect())
    assert [row[3:] for row in rows[:3]] == [(10.0, 1.0), (10.0, None), (20.0, 1.5)]
    assert rows[-1].avg_volume_30 == 16.5


def test_relative_volume_reports_missing_columns(spark):
    with pytest.raises(SchemaError, match="missing column volume, avg_volume_30"):
        gaps.with_relative_volume(spark.range(1))


def test_no_gap_when_previous_close_is_missing_or_zero(spark, market):
    bars = make_daily_history(
        "A.NS", open_price=[95.0] * 5, close=[None, 0.0, math.nan, 100.0, 100.0]
    )
    gap_days_df = plans.gap_down_days(spark, market(daily_bars=bars))
    assert_same_rows(
        gap_days_df.select("trade_date", "gap_percent"), [(october(5), -5.0)]
    )


def test_overlapping_gaps_close_independently(spark, market):
    bars = make_daily_history(
        "A.NS",
        open_price=[100.0, 95.0, 90.0, 90.0, 90.0],
        high_price=[100.0, 96.0, None, 95.0, 99.0],
        close=[100.0, 95.0, 90.0, 90.0, 90.0],
    )
    assert_same_rows(
        plans.days_to_gap_close(spark, market(daily_bars=bars)),
        [
            ("A.NS", october(2), 100.0, None, 3),
            ("A.NS", october(3), 95.0, october(4), 1),
        ],
    )


def test_clipping_detects_masked_outlier_in_next_iteration(spark, market):
    opens = [100.0, 1000.0, 110.0] + [100.1, 99.9] * 20
    bars = make_daily_history("A.NS", open_price=opens) + make_daily_history(
        "FLAT.NS", open_price=[100.1] * 40
    )
    outliers_df = plans.gap_outlier_clipping(spark, market(daily_bars=bars))
    assert_same_rows(
        outliers_df.select("trade_date", "round_no"), [(october(2), 1), (october(3), 2)]
    )


def test_split_adjustment_compounds_preserves_gaps_and_ignores_bad_prices(
    spark, market
):
    bars = make_daily_history(
        "A.NS",
        open_price=[100.0, 100.0, 47.5, 5.0, 10.0],
        close=[1000.0, 100.0, 50.0, 50.0, 10.0],
    )
    rows = sorted(plans.split_adjusted_gaps(spark, market(daily_bars=bars)).collect())
    assert [row.split_ratio for row in rows] == [None, None, 2.0, None, 5.0]
    assert [row.adjustment for row in rows] == [10.0, 10.0, 5.0, 5.0, 1.0]
    assert (rows[2].gap_percent, rows[2].volume) == (-5.0, 5000.0)


def test_split_detection_matches_common_ratios_and_ignores_bad_prices(spark, market):
    # Each case: opens, closes, and the expected split ratio and adjusted gap on the third day.
    cases = {
        "TEN_WITH_GAP": ([1000, 1000, 94, 94], [1000, 1000, 94, 94], 10.0, -6.0),
        "THREE_FOR_TWO": ([150, 150, 100, 100], [150, 150, 100, 100], 1.5, 0.0),
        "REVERSE": ([10, 10, 100, 100], [10, 10, 100, 100], 0.1, 0.0),
        "NULL_CLOSE": ([100, 100, 50, 50], [100, 100, None, 50], 2.0, 0.0),
        "CRASH": ([100, 100, 14, 14], [100, 100, 14, 14], None, -86.0),
        "TENFOLD_CLOSE": ([100, 100, 100, 100], [100, 1000, 100, 100], None, -90.0),
        "TENFOLD_OPEN": ([100, 100, 1000, 100], [100, 100, None, 100], None, 900.0),
        "LOW_OPEN": ([150, 150, 101, 150], [150, 150, 149, 150], None, -49 / 1.5),
    }
    bars = chain(
        *(
            make_daily_history(ticker, open_price=opens, close=closes)
            for ticker, (opens, closes, *_) in cases.items()
        )
    )
    adjusted_df = plans.split_adjusted_gaps(spark, market(daily_bars=bars))
    candidates_df = adjusted_df.filter(
        (adjusted_df.trade_date == october(3)) | adjusted_df.split_ratio.isNotNull()
    )
    assert_same_rows(
        candidates_df.select("ticker", "split_ratio", "gap_percent"),
        [(ticker, *case[2:]) for ticker, case in cases.items()],
    )


def test_announced_bonus_issue_is_not_treated_as_gap(spark, market):
    actions = [make_corporate_action(1, "A.NS", DAY, shares_before=20, shares_after=21)]
    data_dir = market(
        daily_bars=make_gap_day("A.NS", 100.0, 105.0), corporate_actions=actions
    )
    assert_same_rows(
        plans.split_adjusted_gaps(spark, data_dir).select("split_ratio", "gap_percent"),
        [(None, None), (1.05, 0.0)],
    )


def test_inferred_splits_are_reconciled_with_corporate_actions(spark, market):
    halved = [100.0, 100.0, 50.0, 50.0]
    flat = [100.0] * 4
    prices = {"SAME": halved, "OTHER": halved, "SILENT": halved, "FLAT": flat}
    bars = [
        row
        for ticker, p in prices.items()
        for row in make_daily_history(ticker, open_price=p, close=p)
    ]
    actions = [
        make_corporate_action(
            action_id, ticker, october(3), shares_before=5, shares_after=shares_after
        )
        for action_id, (ticker, shares_after) in enumerate(
            {"SAME": 10, "OTHER": 15, "FLAT": 10}.items()
        )
    ]
    audit_df = plans.split_notice_audit(
        spark, market(daily_bars=bars, corporate_actions=actions)
    )
    assert_same_rows(
        audit_df.drop("trade_date"),
        [
            ("SAME", 2.0, 2.0, "agree"),
            ("OTHER", 2.0, 3.0, "ratio_differs"),
            ("SILENT", 2.0, None, "no_notice"),
            ("FLAT", None, 2.0, "not_in_prices"),
        ],
    )


def test_dividends_apply_to_first_bar_on_or_after_ex_date_unless_withdrawn(
    spark, market
):
    bars = [daily("A.NS", october(day), 95.0) for day in (1, 7, 8, 9)]
    actions = [
        *[make_corporate_action(1, "A.NS", october(5), cash_per_share=2.0)] * 2,
        make_corporate_action(2, "A.NS", october(7), cash_per_share=2.0),
        make_corporate_action(3, "A.NS", october(8), cash_per_share=3.0),
        make_corporate_action(
            4, "A.NS", october(9), datetime(2024, 9, 1), cash_per_share=9.0
        ),
        make_corporate_action(
            4, "A.NS", october(9), cash_per_share=9.0, status="withdrawn"
        ),
        make_corporate_action(5, "A.NS", october(9), cash_per_share=math.nan),
    ]
    assert_same_rows(
        plans.ex_dividend_gaps(
            spark, market(daily_bars=bars, corporate_actions=actions)
        ),
        [
            ("A.NS", october(7), -5.0, 2, 4.0, -1.0, True),
            ("A.NS", october(8), -5.0, 1, 3.0, -2.0, False),
        ],
    )


def test_indicators_require_fifteen_valid_bars_and_exclude_current_day(spark, market):
    bars = make_daily_history(
        "A.NS",
        open_price=[100.0] * 14 + [95.0, 95.0, 108.3],
        close=[100.0] * 15 + [114.0, 114.0],
        high_price=[101.0] * 15 + [115.0, 900.0],
        low_price=[99.0] * 17,
    )
    assert_same_rows(
        plans.gap_day_indicators(spark, market(daily_bars=bars)).drop("ticker"),
        [
            (october(15), -5.0, None, None, None),
            (october(16), -5.0, 2.0, None, -2.5),
            (october(17), -5.0, 3.0, 100.0, -1.9),
        ],
    )


def test_orders_allow_partial_fills_and_exit_at_market_once_triggered(spark, market):
    trades = [
        *[
            ("A.NS", "09:15", 95.0, 60),
            ("A.NS", "09:16", 100.0, 90),
            ("A.NS", "09:17", 99.0, 5),
        ],
        *[
            ("A.NS", "10:00", 99.5, 20),
            ("A.NS", "10:01", 97.0, 2**62),
            ("A.NS", "10:02", 1.0, 5),
        ],
        *[
            ("B.NS", "09:29", 95.0, 10),
            ("B.NS", "09:30", 96.0, 50),
            ("B.NS", "12:30", 90.0, 4),
        ],
        *[("C.NS", "09:15", 95.0, 1), ("D.NS", "09:30", 95.0, 1)],
    ]
    data_dir = market(
        daily_bars=[row for symbol in "ABCD" for row in make_gap_day(f"{symbol}.NS")],
        trade_ticks=[make_trade(trade_id, *row) for trade_id, row in enumerate(trades)]
        * 2,
    )
    assert_same_rows(
        plans.gap_order_fills(spark, data_dir),
        [
            ("A.NS", DAY, 99.0, 100, 97.0, local_datetime("10:00"), 100, 97.5),
            ("B.NS", DAY, 99.0, 10, 95.0, local_datetime("12:30"), 4, 90.0),
            ("C.NS", DAY, 99.0, 1, 95.0, None, 0, None),
        ],
    )


def test_refetch_ranges_merge_incomplete_mornings_within_a_week(spark, market):
    daily_bars = [daily("A.NS", october(day), 95.0) for day in (1, 2, 9, 17)]
    intraday_bars = [make_bar("A.NS", "09:15", 96.0, october(9))]
    assert_same_rows(
        plans.intraday_refetch_ranges(
            spark, market(daily_bars=daily_bars, intraday_bars=intraday_bars)
        ),
        [
            ("A.NS", october(2), october(10), 2, 77),
            ("A.NS", october(17), october(18), 1, 39),
        ],
    )


def test_tight_stop_loss_exits_before_target_hit(spark, market):
    bars = [make_bar("A.NS", "09:15", 93.1), make_bar("A.NS", "09:20", 99.75)]
    data_dir = market(daily_bars=make_gap_day("A.NS"), intraday_bars=bars)
    assert_same_rows(
        plans.gap_stop_loss_sweep(spark, data_dir, stop_percents=[1, 3]),
        [(1, 1, 0, 1, 1, -2.0, -2.0), (3, 1, 1, 0, 0, 5.0, 5.0)],
    )


def test_signals_are_skipped_until_open_position_exits(spark, market):
    prices = [100.0, 95.0, 90.0, 85.0, 80.0, 85.0, 80.0]
    data_dir = market(
        daily_bars=make_daily_history("A.NS", open_price=prices, close=prices)
    )
    positions_df = plans.gap_swing_positions(spark, data_dir, max_sessions=3)
    assert_same_rows(
        positions_df.select(
            "entry_date", "exit_date", "exit_reason", "skipped_signals"
        ),
        [
            (october(2), october(4), "timeout", 2),
            (october(5), october(6), "target", 0),
            (october(7), None, "open", 0),
        ],
    )


def test_trade_exits_at_first_target_hit_and_ignores_later_bars(spark, market):
    closes = {"09:15": 94.0, "09:20": 0.0, "09:25": 99.75, "09:30": 80.0}
    bars = [make_bar("A.NS", bar_time, close) for bar_time, close in closes.items()]
    trades_df = plans.gap_trade_returns(
        spark, market(daily_bars=make_gap_day("A.NS"), intraday_bars=bars)
    )
    assert_same_rows(
        trades_df,
        [("A.NS", DAY, 95.0, local_datetime("09:25"), 99.75, "target", 5.0, 94.0)],
    )


def test_ticks_with_same_timestamp_are_deduplicated_and_ordered_by_id(spark, market):
    prices = {9: 98.0, 7: 99.5, 5: 99.0}
    ticks = [
        make_trade(trade_id, "A.NS", "09:15", price, trade_id)
        for trade_id, price in prices.items()
    ] * 2
    data_dir = market(daily_bars=make_gap_day("A.NS"), trade_ticks=ticks)

    assert_same_rows(
        plans.bars_5min_from_ticks(spark, data_dir),
        [("A.NS", local_datetime("09:15"), 99.0, 99.5, 98.0, 98.0, 21, 3)],
    )
    assert_same_rows(
        plans.tick_first_target_hit(spark, data_dir),
        [("A.NS", DAY, 99.0, 7, local_datetime("09:15"), 99.5, 1, 5)],
    )


def test_quote_time_conversion_crosses_midnight_and_ignores_dst(spark, market):
    expected = [
        ("2024-12-31 20:00:00", "2025-01-01 01:30:00", "ok"),
        ("2024-03-09 21:00:00", "2024-03-10 02:30:00", "ok"),
        ("2023-02-29 10:00:00", None, "invalid"),
        ("", None, "missing"),
    ]
    lookups = [
        lookup(f"{n}.NS", quote_time_utc=row[0]) for n, row in enumerate(expected)
    ]
    quote_times_df = plans.quote_time_to_local(spark, market(ticker_info=lookups))
    assert_same_rows(quote_times_df.drop("ticker", "fetched_at"), expected)


def test_validation_routes_each_bar_to_clean_table_or_quarantine(
    spark, market, tmp_path
):
    superseded_bar = daily("GOOD.NS", DAY, volume=-1, fetched=datetime(2024, 12, 27))
    data_dir = market(
        daily_bars=[
            superseded_bar,
            daily("GOOD.NS", DAY),
            daily("BAD.NS", DAY, close=0.0, volume=None),
        ],
        intraday_bars=[
            make_bar("GOOD.NS", "09:15", 1.0),
            make_bar("BAD.NS", "09:15", math.inf),
        ],
    )
    violations_df = plans.bar_validation(spark, data_dir, output_dir=tmp_path)

    assert sorted(violations_df.select("bar_kind", "rule_name").collect()) == [
        ("daily", "missing_volume"),
        ("daily", "nonpositive_price"),
        ("intraday", "missing_price"),
    ]
    for table, tickers in {
        "daily/status=clean": ["GOOD.NS"],
        "intraday/status=clean": ["GOOD.NS"],
        "quarantine": ["BAD.NS", "BAD.NS"],
    }.items():
        stored_df = spark.read.parquet(str(tmp_path / "bar_validation" / table))
        assert [row.ticker for row in stored_df.collect()] == tickers


def test_stage_row_counts_writes_totals_as_metrics(spark, market, out):
    bars = [make_bar("A.NS", "09:15", None)] * 2 + [
        make_bar("A.NS", "13:00", 1.0),
        make_bar("C.NS", "09:15", 1.0),
    ]
    data_dir = market(
        daily_bars=make_gap_day("A.NS") * 2 + make_gap_day("B.NS"), intraday_bars=bars
    )
    plans.stage_row_counts(spark, data_dir, output_dir=out.uri)
    assert read_metrics(out / "stage_row_counts") == {
        "daily_rows": 6,
        "daily_bar_count": 4,
        "intraday_rows": 4,
        "intraday_bar_count": 3,
        "gap_days": 2,
        "observed_days": 1,
        "morning_bars": 1,
    }
