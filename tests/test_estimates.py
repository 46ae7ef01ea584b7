"""Accuracy tests for sketch and bootstrap estimates."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from bellgap import plans
from tests.comparison import assert_same_rows, query_views


@pytest.fixture(params=["large_dir", "unruly_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_gap_quantiles_are_within_half_a_percentile(spark, data_dir):
    exact_sql = """SELECT coalesce(month, 'all'), list(gap_percent ORDER BY gap_percent)
        FROM (SELECT *, strftime(trade_date, '%Y-%m') AS month FROM all_days)
        WHERE gap_percent IS NOT NULL GROUP BY ROLLUP (month)"""
    gaps_by_period = dict(query_views(exact_sql, data_dir))

    rows = plans.approx_gap_quantiles(spark, data_dir).collect()

    assert sorted(row[:2] for row in rows) == [
        (period, pct)
        for period in sorted(gaps_by_period)
        for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    for period, pct, count, estimate in rows:
        gaps = gaps_by_period[period]
        assert count == len(gaps) and gaps[0] <= estimate <= gaps[-1]
        assert bisect_left(gaps, estimate) <= (pct + 0.5) * count / 100 + 1
        assert bisect_right(gaps, estimate) >= (pct - 0.5) * count / 100 - 1


def test_active_ticker_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """SELECT grain, period_start, count(DISTINCT ticker), min(moment), max(moment)
        FROM (
            SELECT ticker, traded_at + INTERVAL 330 MINUTE AS moment,
                unnest(['slot', 'day', 'week']) AS grain,
                unnest([
                    time_bucket(INTERVAL 5 MINUTE, moment),
                    date_trunc('day', moment),
                    date_trunc('week', moment)
                ]) AS period_start
            FROM trade_ticks
        )
        GROUP BY ALL"""
    expected = sorted(query_views(exact_sql, data_dir))

    rows = sorted(plans.approx_active_tickers(spark, data_dir).collect())

    assert len(rows) == len(expected)
    for row, (grain, start, n_tickers, first_time, last_time) in zip(rows, expected):
        assert row == (
            grain,
            start,
            pytest.approx(n_tickers, rel=0.05, abs=2),
            first_time,
            last_time,
        )


def test_bootstrap_matches_larger_reference_and_is_deterministic(spark, data_dir):
    exact_sql = """SELECT gap_bucket, list([days, hits] ORDER BY trade_date)
        FROM (
            SELECT gap_bucket, trade_date, count(*) AS days, count(*) FILTER (was_hit) AS hits
            FROM scored_days WHERE observed GROUP BY ALL
        )
        GROUP BY ALL"""
    counts_by_bucket = {
        bucket: np.array(counts).T
        for bucket, counts in query_views(exact_sql, data_dir)
    }

    rows = plans.fill_rate_bootstrap(spark, data_dir).collect()

    assert sorted(row.gap_bucket for row in rows) == sorted(counts_by_bucket)
    for row in rows:
        days, hits = counts_by_bucket[row.gap_bucket]
        resample_indices = np.random.default_rng(0).integers(
            len(days), size=(50_000, len(days))
        )
        rates = hits[resample_indices].sum(axis=1) / days[resample_indices].sum(axis=1)
        bounds = np.percentile(rates, [0.5, 6, 94, 99.5], method="inverted_cdf")
        assert (row.observed_days, row.hit_rate) == (
            days.sum(),
            hits.sum() / days.sum(),
        )
        assert (
            bounds[0] <= row.rate_low <= bounds[1]
            and bounds[2] <= row.rate_high <= bounds[3]
        )
    assert_same_rows(plans.fill_rate_bootstrap(spark, data_dir), rows)
