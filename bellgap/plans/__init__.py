"""Batch jobs. Each takes a SparkSession and the raw table directory, and returns a DataFrame.

Jobs that write output take an `output_dir` and use a subdirectory named after the job. A `.sql`
file next to a job defines its expected result independently; see `bellgap.definitions`.
"""

from bellgap.plans.daily.jobs import (
    days_to_gap_close,
    ex_dividend_gaps,
    gap_day_indicators,
    gap_day_restatements,
    gap_down_days,
    gap_down_streaks,
    gap_outlier_clipping,
    relative_volume,
    split_adjusted_gaps,
    split_notice_audit,
    weekly_gap_metrics,
)
from bellgap.plans.downloads.jobs import (
    bar_csv_ingest,
    daily_csv_ingest,
    daily_gap_metrics,
    download_error_log,
    equity_list_export,
    intraday_bars_backfill,
    intraday_bars_export,
    quote_time_to_local,
    ticker_universe,
)
from bellgap.plans.fill_rates.jobs import (
    fill_rate_bootstrap,
    fill_rate_by_gap_and_volume,
    fill_rate_by_sector_and_cap,
    fill_rate_by_ticker,
    gap_parameter_sweep,
    ticker_track_record,
    time_to_fill_curve,
)
from bellgap.plans.intraday.jobs import (
    intraday_bar_metrics,
    intraday_grid_fill,
    intraday_relative_volume,
    intraday_resample,
    midday_highs_by_day,
)
from bellgap.plans.market.jobs import (
    approx_gap_quantiles,
    co_gap_groups,
    co_gap_pairs,
    deepest_gaps_per_day,
    gap_day_attributes_as_of,
    gap_market_beta,
    market_gap_breadth,
    sector_relative_gaps,
)
from bellgap.plans.quality.jobs import (
    bar_csv_quarantine,
    bar_validation,
    daily_intraday_reconciliation,
    intraday_coverage,
    intraday_refetch_ranges,
    stage_row_counts,
    stale_previous_close,
    volume_null_report,
)
from bellgap.plans.report.end_to_end import (
    gap_fill_end_to_end,
    gap_fill_report_from_csv,
)
from bellgap.plans.report.jobs import (
    first_target_hit,
    gap_bar_outcomes,
    gap_day_outcomes,
    gap_fill_report,
    gap_report_preview,
    ticker_day_lookup,
    two_sided_gap_report,
    unreported_gap_days,
)
from bellgap.plans.stores.jobs import (
    bar_archive_compaction,
    daily_bars_upsert,
    daily_metrics_refresh,
    gap_outcomes_incremental,
    intraday_days_replace,
    ticker_attribute_history,
    ticker_attributes_upsert,
)
from bellgap.plans.stores.list_sync import saved_list_sync
from bellgap.plans.ticks.jobs import (
    approx_active_tickers,
    bars_5min_from_ticks,
    daily_gaps_from_ticks,
    feed_lateness_profile,
    gap_order_fills,
    tick_bar_reconciliation,
    tick_first_target_hit,
    tick_price_jumps,
)
from bellgap.plans.trading.jobs import (
    gap_equity_curve,
    gap_forward_returns,
    gap_stop_loss_sweep,
    gap_swing_positions,
    gap_trade_returns,
    walk_forward_target_choice,
)

__all__ = [
    "approx_active_tickers",
    "approx_gap_quantiles",
    "bar_archive_compaction",
    "bar_csv_ingest",
    "bar_csv_quarantine",
    "bar_validation",
    "bars_5min_from_ticks",
    "co_gap_groups",
    "co_gap_pairs",
    "daily_bars_upsert",
    "daily_csv_ingest",
    "daily_gap_metrics",
    "daily_gaps_from_ticks",
    "daily_intraday_reconciliation",
    "daily_metrics_refresh",
    "days_to_gap_close",
    "deepest_gaps_per_day",
    "download_error_log",
    "equity_list_export",
    "ex_dividend_gaps",
    "feed_lateness_profile",
    "fill_rate_bootstrap",
    "fill_rate_by_gap_and_volume",
    "fill_rate_by_sector_and_cap",
    "fill_rate_by_ticker",
    "first_target_hit",
    "gap_bar_outcomes",
    "gap_day_attributes_as_of",
    "gap_day_indicators",
    "gap_day_outcomes",
    "gap_day_restatements",
    "gap_down_days",
    "gap_down_streaks",
    "gap_equity_curve",
    "gap_fill_end_to_end",
    "gap_fill_report",
    "gap_fill_report_from_csv",
    "gap_forward_returns",
    "gap_market_beta",
    "gap_order_fills",
    "gap_outcomes_incremental",
    "gap_outlier_clipping",
    "gap_parameter_sweep",
    "gap_report_preview",
    "gap_stop_loss_sweep",
    "gap_swing_positions",
    "gap_trade_returns",
    "intraday_bar_metrics",
    "intraday_bars_backfill",
    "intraday_bars_export",
    "intraday_coverage",
    "intraday_days_replace",
    "intraday_grid_fill",
    "intraday_refetch_ranges",
    "intraday_relative_volume",
    "intraday_resample",
    "market_gap_breadth",
    "midday_highs_by_day",
    "quote_time_to_local",
    "relative_volume",
    "saved_list_sync",
    "sector_relative_gaps",
    "split_adjusted_gaps",
    "split_notice_audit",
    "stage_row_counts",
    "stale_previous_close",
    "tick_bar_reconciliation",
    "tick_first_target_hit",
    "tick_price_jumps",
    "ticker_attribute_history",
    "ticker_attributes_upsert",
    "ticker_day_lookup",
    "ticker_track_record",
    "ticker_universe",
    "time_to_fill_curve",
    "two_sided_gap_report",
    "unreported_gap_days",
    "volume_null_report",
    "walk_forward_target_choice",
    "weekly_gap_metrics",
]
