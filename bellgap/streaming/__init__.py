"""The Structured Streaming jobs."""

from bellgap.streaming.jobs import (
    stream_bar_csv_ingest,
    stream_bars_from_ticks,
    stream_daily_gap_metrics,
    stream_feed_silences,
    stream_gap_day_outcomes,
    stream_opening_gap_scan,
    stream_target_hit_alerts,
)

__all__ = [
    "stream_bar_csv_ingest",
    "stream_bars_from_ticks",
    "stream_daily_gap_metrics",
    "stream_feed_silences",
    "stream_gap_day_outcomes",
    "stream_opening_gap_scan",
    "stream_target_hit_alerts",
]
