"""Entry points of the streaming jobs.

Given an `inbox_dir`, a job processes the files that have landed there since its last run with the
same `output_dir`. Otherwise it replays the historical table in `data_dir`, split into `deliveries`
batches. Either way it returns its stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from bellgap.plans.inputs import Inputs
from bellgap.settings import STANDARD_RULE, GapRule
from bellgap.sources.deliveries import DELIVERIES
from bellgap.sources.locations import job_folder
from bellgap.sources.store import TICKER_BUCKETS
from bellgap.streaming.bars import LiveDailyMetrics, LiveOutcomes, TargetAlerts
from bellgap.streaming.files import FileIngest, LineIngest
from bellgap.streaming.trades import (
    LATE_AFTER_MINUTES,
    MAX_PAUSE_MINUTES,
    FeedPauseMonitor,
    LiveBars,
    OpeningGapScan,
)


def stream_bars_from_ticks(
    spark: SparkSession,
    data_dir: str,
    *,
    late_after_minutes: int = LATE_AFTER_MINUTES,
    inbox_dir: str | None = None,
    deliveries: int = DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Build five-minute bars from the live trade feed, routing late trades to a separate table."""
    job = LiveBars(
        job_folder(spark, output_dir, "stream_bars_from_ticks"), late_after_minutes
    )
    return job.run(data_dir, inbox_dir, deliveries)


def stream_opening_gap_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    inbox_dir: str | None = None,
    deliveries: int = DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Flag gap-down openings from each ticker's first live trade, with their target prices."""
    daily = Inputs(spark, data_dir).daily_bars()
    job = OpeningGapScan(
        job_folder(spark, output_dir, "stream_opening_gap_scan"), daily, rule
    )
    return job.run(data_dir, inbox_dir, deliveries)


def stream_feed_silences(
    spark: SparkSession,
    data_dir: str,
    *,
    pause_minutes: int = MAX_PAUSE_MINUTES,
    inbox_dir: str | None = None,
    deliveries: int = DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Detect intraday halts and feed outages: by default, over 30 minutes without a ticker trading."""
    job = FeedPauseMonitor(
        job_folder(spark, output_dir, "stream_feed_silences"), pause_minutes
    )
    return job.run(data_dir, inbox_dir, deliveries)


def stream_target_hit_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    inbox_dir: str | None = None,
    deliveries: int = DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Raise one alert per gap-down day, as soon as a morning bar closes above the target."""
    gap_days = Inputs(spark, data_dir, rule).gap_days()
    job = TargetAlerts(
        job_folder(spark, output_dir, "stream_target_hit_alerts"), gap_days, rule
    )
    return job.run(data_dir, inbox_dir, deliveries)


def stream_gap_day_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    inbox_dir: str | None = None,
    deliveries: int = DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the labels of gap-down days as bars and their corrections arrive."""
    gap_days = Inputs(spark, data_dir, rule).gap_days()
    job = LiveOutcomes(
        job_folder(spark, output_dir, "stream_gap_day_outcomes"), gap_days, rule
    )
    return job.run(data_dir, inbox_dir, deliveries)


def stream_daily_gap_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    buckets: int = TICKER_BUCKETS,
    inbox_dir: str | None = None,
    deliveries: int = DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Update daily metrics incrementally, recomputing the days after a late or corrected bar."""
    job = LiveDailyMetrics(
        job_folder(spark, output_dir, "stream_daily_gap_metrics"), rule, buckets
    )
    return job.run(data_dir, inbox_dir, deliveries)


def stream_bar_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    deliveries: int = DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest five-minute CSV files as they land, each exactly once, and return the file ledger."""
    job_class = LineIngest if inbox_dir is None else FileIngest
    job = job_class(job_folder(spark, output_dir, "stream_bar_csv_ingest"))
    return job.run(data_dir, inbox_dir, deliveries)
