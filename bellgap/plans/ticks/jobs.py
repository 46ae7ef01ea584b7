"""Jobs over recorded ticks. Trades are deduplicated and must have a valid price and quantity."""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bellgap.columns import BAR_KEY, DAY_KEY, PRICE_COLUMNS
from bellgap.operators import feed_health, fetches, gaps, orders, ticks
from bellgap.plans.inputs import Inputs
from bellgap.settings import STANDARD_RULE, GapRule
from bellgap.sources.locations import job_folder
from bellgap.sources.parquet import write_by_date


def bars_5min_from_ticks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate ticks into five-minute bars and write them partitioned by local date."""
    bars = ticks.five_minute_bars(Inputs(spark, data_dir).trades())
    bars = bars.select(
        *ticks.TICK_BAR_COLUMNS, col("bar_time").cast("date").alias("trade_date")
    )
    folder = job_folder(spark, output_dir, "bars_5min_from_ticks")
    return write_by_date(bars, folder / "bars", BAR_KEY, spread=8).drop("trade_date")


def daily_gaps_from_ticks(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Aggregate ticks into daily bars with gap and target, without using the provider's bars."""
    bars = ticks.daily_bars_from_trades(Inputs(spark, data_dir).trades())
    return gaps.with_gap(bars.select(*DAY_KEY, *PRICE_COLUMNS, "volume"), rule)


def tick_price_jumps(
    spark: SparkSession, data_dir: str, *, jump_percent: float = 2.0
) -> DataFrame:
    """Detect price jumps and outliers from the price change between consecutive trades."""
    return ticks.find_price_jumps(
        Inputs(spark, data_dir).raw("trade_ticks"), jump_percent
    )


def tick_first_target_hit(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Find the first trade to cross each gap-down day's target, and the volume before it."""
    inputs = Inputs(spark, data_dir, rule)
    return ticks.first_target_trades(inputs.gap_days(), inputs.raw("trade_ticks"), rule)


def gap_order_fills(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    shares: int = orders.ORDER_SHARES,
    buy_until: time = orders.BUY_UNTIL,
) -> DataFrame:
    """Simulate an order's buy and sell fills against the ticks of each gap-down day."""
    inputs = Inputs(spark, data_dir, rule)
    return orders.order_fills(
        inputs.gap_days(), inputs.raw("trade_ticks"), rule, shares, buy_until
    )


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct ticker count per five-minute interval, day and week.

    Invalid trades are included, since any row shows that the feed covers its ticker.
    """
    return feed_health.estimate_active_tickers(
        Inputs(spark, data_dir).raw("trade_ticks")
    )


def feed_lateness_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    deadlines: Sequence[int] = (6, 10, 15, 30, 60, 1440),
) -> DataFrame:
    """Count the late trades that live bars would miss under each deadline, to help choose one.

    Deadlines are in minutes from the start of the bar, like the stream's `late_after_minutes`.
    """
    trades = ticks.deduplicate_trades(
        Inputs(spark, data_dir).raw("trade_ticks"), "received_at"
    )
    return feed_health.count_late_trades(trades, deadlines)


def tick_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the provider's five-minute bars with the feed, the only other price source."""
    inputs = Inputs(spark, data_dir)
    feed_bars = ticks.five_minute_bars(inputs.trades())
    provider_bars = fetches.get_latest_intraday_bars(inputs.raw("intraday_bars"))
    return feed_health.reconcile_with_provider(feed_bars, provider_bars)
