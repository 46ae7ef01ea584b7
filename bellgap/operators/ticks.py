"""Derive bars, price jumps and target hits from tick data, which can be heavily skewed by ticker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, count_if, floor, struct, when

from bellgap.columns import BAR_KEY, DAY_KEY, PRICE_COLUMNS
from bellgap.functions.clock import (
    epoch_seconds,
    floor_timestamp,
    is_before_time,
    utc_to_local,
)
from bellgap.functions.prices import finite_or_null, percent_change
from bellgap.operators.skew import compare_with_previous, salted_join
from bellgap.settings import STANDARD_RULE, GapRule
from bellgap.sources.locations import materialize

TICK_BAR_COLUMNS = [*BAR_KEY, *PRICE_COLUMNS, "volume", "trades"]

# Width of the time buckets used to sort a ticker's trades in parallel.
_TIME_BUCKET_SECONDS = 1800


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a finite, positive price and a positive quantity. Does not deduplicate."""
    return ticks.filter((finite_or_null(col("price")) > 0) & (col("quantity") > 0))


def with_trade_time(ticks: DataFrame) -> DataFrame:
    """Add the local `trade_time` and its `trade_date`."""
    trade_time = utc_to_local(col("traded_at"))
    return ticks.withColumns(
        {"trade_time": trade_time, "trade_date": trade_time.cast("date")}
    )


def deduplicate_trades(ticks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct valid trades with their local time and date."""
    columns = ["trade_id", "ticker", "traded_at", "price", "quantity", *extra_columns]
    return with_trade_time(filter_valid_ticks(ticks).select(*columns).distinct())


def materialize_trades_for_days(days: DataFrame, ticks: DataFrame) -> DataFrame:
    """Materialize the distinct valid trades on the given ticker-days, with each `gap_target`."""
    targets = days.select(*DAY_KEY, "gap_target")
    matched = salted_join(with_trade_time(ticks), targets, DAY_KEY, "trade_id")
    return materialize(deduplicate_trades(matched, "gap_target").drop("traded_at"))


def trade_sort_key() -> Column:
    """Return a struct that sorts by trade time, then trade ID, and includes the price."""
    return struct("trade_time", "trade_id", "price")


def summarize_trades(trades: DataFrame, period: Column | str) -> DataFrame:
    """Build one OHLCV bar per ticker and period, keeping its first and last trades for merging."""
    return _with_open_and_close(
        trades.groupBy("ticker", period).agg(
            F.min(trade_sort_key()).alias("first_trade"),
            F.max(trade_sort_key()).alias("last_trade"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.sum("quantity").alias("volume"),
            count("*").alias("trades"),
        )
    )


def five_minute_bars(trades: DataFrame) -> DataFrame:
    """Build five-minute bars. A trade on a boundary belongs to the bar that starts there."""
    return summarize_trades(
        trades, floor_timestamp(col("trade_time")).alias("bar_time")
    )


def daily_bars_from_trades(trades: DataFrame) -> DataFrame:
    """Build one bar per ticker and local date."""
    return summarize_trades(trades, "trade_date")


def merge_bars(bars: DataFrame) -> DataFrame:
    """Merge partial five-minute bars built from disjoint sets of trades."""
    return _with_open_and_close(
        bars.groupBy(*BAR_KEY).agg(
            *(F.min(name).alias(name) for name in ["first_trade", "low_price"]),
            *(F.max(name).alias(name) for name in ["last_trade", "high_price"]),
            *(F.sum(name).alias(name) for name in ["volume", "trades"]),
        )
    )


def find_price_jumps(ticks: DataFrame, jump_percent: float = 2.0) -> DataFrame:
    """Return trades whose price moved at least `jump_percent` from the ticker's previous trade.

    Deduplication is unnecessary: each duplicate follows an equal price, so it is never a jump.
    """
    if jump_percent <= 0:
        raise ValueError("jump_percent must be positive")
    trades = with_trade_time(filter_valid_ticks(ticks)).select(
        "trade_id", "ticker", "trade_time", "price"
    )
    gap = percent_change(col("price"), col("previous.price"))
    is_overnight = col("previous.trade_time").cast("date") < col("trade_time").cast(
        "date"
    )
    time_bucket = floor(epoch_seconds(col("trade_time")) / _TIME_BUCKET_SECONDS)
    jumps = compare_with_previous(
        trades,
        "ticker",
        ["trade_time", "trade_id"],
        time_bucket,
        keep=F.abs(gap) >= jump_percent,
    )
    return jumps.select(
        *trades.columns,
        col("previous.price").alias("prev_price"),
        gap.alias("gap_percent"),
        is_overnight.alias("overnight"),
    )


def first_target_trades(
    days: DataFrame, ticks: DataFrame, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Find each gap day's first morning trade above target, with the prior trade count and volume.

    Ticks are first filtered to gap-day mornings. Two aggregations then replace a running total:
    one finds the first hit, and the other totals the trades before it.
    """
    morning_ticks = with_trade_time(ticks).filter(
        is_before_time(col("trade_time"), rule.cutoff)
    )
    trades = materialize_trades_for_days(days, morning_ticks)
    first_hit = F.min(when(col("price") > col("gap_target"), trade_sort_key()))
    hits = trades.groupBy(*DAY_KEY).agg(first_hit.alias("hit"))
    is_before_hit = col("hit").isNull() | (trade_sort_key() < col("hit"))
    return (
        salted_join(trades, hits, DAY_KEY, "trade_id")
        .groupBy(*DAY_KEY)
        .agg(
            any_value("gap_target").alias("gap_target"),
            any_value("hit.trade_id").alias("hit_trade_id"),
            any_value("hit.trade_time").alias("hit_time"),
            any_value("hit.price").alias("hit_price"),
            count_if(is_before_hit).alias("trades_before"),
            F.sum(when(is_before_hit, col("quantity")).otherwise(0)).alias(
                "quantity_before"
            ),
        )
    )


def _with_open_and_close(bars: DataFrame) -> DataFrame:
    return bars.withColumns(
        {"open_price": col("first_trade.price"), "close_price": col("last_trade.price")}
    )
