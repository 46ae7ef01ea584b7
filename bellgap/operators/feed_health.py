"""Data quality metrics for the trade feed: inactivity, latency, coverage and reconciliation."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    struct,
    xxhash64,
)

from bellgap.columns import BAR_KEY, DAY_KEY
from bellgap.functions.clock import epoch_seconds, floor_timestamp, week_start
from bellgap.operators.ticks import trade_sort_key, filter_valid_ticks, with_trade_time

# 2 ** 14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def get_window_boundary_trades(ticks: DataFrame, duration: timedelta) -> DataFrame:
    """Return each ticker's first and last trade in every tumbling window of `duration`.

    An inactive period longer than `duration` cannot fit inside one window, so these trades are
    enough to detect all such periods.
    """
    window_id = floor(epoch_seconds(col("trade_time")) / int(duration.total_seconds()))
    boundaries = {
        "stretch": window_id,
        "first_trade": trade_sort_key(),
        "last_trade": trade_sort_key(),
    }
    return merge_edges(
        with_trade_time(filter_valid_ticks(ticks)).withColumns(boundaries)
    )


def merge_edges(edges: DataFrame) -> DataFrame:
    """Merge results of `get_window_boundary_trades`. Row order and duplicates have no effect."""
    return edges.groupBy(*DAY_KEY, "stretch").agg(
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
    )


def silences(edges: DataFrame, duration: timedelta) -> DataFrame:
    """Return inactive periods longer than `duration` between a ticker-day's consecutive trades."""
    previous_trade = lag("last_trade").over(
        Window.partitionBy(*DAY_KEY).orderBy("stretch")
    )
    return (
        edges.withColumn("before", previous_trade)
        .select(
            *DAY_KEY,
            col("before.trade_time").alias("silent_from"),
            col("first_trade.trade_time").alias("silent_until"),
            col("before.price").alias("price_before"),
            col("first_trade.price").alias("price_after"),
        )
        .filter(col("silent_until") - col("silent_from") > lit(duration))
    )


def arrival_delay() -> Column:
    """Return the interval from the start of a trade's five-minute bar to its arrival."""
    return col("received_at") - floor_timestamp(col("traded_at"))


def count_late_trades(trades: DataFrame, deadlines: Sequence[int]) -> DataFrame:
    """Count the trades that arrived too late for a live bar, per date and deadline in minutes."""
    counts = (
        struct(
            lit(minutes).alias("deadline_minutes"),
            count("*").alias("trades"),
            count_if(col("delay") > lit(timedelta(minutes=minutes))).alias(
                "late_trades"
            ),
        )
        for minutes in sorted(set(deadlines))
    )
    return (
        trades.withColumn("delay", arrival_delay())
        .groupBy("trade_date")
        .agg(array(*counts).alias("counts"))
        .select("trade_date", inline("counts"))
        .withColumn("late_share", col("late_trades") / col("trades"))
    )


def reconcile_with_provider(
    feed_bars: DataFrame, provider_bars: DataFrame
) -> DataFrame:
    """Count matched, unmatched and conflicting bars for each ticker-day present in both sources.

    The feed is incomplete, so a bar only conflicts if a trade falls outside the provider's price
    range or the feed's volume exceeds the provider's.
    """
    feed = feed_bars.select(
        *BAR_KEY,
        *(
            col(name).alias(f"feed_{name}")
            for name in ["low_price", "high_price", "volume"]
        ),
    )
    provider = provider_bars.select(
        *BAR_KEY, "low_price", "high_price", "volume", "fetched_at"
    )
    in_feed = col("feed_volume").isNotNull()
    in_provider = col("fetched_at").isNotNull()
    below_range = col("feed_low_price") < col("low_price")
    above_range = col("feed_high_price") > col("high_price")
    return (
        provider.join(feed, BAR_KEY, "full")
        .groupBy("ticker", col("bar_time").cast("date").alias("trade_date"))
        .agg(
            count_if(in_feed & in_provider).alias("shared_bars"),
            count_if(~in_feed).alias("provider_only_bars"),
            count_if(~in_provider).alias("feed_only_bars"),
            count_if(below_range | above_range).alias("range_conflicts"),
            count_if(col("feed_volume") > col("volume")).alias("volume_conflicts"),
            (bool_or(in_feed) & bool_or(in_provider)).alias("in_both"),
        )
        .filter("in_both")
        .drop("in_both")
    )


def estimate_active_tickers(ticks: DataFrame) -> DataFrame:
    """Estimate the number of distinct tickers traded per slot, day and week.

    Trades are scanned once to build a HyperLogLog sketch per slot. Daily and weekly estimates come
    from unions of those sketches.
    """
    slot = col("slot")
    slot_sketches = (
        with_trade_time(ticks)
        .groupBy(floor_timestamp(col("trade_time")).alias("slot"))
        .agg(
            hll_sketch_agg(xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
            F.min("trade_time").alias("first_trade_time"),
            F.max("trade_time").alias("last_trade_time"),
        )
    )
    period_starts = {
        "slot": slot,
        "day": slot.cast("date"),
        "week": week_start(slot.cast("date")),
    }
    periods = (
        struct(
            lit(grain).alias("grain"), start.cast("timestamp_ntz").alias("period_start")
        )
        for grain, start in period_starts.items()
    )
    return (
        slot_sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            hll_sketch_estimate(hll_union_agg("tickers")).alias("active_tickers"),
            F.min("first_trade_time").alias("first_trade_time"),
            F.max("last_trade_time").alias("last_trade_time"),
        )
    )
