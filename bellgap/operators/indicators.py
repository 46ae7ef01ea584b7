"""Wilder's average true range (ATR) and relative strength index (RSI) before each gap-down open."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from bellgap.columns import DAY_KEY
from bellgap.functions.prices import is_gap_down
from bellgap.settings import STANDARD_RULE, GapRule

SMOOTHING_BARS = 14

_SIGNAL_SCHEMA = "struct<trade_date: date, gap_percent: double, gap: double, smoothed: array<double>>"


def gap_indicators(days: DataFrame, rule: GapRule = STANDARD_RULE) -> DataFrame:
    """Compute `atr_14`, `rsi_14` and `gap_in_atr` for each gap-down day.

    Expects unfiltered days with gap columns. Smoothing uses only valid bars, which have a positive
    low and a close between the low and the high. Each smoothed value depends on the previous one,
    so a ticker's bars (one per session) are collected into an array and folded in date order.
    """
    high, low, close = map(col, ["high_price", "low_price", "close_price"])
    bar = struct(
        "trade_date",
        when((low > 0) & close.between(low, high), struct(high, low, close)).alias(
            "sound"
        ),
        is_gap_down(col("gap_percent"), rule).alias("is_signal"),
        "gap_percent",
        (col("open_price") - col("pre_close_price")).alias("gap"),
    )
    initial_state = struct(
        lit(None).cast("double").alias("close"),
        lit(0).alias("moves"),
        lit([0.0, 0.0, 0.0]).alias("smoothed"),
        array().cast(f"array<{_SIGNAL_SCHEMA}>").alias("signals"),
    )
    final_state = aggregate("bars", initial_state, _update_smoothing_state)
    atr, avg_gain, avg_loss = (col("smoothed")[i] for i in range(3))
    return (
        days.groupBy("ticker")
        .agg(sort_array(collect_list(bar)).alias("bars"))
        .select("ticker", inline(final_state["signals"]))
        .select(
            *DAY_KEY,
            "gap_percent",
            atr.alias("atr_14"),
            try_divide(100 * avg_gain, avg_gain + avg_loss).alias("rsi_14"),
            try_divide("gap", atr).alias("gap_in_atr"),
        )
    )


def _append_signal(state: Column, day: Column) -> Column:
    """Append a gap-down day to the signals with its prior smoothed values (null during warm-up)."""
    smoothed = when(state.moves >= SMOOTHING_BARS, state.smoothed)
    signal = struct(day.trade_date, day.gap_percent, day.gap, smoothed).cast(
        _SIGNAL_SCHEMA
    )
    signals = when(day.is_signal, concat(state.signals, array(signal)))
    return coalesce(signals, state.signals)


def _update_smoothing_state(state: Column, day: Column) -> Column:
    """Apply one step of Wilder's smoothing if the bar is valid, and record any signal.

    `smoothed` holds running sums until the warm-up period is complete, and averages after that.
    """
    bar, previous_close = day.sound, state.close
    bar_values = array(
        greatest(bar.high_price, previous_close) - least(bar.low_price, previous_close),
        greatest(bar.close_price - previous_close, lit(0.0)),
        greatest(previous_close - bar.close_price, lit(0.0)),
    )

    def smooth(acc: Column, value: Column) -> Column:
        return (
            when(state.moves < SMOOTHING_BARS - 1, acc + value)
            .when(state.moves == SMOOTHING_BARS - 1, (acc + value) / SMOOTHING_BARS)
            .otherwise(((SMOOTHING_BARS - 1) * acc + value) / SMOOTHING_BARS)
        )

    can_update = bar.isNotNull() & previous_close.isNotNull()
    smoothed = when(can_update, zip_with(state.smoothed, bar_values, smooth))
    return struct(
        coalesce(bar.close_price, previous_close).alias("close"),
        (state.moves + can_update.cast("int")).alias("moves"),
        coalesce(smoothed, state.smoothed).alias("smoothed"),
        _append_signal(state, day).alias("signals"),
    )
