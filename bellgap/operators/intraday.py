"""Intraday metrics. `bars` has one row per ticker and local bar time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from bellgap.columns import BAR_KEY, DAY_KEY
from bellgap.functions.clock import (
    is_in_session,
    is_in_time_range,
    get_slot_index,
    get_slot_start,
    count_slots_before,
)
from bellgap.functions.picks import first_value_by, last_value_by
from bellgap.functions.prices import percent_change
from bellgap.operators.asof import asof_join
from bellgap.operators.gaps import ticker_window, with_average_volume
from bellgap.settings import MIDDAY_RANGE, MORNING_RANGE, SESSION_CLOSE

RESAMPLE_INTERVALS = (15, 30, 60)


def ticker_day_window() -> WindowSpec:
    """Return a window partitioned by ticker-day and ordered by bar time."""
    return Window.partitionBy(*DAY_KEY).orderBy("bar_time")


def filter_grid_bars(bars: DataFrame) -> DataFrame:
    """Keep bars aligned exactly to the start of a session slot, and add the `slot` index."""
    bar_time = col("bar_time")
    on_grid = bar_time == get_slot_start(col("trade_date"), col("slot"))
    return bars.withColumn("slot", get_slot_index(bar_time)).filter(
        is_in_session(bar_time) & on_grid
    )


def highs_by_day(bars: DataFrame) -> DataFrame:
    """Return each ticker-day's midday and morning highs, and the morning high's earliest time."""
    morning_high = _high_within(MORNING_RANGE)
    sort_key = when(morning_high.isNotNull(), struct(-morning_high, "bar_time"))
    return bars.groupBy(*DAY_KEY).agg(
        *_high_aggregates(), min_by("bar_time", sort_key).alias("morning_high_time")
    )


def bar_metrics(bars: DataFrame) -> DataFrame:
    """Compute each bar's gap from the preceding bar, and its ticker's highs across all dates.

    Bars are sorted only within ticker-day partitions. Cross-day values (the previous day's close
    and the highs) are computed from daily aggregates and joined back.
    """
    # Both branches reuse one shuffle, provided column pruning and filter pushdown match for both.
    price_columns = ["open_price", "high_price", "close_price"]
    bars = (
        bars.filter(col("ticker").isNotNull() & col("trade_date").isNotNull())
        .select(*DAY_KEY, "bar_time", array(*price_columns).alias("prices"))
        .repartition(*DAY_KEY)
        .withColumns({name: col("prices")[i] for i, name in enumerate(price_columns)})
    )
    full_ticker_window = Window.partitionBy("ticker")
    days = (
        bars.groupBy(*DAY_KEY)
        .agg(*_high_aggregates(), max_by("close_price", "bar_time").alias("last_close"))
        .select(
            *DAY_KEY,
            lag("last_close").over(ticker_window()).alias("overnight_close"),
            F.max("midday_value").over(full_ticker_window).alias("midday_value"),
            F.max("max_high_to_midday")
            .over(full_ticker_window)
            .alias("max_high_to_midday"),
        )
    )
    previous_close = when(
        row_number().over(ticker_day_window()) == 1, col("overnight_close")
    ).otherwise(lag("close_price").over(ticker_day_window()))
    return bars.join(days, DAY_KEY).select(
        *BAR_KEY,
        percent_change(col("open_price"), previous_close).alias("gap_percent"),
        "midday_value",
        "max_high_to_midday",
    )


def resample(
    bars: DataFrame, intervals: Sequence[int] = RESAMPLE_INTERVALS
) -> DataFrame:
    """Resample session bars to each of the `intervals` (in minutes), aligned to the open."""
    minutes = col("interval_minutes")
    period = get_slot_index(col("bar_time"), minutes).alias("period")
    return (
        bars.filter(is_in_session(col("bar_time")))
        .withColumn("interval_minutes", explode(lit(sorted(set(intervals)))))
        .groupBy(*DAY_KEY, minutes, period)
        .agg(
            first_value_by("open_price", "bar_time").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            last_value_by("close_price", "bar_time").alias("close_price"),
            F.sum("volume").alias("volume"),
            count("*").alias("source_bars"),
        )
        .withColumn("period", get_slot_start(col("trade_date"), col("period"), minutes))
        .withColumnRenamed("period", "bar_time")
        .drop("trade_date")
    )


def forward_fill_grid(bars: DataFrame) -> DataFrame:
    """Return a row for every slot of each day with a grid-aligned bar, forward-filling the close.

    Each bar is exploded into the slots up to the next bar. A day's first bar also generates the
    slots before it, with a null close.
    """
    slot = col("slot")
    filled_slot = col("filled_slot")
    next_slot = lead(slot, default=count_slots_before(SESSION_CLOSE)).over(
        ticker_day_window()
    )
    slot_ranges = filter_grid_bars(bars).select(
        *DAY_KEY,
        slot,
        "volume",
        last("close_price", ignorenulls=True)
        .over(ticker_day_window())
        .alias("carried_close"),
        when(row_number().over(ticker_day_window()) == 1, 0)
        .otherwise(slot)
        .alias("first_slot"),
        (next_slot - 1).alias("last_slot"),
    )
    return slot_ranges.withColumn(
        "filled_slot", explode(sequence("first_slot", "last_slot"))
    ).select(
        "ticker",
        get_slot_start(col("trade_date"), filled_slot).alias("bar_time"),
        when(filled_slot >= slot, col("carried_close")).alias("close_price"),
        when(filled_slot == slot, col("volume")).otherwise(0).alias("volume"),
        (filled_slot != slot).alias("is_filled"),
    )


def running_relative_volume(
    bars: DataFrame, bar_days: DataFrame, daily_bars: DataFrame
) -> DataFrame:
    """Compute cumulative intraday volume relative to the ticker's prior average daily volume.

    `bar_days` lists the ticker-days in `bars`, so the average is looked up only once per day.
    """
    baseline_volume = col("avg_volume_30").alias("normal_volume")
    avg_volumes = with_average_volume(daily_bars).select(*DAY_KEY, baseline_volume)
    days = asof_join(bar_days, avg_volumes)
    cumulative_volume = zeroifnull(F.sum("volume").over(ticker_day_window()))
    return (
        bars.join(days, DAY_KEY)
        .select(*BAR_KEY, cumulative_volume.alias("volume_so_far"), "normal_volume")
        .withColumn("relative_volume", try_divide("volume_so_far", "normal_volume"))
    )


def _high_within(time_range: tuple) -> Column:
    return when(is_in_time_range(col("bar_time"), time_range), col("high_price"))


def _high_aggregates() -> list[Column]:
    return [
        F.max(_high_within(MIDDAY_RANGE)).alias("midday_value"),
        F.max(_high_within(MORNING_RANGE)).alias("max_high_to_midday"),
    ]
