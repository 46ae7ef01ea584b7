"""Opening gaps and trailing volume computed from each ticker's daily bars.

Inputs have one row per ticker and date. All windows in this module share one shuffle and one sort.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from bellgap.columns import DAILY_METRIC_COLUMNS, DAY_KEY, require_columns
from bellgap.functions.clock import week_start
from bellgap.functions.picks import first_value_by, last_value_by
from bellgap.functions.prices import (
    finite_or_null,
    gap_target,
    is_gap_down,
    percent_change,
)
from bellgap.settings import STANDARD_RULE, VOLUME_BARS, GapRule

# Gaps within this tolerance, in percentage points, are treated as equal.
GAP_TOLERANCE = 1e-6


def ticker_window(order: str = "trade_date") -> WindowSpec:
    """Return a window partitioned by ticker and sorted by `order`, oldest first."""
    return Window.partitionBy("ticker").orderBy(order)


def with_gap(
    bars: DataFrame, rule: GapRule = STANDARD_RULE, order: str = "trade_date"
) -> DataFrame:
    """Add `pre_close_price`, `gap_percent` and `gap_target`.

    The previous close comes from the preceding bar, regardless of its age and even if it is null.
    """
    previous_close = lag("close_price").over(ticker_window(order))
    return with_gap_from_previous_close(
        bars.withColumn("pre_close_price", previous_close), rule
    )


def with_gap_from_previous_close(
    df: DataFrame, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Add `gap_percent` and `gap_target` to rows that already have `pre_close_price`."""
    open_price = col("open_price")
    previous_close = col("pre_close_price")
    return df.withColumns(
        {
            "gap_percent": percent_change(open_price, previous_close),
            "gap_target": gap_target(open_price, previous_close, rule.target_fraction),
        }
    )


def with_average_volume(bars: DataFrame, window_size: int = VOLUME_BARS) -> DataFrame:
    """Add `avg_volume_30`, the rolling mean of non-null volumes, including the current bar."""
    require_columns(bars, ["volume"], "daily bars")
    trailing_window = ticker_window().rowsBetween(1 - window_size, Window.currentRow)
    return bars.withColumn("avg_volume_30", avg("volume").over(trailing_window))


def with_relative_volume(bars: DataFrame) -> DataFrame:
    """Add `relative_volume`, the day's volume as a multiple of its trailing mean."""
    require_columns(bars, ["volume", "avg_volume_30"], "daily bars")
    return bars.withColumn("relative_volume", try_divide("volume", "avg_volume_30"))


def daily_metrics(bars: DataFrame, rule: GapRule = STANDARD_RULE) -> DataFrame:
    """Build the daily job's output: gap, target, prices and average volume for each bar."""
    return with_average_volume(with_gap(bars, rule)).select(
        *DAY_KEY, *DAILY_METRIC_COLUMNS
    )


def filter_gap_downs(days: DataFrame, rule: GapRule = STANDARD_RULE) -> DataFrame:
    """Return the days whose `gap_percent` is within the rule's band."""
    return days.filter(is_gap_down(col("gap_percent"), rule))


def weekly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate daily bars into Monday-to-Sunday weeks, ignoring nulls."""
    return bars.groupBy(
        "ticker", week_start(col("trade_date")).alias("week_start")
    ).agg(
        first_value_by("open_price", "trade_date").alias("open_price"),
        last_value_by("close_price", "trade_date").alias("close_price"),
        F.sum("volume").alias("volume"),
        count("*").alias("sessions"),
    )


def find_gap_streaks(
    days: DataFrame, rule: GapRule = STANDARD_RULE, min_length: int = 2
) -> DataFrame:
    """Find streaks of consecutive gap-down bars. Expects unfiltered days with gap columns."""
    is_gap_day = coalesce(is_gap_down(col("gap_percent"), rule), lit(False))
    return (
        days.withColumn("breaks_so_far", count_if(~is_gap_day).over(ticker_window()))
        .filter(is_gap_day)
        .groupBy("ticker", "breaks_so_far")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            count("*").alias("sessions"),
            F.min("gap_percent").alias("deepest_gap_percent"),
            min_by("pre_close_price", "trade_date").alias("close_before"),
            max_by("close_price", "trade_date").alias("last_close"),
        )
        .filter(col("sessions") >= min_length)
        .drop("breaks_so_far")
    )


def find_restated_signals(
    fetches: DataFrame, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Find gap-down signals that differ between the first and latest fetches of the bars."""
    bars = fetches.groupBy(*DAY_KEY).agg(
        *(
            finite_or_null(agg_func(f"{price}_price", "fetched_at")).alias(
                f"{version}_{price}"
            )
            for version, agg_func in [("first", min_by), ("last", max_by)]
            for price in ["open", "close"]
        )
    )

    def compute_gap(version: str) -> Column:
        previous_close = lag(f"{version}_close").over(ticker_window())
        return percent_change(col(f"{version}_open"), previous_close).alias(
            f"{version}_gap_percent"
        )

    first_gap = col("first_gap_percent")
    last_gap = col("last_gap_percent")
    was_signal = is_gap_down(first_gap, rule)
    is_signal = is_gap_down(last_gap, rule)
    change_kind = (
        when(
            was_signal & is_signal,
            when(F.abs(last_gap - first_gap) > GAP_TOLERANCE, "moved"),
        )
        .when(is_signal, "appeared")
        .when(was_signal, "vanished")
    )
    return (
        bars.select(*DAY_KEY, compute_gap("first"), compute_gap("last"))
        .withColumn("change_kind", change_kind)
        .filter(col("change_kind").isNotNull())
    )


def find_gap_close_dates(days: DataFrame, rule: GapRule = STANDARD_RULE) -> DataFrame:
    """For each gap-down day, find the first date on which the high reaches the pre-gap close.

    Expects unfiltered days with gap columns. Each gap scans an array of its ticker's highs, one
    entry per session, which avoids a self-join and its shuffle.
    """
    fill_price = when(is_gap_down(col("gap_percent"), rule), col("pre_close_price"))
    bar = struct("trade_date", "high_price", fill_price.alias("level"))
    ticker_bars = (
        days.groupBy("ticker")
        .agg(sort_array(collect_list(bar)).alias("bars"))
        .withColumn("highs", col("bars.high_price"))
    )

    def find_gap_close(day: Column, index: Column) -> Column:
        remaining_highs = F.slice("highs", index + 1, size("highs"))
        position = array_position(
            transform(remaining_highs, lambda high: high >= day.level), True
        )
        return when(
            day.level.isNotNull(),
            day.withField("i", index).withField("place", position),
        )

    is_closed = col("place") > 0
    last_index = when(is_closed, col("i") + col("place")).otherwise(size("bars")) - 1
    return ticker_bars.select(
        "*", inline(array_compact(transform("bars", find_gap_close)))
    ).select(
        *DAY_KEY,
        col("level").alias("pre_close_price"),
        when(is_closed, get("bars", last_index.cast("int")).trade_date).alias(
            "closed_on"
        ),
        (last_index - col("i")).alias("sessions_waited"),
    )
