"""Backtests of gap trading strategies, excluding transaction costs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_append,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    get,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    nullif,
    product,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from bellgap.columns import DAY_KEY
from bellgap.functions.clock import week_start
from bellgap.functions.picks import first_value_by
from bellgap.functions.prices import gap_target, is_gap_down, percent_change
from bellgap.operators.fill_rates import SWEEP_TARGET_PERCENTS
from bellgap.operators.gaps import filter_gap_downs, ticker_window
from bellgap.operators.outcomes import (
    is_hit,
    join_latest_bars,
    summarize_bars,
    with_hits,
)
from bellgap.settings import STANDARD_RULE, GapRule

HORIZONS = (1, 5, 10)

# Stop-loss levels, in percent below the open. 100 disables the stop.
STOP_PERCENTS = (1, 2, 3, 5, 100)

# Mean return factors within this tolerance are treated as tied.
_TIE_TOLERANCE = 1e-9


def morning_trades(days: DataFrame, morning_bars: DataFrame) -> DataFrame:
    """Simulate buying at each open and selling at the first target hit, else the last morning close."""
    first_hit = F.min(when(is_hit(), col("bar_time"))).over(
        Window.partitionBy(*DAY_KEY)
    )
    entry_price = any_value("open_price")
    exit_price = max_by("bar_close", "bar_time")
    return (
        join_latest_bars(days, morning_bars)
        .filter(_is_tradable())
        .withColumn("first_hit", first_hit)
        .filter(col("first_hit").isNull() | (col("bar_time") <= col("first_hit")))
        .groupBy(*DAY_KEY)
        .agg(
            entry_price.alias("entry_price"),
            F.max("bar_time").alias("exit_time"),
            exit_price.alias("exit_price"),
            when(bool_or(is_hit()), "target").otherwise("cutoff").alias("exit_reason"),
            percent_change(exit_price, entry_price).alias("return_percent"),
            F.min("bar_close").alias("worst_close"),
        )
    )


def stop_loss_results(
    days: DataFrame,
    morning_bars: DataFrame,
    stop_percents: Sequence[int] = STOP_PERCENTS,
) -> DataFrame:
    """Summarize morning trades per stop-loss level. A close at or below the stop triggers an exit."""
    close = col("bar_close")
    open_price = col("open_price")

    def is_stop_triggered(percent: Column) -> Column:
        return close <= open_price * (1 - percent / 100)

    def build_exit(percent: int) -> Column:
        price = _exit_price(is_hit() | is_stop_triggered(lit(percent)))
        return struct(lit(percent).alias("stop_percent"), price.alias("bar_close"))

    exits = array(*map(build_exit, sorted(set(stop_percents))))
    return_percent = percent_change(close, open_price)
    would_hit = bool_or(is_hit())
    return (
        summarize_bars(
            days, morning_bars, usable=_is_tradable(), would_hit=would_hit, sales=exits
        )
        .select("*", inline("sales"))
        .groupBy("stop_percent")
        .agg(
            count("*").alias("trades"),
            count_if(is_hit()).alias("target_exits"),
            count_if(~is_hit() & is_stop_triggered(col("stop_percent"))).alias(
                "stop_exits"
            ),
            count_if(~is_hit() & col("would_hit")).alias("hits_given_up"),
            avg(return_percent).alias("mean_return_percent"),
            F.min(return_percent).alias("worst_return_percent"),
        )
    )


def equity_curve(trades: DataFrame) -> DataFrame:
    """Compound each date's equally weighted trade returns, starting from an equity of 1."""
    day_factor = avg(try_divide("exit_price", "entry_price"))
    # An unpartitioned window is safe here because there is only one row per session.
    cumulative_window = Window.orderBy("trade_date")
    return (
        trades.groupBy("trade_date")
        .agg(count("*").alias("trades"), day_factor.alias("day_factor"))
        .withColumn("equity", product("day_factor").over(cumulative_window))
        .withColumn(
            "peak_equity", greatest(F.max("equity").over(cumulative_window), lit(1.0))
        )
        .withColumn("share_of_peak", col("equity") / col("peak_equity"))
    )


def forward_returns(
    all_days: DataFrame,
    morning_bars: DataFrame,
    rule: GapRule = STANDARD_RULE,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Summarize close-to-close returns after gap days by morning outcome and horizon in sessions."""
    later_closes = (
        struct(
            lit(horizon).alias("horizon"),
            lead("close_price", horizon).over(ticker_window()).alias("later_close"),
        )
        for horizon in horizons
    )
    gap_days = filter_gap_downs(
        all_days.withColumn("later", array(*later_closes)), rule
    )
    result = (
        when(col("was_hit"), "hit")
        .when(col("observed"), "miss")
        .otherwise("unobserved")
    )
    close = col("close_price")
    later_close = col("later_close")
    return_percent = percent_change(later_close, close)
    return (
        with_hits(gap_days, morning_bars, "left")
        .select(result.alias("morning_result"), close, inline("later"))
        .filter((close > 0) & (later_close > 0))
        .groupBy("morning_result", "horizon")
        .agg(
            count("*").alias("gap_days"),
            count_if(return_percent > 0).alias("gains"),
            avg(return_percent).alias("mean_return_percent"),
        )
    )


def walk_forward(
    days: DataFrame,
    morning_bars: DataFrame,
    target_percents: Sequence[int] = SWEEP_TARGET_PERCENTS,
) -> DataFrame:
    """Evaluate each week out of sample using the best-performing target over all earlier weeks."""

    def build_exit(percent: int) -> Column:
        target = gap_target(col("open_price"), col("pre_close_price"), percent / 100)
        price = _exit_price(col("bar_close") > target)
        return struct(lit(percent).alias("target_percent"), price.alias("exit_price"))

    exits = array(*map(build_exit, target_percents))
    weekly_results = (
        summarize_bars(days, morning_bars, usable=_is_tradable(), sales=exits)
        .select("trade_date", "open_price", inline("sales"))
        .groupBy(week_start(col("trade_date")).alias("week_start"), "target_percent")
        .agg(
            count("*").alias("test_days"),
            F.sum(try_divide("exit_price", "open_price")).alias("factors"),
        )
    )
    train_window = (
        Window.partitionBy("target_percent")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    train_days = F.sum("test_days").over(train_window)
    candidates = weekly_results.select(
        "week_start",
        "target_percent",
        train_days.alias("train_days"),
        (F.sum("factors").over(train_window) / train_days).alias("train_factor"),
        "test_days",
        (col("factors") / col("test_days")).alias("test_factor"),
    )
    best_train_factor = F.max("train_factor").over(Window.partitionBy("week_start"))
    best_candidate = min_by(struct(*candidates.columns[1:]), "target_percent")
    return (
        candidates.withColumn("best", best_train_factor)
        .filter(col("train_factor") >= col("best") - _TIE_TOLERANCE)
        .groupBy("week_start")
        .agg(best_candidate.alias("choice"))
        .select("week_start", "choice.*")
    )


def swing_positions(
    all_days: DataFrame, rule: GapRule = STANDARD_RULE, max_sessions: int = 10
) -> DataFrame:
    """Simulate positions held until a close exceeds the target or `max_sessions` is reached.

    Each ticker has at most one open position. Exits do not depend on earlier positions, so they
    are computed for all signals at once. A fold over each ticker's signals then drops those that
    occur while a position is open.
    """
    is_signal = is_gap_down(col("gap_percent"), rule)
    bar = struct("trade_date", "close_price", is_signal.alias("is_signal"))
    forward_bars = collect_list(bar).over(
        ticker_window().rowsBetween(0, max_sessions - 1)
    )
    exceeds_target = transform("ahead", lambda day: day.close_price > col("gap_target"))
    signals = filter_gap_downs(
        all_days.withColumn("ahead", forward_bars), rule
    ).withColumn(
        "target_bar", nullif(array_position(exceeds_target, True).cast("int"), lit(0))
    )

    sessions_held = coalesce("target_bar", lit(max_sessions))
    exit_bar = get("ahead", sessions_held - 1)
    reason = when(col("target_bar").isNotNull(), "target").when(
        exit_bar.isNotNull(), "timeout"
    )
    skipped_signals = F.filter(
        F.slice("ahead", 2, sessions_held - 1), lambda day: day.is_signal
    )
    position = struct(
        col("trade_date").alias("entry_date"),
        col("open_price").alias("entry_price"),
        "gap_target",
        exit_bar.trade_date.alias("exit_date"),
        exit_bar.close_price.alias("exit_price"),
        reason.otherwise("open").alias("exit_reason"),
        size(skipped_signals).cast("bigint").alias("skipped_signals"),
    )

    def enter_if_flat(positions: Column, signal: Column) -> Column:
        is_flat = signal.entry_date > element_at(positions, -1).exit_date
        return when(is_flat, array_append(positions, signal)).otherwise(positions)

    return (
        signals.groupBy("ticker")
        .agg(sort_array(collect_list(position)).alias("signals"))
        .select(
            "ticker",
            inline(aggregate("signals", F.slice("signals", 1, 1), enter_if_flat)),
        )
    )


def _is_tradable() -> Column:
    return col("bar_close") > 0


def _exit_price(exit_condition: Column) -> Column:
    """Aggregate a morning's bars to the first close meeting `exit_condition`, else the last close."""
    trigger_close = first_value_by("bar_close", "bar_time", where=exit_condition)
    return coalesce(trigger_close, max_by("bar_close", "bar_time"))
