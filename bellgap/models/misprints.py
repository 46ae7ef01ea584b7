"""Detect likely bad prints in five-minute closes, even those that pass the data quality rules.

A real move persists: the next bar opens near the new price. A bad print deviates from the prices
both before and after it. The expected move size is estimated from the bars themselves, since
volatility varies widely by ticker and time of day.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    size,
    sqrt,
    when,
    zeroifnull,
)

from bellgap.columns import BAR_KEY, DAY_KEY
from bellgap.functions.clock import is_before_time, get_slot_index
from bellgap.functions.prices import is_winning_bar, is_gap_down
from bellgap.models.fitting import SCORE_DECIMALS
from bellgap.operators import quality
from bellgap.operators.intraday import ticker_day_window
from bellgap.plans.inputs import Inputs
from bellgap.settings import STANDARD_RULE, GapRule
from bellgap.sources.locations import job_folder, materialize
from bellgap.sources.parquet import write_table

# Flag a close whose deviation is at least this multiple of the typical move.
ANOMALY_SCORE_THRESHOLD = 10.0

# One basis point, added to every move to avoid log(0) for unchanged prices.
_MIN_MOVE = 1e-4

# Shrinkage strength: at this many moves, the ticker and market estimates are weighted equally.
_PRIOR_MOVE_COUNT = 10


def bad_bar_detector(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    suspect_score: float = ANOMALY_SCORE_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute an anomaly score for every five-minute bar with a positive close.

    `expected_close` is the close clipped to the range of the adjacent prices, and `score` is the
    deviation from it in multiples of the typical move. Any part of the deviation that is also
    outside the daily range counts twice. `false_win` flags suspect bars that win a gap morning only
    because of that deviation. The volatility estimates are saved.
    """
    inputs = Inputs(spark, data_dir, rule)
    moves_df = materialize(
        compute_price_moves(inputs.intraday_bars(), inputs.all_days(), rule)
    )
    job_dir = job_folder(spark, output_dir, "bad_bar_detector")
    # Small enough to broadcast: at most one row per five-minute slot of the day.
    slots_df = broadcast(
        write_table(estimate_slot_volatility(moves_df), job_dir / "slot_levels")
    )
    slot_moves_df = moves_df.join(slots_df, "slot")
    tickers_df = write_table(
        estimate_ticker_volatility(slot_moves_df), job_dir / "ticker_levels"
    )

    typical_move = exp(col("slot_level") + col("ticker_level"))
    score = F.round(zeroifnull(col("excess") / typical_move), SCORE_DECIMALS)
    is_suspect = score >= suspect_score
    return slot_moves_df.join(tickers_df, "ticker").select(
        *BAR_KEY,
        "close_price",
        "expected_close",
        score.alias("score"),
        is_suspect.alias("is_suspect"),
        (is_suspect & col("wins_by_excess")).alias("false_win"),
    )


def compute_price_moves(
    bars_df: DataFrame, all_days_df: DataFrame, rule: GapRule
) -> DataFrame:
    """Compute each bar's move from the previous price and its `excess` over both adjacent prices.

    Both use absolute log ratios scaled to five minutes. A valid daily bar supplies the adjacent
    prices for the day's first and last bars, and the expected range of all its closes.
    """
    is_valid = size("broken_rules") == 0
    days_df = quality.with_rule_violations(all_days_df).select(
        *DAY_KEY,
        when(is_gap_down(col("gap_percent"), rule), col("gap_target")).alias(
            "gap_target"
        ),
        *(
            when(is_valid, col(f"{price}_price")).alias(f"day_{price}")
            for price in ["open", "high", "low", "close"]
        ),
    )
    close = col("close_price")
    slot = col("slot")
    window = ticker_day_window()
    bar_open = when(col("open_price") > 0, col("open_price")).otherwise(close)
    adjacent_prices_df = (
        bars_df.filter(close > 0)
        .join(days_df, DAY_KEY, "left")
        .withColumn("slot", get_slot_index(col("bar_time")))
        .withColumns(
            {
                "before": coalesce(lag(close).over(window), "day_open", bar_open),
                "after": coalesce(lead(bar_open).over(window), "day_close"),
                "slots_since": greatest(
                    slot - lag(slot, default=-1).over(window), lit(1)
                ),
            }
        )
    )
    expected_close = _clip_between(close, col("before"), col("after"))
    in_range_close = _clip_between(close, col("day_low"), col("day_high"))
    deviation = _log_distance(close, expected_close)
    excess = deviation + least(deviation, _log_distance(close, in_range_close))

    time_scale = sqrt("slots_since")
    target = col("gap_target")
    wins_by_excess = is_winning_bar(close, target) & ~is_winning_bar(
        expected_close, target
    )
    return adjacent_prices_df.select(
        *BAR_KEY,
        slot,
        close,
        expected_close.alias("expected_close"),
        log(_log_distance(close, col("before")) / time_scale + _MIN_MOVE).alias(
            "log_move"
        ),
        (excess / time_scale).alias("excess"),
        (wins_by_excess & is_before_time(col("bar_time"), rule.cutoff)).alias(
            "wins_by_excess"
        ),
    )


def estimate_slot_volatility(moves_df: DataFrame) -> DataFrame:
    """Estimate market volatility per time slot. Averaging logs limits the effect of outliers."""
    return moves_df.groupBy("slot").agg(avg("log_move").alias("slot_level"))


def estimate_ticker_volatility(slot_moves_df: DataFrame) -> DataFrame:
    """Estimate ticker volatility relative to the market, shrinking small samples toward it."""
    residual_sum = F.sum(col("log_move") - col("slot_level"))
    ticker_level = residual_sum / (count("*") + _PRIOR_MOVE_COUNT)
    return slot_moves_df.groupBy("ticker").agg(ticker_level.alias("ticker_level"))


def _clip_between(price: Column, bound_a: Column, bound_b: Column) -> Column:
    """Clip `price` between two bounds given in either order. Null bounds are ignored."""
    return least(greatest(price, least(bound_a, bound_b)), greatest(bound_a, bound_b))


def _log_distance(price: Column, reference_price: Column) -> Column:
    return F.abs(log(price) - log(reference_price))
