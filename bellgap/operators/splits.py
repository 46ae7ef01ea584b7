"""Detect and adjust for stock splits, which appear as large opening gaps in unadjusted prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    desc,
    exists,
    greatest,
    last,
    least,
    lit,
    product,
    transform,
    when,
)

from bellgap.columns import DAY_KEY, PRICE_COLUMNS
from bellgap.operators.gaps import ticker_window

# New shares per old share for common reverse splits, bonus issues and splits.
SPLIT_RATIOS = (
    0.01,
    0.02,
    0.05,
    0.1,
    0.2,
    0.25,
    1 / 3,
    0.5,
    1.5,
    2,
    2.5,
    3,
    4,
    5,
    10,
    20,
    50,
    100,
)

# Relative tolerance when matching a split ratio, to allow for overnight market moves.
SPLIT_TOLERANCE = 0.1


def with_split_ratio(
    bars: DataFrame,
    tolerance: float = SPLIT_TOLERANCE,
    ratios: Sequence[float] = SPLIT_RATIOS,
) -> DataFrame:
    """Add `split_ratio`: new shares per old share on the first day after a split, otherwise null.

    A split divides the price overnight by approximately one of `ratios`; the closest is used. An
    isolated bad open or close can look the same, so both prices must be corroborated by another
    price on the same side of the split. Null and non-positive prices are ignored.
    """
    open_price, close = (
        when(p > 0, p) for p in map(col, ["open_price", "close_price"])
    )
    preceding_window = ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    price_before = col("before")
    price_after = col("after")
    prior_prices = when(
        price_after > 0, array(when(close > 0, open_price), price_before)
    )
    overnight_prices = (
        bars.withColumn("after", coalesce(open_price, close))
        .withColumn(
            "before", last(coalesce(close, open_price), True).over(preceding_window)
        )
        .withColumn("earlier_prices", last(prior_prices, True).over(preceding_window))
        .withColumn("next_price", last(price_after, True).over(_later_bars_window()))
    )
    later_prices = array(when(open_price > 0, close), "next_price")
    best_match = array_min(
        transform(
            lit(list(map(float, ratios))),
            lambda ratio: array(F.abs(price_after * ratio / price_before - 1), ratio),
        )
    )
    is_split = (
        _is_price_corroborated(col("earlier_prices"), price_before, price_after)
        & _is_price_corroborated(later_prices, price_after, price_before)
        & (best_match[0] <= tolerance)
    )
    return overnight_prices.select(
        *bars.columns, when(is_split, best_match[1]).alias("split_ratio")
    )


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Back-adjust bars to each ticker's latest share basis. Requires `split_ratio`.

    `adjustment` is the product of all later ratios. It divides prices and multiplies volumes.
    """
    cumulative_ratio = product("split_ratio").over(_later_bars_window())
    adjustment = col("adjustment")
    return bars.withColumn("adjustment", coalesce(cumulative_ratio, lit(1.0))).select(
        *DAY_KEY,
        "split_ratio",
        adjustment,
        *((col(price) / adjustment).alias(price) for price in PRICE_COLUMNS),
        (col("volume") * adjustment).alias("volume"),
    )


def _later_bars_window() -> WindowSpec:
    """Return a window over a ticker's later bars, newest first, ending with the next bar."""
    newest_first = Window.partitionBy("ticker").orderBy(desc("trade_date"))
    return newest_first.rowsBetween(Window.unboundedPreceding, -1)


def _is_price_corroborated(
    references: Column, price: Column, other_price: Column
) -> Column:
    """Check if a reference price is within 1.5x of `price` and closer to it than to `other_price`."""

    def max_ratio(a: Column, b: Column) -> Column:
        return greatest(a / b, b / a)

    return exists(
        references,
        lambda ref: max_ratio(ref, price)
        < least(lit(1.5), max_ratio(ref, other_price)),
    )
