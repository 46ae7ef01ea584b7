"""Opening-gap calculations. Null inputs and division by zero return null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from bellgap.settings import GapRule

# Outcome labels for bars and days. The capitalized "Win" marks a day with both wins and losses.
WIN = "win"
LOSE = "lose"
MIXED = "Win"


def finite_or_null(price: Column) -> Column:
    """Replace NaN and infinite prices with null. Spark orders NaN above infinity."""
    return when(F.abs(price) < math.inf, price)


def percent_change(price: Column, base: Column) -> Column:
    """Return the percentage change from `base` to `price`."""
    return try_divide(price - base, base) * 100


def gap_target(
    open_price: Column, previous_close: Column, fraction: float | Column
) -> Column:
    """Return the price at which `fraction` of the opening gap remains unfilled."""
    return previous_close + fraction * (open_price - previous_close)


def recovered_share(
    price: Column, open_price: Column, previous_close: Column
) -> Column:
    """Return the fraction of the gap filled at `price`: 0 at the open, 1 at the previous close."""
    return try_divide(price - open_price, previous_close - open_price)


def is_gap_down(gap_percent: Column, rule: GapRule) -> Column:
    """Return whether a gap is within the rule's band, inclusive."""
    return gap_percent.between(rule.band_low, rule.band_high)


def is_gap_up(gap_percent: Column, rule: GapRule) -> Column:
    """Return whether a gap is within the rule's negated band, inclusive."""
    return gap_percent.between(-rule.band_high, -rule.band_low)


def is_winning_bar(close_price: Column, target_price: Column) -> Column:
    """Return whether a bar counts as a win in the report. A null close counts as a loss.

    The report compares the close as a 32-bit float, so a close equal to the target can win.
    """
    return coalesce(close_price.cast("float") > target_price, lit(False))


def classify_day_outcome(win_count: Column, loss_count: Column) -> Column:
    """Return a day's outcome label from its counts of winning and losing bars."""
    return when(win_count == 0, LOSE).when(loss_count == 0, WIN).otherwise(MIXED)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to `[lower, upper]`, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
