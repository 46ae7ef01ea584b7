"""Feature vectors for gap-down morning price paths, comparable across tickers and gap sizes."""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, transform

from bellgap.columns import DAY_KEY
from bellgap.functions.clock import is_before_time
from bellgap.functions.picks import last_value_by
from bellgap.functions.prices import clip, recovered_share
from bellgap.operators.outcomes import summarize_bars

SHAPE_TIMES = (
    time(9, 30),
    time(10),
    time(10, 30),
    time(11),
    time(11, 30),
    time(12),
    time(12, 30),
)

# Clipping bounds in multiples of the gap size: from 1x below the open to 2x above it.
SHAPE_LIMITS = (-1.0, 2.0)


def gap_recovery_fraction(price: Column) -> Column:
    """Return the fraction of the day's gap recovered at `price`, clipped to `SHAPE_LIMITS`."""
    fraction = recovered_share(price, col("open_price"), col("pre_close_price"))
    return clip(fraction, *SHAPE_LIMITS)


def morning_shapes(
    days: DataFrame, bars: DataFrame, times: Sequence[time] = SHAPE_TIMES
) -> DataFrame:
    """Compute each day's `shape`: the gap fraction recovered at the last close before each time.

    Recovery is 0 until the day's first positive close. Days with no positive close are excluded.
    """
    bar_time = col("bar_time")
    morning_bars = bars.filter(is_before_time(bar_time, max(times)))
    closes = array(
        *(
            last_value_by("bar_close", "bar_time", is_before_time(bar_time, cutoff))
            for cutoff in times
        )
    )
    shape = transform(
        "closes", lambda close: coalesce(gap_recovery_fraction(close), lit(0.0))
    )
    summary = summarize_bars(
        days, morning_bars, usable=col("bar_close") > 0, closes=closes
    )
    return summary.select(*DAY_KEY, shape.alias("shape"))
