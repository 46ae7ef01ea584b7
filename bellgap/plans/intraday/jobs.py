"""Jobs that process all five-minute bars, including days without a gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bellgap.columns import DAY_KEY
from bellgap.operators import fetches, intraday
from bellgap.plans.inputs import Inputs


def intraday_bar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each bar's gap from the previous bar, and its ticker's midday and morning highs."""
    return intraday.bar_metrics(Inputs(spark, data_dir).intraday_bars())


def midday_highs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker-day's highs from 09:30 to 12:00 and from 12:00 to 12:15."""
    return intraday.highs_by_day(Inputs(spark, data_dir).intraday_bars())


def intraday_resample(
    spark: SparkSession,
    data_dir: str,
    *,
    intervals: Sequence[int] = intraday.RESAMPLE_INTERVALS
) -> DataFrame:
    """Resample five-minute bars to 15, 30 and 60 minutes, aligned to the session open."""
    return intraday.resample(Inputs(spark, data_dir).intraday_bars(), intervals)


def intraday_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill thinly traded days onto the full five-minute grid, for comparison by slot."""
    return intraday.forward_fill_grid(Inputs(spark, data_dir).intraday_bars())


def intraday_relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative volume at each bar relative to the average daily volume."""
    inputs = Inputs(spark, data_dir)
    day_keys = (
        fetches.with_local_time(inputs.raw("intraday_bars")).select(*DAY_KEY).distinct()
    )
    return intraday.running_relative_volume(
        inputs.intraday_bars(), day_keys, inputs.daily_bars()
    )
