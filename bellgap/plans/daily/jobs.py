"""Jobs that process the full daily history of every ticker, whether or not it is listed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from bellgap.columns import DAILY_METRIC_COLUMNS, DAY_KEY
from bellgap.operators import actions, gaps, indicators, outliers, splits
from bellgap.plans.inputs import Inputs
from bellgap.settings import STANDARD_RULE, GapRule


def gap_down_days(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Screen for days that opened within the gap band, by default 2 to 8 percent lower."""
    return (
        Inputs(spark, data_dir, rule).gap_days().select(*DAY_KEY, *DAILY_METRIC_COLUMNS)
    )


def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's volume with the ticker's 30-bar moving average, including that day."""
    bars = gaps.with_relative_volume(
        gaps.with_average_volume(Inputs(spark, data_dir).daily_bars())
    )
    return bars.select(*DAY_KEY, "volume", "avg_volume_30", "relative_volume")


def weekly_gap_metrics(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Build weekly bars with their opening gap and target, for analysis on a longer timeframe."""
    weekly_bars = gaps.weekly_bars(Inputs(spark, data_dir).daily_bars())
    return gaps.with_gap(weekly_bars, rule, order="week_start")


def gap_down_streaks(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Find streaks of two or more consecutive gap-down sessions for each ticker."""
    return gaps.find_gap_streaks(Inputs(spark, data_dir, rule).all_days(), rule)


def days_to_gap_close(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Count the sessions until each gap-down is fully closed, with no time limit."""
    return gaps.find_gap_close_dates(Inputs(spark, data_dir, rule).all_days(), rule)


def gap_day_restatements(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Find signals that were added, removed or changed by the provider's bar corrections."""
    return gaps.find_restated_signals(Inputs(spark, data_dir).raw("daily_bars"), rule)


def gap_outlier_clipping(
    spark: SparkSession, data_dir: str, *, deviations: float = 4.0
) -> DataFrame:
    """Find each ticker's outlier gaps, such as splits and bad prices, using sigma clipping.

    One extreme gap inflates the standard deviation and masks other outliers, so clipping is
    repeated on the remaining rows until no new outliers are found.
    """
    return outliers.find_gap_outliers(Inputs(spark, data_dir).all_days(), deviations)


def split_adjusted_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    tolerance: float = splits.SPLIT_TOLERANCE,
    ratios: Sequence[float] = splits.SPLIT_RATIOS,
) -> DataFrame:
    """Detect stock splits and adjust daily bars and gaps to each ticker's latest share basis.

    An unadjusted split hides that day's true gap and distorts every return measured across it.
    Splits are inferred from prices using the candidate `ratios` of new shares to old. Exchange
    notices take precedence if `data_dir` has them; prices alone cannot distinguish a small bonus
    issue from a gap.
    """
    inputs = Inputs(spark, data_dir)
    bars = splits.with_split_ratio(inputs.daily_bars(), tolerance, ratios)
    if inputs.has("corporate_actions"):
        bars = actions.with_notice_ratio(bars, inputs.raw("corporate_actions"))
        bars = bars.withColumn("split_ratio", coalesce("notice_ratio", "split_ratio"))
    return gaps.with_gap(splits.adjust_for_splits(bars), rule)


def split_notice_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = splits.SPLIT_TOLERANCE,
    ratios: Sequence[float] = splits.SPLIT_RATIOS,
) -> DataFrame:
    """Reconcile splits inferred from prices with those confirmed by the exchange."""
    inputs = Inputs(spark, data_dir)
    bars = splits.with_split_ratio(inputs.daily_bars(), tolerance, ratios)
    return actions.reconcile_splits(bars, inputs.raw("corporate_actions"))


def ex_dividend_gaps(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Find gap-down signals on ex-dividend dates and flag those caused by the dividend alone.

    A stock opens lower by its dividend without any selling pressure, so such a gap may not fill.
    """
    inputs = Inputs(spark, data_dir, rule)
    return actions.compute_dividend_adjusted_gaps(
        inputs.all_days(), inputs.raw("corporate_actions"), rule
    )


def gap_day_indicators(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Compare each gap with the average true range and relative strength known before the open."""
    return indicators.gap_indicators(Inputs(spark, data_dir, rule).all_days(), rule)
