"""Jobs that compute gap fill statistics.

Unlike the main report, these count every gap-down day that has a morning bar, and a day is a hit
if any such bar closes strictly above its target.
"""

from pyspark.sql import DataFrame, SparkSession

from bellgap.columns import DAY_KEY
from bellgap.operators import fill_rates
from bellgap.plans.inputs import Inputs
from bellgap.settings import STANDARD_RULE, GapRule
from bellgap.sources.locations import materialize


def fill_rate_by_ticker(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Compute how often and how quickly each ticker's gap-down days reach the target."""
    return fill_rates.fill_rates_by_ticker(Inputs(spark, data_dir, rule).scored_days())


def fill_rate_by_sector_and_cap(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Compute fill rates by sector and market cap order of magnitude, with subtotals."""
    inputs = Inputs(spark, data_dir, rule)
    return fill_rates.fill_rates_by_sector_and_cap(
        inputs.observed_days(), inputs.raw("ticker_info")
    )


def fill_rate_by_gap_and_volume(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Compute fill rates by gap size and daily relative volume."""
    return fill_rates.fill_rates_by_gap_and_volume(
        Inputs(spark, data_dir, rule).observed_days()
    )


def time_to_fill_curve(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Compute the cumulative fill rate at each time slot, by gap size."""
    return fill_rates.fill_curve(Inputs(spark, data_dir, rule).observed_days(), rule)


def fill_rate_bootstrap(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    resamples: int = 2000
) -> DataFrame:
    """Bootstrap a 95 percent confidence interval for the fill rate of each gap size.

    Gaps on the same date are correlated, so whole dates are resampled rather than ticker-days.
    """
    return fill_rates.bootstrap_intervals(
        Inputs(spark, data_dir, rule).observed_days(), resamples
    )


def ticker_track_record(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Add ticker and market hit rates to each gap-down day, using only earlier dates."""
    days = Inputs(spark, data_dir, rule).scored_days()
    return fill_rates.with_prior_hit_rates(
        materialize(days.select(*DAY_KEY, "observed", "was_hit"))
    )


def gap_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 48 combinations of gap band, target fraction and cutoff in one scan of the bars."""
    inputs = Inputs(spark, data_dir)
    return fill_rates.sweep_parameters(inputs.all_days(), inputs.intraday_fetches())
