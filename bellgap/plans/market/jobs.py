"""Jobs that compare gaps across tickers or join them to point-in-time company attributes."""

from pyspark.sql import DataFrame, SparkSession

from bellgap.columns import DAY_KEY
from bellgap.operators import attributes, co_gaps, cross_section, ranks
from bellgap.plans.inputs import Inputs
from bellgap.settings import STANDARD_RULE, GapRule


def deepest_gaps_per_day(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    places: int = 10
) -> DataFrame:
    """Build a watchlist of the largest gap-downs within the band for each date."""
    output_columns = ["ticker", "gap_percent", "gap_target", "open_price"]
    days = Inputs(spark, data_dir, rule).gap_days()
    sort_columns = ["gap_percent", "ticker"]
    top_gaps = ranks.top_n_per_group(
        days, "trade_date", sort_columns, places, "candidates"
    )
    return top_gaps.select("trade_date", "place", *output_columns, "candidates")


def market_gap_breadth(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Compute market gap breadth per date, to distinguish sell-offs from isolated gaps."""
    return cross_section.compute_market_breadth(
        Inputs(spark, data_dir, rule).all_days(), rule
    )


def sector_relative_gaps(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Compare each gap-down with the opening gaps in its sector on the same date."""
    inputs = Inputs(spark, data_dir, rule)
    days = attributes.with_sector_and_size(inputs.all_days(), inputs.raw("ticker_info"))
    return cross_section.rank_gaps_within_sector(days, rule)


def gap_day_attributes_as_of(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Join each gap-down day to company attributes as of its open, avoiding look-ahead bias."""
    inputs = Inputs(spark, data_dir, rule)
    days = inputs.gap_days().select(*DAY_KEY, "gap_percent")
    return attributes.with_attributes_asof(days, inputs.raw("ticker_info"))


def gap_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the beta of each ticker's opening gaps against the market's."""
    return cross_section.compute_market_betas(Inputs(spark, data_dir).all_days())


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gap quantiles per month and overall, to help calibrate the gap band."""
    return cross_section.estimate_gap_quantiles(Inputs(spark, data_dir).all_days())


def co_gap_pairs(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Find all ticker pairs with highly similar gap-down dates, without a full cross join."""
    return co_gaps.find_similar_ticker_pairs(Inputs(spark, data_dir, rule).gap_days())


def co_gap_groups(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Cluster tickers that often gap down together, since trading them all concentrates risk."""
    return co_gaps.cluster_tickers(Inputs(spark, data_dir, rule).gap_days())
