"""Cross-sectional gap statistics. `days` holds all daily bars with their gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    date_format,
    inline,
    lit,
    percentile_approx,
    sqrt,
    trunc,
    try_divide,
    var_pop,
    when,
)

from bellgap.columns import DAY_KEY
from bellgap.functions.prices import is_gap_down, is_gap_up
from bellgap.operators.gaps import filter_gap_downs
from bellgap.operators.ranks import median_by_date, median_of_ranked, rank_values
from bellgap.settings import STANDARD_RULE, GapRule
from bellgap.sources.locations import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Differences between means below this are floating-point error caused by summation order.
_SUMMATION_TOLERANCE = 1e-12


def compute_market_breadth(days: DataFrame, rule: GapRule = STANDARD_RULE) -> DataFrame:
    """Return each date's median gap and counts of tickers gapping down, up or beyond the band."""
    gap = col("gap_percent")
    daily_stats = median_by_date(
        days,
        "gap_percent",
        gap_downs=is_gap_down(gap, rule),
        gap_ups=is_gap_up(gap, rule),
        beyond_band=F.abs(gap) > abs(rule.band_low),
    )
    return daily_stats.select(
        "trade_date",
        col("group_size").alias("tickers"),
        "gap_downs",
        "gap_ups",
        "beyond_band",
        (col("gap_downs") / col("group_size")).alias("down_share"),
        col("median").alias("median_gap_percent"),
    )


def rank_gaps_within_sector(
    days: DataFrame, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Return each gap-down day with its sector rank and the sector's median gap on that date."""
    group_key = ["sector", "trade_date"]
    gaps = materialize(days.select(*DAY_KEY, "sector", "gap_percent"))
    ranked = rank_values(gaps, group_key, "gap_percent")
    medians = ranked.groupBy(*group_key).agg(
        median_of_ranked("gap_percent").alias("sector_median_gap")
    )
    sector_ranks = filter_gap_downs(ranked, rule).join(medians, group_key)
    return (
        filter_gap_downs(gaps, rule)
        .join(sector_ranks, [*group_key, "gap_percent"])
        .select(
            *DAY_KEY,
            "sector",
            "gap_percent",
            col("group_size").alias("peers"),
            "sector_median_gap",
            (col("below") + 1).alias("sector_rank"),
        )
    )


def compute_market_betas(
    days: DataFrame, max_abs_gap: float = 8.0, min_sessions: int = 30
) -> DataFrame:
    """Fit a least-squares regression of each ticker's gap on the market's mean gap.

    Gaps beyond `max_abs_gap` in either direction are excluded as stock splits or bad prices.
    """
    gap = col("gap_percent")
    market_gap = col("market_gap")
    valid_gaps = days.filter(F.abs(gap) <= max_abs_gap).select(*DAY_KEY, gap)
    # Safe to broadcast: one row per session, regardless of the number of tickers.
    market_gaps = broadcast(
        valid_gaps.groupBy("trade_date").agg(avg(gap).alias("market_gap"))
    )

    has_market_variance = F.max(market_gap) - F.min(market_gap) > _SUMMATION_TOLERANCE
    covariance = when(has_market_variance, covar_pop(gap, market_gap))
    beta = try_divide(covariance, var_pop(market_gap))
    correlation = try_divide(covariance, sqrt(var_pop(market_gap) * var_pop(gap)))
    return (
        valid_gaps.join(market_gaps, "trade_date")
        .groupBy("ticker")
        .agg(
            count("*").alias("sessions"),
            beta.alias("beta"),
            (avg(gap) - beta * avg(market_gap)).alias("alpha"),
            when(F.max(gap) > F.min(gap), correlation).alias("correlation"),
        )
        .filter(col("sessions") >= min_sessions)
    )


def estimate_gap_quantiles(
    days: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate gap percentiles per month and overall (labelled `all`) using quantile sketches."""
    quantiles = [percentile / 100 for percentile in percentiles]
    month = col("month")
    label = coalesce(date_format(month, "yyyy-MM"), lit("all"))
    estimates = arrays_zip(lit(list(percentiles)).alias("pct"), "gap_estimate")
    return (
        days.filter(col("gap_percent").isNotNull())
        .withColumn("month", trunc("trade_date", "month"))
        .rollup(month)
        .agg(
            count("*").alias("gaps"),
            percentile_approx("gap_percent", quantiles, _QUANTILE_ACCURACY).alias(
                "gap_estimate"
            ),
        )
        .select(label.alias("period_label"), "gaps", inline(estimates))
        .select("period_label", "pct", "gaps", "gap_estimate")
    )
