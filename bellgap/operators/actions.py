"""Match the exchange's corporate action notices (dividends and splits) to daily bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    desc,
    max_by,
    product,
    row_number,
    struct,
    when,
)

from bellgap.columns import DAY_KEY
from bellgap.functions.prices import finite_or_null, percent_change
from bellgap.operators.gaps import filter_gap_downs, ticker_window
from bellgap.settings import STANDARD_RULE, GapRule

# Relative tolerance for comparing split ratios.
_RATIO_TOLERANCE = 1e-9


def get_confirmed_actions(notices_df: DataFrame, action_type: str) -> DataFrame:
    """Return actions whose latest notice matches `action_type`, is confirmed and has an ex-date."""
    value_cols = (name for name in notices_df.columns if name != "action_id")
    latest_df = notices_df.groupBy("action_id").agg(
        *(max_by(name, "announced_at").alias(name) for name in value_cols)
    )
    is_confirmed_match = (col("action_type") == action_type) & (
        col("status") == "confirmed"
    )
    return latest_df.filter(is_confirmed_match & col("ex_date").isNotNull())


def with_corporate_actions(
    days_df: DataFrame, actions_df: DataFrame, **aggs: Column
) -> DataFrame:
    """Add aggregates of the corporate actions that take effect on each trading day.

    An action is matched to its ticker's first day on or after its `ex_date`, however much later
    that is. Both inputs have one row per ticker and date, and are unioned into one timeline.
    """
    day_struct = struct(*(name for name in days_df.columns if name not in DAY_KEY))
    timeline_df = days_df.select(*DAY_KEY, day_struct.alias("day")).unionByName(
        actions_df.withColumnRenamed("ex_date", "trade_date"), allowMissingColumns=True
    )
    lookahead_window = Window.partitionBy("ticker").orderBy(desc("trade_date"))
    effective_date = F.min(when(col("day").isNotNull(), col("trade_date"))).over(
        lookahead_window
    )
    return (
        timeline_df.withColumn("trade_date", effective_date)
        .filter(col("trade_date").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(
            any_value("day", True).alias("day"),
            *(aggs[name].alias(name) for name in aggs),
        )
        .select(*DAY_KEY, "day.*", *aggs)
    )


def compute_dividend_adjusted_gaps(
    days_df: DataFrame, notices_df: DataFrame, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Return the ex-dividend gap-down days with their dividend-adjusted gaps."""
    payouts_df = (
        get_confirmed_actions(notices_df, "dividend")
        .filter(finite_or_null(col("cash_per_share")) > 0)
        .groupBy("ticker", "ex_date")
        .agg(count("*").alias("payouts"), F.sum("cash_per_share").alias("cash"))
    )
    daily_dividends_df = with_corporate_actions(
        days_df.select(*DAY_KEY, "gap_percent", "open_price", "pre_close_price"),
        payouts_df,
        dividends=F.sum("payouts"),
        dividend_per_share=F.sum("cash"),
    )
    adjusted_open = col("open_price") + col("dividend_per_share")
    net_gap = percent_change(adjusted_open, col("pre_close_price"))
    return filter_gap_downs(
        daily_dividends_df.filter(col("dividends") > 0), rule
    ).select(
        *DAY_KEY,
        "gap_percent",
        "dividends",
        "dividend_per_share",
        net_gap.alias("net_gap_percent"),
        (net_gap > rule.band_high).alias("dividend_only"),
    )


def with_notice_ratio(bars_df: DataFrame, notices_df: DataFrame) -> DataFrame:
    """Add `notice_ratio`: new shares per old share from the confirmed splits effective on a bar.

    It is null on a ticker's first bar, which has no earlier price to adjust.
    """
    splits_df = (
        get_confirmed_actions(notices_df, "split")
        .filter((col("shares_before") > 0) & (col("shares_after") > 0))
        .groupBy("ticker", "ex_date")
        .agg(product(col("shares_after") / col("shares_before")).alias("ratio"))
    )
    has_previous_bar = row_number().over(ticker_window()) > 1
    return with_corporate_actions(
        bars_df, splits_df, notice_ratio=product("ratio")
    ).withColumn("notice_ratio", when(has_previous_bar, col("notice_ratio")))


def reconcile_splits(bars_df: DataFrame, notices_df: DataFrame) -> DataFrame:
    """Compare the price-implied and announced split ratios on each day that has either."""
    price_ratio = col("split_ratio")
    notice_ratio = col("notice_ratio")
    match_status = (
        when(notice_ratio.isNull(), "no_notice")
        .when(price_ratio.isNull(), "not_in_prices")
        .when(F.abs(price_ratio / notice_ratio - 1) <= _RATIO_TOLERANCE, "agree")
        .otherwise("ratio_differs")
    )
    return (
        with_notice_ratio(bars_df.select(*DAY_KEY, price_ratio), notices_df)
        .filter(coalesce(price_ratio, notice_ratio).isNotNull())
        .select(
            *DAY_KEY,
            price_ratio.alias("price_ratio"),
            notice_ratio,
            match_status.alias("verdict"),
        )
    )
