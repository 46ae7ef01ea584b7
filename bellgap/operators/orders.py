"""Simulated order fills for each gap-down day, based on historical trades."""

from datetime import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    least,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from bellgap.columns import DAY_KEY
from bellgap.functions.clock import is_before_time
from bellgap.operators.skew import salted_join
from bellgap.operators.ticks import trade_sort_key, materialize_trades_for_days
from bellgap.settings import STANDARD_RULE, GapRule
from bellgap.sources.locations import materialize

ORDER_SHARES = 100
BUY_UNTIL = time(9, 30)


def order_fills(
    days: DataFrame,
    ticks: DataFrame,
    rule: GapRule = STANDARD_RULE,
    shares: int = ORDER_SHARES,
    buy_until: time = BUY_UNTIL,
) -> DataFrame:
    """Simulate buying up to `shares` from a day's first trades and selling at the target or cutoff.

    Selling starts at the first trade after the last buy fill that is above the target, or at or
    after the cutoff, and then continues at any price. Days with no buy fills are excluded.
    """
    trades = materialize_trades_for_days(days, ticks)
    trade_time = col("trade_time")
    entry_trades = trades.filter(is_before_time(trade_time, buy_until)).withColumn(
        "wanted", lit(shares)
    )
    buy_fills = materialize(_fill_orders(entry_trades, "buy", shares))

    is_exit_trigger = (col("price") > col("gap_target")) | ~is_before_time(
        trade_time, rule.cutoff
    )
    sell_orders = (
        salted_join(trades, buy_fills, DAY_KEY, "trade_id")
        .filter(is_exit_trigger & (trade_sort_key() > col("buy.last")))
        .groupBy(*DAY_KEY)
        .agg(
            F.min(trade_sort_key()).alias("start"),
            any_value("buy.shares").alias("wanted"),
        )
    )
    exit_trades = salted_join(trades, sell_orders, DAY_KEY, "trade_id").filter(
        trade_sort_key() >= col("start")
    )
    return buy_fills.join(
        _fill_orders(exit_trades, "sale", shares), DAY_KEY, "left"
    ).select(
        *DAY_KEY,
        col("buy.gap_target"),
        col("buy.shares").alias("bought_shares"),
        col("buy.price").alias("buy_price"),
        col("sale.start").alias("sell_start"),
        zeroifnull("sale.shares").alias("sold_shares"),
        col("sale.price").alias("sell_price"),
    )


def _fill_orders(trades: DataFrame, output_column: str, max_shares: int) -> DataFrame:
    """Fill each day's `wanted` quantity (at most `max_shares`) from its trades in time order.

    Every trade has at least one share, so only the first `max_shares` trades are needed. For
    orders of up to 1,000 shares, Spark applies this window group limit before the shuffle.
    """
    day_window = Window.partitionBy(*DAY_KEY).orderBy("trade_time", "trade_id")
    available_shares = least("quantity", "wanted")
    filled_shares = col("taken")
    prior_shares = F.sum(available_shares).over(day_window) - available_shares
    fill = struct(
        any_value("gap_target").alias("gap_target"),
        F.sum(filled_shares).alias("shares"),
        (F.sum(filled_shares * col("price")) / F.sum(filled_shares)).alias("price"),
        F.min("trade_time").alias("start"),
        F.max(trade_sort_key()).alias("last"),
    )
    return (
        trades.withColumn("place", row_number().over(day_window))
        .filter(col("place") <= max_shares)
        .withColumn("taken", least(available_shares, col("wanted") - prior_shares))
        .filter(filled_shares > 0)
        .groupBy(*DAY_KEY)
        .agg(fill.alias(output_column))
    )
