"""Define the ticker universe for the download jobs and report missing or failed downloads."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    bool_or,
    col,
    concat,
    count,
    explode,
    lit,
    when,
)

from bellgap.columns import ATTRIBUTE_COLUMNS, BAR_KEY, require_columns
from bellgap.functions.text import is_blank
from bellgap.operators.attributes import get_latest_lookups, filter_successful_lookups
from bellgap.settings import HISTORY_MONTHS, TICKER_SUFFIX


def listed_tickers(equities: DataFrame, suffix: str = TICKER_SUFFIX) -> DataFrame:
    """Return one ticker per non-blank symbol with its row count. Symbols are not normalized."""
    require_columns(equities, ["symbol"], "equity list")
    return (
        equities.filter(~is_blank(col("symbol")))
        .groupBy("symbol")
        .agg(count("*").alias("list_rows"))
        .select(concat("symbol", lit(suffix)).alias("ticker"), "symbol", "list_rows")
    )


def filter_listed(df: DataFrame, listed: DataFrame) -> DataFrame:
    """Keep rows for listed tickers. `listed` is unique by ticker, so the join cannot fan out."""
    return df.join(listed.select("ticker"), "ticker")


def is_recent(daily: DataFrame, months: int = HISTORY_MONTHS) -> Column:
    """Check if `trade_date` is at most `months` calendar months before the latest date in `daily`.

    The cutoff is collected eagerly because only a literal bound is pushed down to the file scan.
    """
    (cutoff_date,) = daily.agg(add_months(F.max("trade_date"), -months)).first()
    return col("trade_date") >= lit(cutoff_date)


def with_latest_lookup(listed: DataFrame, lookups: DataFrame) -> DataFrame:
    """Left join listed tickers to their latest lookup, as input for the five-minute job."""
    return listed.select("ticker").join(get_latest_lookups(lookups), "ticker", "left")


def bars_with_attributes(bars: DataFrame, ticker_lookups: DataFrame) -> DataFrame:
    """Inner join bars to their attributes in `ticker_lookups`, excluding failed lookups."""
    return bars.join(filter_successful_lookups(ticker_lookups), "ticker").select(
        *BAR_KEY,
        "open_price",
        "close_price",
        "volume",
        *ATTRIBUTE_COLUMNS,
        "trade_date"
    )


def tickers_without_bars(listed: DataFrame, bars: DataFrame) -> DataFrame:
    """Return listed tickers that have no row in `bars`, with the reason `no_bars`."""
    missing = listed.join(bars.select("ticker").distinct(), "ticker", "left_anti")
    return missing.select("ticker", lit("no_bars").alias("reason"))


def skipped_tickers(ticker_lookups: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the tickers skipped by the five-minute job, with one row per ticker and reason."""
    failed = ticker_lookups.filter(col("fetch_error").isNotNull()).select(
        "ticker",
        lit("lookup_failed").alias("reason"),
        col("fetch_error").alias("detail"),
    )
    return failed.unionByName(
        tickers_without_bars(ticker_lookups, bars), allowMissingColumns=True
    )


def find_download_problems(
    listed: DataFrame,
    daily: DataFrame,
    intraday: DataFrame,
    lookups: DataFrame,
    in_range: Column,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Return one row per ticker and problem. `in_range` selects the requested five-minute rows."""
    last_dates = daily.groupBy("ticker").agg(F.max("trade_date").alias("trade_date"))
    ticker_status = _outer_join_on_ticker(
        [
            listed.select("ticker", lit(True).alias("listed")),
            last_dates,
            intraday.groupBy("ticker").agg(bool_or(in_range).alias("has_intraday")),
            get_latest_lookups(lookups).select(
                "ticker", lit(True).alias("looked_up"), "fetch_error"
            ),
        ]
    )
    ticker_status = ticker_status.withColumn(
        "has_daily", is_recent(daily, months)
    ).fillna(False)
    is_listed = col("listed")
    checks = {
        "not_listed": ~is_listed,
        "no_daily_bars": is_listed & ~col("has_daily"),
        "no_intraday_bars": is_listed & ~col("has_intraday"),
        "no_lookup": is_listed & ~col("looked_up"),
        "lookup_failed": is_listed & col("fetch_error").isNotNull(),
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    detail = when(col("problem") == "lookup_failed", col("fetch_error"))
    return ticker_status.withColumn("problem", explode(problems)).select(
        "ticker", "problem", detail.alias("detail")
    )


def _outer_join_on_ticker(tables: Iterable[DataFrame]) -> DataFrame:
    """Full outer join the tables in a single shuffle. Each must be unique by ticker."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    aggs = (F.max(name).alias(name) for name in unioned.columns if name != "ticker")
    return unioned.groupBy("ticker").agg(*aggs)
