"""Deduplicate downloaded bars, keeping the latest fetch of each.

These are plain aggregations, so duplicates and refetches are combined before the shuffle. Each
column is aggregated separately, which lets Spark prune unused columns. The values still come from
one row, because rows of the same bar with the same `fetched_at` are exact duplicates.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from bellgap.columns import BAR_KEY, DAY_KEY, PRICE_COLUMNS
from bellgap.functions.clock import utc_to_local
from bellgap.functions.prices import finite_or_null
from bellgap.operators.skew import salted_join
from bellgap.settings import UTC_OFFSET


def with_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return bars.withColumns(
        {price: finite_or_null(col(price)) for price in PRICE_COLUMNS}
    )


def with_local_time(fetches: DataFrame, offset: timedelta = UTC_OFFSET) -> DataFrame:
    """Replace `bar_time_utc` with the local `bar_time` and its `trade_date`."""
    bar_time = utc_to_local(col("bar_time_utc"), offset)
    local_columns = {"bar_time": bar_time, "trade_date": bar_time.cast("date")}
    return fetches.withColumns(local_columns).drop("bar_time_utc")


def get_latest_daily_bars(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch per ticker and date; `raw_rows` counts its input rows."""
    return with_finite_prices(fetches.groupBy(*DAY_KEY).agg(*_latest_fetch_aggs()))


def get_latest_intraday_bars(
    fetches: DataFrame, offset: timedelta = UTC_OFFSET
) -> DataFrame:
    """Return the latest fetch per ticker and local bar time; `raw_rows` counts its input rows."""
    bars = with_local_time(fetches, offset).groupBy(*BAR_KEY).agg(*_latest_fetch_aggs())
    return with_finite_prices(bars).withColumn(
        "trade_date", col("bar_time").cast("date")
    )


def localize_fetches(fetches: DataFrame) -> DataFrame:
    """Convert all five-minute fetches to local time, for jobs that deduplicate after a join."""
    return with_local_time(with_finite_prices(fetches))


def with_fetch_span(fetches: DataFrame) -> DataFrame:
    """Convert daily fetches to the input and output schema of `merge_daily_bars`."""
    span_columns = dict.fromkeys(
        ["first_fetched_at", "last_fetched_at"], col("fetched_at")
    )
    return with_finite_prices(fetches).withColumns(span_columns).drop("fetched_at")


def merge_daily_bars(bars: DataFrame) -> DataFrame:
    """Merge stored and new versions of daily bars. Row order and duplicates have no effect."""
    return bars.groupBy(*DAY_KEY).agg(
        *_latest_ohlcv_aggs("last_fetched_at"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def latest_day_downloads(fetches: DataFrame) -> DataFrame:
    """Return the deduplicated bars of each ticker-day's latest download. Expects local times."""
    join_key = [*DAY_KEY, "fetched_at"]
    latest_fetch_times = fetches.groupBy(*DAY_KEY).agg(
        F.max("fetched_at").alias("fetched_at")
    )
    bars = salted_join(fetches, latest_fetch_times, join_key, "bar_time", distinct=True)
    return bars.select(*fetches.columns)


def _latest_fetch_aggs() -> list[Column]:
    return [
        *_latest_ohlcv_aggs("fetched_at"),
        F.max("fetched_at").alias("fetched_at"),
        count("*").alias("raw_rows"),
    ]


def _latest_ohlcv_aggs(order_by: str) -> list[Column]:
    return [max_by(name, order_by).alias(name) for name in [*PRICE_COLUMNS, "volume"]]
