"""Company attributes derived from the provider's lookup responses."""

from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    length,
    lit,
    lower,
    max_by,
    min_by,
    nullif,
    row_number,
    struct,
    trim,
    when,
    zeroifnull,
)

from bellgap.columns import ATTRIBUTE_COLUMNS, DAY_KEY
from bellgap.functions.clock import time_to_timedelta, utc_to_local
from bellgap.functions.text import format_timestamp, parse_timestamp
from bellgap.operators.asof import asof_join
from bellgap.settings import SESSION_OPEN, UTC_OFFSET

UNKNOWN_SECTOR = "unknown"


def filter_successful_lookups(lookups: DataFrame) -> DataFrame:
    """Return the lookups with no fetch error."""
    return lookups.filter(col("fetch_error").isNull())


def get_latest_lookups(lookups: DataFrame) -> DataFrame:
    """Return each ticker's attributes and `fetch_error` from its latest lookup."""
    return lookups.groupBy("ticker").agg(
        *_latest_value_aggs([*ATTRIBUTE_COLUMNS, "fetch_error"], "fetched_at")
    )


def with_sector_and_size(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add the normalized `sector` and `cap_digits`, the number of digits in the market cap.

    Both come from the ticker's latest successful lookup.
    """
    sector = nullif(lower(trim("sector")), lit(""))
    cap_digits = when(col("market_cap") > 0, length(col("market_cap").cast("string")))
    attributes = get_latest_lookups(filter_successful_lookups(lookups)).select(
        "ticker", sector.alias("sector"), cap_digits.alias("cap_digits")
    )
    return rows.join(attributes, "ticker", "left").fillna(
        {"sector": UNKNOWN_SECTOR, "cap_digits": 0}
    )


def with_attributes_asof(
    days: DataFrame, lookups: DataFrame, at: time = SESSION_OPEN
) -> DataFrame:
    """Add attributes from the latest successful lookup strictly before local time `at` each day.

    Only the latest lookup between two daily cutoffs can match, so the others are dropped before
    the join.
    """
    utc_cutoff = lit(time_to_timedelta(at) - UTC_OFFSET)
    history = (
        filter_successful_lookups(lookups)
        .withColumn("trade_date", (col("fetched_at") - utc_cutoff).cast("date"))
        .groupBy(*DAY_KEY)
        .agg(
            *_latest_value_aggs(ATTRIBUTE_COLUMNS, "fetched_at"),
            F.max("fetched_at").alias("attributes_at"),
        )
    )
    return asof_join(days, history)


def to_current_attributes(lookups: DataFrame) -> DataFrame:
    """Convert lookups to the input and output schema of `merge_attributes`."""
    return lookups.select(
        "ticker",
        *ATTRIBUTE_COLUMNS,
        when(col("fetch_error").isNull(), col("fetched_at")).alias("attributes_at"),
        col("fetched_at").alias("checked_at"),
        col("fetch_error").alias("last_error"),
    )


def merge_attributes(rows: DataFrame) -> DataFrame:
    """Merge attribute rows into one row per ticker.

    Attributes come from the latest successful lookup, and status from the latest lookup overall.
    """
    return rows.groupBy("ticker").agg(
        *_latest_value_aggs([*ATTRIBUTE_COLUMNS, "attributes_at"], "attributes_at"),
        *_latest_value_aggs(["checked_at", "last_error"], "checked_at"),
    )


def parse_local_quote_times(lookups: DataFrame) -> DataFrame:
    """Convert quote times to local time strings, setting `parse_status` instead of raising."""
    raw_time = col("quote_time_utc")
    status = (
        when(col("quote_time_local").isNotNull(), "ok")
        .when(raw_time.isNull() | (raw_time == ""), "missing")
        .otherwise("invalid")
    )
    return (
        lookups.select("ticker", "fetched_at", raw_time)
        .distinct()
        .withColumn(
            "quote_time_local",
            format_timestamp(utc_to_local(parse_timestamp(raw_time))),
        )
        .withColumn("parse_status", status)
    )


def build_attribute_history(lookups: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ticker's sector and name, with versions starting at 1.

    The number of lookups per ticker is unbounded, so the window is partitioned by ticker and day.
    Cross-day context comes from `_get_daily_version_context`, which has one row per ticker-day.
    """
    day_key = ["ticker", "day"]
    day_window = Window.partitionBy(*day_key).orderBy("fetched_at")
    flagged_lookups = (
        filter_successful_lookups(lookups)
        .select("ticker", "fetched_at", struct("sector", "short_name").alias("names"))
        .distinct()
        .withColumn("day", col("fetched_at").cast("date"))
        .withColumn("position", row_number().over(day_window))
        .withColumn("changed", col("names") != lag("names").over(day_window))
    )
    version_starts = (
        flagged_lookups.filter(col("changed") | (col("position") == 1))
        .join(_get_daily_version_context(flagged_lookups), day_key)
        .filter(coalesce("changed", "opens_version"))
    )
    position = col("lookups_before") + col("position")
    next_position = coalesce(lead(position).over(day_window), "next_position")
    return version_starts.select(
        "ticker",
        (col("versions_before") + row_number().over(day_window))
        .cast("int")
        .alias("version_no"),
        "names.*",
        col("fetched_at").alias("valid_from"),
        coalesce(lead("fetched_at").over(day_window), "next_start").alias("valid_to"),
        (next_position - position).alias("lookups"),
    )


def _get_daily_version_context(flagged_lookups: DataFrame) -> DataFrame:
    """Return each ticker-day's prior lookup and version counts and the next version start after it."""
    ticker_window = Window.partitionBy("ticker").orderBy("day")
    preceding_days = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    following_days = preceding_days.orderBy(desc("day"))
    opens_version = col("opens_version")
    version_start = when(opens_version, col("first_at")).otherwise(col("change_at"))
    position = col("lookups_before") + when(opens_version, 1).otherwise(
        col("change_position")
    )
    end_position = F.sum("lookups").over(Window.partitionBy("ticker")) + 1
    return (
        flagged_lookups.groupBy("ticker", "day")
        .agg(
            count("*").alias("lookups"),
            count_if("changed").alias("changes"),
            F.min("fetched_at").alias("first_at"),
            min_by("names", "fetched_at").alias("first_names"),
            max_by("names", "fetched_at").alias("last_names"),
            F.min(when(col("changed"), col("fetched_at"))).alias("change_at"),
            F.min(when(col("changed"), col("position"))).alias("change_position"),
        )
        .withColumns(
            {
                "opens_version": ~col("first_names").eqNullSafe(
                    lag("last_names").over(ticker_window)
                ),
                "lookups_before": zeroifnull(F.sum("lookups").over(preceding_days)),
            }
        )
        .select(
            "ticker",
            "day",
            "opens_version",
            "lookups_before",
            zeroifnull(
                F.sum(col("changes") + opens_version.cast("int")).over(preceding_days)
            ).alias("versions_before"),
            F.min(version_start).over(following_days).alias("next_start"),
            coalesce(F.min(position).over(following_days), end_position).alias(
                "next_position"
            ),
        )
    )


def _latest_value_aggs(columns: list[str], order_by: str) -> list[Column]:
    return [max_by(name, order_by).alias(name) for name in columns]
