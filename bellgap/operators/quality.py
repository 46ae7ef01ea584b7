"""Data quality checks for invalid or missing data that would distort the report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    lag,
    least,
    lit,
    row_number,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from bellgap.columns import DAY_KEY, PRICE_COLUMNS
from bellgap.functions.clock import (
    is_in_session,
    is_before_time,
    get_slot_start,
    count_slots_before,
)
from bellgap.functions.picks import first_value_by, last_value_by
from bellgap.functions.prices import is_gap_down
from bellgap.operators.gaps import ticker_window
from bellgap.operators.intraday import filter_grid_bars
from bellgap.settings import SESSION_CLOSE, STANDARD_RULE, GapRule


def with_rule_violations(bars: DataFrame) -> DataFrame:
    """Add `broken_rules`, the names of the validation rules a bar fails (empty if it is valid)."""
    high = col("high_price")
    low = col("low_price")
    volume = col("volume")
    open_close_columns = ["open_price", "close_price"]
    rules = {
        "missing_price": greatest(*(col(price).isNull() for price in PRICE_COLUMNS)),
        "nonpositive_price": least(*PRICE_COLUMNS) <= 0,
        "high_below_low": high < low,
        "outside_range": (greatest(*open_close_columns) > high)
        | (least(*open_close_columns) < low),
        "missing_volume": volume.isNull(),
        "negative_volume": volume < 0,
    }
    violations = array(
        *(when(violated, name).otherwise("") for name, violated in rules.items())
    )
    return bars.withColumn("broken_rules", array_remove(violations, ""))


def find_volume_problems(bars: DataFrame) -> DataFrame:
    """Return daily bars with undefined relative volume and the reason. Requires `avg_volume_30`."""
    avg_volume = col("avg_volume_30")
    problem = (
        when(avg_volume.isNull(), "null_average")
        .when(col("volume").isNull(), "null_volume")
        .when(avg_volume == 0, "zero_average")
    )
    return bars.select(*DAY_KEY, "volume", avg_volume, problem.alias("problem")).dropna(
        subset="problem"
    )


def find_stale_gaps(
    days: DataFrame, dates: DataFrame, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Return bars where the ticker's previous bar is older than the previous session.

    The `trade_date` values in `dates` define the trading calendar.
    """
    # With one row per session, the calendar is small enough to number in one partition and broadcast.
    calendar = (
        dates.select("trade_date")
        .distinct()
        .withColumn("session_no", row_number().over(Window.orderBy("trade_date")))
    )
    missed_sessions = col("session_no") - lag("session_no").over(ticker_window()) - 1
    return (
        days.join(broadcast(calendar), "trade_date")
        .select(
            *DAY_KEY,
            lag("trade_date").over(ticker_window()).alias("prev_date"),
            missed_sessions.alias("missed_sessions"),
            "gap_percent",
            coalesce(is_gap_down(col("gap_percent"), rule), lit(False)).alias(
                "is_gap_down"
            ),
        )
        .filter(col("missed_sessions") > 0)
    )


def morning_coverage(
    days: DataFrame, bars: DataFrame, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Count the morning slots that have a close for each ticker-day.

    Also reports the longest run of missing slots and the start time of the first missing slot.
    """
    num_slots = _count_morning_slots(rule)
    coverage = (
        filter_grid_bars(bars)
        .filter((col("slot") < num_slots) & col("close_price").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(sort_array(collect_list("slot")).alias("covered"))
    )
    # Add sentinels at both ends so every run of missing slots lies between two adjacent elements.
    covered_slots = coalesce("covered", array())
    missing_run_lengths = zip_with(
        array_prepend(covered_slots, -1),
        array_append(covered_slots, num_slots),
        lambda a, b: b - a - 1,
    )
    first_missing_slot = (
        array_position(transform("holes", lambda length: length > 0), True) - 1
    )
    first_missing_time = when(
        first_missing_slot >= 0, get_slot_start(col("trade_date"), first_missing_slot)
    )
    return (
        days.join(coverage, DAY_KEY, "left")
        .withColumn("holes", missing_run_lengths)
        .select(
            *DAY_KEY,
            size(covered_slots).alias("covered_slots"),
            array_max("holes").alias("longest_hole"),
            first_missing_time.alias("first_missing_time"),
        )
    )


def refetch_ranges(
    coverage: DataFrame, max_days_apart: int, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Group each ticker's incomplete mornings into ranges, merging dates within `max_days_apart`."""
    missing_slots = _count_morning_slots(rule) - col("covered_slots")
    days_since_previous = datediff(
        "trade_date", lag("trade_date").over(ticker_window())
    )
    return (
        coverage.filter(missing_slots > 0)
        .withColumn("starts_range", days_since_previous > max_days_apart)
        .withColumn("range_no", count_if("starts_range").over(ticker_window()))
        .groupBy("ticker", "range_no")
        .agg(
            F.min("trade_date").alias("start_date"),
            date_add(F.max("trade_date"), 1).alias("end_date"),
            count("*").alias("gap_days"),
            F.sum(missing_slots).alias("missing_slots"),
        )
        .drop("range_no")
    )


def reconcile_with_daily(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Aggregate each ticker-day's in-session bars and reconcile them against its daily bar."""
    intraday_aggs = {
        "bars_open": first_value_by("open_price", "bar_time"),
        "bars_close": last_value_by("close_price", "bar_time"),
        "bars_volume": F.sum("volume"),
    }
    daily_columns = {
        "daily_open": "open_price",
        "daily_close": "close_price",
        "daily_volume": "volume",
    }
    intraday_summary = (
        bars.filter(is_in_session(col("bar_time")))
        .groupBy(*DAY_KEY)
        .agg(*(expr.alias(name) for name, expr in intraday_aggs.items()))
    )
    daily_summary = daily.select(
        *DAY_KEY,
        *(col(source).alias(name) for name, source in daily_columns.items()),
        lit(True).alias("has_daily_bar"),
    )
    open_differs, close_differs, volume_differs = (
        col(a) != col(b) for a, b in zip(intraday_aggs, daily_columns)
    )
    status = (
        when(col("has_daily_bar").isNull(), "no_daily_bar")
        .when(
            open_differs.isNull() | close_differs.isNull() | volume_differs.isNull(),
            "incomplete",
        )
        .when(open_differs | close_differs, "price_differs")
        .when(volume_differs, "volume_differs")
        .otherwise("match")
    )
    return intraday_summary.join(daily_summary, DAY_KEY, "left").select(
        *DAY_KEY, *intraday_aggs, *daily_columns, status.alias("verdict")
    )


def stage_counts(
    days: DataFrame, bars: DataFrame, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Count each ticker's rows at every report stage. Expects unfiltered inputs with `raw_rows`."""
    daily_counts = days.select(
        *DAY_KEY, "raw_rows", is_gap_down(col("gap_percent"), rule).alias("is_gap_day")
    )
    intraday_counts = bars.groupBy(*DAY_KEY).agg(
        F.sum("raw_rows").alias("bar_rows"),
        count("*").alias("bars"),
        count_if(is_before_time(col("bar_time"), rule.cutoff)).alias("early_bars"),
    )
    gap_morning_bars = when(col("is_gap_day"), col("early_bars"))
    return (
        daily_counts.join(intraday_counts, DAY_KEY, "full")
        .groupBy("ticker")
        .agg(
            F.sum("raw_rows").alias("daily_rows"),
            count("raw_rows").alias("daily_bar_count"),
            F.sum("bar_rows").alias("intraday_rows"),
            F.sum("bars").alias("intraday_bar_count"),
            count_if("is_gap_day").alias("gap_days"),
            count_if(gap_morning_bars > 0).alias("observed_days"),
            F.sum(gap_morning_bars).alias("morning_bars"),
        )
        .fillna(0)
    )


def _count_morning_slots(rule: GapRule) -> int:
    return count_slots_before(min(rule.cutoff, SESSION_CLOSE))
