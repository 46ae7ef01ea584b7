"""Win/loss outcomes of gap days, and the morning bars that determine them.

All results for a day come from a single join, the only shuffle of the full set of bars.
`days` has one row per ticker-day with its `gap_target`. `bars` has one row per ticker and local
bar time, or one row per fetch if it has a `fetched_at` column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from bellgap.columns import ATTRIBUTE_COLUMNS, BAR_KEY, DAILY_METRIC_COLUMNS, DAY_KEY
from bellgap.functions.clock import is_before_time
from bellgap.functions.prices import (
    LOSE,
    MIXED,
    WIN,
    is_winning_bar,
    classify_day_outcome,
    is_gap_down,
    is_gap_up,
)
from bellgap.functions.text import format_timestamp
from bellgap.operators.gaps import ticker_window
from bellgap.settings import STANDARD_RULE, GapRule

# Aliases that keep intraday bar columns from colliding with daily columns after the join.
BAR_COLUMN_ALIASES = {
    "open_price": "bar_open",
    "high_price": "bar_high",
    "low_price": "bar_low",
    "close_price": "bar_close",
    "volume": "bar_volume",
}
REPORT_BAR_COLUMNS = ["bar_open", "bar_close", "bar_volume"]


def morning_bars(bars: DataFrame, rule: GapRule = STANDARD_RULE) -> DataFrame:
    """Return the bars strictly before the cutoff, including pre-market and off-grid bars."""
    return bars.filter(is_before_time(col("bar_time"), rule.cutoff))


def join_latest_bars(days: DataFrame, bars: DataFrame, how: str = "inner") -> DataFrame:
    """Join each ticker-day to its bars, keeping only the latest fetch of each bar.

    Fetches are deduplicated after the join to avoid extra work on bars from other days.
    """
    aliases = {
        **BAR_COLUMN_ALIASES,
        **dict(zip(ATTRIBUTE_COLUMNS, ATTRIBUTE_COLUMNS)),
        "fetched_at": "bar_fetched_at",
    }
    bar_columns = [
        col(name).alias(alias)
        for name, alias in aliases.items()
        if name in bars.columns
    ]
    joined = days.join(bars.select(*DAY_KEY, "bar_time", *bar_columns), DAY_KEY, how)
    if "fetched_at" not in bars.columns:
        return joined
    # Grouping by the join keys would prevent Spark from splitting a skewed ticker-day in the join.
    unmatched_date = when(col("bar_time").isNull(), col("trade_date"))
    fetched_at = coalesce("bar_fetched_at", unmatched_date)
    value_columns = (name for name in joined.columns if name not in BAR_KEY)
    return (
        joined.groupBy(*BAR_KEY, unmatched_date)
        .agg(*(max_by(name, fetched_at).alias(name) for name in value_columns))
        .select(*joined.columns)
    )


def summarize_bars(
    days: DataFrame,
    bars: DataFrame,
    how: str = "inner",
    usable: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add named aggregates over each day's bars. A left join keeps days without bars.

    `usable` filters bars after the join and deduplication. Filtering `bars` beforehand could
    select a superseded fetch.
    """
    joined = join_latest_bars(days, bars, how)
    day_values = (
        any_value(name).alias(name) for name in days.columns if name not in DAY_KEY
    )
    return (
        (joined if usable is None else joined.filter(usable))
        .groupBy(*DAY_KEY)
        .agg(*day_values, *(value.alias(name) for name, value in aggregates.items()))
    )


def is_hit() -> Column:
    """Check whether a joined bar closes strictly above its day's target, without rounding."""
    return col("bar_close") > col("gap_target")


def with_hits(
    days: DataFrame, morning_bars_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `observed` (the day has a morning bar), `was_hit` and `first_hit_time` to the days."""
    return summarize_bars(
        days,
        morning_bars_df,
        how,
        observed=count("bar_time") > 0,
        was_hit=count_if(is_hit()) > 0,
        first_hit_time=F.min(when(is_hit(), col("bar_time"))),
    )


def bar_outcomes(days: DataFrame, morning_bars_df: DataFrame) -> DataFrame:
    """Label each morning bar of the given days as `win` or `lose`."""
    outcome = when(_is_winning_bar(), WIN).otherwise(LOSE)
    return join_latest_bars(days, morning_bars_df).select(
        *BAR_KEY,
        "trade_date",
        "gap_percent",
        "gap_target",
        "bar_close",
        outcome.alias("outcome"),
    )


def day_outcomes(days: DataFrame, morning_bars_df: DataFrame) -> DataFrame:
    """Count winning and losing bars and classify the outcome of each day with a morning bar."""
    wins = col("win_bars")
    losses = col("lose_bars")
    return summarize_bars(days, morning_bars_df, **_bar_counts()).select(
        *DAY_KEY,
        wins,
        losses,
        ((wins > 0).cast("int") + (losses > 0).cast("int")).alias("distinct_outcomes"),
        classify_day_outcome(wins, losses).alias("final_outcome"),
    )


def report_rows(
    days: DataFrame, morning_bars_df: DataFrame, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Build the main report, with one bar for each mixed or losing day.

    A mixed day reports its earliest close above the target. A losing day reports its highest close
    below the target, with ties broken by earliest time. Days with only winning bars are excluded
    unless `rule.report_all_win` is set, and days with no qualifying bar are always excluded.
    `unreported_days` lists both.
    """
    close = col("bar_close")
    target = col("gap_target")
    bar = struct("bar_time", *REPORT_BAR_COLUMNS, *ATTRIBUTE_COLUMNS).alias("bar")
    summary = summarize_bars(
        days,
        morning_bars_df,
        **_bar_counts(),
        first_above=min_by(bar, when(close > target, col("bar_time"))),
        best_below=min_by(bar, when(close < target, struct(-close, "bar_time"))),
    )
    outcome, first_above, best_below = map(
        col, ["final_outcome", "first_above", "best_below"]
    )
    winning_outcomes = [MIXED, WIN] if rule.report_all_win else [MIXED]
    report_bar = when(outcome.isin(winning_outcomes), first_above).when(
        outcome == LOSE, best_below
    )
    return (
        summary.withColumn(
            "final_outcome", classify_day_outcome(col("win_bars"), col("lose_bars"))
        )
        .withColumn("bar", report_bar)
        .filter(col("bar").isNotNull())
        .select(
            *DAY_KEY,
            outcome,
            *DAILY_METRIC_COLUMNS,
            format_timestamp(col("bar.bar_time")).alias("bar_time_text"),
            *(
                f"bar.{name}"
                for name in [*REPORT_BAR_COLUMNS, *ATTRIBUTE_COLUMNS, "bar_time"]
            ),
        )
    )


def first_winning_bars(days: DataFrame, morning_bars_df: DataFrame) -> DataFrame:
    """Return the earliest winning bar of each day that has one."""
    bar = struct("bar_time", *REPORT_BAR_COLUMNS)
    return (
        summarize_bars(
            days,
            morning_bars_df,
            bar=min_by(bar, when(_is_winning_bar(), col("bar_time"))),
        )
        .filter(col("bar").isNotNull())
        .select(
            *DAY_KEY,
            "gap_percent",
            "gap_target",
            "pre_close_price",
            "open_price",
            "bar.*",
        )
    )


def two_sided_rows(
    days: DataFrame, morning_bars_df: DataFrame, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Return gap-down and gap-up days with their first hit, or else the bar nearest the target."""
    gap = col("gap_percent")
    close = col("bar_close")
    direction = when(is_gap_down(gap, rule), "down").when(is_gap_up(gap, rule), "up")
    gap_days = days.withColumn("direction", direction).filter(
        col("direction").isNotNull()
    )

    # Negate prices on gap-up days so that one comparison handles both directions.
    sign = when(col("direction") == "down", 1).otherwise(-1)
    hits_target = sign * close > sign * col("gap_target")
    sort_key = struct(~hits_target, when(~hits_target, -sign * close), "bar_time")
    return summarize_bars(
        gap_days,
        morning_bars_df,
        usable=close.isNotNull(),
        outcome=when(bool_or(hits_target), WIN).otherwise(LOSE),
        bar=min_by(struct("bar_time", "bar_close"), sort_key),
    ).select(*DAY_KEY, "direction", "gap_percent", "gap_target", "outcome", "bar.*")


def unreported_days(
    days: DataFrame, bars: DataFrame, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Return days excluded from the main report, with the reason. Expects all of a day's bars."""
    in_morning = is_before_time(col("bar_time"), rule.cutoff)
    summary = summarize_bars(
        days,
        bars,
        "left",
        day_bars=count("bar_time"),
        morning_bars=count_if(in_morning),
        win_bars=count_if(in_morning & _is_winning_bar()),
        above=count_if(in_morning & is_hit()),
        below=count_if(in_morning & (col("bar_close") < col("gap_target"))),
    )
    wins = col("win_bars")
    reason = (
        when(col("day_bars") == 0, "no_bars")
        .when(col("morning_bars") == 0, "no_morning_bars")
        .when((wins == col("morning_bars")) & lit(not rule.report_all_win), "all_win")
        .when((wins > 0) & (col("above") == 0), "rounded_win")
        .when((wins == 0) & (col("below") == 0), "no_close_below")
    )
    return summary.select(
        *DAY_KEY, "gap_target", "morning_bars", reason.alias("reason")
    ).filter(col("reason").isNotNull())


def find_affected_days(
    all_days: DataFrame, is_new: Column, new_morning_bars: DataFrame
) -> DataFrame:
    """Find days whose outcome may change because of new daily bars or new morning bars.

    A new daily bar also affects the ticker's next bar, because it supplies its previous close.
    """
    days_with_new_bars = new_morning_bars.groupBy(*DAY_KEY).agg(
        lit(True).alias("has_new_bars")
    )
    return (
        all_days.withColumn("has_new_gap", is_new | lag(is_new).over(ticker_window()))
        .join(days_with_new_bars, DAY_KEY, "left")
        .filter(col("has_new_gap") | col("has_new_bars"))
        .select(*all_days.columns)
    )


def diff_outcomes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two snapshots of day outcomes, returning the change kind and old and new values."""
    aliases = {
        "final_outcome": "outcome",
        "win_bars": "win_bars",
        "lose_bars": "lose_bars",
    }

    def pack_outcomes(snapshot: DataFrame, label: str) -> DataFrame:
        return snapshot.select(*DAY_KEY, struct(*aliases).alias(label))

    change_kind = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(col("old") == col("new"), "same")
        .otherwise("update")
    )
    value_columns = (
        col(label)[name].alias(f"{label}_{alias}")
        for label in ["old", "new"]
        for name, alias in aliases.items()
    )
    joined = pack_outcomes(old, "old").join(pack_outcomes(new, "new"), DAY_KEY, "full")
    return joined.select(*DAY_KEY, change_kind.alias("change_kind"), *value_columns)


def _is_winning_bar() -> Column:
    return is_winning_bar(col("bar_close"), col("gap_target"))


def _bar_counts() -> dict[str, Column]:
    return {
        "win_bars": count_if(_is_winning_bar()),
        "lose_bars": count_if(~_is_winning_bar()),
    }
