"""Gap fill rates and the time taken to reach the gap target.

`days` contains gap days with `observed`, `was_hit` and `first_hit_time`. `observed_days` is the
subset that has at least one morning bar.
"""

from collections.abc import Sequence
from datetime import time
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    grouping_id,
    inline,
    lit,
    median,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from bellgap.columns import DAY_KEY
from bellgap.functions.clock import (
    is_before_time,
    minutes_since_open,
    get_slot_index,
    count_slots_before,
)
from bellgap.functions.prices import gap_target
from bellgap.operators.attributes import with_sector_and_size
from bellgap.operators.gaps import ticker_window, with_relative_volume
from bellgap.operators.outcomes import summarize_bars
from bellgap.settings import STANDARD_RULE, GapRule

RATE_COLUMNS = ["observed_days", "hit_days", "hit_rate"]

# Default grid for the parameter sweep.
SWEEP_BANDS = ((-8, -2), (-4, -2), (-8, -4), (-20, -8))
SWEEP_TARGET_PERCENTS = (0, 20, 40, 60)
SWEEP_CUTOFFS = (time(10, 0), time(12, 30), time(15, 30))


def gap_bucket() -> Column:
    """Bucket a gap by rounding its percentage down to an integer."""
    return floor("gap_percent").cast("int").alias("gap_bucket")


def fill_rates_by_ticker(days: DataFrame) -> DataFrame:
    """Compute the gap-day count, hit rate and median time to hit for each ticker.

    The median's input is bounded: a ticker has at most one value per date.
    """
    observed_count = count_if("observed")
    hit_count = count_if("was_hit")
    return days.groupBy("ticker").agg(
        count("*").alias("gap_days"),
        avg("gap_percent").alias("mean_gap_percent"),
        *_rate_columns(observed_count, hit_count),
        median(minutes_since_open(col("first_hit_time"))).alias(
            "median_minutes_to_hit"
        ),
    )


def fill_rates_by_sector_and_cap(
    observed_days: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Compute hit rates by sector and market cap, with subtotals.

    Total rows use `*` for `sector` and -1 for `cap_digits`. Days are pre-aggregated by ticker to
    avoid a distinct count of tickers.
    """
    ticker_rates = observed_days.groupBy("ticker").agg(
        *_rate_columns(count("*"), count_if("was_hit"))
    )
    group_level = lit(["sector_cap", "sector", "cap", "all"])[grouping_id().cast("int")]
    return (
        with_sector_and_size(ticker_rates, lookups)
        .cube("sector", "cap_digits")
        .agg(
            group_level.alias("group_level"),
            count("*").alias("tickers"),
            *_rate_columns(F.sum("observed_days"), F.sum("hit_days")),
        )
        .fillna({"sector": "*", "cap_digits": -1})
        .select("group_level", "sector", "cap_digits", "tickers", *RATE_COLUMNS)
    )


def fill_rates_by_gap_and_volume(observed_days: DataFrame) -> DataFrame:
    """Compute hit rates by gap bucket and by daily volume relative to its trailing mean."""
    ratio = col("relative_volume")
    volume_class = (
        when(ratio < 1, "low").when(ratio < 2, "raised").when(ratio >= 2, "high")
    ).otherwise("unknown")
    return (
        with_relative_volume(observed_days)
        .groupBy(gap_bucket(), volume_class.alias("volume_class"))
        .agg(*_rate_columns(count("*"), count_if("was_hit")))
    )


def fill_curve(observed_days: DataFrame, rule: GapRule = STANDARD_RULE) -> DataFrame:
    """Compute the cumulative hit rate for each gap bucket and morning slot."""
    hit_slot = when(
        col("was_hit"), greatest(get_slot_index(col("first_hit_time")), lit(0))
    )
    slot_counts = observed_days.groupBy(
        gap_bucket(), hit_slot.alias("hit_slot")
    ).count()

    def count_days_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        slot_counts.withColumn(
            "slot_no", explode(lit(list(range(count_slots_before(rule.cutoff)))))
        )
        .groupBy("gap_bucket", "slot_no")
        .agg(
            F.sum("count").alias("observed_days"),
            count_days_where(col("hit_slot") == col("slot_no")).alias("first_hits"),
            count_days_where(col("hit_slot") <= col("slot_no")).alias("hits_so_far"),
        )
        .withColumn("share_so_far", col("hits_so_far") / col("observed_days"))
    )


def with_prior_hit_rates(days: DataFrame) -> DataFrame:
    """Return each gap day with ticker and market hit statistics from strictly earlier dates."""
    # Market totals have one row per session, small enough for a single partition and a broadcast.
    prior_market_window = Window.orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    market_rate = try_divide(
        F.sum("hit_days").over(prior_market_window),
        F.sum("observed_days").over(prior_market_window),
    )
    market_history = (
        days.groupBy("trade_date")
        .agg(*_rate_columns(count_if("observed"), count_if("was_hit")))
        .select("trade_date", market_rate.alias("market_hit_rate"))
    )
    prior_window = ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    prior_days, prior_hits = (
        count_if(flag).over(prior_window) for flag in ["observed", "was_hit"]
    )
    return days.join(broadcast(market_history), "trade_date").select(
        *DAY_KEY,
        prior_days.alias("prior_days"),
        prior_hits.alias("prior_hits"),
        try_divide(prior_hits, prior_days).alias("prior_hit_rate"),
        F.max(when(col("was_hit"), col("trade_date")))
        .over(prior_window)
        .alias("last_hit_date"),
        "market_hit_rate",
    )


def bootstrap_intervals(
    observed_days: DataFrame, resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each gap bucket's hit rate, resampling whole dates.

    Days are pre-aggregated to day and hit counts per bucket and session, so the resampling cost is
    independent of the number of tickers. Sampling is hash-based and therefore deterministic.
    """
    daily_counts = observed_days.groupBy(gap_bucket(), "trade_date").agg(
        count("*").alias("days"), count_if("was_hit").alias("hits")
    )
    buckets = daily_counts.groupBy("gap_bucket").agg(
        *_rate_columns(F.sum("days"), F.sum("hits")),
        sort_array(collect_list(struct("trade_date", "days", "hits"))).alias("dates"),
    )
    sample_hash = xxhash64(lit(seed), "gap_bucket", "resample", "draw")
    sampled_counts = get("dates", pmod(sample_hash, size("dates")).cast("int"))
    bucket_columns = ["gap_bucket", "observed_days", "hit_rate"]
    resampled_rates = (
        buckets.withColumn("resample", explode(sequence(lit(1), lit(resamples))))
        .withColumn("draw", explode(sequence(lit(1), size("dates"))))
        .groupBy(*bucket_columns, "resample")
        .agg((F.sum(sampled_counts.hits) / F.sum(sampled_counts.days)).alias("rate"))
    )
    return resampled_rates.groupBy(*bucket_columns).agg(
        expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY rate)").alias("rate_low"),
        expr("percentile_disc(0.975) WITHIN GROUP (ORDER BY rate)").alias("rate_high"),
    )


def sweep_parameters(
    all_days: DataFrame,
    bars: DataFrame,
    bands: Sequence[tuple[int, int]] = SWEEP_BANDS,
    target_percents: Sequence[int] = SWEEP_TARGET_PERCENTS,
    cutoffs: Sequence[time] = SWEEP_CUTOFFS,
) -> DataFrame:
    """Compute the hit rate for every combination of band, target and cutoff.

    Combinations with no matching days are included. Bars are joined once, and every target is
    evaluated against the day's highest close before each cutoff.
    """
    gap = col("gap_percent")
    in_sweep_range = gap.between(
        min(low for low, _ in bands), max(high for _, high in bands)
    )
    cutoff_conditions = [is_before_time(col("bar_time"), cutoff) for cutoff in cutoffs]
    days = summarize_bars(
        all_days.filter(in_sweep_range),
        bars.filter(is_before_time(col("bar_time"), max(cutoffs))),
        observed=array(*(bool_or(condition) for condition in cutoff_conditions)),
        best_close=array(
            *(
                F.max(when(condition, col("bar_close")))
                for condition in cutoff_conditions
            )
        ),
    )
    param_columns = ["band_low", "band_high", "target_percent", "cutoff_no"]
    combinations = [
        [*band, percent, cutoff_index]
        for band, percent, cutoff_index in product(
            bands, target_percents, range(len(cutoffs))
        )
    ]
    param_grid = inline(
        transform(
            lit(combinations),
            lambda values: struct(
                *(values[i].alias(name) for i, name in enumerate(param_columns))
            ),
        )
    )
    cutoff_index = col("cutoff_no")
    fraction = col("target_percent") / 100
    target = gap_target(col("open_price"), col("pre_close_price"), fraction)
    trials = (
        days.select("*", param_grid)
        .filter(
            gap.between(col("band_low"), col("band_high"))
            & col("observed")[cutoff_index]
        )
        .select(
            *param_columns,
            "ticker",
            (col("best_close")[cutoff_index] > target).alias("was_hit"),
        )
    )
    cutoff = lit([f"{cutoff:%H:%M}" for cutoff in cutoffs])[cutoff_index]
    return (
        trials.unionByName(
            days.sparkSession.range(1).select(param_grid), allowMissingColumns=True
        )
        .groupBy("band_low", "band_high", "target_percent", cutoff.alias("cutoff"))
        .agg(*_rate_columns(count("ticker"), count_if("was_hit")))
    )


def _rate_columns(observed_count: Column, hit_count: Column) -> list[Column]:
    values = [observed_count, hit_count, try_divide(hit_count, observed_count)]
    return [value.alias(name) for name, value in zip(RATE_COLUMNS, values)]
