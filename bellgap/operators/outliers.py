"""Iterative sigma clipping of each ticker's gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    exists,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from bellgap.columns import DAY_KEY

_OUTLIERS_SCHEMA = "array<struct<trade_date: date, gap_percent: double, round_no: int, z_score: double>>"


def find_gap_outliers(days: DataFrame, z_threshold: float = 4.0) -> DataFrame:
    """Return the outlier gaps removed by running sigma clipping to convergence.

    Each ticker's gaps, one per session, are collected and clipped in a single array. Extra
    iterations therefore add no shuffles, and each ticker converges independently.
    """
    gaps = sort_array(collect_list(struct("trade_date", "gap_percent")))
    initial_state = _clipping_state(
        col("gaps"), array().cast(_OUTLIERS_SCHEMA), lit(False)
    )

    def update_state(state: Column, round_no: Column) -> Column:
        return when(state.done, state).otherwise(
            _sigma_clip_step(state, round_no, z_threshold)
        )

    # Every iteration except the last removes a gap, so the gap count bounds the iteration count.
    outliers = aggregate(
        sequence(lit(1), size("gaps")), initial_state, update_state
    ).removed
    return (
        days.filter(col("gap_percent").isNotNull())
        .groupBy("ticker")
        .agg(gaps.alias("gaps"))
        .select("ticker", inline(outliers))
        .select(*DAY_KEY, "gap_percent", "round_no", "z_score")
    )


def _clipping_state(remaining: Column, removed: Column, done: Column) -> Column:
    return struct(remaining.alias("left"), removed.alias("removed"), done.alias("done"))


def _sigma_clip_step(state: Column, round_no: Column, z_threshold: float) -> Column:
    """Run one clipping iteration. Each sum feeds a finish function so it is evaluated only once."""
    values = state.left.gap_percent
    count = size(state.left)

    def clip_around_mean(mean: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            lambda acc, x: acc + (x - mean) * (x - mean),
            lambda sum_squares: remove_outliers(
                mean, sqrt(try_divide(sum_squares, count - 1))
            ),
        )

    def remove_outliers(mean: Column, stddev: Column) -> Column:
        def is_outlier(gap: Column) -> Column:
            return F.abs(gap.gap_percent - mean) > z_threshold * stddev

        def annotate_outlier(gap: Column) -> Column:
            z_score = try_divide(gap.gap_percent - mean, stddev)
            return gap.withField("round_no", round_no).withField("z_score", z_score)

        return _clipping_state(
            F.filter(state.left, lambda gap: ~is_outlier(gap)),
            concat(
                state.removed,
                transform(F.filter(state.left, is_outlier), annotate_outlier),
            ),
            ~exists(state.left, is_outlier),
        )

    clipped_state = aggregate(
        values,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: clip_around_mean(total / count),
    )
    done_state = state.withField("done", lit(True))
    return when(array_max(values) > array_min(values), clipped_state).otherwise(
        done_state
    )
