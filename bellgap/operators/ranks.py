"""Exact top-N selection, ranks and medians that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    col,
    count,
    count_if,
    floor,
    row_number,
    shiftright,
    signum,
    when,
)

# Buckets per unit of asinh(value). They are 1/128 of a percentage point wide near zero, where gaps
# are concentrated, and widen with magnitude. Fewer than 200,000 buckets cover the double range.
_BUCKET_DENSITY = 128


def top_n_per_group(
    df: DataFrame, group_key: str, order_by: Sequence[str], n: int, size_column: str
) -> DataFrame:
    """Return the first `n` rows of each group with their rank (`place`) and the full group size.

    Spark applies the per-group limit within each task before the shuffle. Counting over the same
    window would disable that optimization, so group sizes are aggregated separately.
    """
    rank = row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    group_sizes = df.groupBy(group_key).agg(count("*").alias(size_column))
    return (
        df.withColumn("place", rank)
        .filter(col("place") <= n)
        .join(group_sizes, group_key)
    )


def rank_values(
    df: DataFrame, group_keys: Sequence[str], value_column: str
) -> DataFrame:
    """Rank values within each group, returning one row per group and distinct non-null value.

    Each row has the value's frequency (`ties`), the number of rows with a smaller value (`below`)
    and the `group_size`.

    To avoid sorting a whole group in one partition, equal values are counted before the shuffle
    and assigned to narrow range buckets. A value's rank is its rank within its bucket plus the
    sizes of all lower buckets.
    """
    value_counts = (
        df.filter(col(value_column).isNotNull())
        .groupBy(*group_keys, value_column)
        .agg(count("*").alias("ties"))
        .withColumn("slice", _value_bucket(value_column))
    )
    group_window = Window.partitionBy(*group_keys)
    bucket_offsets = (
        value_counts.groupBy(*group_keys, "slice")
        .agg(F.sum("ties").alias("size"))
        .select(
            *group_keys,
            "slice",
            (F.sum("size").over(group_window.orderBy("slice")) - col("size")).alias(
                "offset"
            ),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    running_count = F.sum("ties").over(
        Window.partitionBy(*group_keys, "slice").orderBy(value_column)
    )
    rows_below = col("offset") + running_count - col("ties")
    return value_counts.join(bucket_offsets, [*group_keys, "slice"]).select(
        *group_keys, value_column, "ties", rows_below.alias("below"), "group_size"
    )


def median_by_date(df: DataFrame, value_column: str, **conditions: Column) -> DataFrame:
    """Return the `group_size`, exact `median` and row count per condition for each `trade_date`.

    Rows are counted per range bucket, and only the one or two buckets containing a date's median
    are sorted. The number of such buckets is bounded by the calendar. Null values are excluded.
    """
    bucketed = df.filter(col(value_column).isNotNull()).withColumn(
        "slice", _value_bucket(value_column)
    )
    date_window = Window.partitionBy("trade_date")
    size = col("size")
    offset = col("offset")
    median_buckets = (
        bucketed.groupBy("trade_date", "slice")
        .agg(
            count("*").alias("size"),
            *(count_if(conditions[name]).alias(name) for name in conditions),
        )
        .withColumns(
            {
                "offset": F.sum(size).over(date_window.orderBy("slice")) - size,
                "group_size": F.sum(size).over(date_window),
                **{name: F.sum(name).over(date_window) for name in conditions},
            }
        )
        .filter(col("group_size").between(2 * offset, 2 * (offset + size)))
    )
    running_count = F.sum("ties").over(date_window.orderBy(value_column)) + F.min(
        offset
    ).over(date_window)
    return (
        bucketed.select("trade_date", "slice", value_column)
        .join(broadcast(median_buckets), ["trade_date", "slice"])
        .groupBy(*median_buckets.columns, value_column)
        .agg(count("*").alias("ties"))
        .withColumn("below", running_count - col("ties"))
        .groupBy("trade_date", "group_size", *conditions)
        .agg(median_of_ranked(value_column).alias("median"))
    )


def median_of_ranked(value_column: str) -> Column:
    """Return an aggregate expression for a group's exact median, given `rank_values` output."""

    def value_at(index: Column) -> Column:
        contains_index = index.between(col("below"), col("below") + col("ties") - 1)
        return F.max(when(contains_index, col(value_column)))

    size = col("group_size")
    return (value_at(shiftright(size - 1, 1)) + value_at(shiftright(size, 1))) / 2


def _value_bucket(value_column: str) -> Column:
    return floor(signum(value_column) * asinh(F.abs(value_column)) * _BUCKET_DENSITY)
