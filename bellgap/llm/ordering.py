"""Order a DataFrame globally without shuffling it into a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id

from bellgap.session import get_shuffle_partitions
from bellgap.sources.locations import materialize


def assign_range_partitions(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Split rows into roughly equal range partitions and add the partition ID as `range_no`.

    Range boundaries are randomly sampled, so the result is materialized to keep them consistent
    for all consumers.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_cols
    )
    return materialize(partitioned.withColumn("range_no", spark_partition_id()))


def repartition_by_range_number(df: DataFrame) -> DataFrame:
    """Repartition by `range_no` so a window over it does not hash several ranges into one task."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "range_no")


def with_global_position(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add each row's zero-based `position` in the global sort order."""
    partitioned = assign_range_partitions(df, *sort_cols)
    offset = F.sum("count").over(Window.orderBy("range_no")) - col("count")
    offsets = (
        partitioned.groupBy("range_no")
        .count()
        .select("range_no", offset.alias("position"))
    )
    local_position = (
        row_number().over(Window.partitionBy("range_no").orderBy(*sort_cols)) - 1
    )
    return (
        repartition_by_range_number(partitioned.join(broadcast(offsets), "range_no"))
        .withColumn("position", col("position") + local_position)
        .drop("range_no")
    )
