"""Parquet I/O. Each writer reads the table back and returns it, to avoid recomputation downstream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from bellgap.sources.locations import Location


def read_table(location: Location, schema: StructType) -> DataFrame:
    """Read a Parquet table, which may be empty, with its columns in `schema` order."""
    return (
        location.spark.read.schema(schema).parquet(location.uri).select(*schema.names)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, for a table with no files yet."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def write_table(
    df: DataFrame, location: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `location` with `df`."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(location.uri)
    return read_table(location, df.schema)


def write_by_date(
    df: DataFrame, location: Location, sort_columns: Sequence[str], *, spread: int = 1
) -> DataFrame:
    """Overwrite a table partitioned by `trade_date`, sorting each file by `sort_columns`."""
    return write_table(
        rebalance_for_write(df, "trade_date", sort_columns, spread),
        location,
        ["trade_date"],
    )


def rebalance_for_write(
    df: DataFrame, partition_column: str, sort_columns: Sequence[str], spread: int = 1
) -> DataFrame:
    """Rebalance and sort rows so that a partitioned write produces few files per partition.

    Unlike a repartition, a rebalance splits a skewed partition across several tasks. For tables
    with few partitions, `spread` salts the rows so that up to that many tasks can write a smaller
    partition as well.
    """
    return (
        df.withColumn("share", pmod(xxhash64(sort_columns[0]), lit(spread)))
        .hint("rebalance", partition_column, "share")
        .drop("share")
        .sortWithinPartitions(partition_column, *sort_columns)
    )
