"""Joins and window operations that stay parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from bellgap.session import get_shuffle_partitions

# A lookup row is replicated at most once per this many fact rows.
ROWS_PER_SALT = 100


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    *,
    distinct: bool = False,
) -> DataFrame:
    """Perform an inner or left join on `keys`, salting hot keys to distribute them across tasks.

    With `distinct`, the result is deduplicated. Duplicates share keys and salt, so the join already
    co-locates them and no extra shuffle is needed. To leave memory for deduplication, a shuffle
    hash join is used instead of a sort-merge join. Its build side, `lookup`, should be the smaller.
    """
    salted_facts, salted_lookup = with_salt(facts, lookup, keys, salt_by)
    join_keys = [*keys, "salt"]
    if distinct:
        return (
            salted_facts.join(salted_lookup.hint("shuffle_hash"), join_keys, how)
            .distinct()
            .drop("salt")
        )
    return salted_facts.join(salted_lookup, join_keys, how).drop("salt")


def with_salt(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add a `salt` join key to both sides, after counting key frequencies in `facts`.

    Only hot keys get multiple salts, and only their lookup rows are replicated. Hot keys are capped
    at four per shuffle partition, which bounds the broadcast; no other key can fill a quarter of an
    average partition. The salt is a hash of the `salt_by` column, so task retries are deterministic.
    """
    salting_limit = 4 * get_shuffle_partitions(facts.sparkSession)
    # Unlike the keys themselves, their hash has a fixed size and is never null.
    key_hash = xxhash64(*keys).alias("key_hash")
    row_count = col("count")
    hot_keys = (
        facts.groupBy(key_hash)
        .count()
        .filter(row_count > ROWS_PER_SALT)
        .orderBy(row_count.desc(), "key_hash")
        .limit(salting_limit)
        .select(
            "key_hash",
            least(ceil(row_count / ROWS_PER_SALT), lit(salting_limit)).alias("salts"),
        )
    )
    num_salts = coalesce("salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.select("*", key_hash).join(broadcast(hot_keys), "key_hash", "left")
        return joined.withColumn("salt", salt).drop("key_hash", "salts")

    return (
        add_salt(facts, pmod(xxhash64(salt_by), num_salts)),
        add_salt(lookup, explode(sequence(lit(0), num_salts - 1))),
    )


def compare_with_previous(
    df: DataFrame, key: str, order_by: Sequence[str], bucket: Column, keep: Column
) -> DataFrame:
    """Filter rows by `keep`, which may reference the key's preceding row as `previous`.

    Partitioning by key alone would send a hot key to a single task. The lag is instead computed
    within each `bucket`, a short contiguous range of the sort order. A second window over each
    bucket's first and last rows fills in the lag across boundaries. Exact duplicates are adjacent.
    """
    row = struct(*(name for name in df.columns if name != key))
    bucket_window = Window.partitionBy(key, "stretch").orderBy(*order_by)
    lagged = (
        df.withColumn("stretch", bucket)
        .withColumn("previous", lag(row).over(bucket_window))
        .withColumn("is_last", lead(lit(False), default=True).over(bucket_window))
    )
    is_boundary = col("previous").isNull() | col("is_last")
    # A bucket's matching interior rows pass through in their own partition of this window.
    boundary_window = Window.partitionBy(
        key, when(~is_boundary, col("stretch"))
    ).orderBy("stretch", "is_last")
    return (
        lagged.filter(is_boundary | keep)
        .withColumn("previous", coalesce("previous", lag(row).over(boundary_window)))
        .filter(keep)
        .select(*df.columns, "previous")
    )
