"""Find tickers that gap down on nearly the same dates.

Tickers with identical dates are deduplicated into one set, identified by its minimum ticker, so
duplicates add no cost to the similarity search.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from bellgap.operators.components import connected_components
from bellgap.operators.set_similarity import find_similar_sets
from bellgap.session import get_shuffle_partitions
from bellgap.sources.locations import materialize

# Thresholds for linking two tickers: gap days per ticker, and Jaccard similarity of their dates.
MIN_GAP_DAYS = 10
MIN_SIMILARITY = Fraction(7, 10)

# Approximate tickers per salt bucket, so that joining a large set to its links spreads over tasks.
_SLICE = 512


def find_similar_ticker_pairs(
    days: DataFrame,
    min_days: int = MIN_GAP_DAYS,
    min_similarity: Fraction = MIN_SIMILARITY,
) -> DataFrame:
    """Return every pair of linked tickers with its shared date count and Jaccard similarity."""
    date_sets, tickers = _build_gap_date_sets(days, min_days)
    self_pairs = date_sets.filter(col("tickers") > 1).select(
        col("set_id").alias("set_a"),
        col("set_id").alias("set_b"),
        size("members").alias("shared"),
        lit(1.0).alias("similarity"),
    )
    pairs = find_similar_sets(date_sets, min_similarity).unionByName(self_pairs)
    for side in "ab":
        pairs = _expand_pairs_to_tickers(pairs, side, date_sets, tickers)
    return pairs.filter((col("set_a") != col("set_b")) | (col("a") < col("b"))).select(
        least("a", "b").alias("ticker_a"),
        greatest("a", "b").alias("ticker_b"),
        col("shared").cast("bigint").alias("shared_days"),
        "similarity",
    )


def cluster_tickers(
    days: DataFrame,
    min_days: int = MIN_GAP_DAYS,
    min_similarity: Fraction = MIN_SIMILARITY,
) -> DataFrame:
    """Return every linked ticker with its link count and its connected component."""
    date_sets, tickers = _build_gap_date_sets(days, min_days)
    edges = materialize(
        find_similar_sets(date_sets, min_similarity).select("set_a", "set_b")
    )
    symmetric_edges = edges.union(edges.select("set_b", "set_a")).toDF(
        "set_id", "neighbour"
    )
    neighbour_counts = (
        symmetric_edges.join(
            date_sets.select("set_id", "tickers").toDF("neighbour", "tickers"),
            "neighbour",
        )
        .groupBy("set_id")
        .agg(F.sum("tickers").alias("neighbours"))
    )
    linked_sets = materialize(
        date_sets.join(neighbour_counts, "set_id", "left")
        .join(
            connected_components(edges).withColumnRenamed("node", "set_id"),
            "set_id",
            "left",
        )
        .select(
            "set_id",
            "tickers",
            coalesce("component", "set_id").alias("group_ticker"),
            (col("tickers") - 1 + zeroifnull("neighbours")).alias("links"),
        )
        .filter(col("links") > 0)
    )
    group_sizes = linked_sets.groupBy("group_ticker").agg(
        F.sum("tickers").alias("group_size")
    )
    return tickers.join(linked_sets.join(group_sizes, "group_ticker"), "set_id").select(
        "ticker", "group_ticker", "group_size", "links"
    )


def _build_gap_date_sets(days: DataFrame, min_days: int) -> tuple[DataFrame, DataFrame]:
    """Return the distinct gap date sets with their `tickers` counts, and a ticker-to-set mapping."""
    dates_by_ticker = materialize(
        days.groupBy("ticker")
        .agg(sort_array(collect_list("trade_date")).alias("members"))
        .filter(size("members") >= min_days)
    )
    date_sets = materialize(
        dates_by_ticker.groupBy("members").agg(
            F.min("ticker").alias("set_id"), count("*").alias("tickers")
        )
    )
    return date_sets, dates_by_ticker.join(date_sets, "members").select(
        "ticker", "set_id", "tickers"
    )


def _expand_pairs_to_tickers(
    pairs: DataFrame, side: str, date_sets: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Expand one side of each set pair to one row per ticker, in the column named by `side`."""
    join_key = f"set_{side}"
    set_id = col("set_id").alias(join_key)
    num_buckets = ceil(col("tickers") / _SLICE)
    salts = date_sets.select(
        set_id, explode(sequence(lit(0), num_buckets - 1)).alias("slice")
    )
    salted_tickers = tickers.select(
        set_id,
        pmod(xxhash64("ticker"), num_buckets).alias("slice"),
        col("ticker").alias(side),
    )
    salted_pairs = pairs.join(salts, join_key).repartition(
        get_shuffle_partitions(date_sets.sparkSession), join_key, "slice"
    )
    return salted_pairs.join(salted_tickers, [join_key, "slice"]).drop("slice")
