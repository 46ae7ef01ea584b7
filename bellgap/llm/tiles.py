"""Pairwise comparison within arbitrarily large groups, using tiles of bounded size."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from bellgap.session import get_shuffle_partitions
from bellgap.sources.locations import materialize

# Number of salts used to avoid skew when joining a large group's rows to its block count.
_NUM_SALTS = 64

# Target number of tiles per task when splitting large groups, to balance the load.
_TILES_PER_TASK = 4


def replicate_into_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    block_rows: int,
    max_block_rows: Column | int,
) -> DataFrame:
    """Replicate rows so that every pair in a group shares a tile of one or two blocks.

    Adds the row's `block` and the tile's `low_block` and `high_block`. A group of up to
    `block_rows` rows forms a single tile. Larger groups are hash-partitioned into blocks of about
    that size, and each row is replicated once per block. To limit replication, the block size grows
    once there are enough tiles across all groups to keep the tasks busy. `max_block_rows` caps both
    sizes and may be an expression over the grouping columns.
    """
    group_size = col("count")
    max_block_size = lit(max_block_rows)
    large_groups = materialize(
        df.groupBy(*group_cols)
        .count()
        .filter(group_size > least(lit(block_rows), max_block_size))
        .withColumn("salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1))))
    )
    (num_pairs,) = (
        large_groups.filter(col("salt") == 0).agg(F.sum(group_size**2 / 2)).first()
    )
    target_tiles = _TILES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    block_size = least(
        lit(max(block_rows, math.sqrt((num_pairs or 0) / target_tiles))), max_block_size
    )
    block_counts = large_groups.select(
        *group_cols, "salt", ceil(group_size / block_size).alias("blocks")
    )
    num_blocks = coalesce("blocks", lit(1)).cast("int")
    return (
        df.withColumn("salt", pmod(F.hash(member_col), lit(_NUM_SALTS)))
        .join(block_counts, [*group_cols, "salt"], "left")
        .withColumn("block", pmod(F.hash(member_col), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .select(
            *df.columns,
            "block",
            least("block", "partner").alias("low_block"),
            greatest("block", "partner").alias("high_block"),
        )
    )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the (`left`, `right`) edges into the union-find array `roots`, in place.

    `roots` maps each index to the smallest index in its component. Tiles emit these roots instead
    of all their edges, which gives the same connectivity with fewer rows.
    """
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
