"""Exact Jaccard similarity self-join that avoids comparing all pairs of sets.

The sets are drawn from a small universe (trading sessions), so every member is frequent and an
inverted index on members would produce quadratically many candidates. Sets are instead joined on
signatures, following Pagh, "Locality-sensitive hashing without false negatives" (SODA 2016):

Each member is hashed to r + 1 bits. Each non-zero mask of that length selects the members whose
hash shares an odd number of set bits with it, about half of them, and a signature is the hash of
that selection. The hashes of r members cannot span all r + 1 dimensions, so some mask selects
none of them. Two sets that differ in at most r members therefore always share a signature, while
for sets that differ in d members a signature collides with probability 2 ** -d.

Large sets may differ in more members than the mask width supports. Their members are then
hash-partitioned (the `hands` column holds the partition count), so that at least one partition
contains few enough differences.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    transform,
    xxhash64,
)

from bellgap.session import get_shuffle_partitions
from bellgap.sources.locations import materialize

# Maximum mask width. Each extra bit doubles the signature count and reduces false positives.
MASK_BITS = 8

# Sets that share a signature are paired in _TILE x _TILE tiles to distribute the work across tasks.
_TILE = 256


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, mask_bits: int = MASK_BITS
) -> DataFrame:
    """Return every pair `set_a < set_b` that meets the threshold, with `shared` and `similarity`.

    `sets` must have a unique `set_id` and a sorted array of distinct `members`; it is read twice.
    Candidates are verified in the join stage, so only true matches are shuffled again.
    """
    intersection_size = col("shared")
    union_size = F.size("members_a") + F.size("members_b") - intersection_size
    return (
        _candidate_pairs(_signatures(sets, threshold, mask_bits), sets, threshold)
        .withColumn("shared", F.size(array_intersect("members_a", "members_b")))
        .filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select(
            "set_a",
            "set_b",
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
        .distinct()
    )


def _signatures(sets: DataFrame, threshold: Fraction, mask_bits: int) -> DataFrame:
    """Generate the LSH signatures of each set.

    The smaller set in a pair determines the number of member partitions, so each set emits
    signatures for every partition count that a potential match could require.
    """
    size, num_parts = col("size"), col("hands")

    def max_differences(smaller_size: Column) -> Column:
        per_member = 1 / threshold - 1
        return floor(smaller_size * per_member.numerator / per_member.denominator)

    def count_parts(smaller_size: Column) -> Column:
        return floor(max_differences(smaller_size) / mask_bits) + 1

    min_match_size = ceil(size * threshold.numerator / threshold.denominator)
    bits = least(floor(max_differences(size) / num_parts) + 1, lit(mask_bits)).cast(
        "int"
    )
    member_hashes = transform("members", lambda member: xxhash64(member))
    hashes_by_part = transform(
        sequence(lit(0), num_parts - 1),
        lambda part: F.filter(
            "codes", lambda h: pmod(shiftright(h, 32), num_parts) == part
        ),
    )
    selected_hashes = F.filter(
        "hand_codes", lambda h: bit_count(h.bitwiseAND(col("mask"))).bitwiseAND(1) == 1
    )
    return (
        sets.repartition(get_shuffle_partitions(sets.sparkSession), "set_id")
        .select("set_id", F.size("members").alias("size"), member_hashes.alias("codes"))
        .withColumn(
            "hands", explode(sequence(count_parts(min_match_size), count_parts(size)))
        )
        .select(
            "set_id",
            size,
            num_parts,
            posexplode(hashes_by_part).alias("hand", "hand_codes"),
        )
        .withColumn(
            "mask", explode(sequence(lit(1), F.pow(lit(2), bits).cast("int") - 1))
        )
        .select(
            "set_id",
            xxhash64(num_parts, "hand", "mask", selected_hashes).alias("signature"),
        )
    )


def _candidate_pairs(
    signatures: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs that share a signature, with their members.

    Each set has many signatures, so no single signature accounts for a large share of the input.
    """
    signature_window = Window.partitionBy("signature")
    collisions = materialize(
        signatures.withColumn(
            "position", row_number().over(signature_window.orderBy("set_id")) - 1
        )
        .withColumn("last_position", F.max("position").over(signature_window))
        .filter(col("last_position") > 0)
        .join(sets.select("set_id", "members"), "set_id")
    )
    tile, last_tile = (
        floor(col(name) / _TILE) for name in ["position", "last_position"]
    )

    def build_join_side(suffix: str, tile_a: Column, tile_b: Column) -> DataFrame:
        return collisions.select(
            "signature",
            tile_a.alias("tile_a"),
            tile_b.alias("tile_b"),
            col("set_id").alias(f"set_{suffix}"),
            col("members").alias(f"members_{suffix}"),
        )

    left = build_join_side("a", tile, explode(sequence(tile, last_tile)))
    right = build_join_side("b", explode(sequence(lit(0), tile)), tile)
    sizes = F.size("members_a"), F.size("members_b")
    smaller_size = least(*sizes)
    larger_size = greatest(*sizes)
    return (
        left.join(right.hint("shuffle_hash"), ["signature", "tile_a", "tile_b"])
        .filter(col("set_a") < col("set_b"))
        .filter(
            smaller_size * threshold.denominator >= larger_size * threshold.numerator
        )
    )
