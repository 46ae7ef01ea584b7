"""Order MinHash fingerprints, implemented using only built-in Spark functions.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer is tagged
with its occurrence number, so repeats are distinct. For each signature slot, the smallest few
k-mers under a random permutation are sorted by text position and hashed together. Two texts match
in a slot only if they contain those k-mers in the same order.

The tagged k-mers are placed on a hash ring, and each slot ranks them by distance from its own point
on the ring. Each ranking is uniformly random, and all slots share a single sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_size,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from bellgap.llm.expressions import let, powers_of_two, to_valid_text

KMER_BYTES = 12
KMERS_PER_TUPLE = 2
NUM_SLOTS = 64

_HEX_DIGITS_PER_SLOT = 8

# Each k-mer is packed into a long: hash in the high 32 bits, text position in the low 32 bits.
_HALF_BITS = 32
_POSITION_MASK = (1 << _HALF_BITS) - 1
_HASH_MASK = ~_POSITION_MASK


def with_order_minhash(
    docs: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    *,
    kmer_bytes: int = KMER_BYTES,
    tuple_kmers: int = KMERS_PER_TUPLE,
    slots: int = NUM_SLOTS,
) -> DataFrame:
    """Add the Order MinHash signature of the full text, as eight hex digits per slot.

    A k-mer starts at every byte of the UTF-8 encoding. A text that is null, empty or shorter than
    `kmer_bytes` counts as one k-mer. Identical texts have identical signatures. K-mers with
    colliding hashes are ordered by text position. Runs in a single scan and is O(n log n) in the
    text length. All rows are preserved, including duplicates, and empty input produces empty
    output. Other columns pass through; an existing `output` column is overwritten.
    """
    # Use three projections so Spark can codegen the two sorts, which it cannot do inside a lambda.
    return (
        docs.withColumn(
            output, sort_array(_extract_kmers(to_valid_text(text), kmer_bytes))
        )
        .withColumn(output, sort_array(_rehash_repeated_kmers(col(output))))
        .withColumn(output, _compute_signature(col(output), tuple_kmers, slots))
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots (0 to 1), or null if either signature is null."""
    slots = [
        regexp_extract_all(side, lit("." * _HEX_DIGITS_PER_SLOT), 0)
        for side in (left, right)
    ]
    return let(
        zip_with(*slots, lambda left_slot, right_slot: left_slot == right_slot),
        lambda matches: array_size(array_remove(matches, False)) / array_size(matches),
    )


def _extract_kmers(text: Column, kmer_bytes: int) -> Column:
    def hash_kmers(data: Column) -> Column:
        positions = sequence(lit(1), greatest(length(data) - kmer_bytes + 1, lit(1)))
        return transform(
            positions,
            lambda pos: _pack_hash_and_position(
                xxhash64(substring(data, pos, kmer_bytes)), pos
            ),
        )

    return let(text.cast("binary"), hash_kmers)


def _rehash_repeated_kmers(kmers: Column) -> Column:
    """Rehash repeats in a sorted k-mer array with their occurrence number to make them distinct."""

    def rehash_all(ring: Column) -> Column:
        def rehash_if_repeated(kmer: Column, index: Column) -> Column:
            kmer_hash = kmer.bitwiseAND(_HASH_MASK)
            occurrence = index - _lower_bound(ring, kmer_hash)
            rehashed = _pack_hash_and_position(
                xxhash64(kmer_hash, occurrence), kmer.bitwiseAND(_POSITION_MASK)
            )
            return when(get(ring["kmers"], index - 1) >= kmer_hash, rehashed).otherwise(
                kmer
            )

        return transform(ring["kmers"], rehash_if_repeated)

    return let(_build_search_index(kmers), rehash_all)


def _compute_signature(kmers: Column, tuple_kmers: int, slots: int) -> Column:
    slot_points = [
        ((slot << _HALF_BITS) // slots << _HALF_BITS) - (1 << 63)
        for slot in range(slots)
    ]

    def hash_slots(ring: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            indices = sequence(start, start + tuple_kmers - 1)
            min_kmers = transform(
                indices, lambda i: ring["kmers"][i % size(ring["kmers"])]
            )
            in_text_order = sort_array(transform(min_kmers, _swap_halves))
            kmer_hashes = transform(
                in_text_order, lambda kmer: shiftleft(kmer, _HALF_BITS)
            )
            return shiftrightunsigned(xxhash64(kmer_hashes), _HALF_BITS)

        starts = transform(lit(slot_points), lambda point: _lower_bound(ring, point))
        return transform(
            starts, lambda i: lpad(F.hex(hash_tuple(i)), _HEX_DIGITS_PER_SLOT, "0")
        )

    return lower(concat_ws("", let(_build_search_index(kmers), hash_slots)))


def _pack_hash_and_position(kmer_hash: Column, position: Column) -> Column:
    return kmer_hash.bitwiseAND(_HASH_MASK).bitwiseOR(position)


def _swap_halves(kmer: Column) -> Column:
    return shiftleft(kmer, _HALF_BITS).bitwiseOR(shiftrightunsigned(kmer, _HALF_BITS))


def _build_search_index(kmers: Column) -> Column:
    """Return a struct of the sorted k-mers and the step sizes for a binary search over them."""
    return struct(
        kmers.alias("kmers"), reverse(powers_of_two(size(kmers))).alias("steps")
    )


def _lower_bound(ring: Column, target: Column) -> Column:
    def advance(index: Column, step: Column) -> Column:
        return when(
            get(ring["kmers"], index + step - 1) < target, index + step
        ).otherwise(index)

    return aggregate(ring["steps"], lit(0), advance)
