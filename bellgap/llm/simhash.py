"""Near-duplicate clustering with SimHash fingerprints and Golay-code blocking keys.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. Distinct fingerprints
that share a key are verified by Hamming distance and clustered into connected components. No
matching pair is missed, and clustering never shuffles the text.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode_outer,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from bellgap.llm.expressions import row_as_struct, to_valid_text
from bellgap.llm.golay import MAX_DISTANCE, GolayKeys
from bellgap.llm.kernels import apply_kernel, offsets
from bellgap.llm.tiles import replicate_into_tiles, union_components
from bellgap.operators.components import connected_components
from bellgap.operators.skew import salted_join
from bellgap.session import get_shuffle_partitions
from bellgap.sources.locations import materialize

SHINGLE_WORDS = 3
SHINGLE_SEED = 42
BLOCK_ROWS = 1024

# Limit the batch size so that the 16-bit counters cannot overflow.
_MAX_SHINGLES_PER_BATCH = 0xFFFF


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed 64-bit fingerprint of the bits set in over half of the XXH64 shingle hashes.

    Lowercasing and whitespace splitting are ASCII-only. Repeated shingles count every time. A text
    with fewer than `shingle_words` words forms a single shingle, and one with no words hashes to 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _MAX_SHINGLES_PER_BATCH), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def with_simhash(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, output: str = "fingerprint"
) -> DataFrame:
    """Add the `simhash` fingerprint of the full `text`."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return docs.withColumn(
        output,
        apply_kernel(compute_fingerprints, to_valid_text().cast("binary"), "long"),
    )


def cluster_by_simhash(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's minimum id).

    Fingerprints match if they differ in at most `max_distance` bits. Null and blank texts have
    fingerprint 0 and are clustered normally. Tied fingerprint bits are left unset, and long texts
    are not truncated. Duplicate rows are preserved and other columns are ignored. Empty input gives
    empty output.
    """
    fingerprints = with_simhash(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    return cluster_fingerprints(materialize(fingerprints), max_distance)


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of `doc_id` and `fingerprint`.

    A key with more than `block_rows` fingerprints is verified across several tasks. Ids are only
    used to label clusters: rows with null ids are clustered normally, and sharing an id does not
    connect two fingerprints. `component_id` is null if every id in the cluster is null.
    """
    clustered = materialize(
        _assign_clusters(fingerprints, "doc_id", max_distance, block_rows)
    )
    component_ids = clustered.groupBy("group").agg(F.min("least").alias("component_id"))
    assignments = salted_join(clustered, component_ids, ["group"], "fingerprint")
    return salted_join(
        fingerprints, assignments, ["fingerprint"], "doc_id", "left"
    ).select("doc_id", "fingerprint", "component_id")


def deduplicate_by_simhash(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `cluster_by_simhash` cluster: the one with the smallest `doc_id`.

    Null ids sort last and ties are broken by a row hash, so the result is deterministic and a text
    with no near-duplicate is kept even if its id is null or duplicated. All columns pass through,
    regardless of their names. Empty input gives empty output.
    """
    rank = struct(
        col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
        xxhash64(row_as_struct(docs).cast("string")).alias("row_hash"),
    ).alias("rank")
    fingerprints = with_simhash(docs.select(rank, "text"), shingle_words)
    clustered = _assign_clusters(fingerprints, "rank", max_distance, BLOCK_ROWS)
    min_ranks = materialize(
        clustered.groupBy("group").agg(F.min("least").alias("rank")).select("rank")
    )
    return (
        docs.select(rank, row_as_struct(docs))
        .dropDuplicates(["rank"])
        .join(min_ranks, "rank", "left_semi")
        .select("row.*")
    )


def _assign_clusters(
    fingerprints: DataFrame, member_col: str, max_distance: int, block_rows: int
) -> DataFrame:
    """Assign each distinct `fingerprint` to a cluster.

    `least` is the fingerprint's minimum `member_col` value, and `group` is the minimum fingerprint
    in its cluster.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(member_col).alias("least"))
    )
    edges = _build_edges(nodes.select("fingerprint"), max_distance, block_rows)
    components = connected_components(edges).toDF("fingerprint", "group")
    return nodes.join(components, "fingerprint", "left").withColumn(
        "group", coalesce("group", "fingerprint")
    )


def _build_edges(nodes: DataFrame, max_distance: int, block_rows: int) -> DataFrame:
    """Build a reduced edge list with the same connected components as the full match graph."""
    golay = GolayKeys()

    @arrow_udf("array<long>")
    def compute_keys(fingerprints: pa.Array) -> pa.Array:
        keys = golay.keys(fingerprints.to_numpy())
        return pa.ListArray.from_arrays(
            offsets((keys >= 0).sum(axis=1)), keys[keys >= 0]
        )

    # Repartition first: the input is only a few files, but the explode expands it about 50x.
    repartitioned = nodes.repartition(
        get_shuffle_partitions(nodes.sparkSession), "fingerprint"
    )
    keyed = repartitioned.withColumn("key", explode_outer(compute_keys("fingerprint")))
    return (
        replicate_into_tiles(keyed, ["key"], "fingerprint", block_rows, 16 * block_rows)
        .select(xxhash64("key", "low_block", "high_block").alias("tile"), "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_verify_batches, max_distance), "node long, root long")
        .distinct()
    )


def _verify_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify rows sorted by tile, buffering each batch's last tile since it may be incomplete."""
    pending = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _verify_candidate_pairs(*complete, max_distance)
    yield _verify_candidate_pairs(*pending, max_distance)


def _verify_candidate_pairs(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each tile and return (`node`, `root`) edges for the matches.

    Each iteration compares rows `step` positions apart, vectorized across all tiles.
    """
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    rows = np.arange(len(tiles))
    tile_ends = np.searchsorted(tiles, tiles, "right")
    for step in count(1):
        rows = rows[rows + step < tile_ends[rows]]
        if not len(rows):
            break
        diff_bits = (fingerprints[rows] ^ fingerprints[rows + step]).view(np.uint64)
        matched_rows = rows[np.bitwise_count(diff_bits) <= max_distance]
        union_components(
            roots, node_indices[matched_rows], node_indices[matched_rows + step]
        )
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
    )
