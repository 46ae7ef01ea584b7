"""Cluster near-duplicate embeddings by exact cosine similarity, with PCA-based pruning per tile.

Unit vectors are projected onto the principal axes, the first few of which capture the most
variance. The dot product over those axes plus the product of the residual norms is an upper bound
on cosine similarity. Each tile evaluates more axes only for rows that can still reach the
threshold, and stops when none remain. The axes affect pruning speed but never the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    greatest,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from bellgap.llm.kernels import broadcast_model
from bellgap.llm.tiles import replicate_into_tiles, union_components
from bellgap.operators.components import connected_components
from bellgap.operators.skew import salted_join
from bellgap.session import get_shuffle_partitions
from bellgap.sources.locations import materialize

# The upper bound is checked every `AXES_PER_STEP` axes, up to `MAX_AXES`.
AXES_PER_STEP = 16
MAX_AXES = 64

# Fit PCA on at most this many leading dimensions to limit the size of the covariance matrix.
_MAX_COORDINATES = 1024

# Rows per operand of each matrix multiplication, sized to fit in the CPU cache.
_SUB_BLOCK_ROWS = 512

# Maximum vector elements per block. Bounds task memory regardless of embedding dimension.
_BLOCK_VALUES = 1 << 22

# Allows for rounding error in the single-precision upper bound. The final similarity check uses
# double precision.
_TOLERANCE = 2e-5


def cluster_embeddings(
    df: DataFrame, *, threshold: float = 0.98, block_rows: int = 1024
) -> DataFrame:
    """Cluster rows with the same `label` whose `embedding` cosine similarity is >= `threshold`.

    Returns each row's `vec_id`, `n_links` (its number of direct matches) and `component_id` (the
    minimum id in its connected component). Exact duplicates are compared only once. A label with
    more than `block_rows` distinct vectors is split across tasks; its cost is quadratic in the
    number of distinct vectors.

    A row has no matches if its label or id is null, or if its vector is null, empty or all zeros
    or has a null or non-finite element. Vectors of different dimensions never match. Duplicate
    rows count as additional copies and are preserved in the output. Other columns are ignored,
    and empty input gives empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be between -1 and 1")
    vector = col("embedding")
    is_valid = (
        col("label").isNotNull()
        & col("vec_id").isNotNull()
        & forall(vector, lambda value: F.abs(value) < float("inf"))
        & exists(vector, lambda value: value != 0)
    )
    # Join on two independent hashes to avoid shuffling the label and vector of every duplicate.
    hashes = (
        xxhash64(lit(seed), "label", vector).alias(f"half_{seed}") for seed in (0, 1)
    )
    hashed_df = df.select(
        "vec_id", "label", vector, when(is_valid, struct(*hashes)).alias("content")
    )
    distinct_df = materialize(
        hashed_df.filter(col("content").isNotNull())
        .groupBy("content", "label", vector)
        .agg(F.min("vec_id").cast("long").alias("node"), count("*").alias("copies"))
        .withColumn("length", size(vector))
    )
    matches_df = materialize(_find_similar_vectors(distinct_df, threshold, block_rows))
    edges_df = (
        matches_df.select("node", "root").filter(col("node") != col("root")).distinct()
    )
    link_counts_df = matches_df.groupBy("content").agg(F.sum("links").alias("links"))
    clusters_df = (
        distinct_df.join(link_counts_df, "content", "left")
        .join(connected_components(edges_df), "node", "left")
        .select(
            "content",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("component", "node").alias("component_id"),
        )
    )
    members_df = materialize(hashed_df.select("vec_id", "content"))
    return salted_join(members_df, clusters_df, ["content"], "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )


def compute_principal_axes(df: DataFrame) -> np.ndarray:
    """Return the top principal axes of the L2-normalized embeddings as orthonormal columns."""
    (max_length,) = df.agg(F.max(size("embedding"))).first()
    dim = min(max_length or 1, _MAX_COORDINATES)

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Accumulate the Gram matrix of the unit vectors' coordinates plus a column of ones."""
        sums = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                unit_vectors = _normalize_rows(
                    _to_scaled_matrix(batch["embedding"].filter(lengths == length))
                )[:, :dim]
                padded = np.pad(
                    unit_vectors, [(0, 0), (0, dim + 1 - unit_vectors.shape[1])]
                )
                padded[:, -1] = 1
                sums += padded.T @ padded
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "part": sums.ravel()[cells]})

    partial_sums_df = df.select("embedding").mapInArrow(
        compute_moments, "cell long, part double"
    )
    totals = partial_sums_df.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    sums = np.zeros((dim + 1, dim + 1))
    sums.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / max(
        sums[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :MAX_AXES].copy()


class SimilarityTile:
    """Vectors of equal dimension with precomputed projections for cosine similarity search."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray) -> None:
        self._vectors = vectors
        self._lengths = np.linalg.norm(vectors, axis=1)
        dim = min(vectors.shape[1], len(axes))
        # Each step stores the projections onto its axes, with the residual norm as the last column.
        self._steps = []
        residual_sq = np.ones(len(vectors))
        for step_axes in np.hsplit(
            axes[:dim], range(AXES_PER_STEP, axes.shape[1], AXES_PER_STEP)
        ):
            projected = vectors[:, :dim] @ step_axes / self._lengths[:, None]
            residual_sq = np.maximum(residual_sq - (projected**2).sum(axis=1), 0)
            self._steps.append(
                np.column_stack([projected, np.sqrt(residual_sq)]).astype(np.float32)
            )

    def contenders(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate row and column indices left after upper-bound pruning."""
        dot_products = None
        cutoff = threshold - _TOLERANCE
        for step in self._steps:
            bounds = step[rows] @ step[columns].T
            if dot_products is not None:
                bounds += dot_products
            row_mask = bounds.max(axis=1) >= cutoff
            rows, bounds = rows[row_mask], bounds[row_mask]
            column_mask = (bounds >= cutoff).any(axis=0)
            columns = columns[column_mask]
            if not len(rows):
                break
            dot_products = bounds[:, column_mask] - np.outer(
                step[rows, -1], step[columns, -1]
            )
        return rows, columns

    def links(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs (row < column) whose exact cosine similarity is >= `threshold`."""
        rows, columns = self.contenders(rows, columns, threshold)
        dot_products = self._vectors[rows] @ self._vectors[columns].T
        similarities = dot_products / np.outer(
            self._lengths[rows], self._lengths[columns]
        )
        left, right = np.nonzero(
            (similarities >= threshold) & (rows[:, None] < columns)
        )
        return rows[left], columns[right]


def _find_similar_vectors(
    df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return each tile's matched vectors with their tile-local `links` count and `root`."""
    spark = df.sparkSession
    axes_bc = broadcast_model(spark, compute_principal_axes(df))
    tile_key = ["label", "length", "low_block", "high_block"]
    output_schema = (
        df.select("content", "node").schema.add("root", "long").add("links", "long")
    )
    max_block_rows = ceil(_BLOCK_VALUES / greatest("length", lit(MAX_AXES)))
    return (
        replicate_into_tiles(
            df, ["label", "length"], "content", block_rows, max_block_rows
        )
        .repartition(get_shuffle_partitions(spark), *tile_key)
        .groupBy(tile_key)
        .applyInArrow(
            lambda table: _compare_tile(table, axes_bc.value, threshold), output_schema
        )
    )


def _compare_tile(table: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    table = table.sort_by([("block", "ascending"), ("node", "ascending")])
    blocks, nodes, copies = (
        table[name].to_numpy() for name in ["block", "node", "copies"]
    )
    low_chunks, high_chunks = (
        _split_block(blocks, table[side][0].as_py())
        for side in ["low_block", "high_block"]
    )
    tile = SimilarityTile(_to_scaled_matrix(table["embedding"].combine_chunks()), axes)
    roots = np.arange(len(table))
    link_counts = np.zeros(len(table), np.int64)
    for low, high in (
        (low, high) for low in low_chunks for high in high_chunks if low[0] < high[-1]
    ):
        left, right = tile.links(low, high, threshold)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_components(roots, left, right)
    min_ids = nodes.copy()
    np.minimum.at(min_ids, roots, nodes)
    result = {
        "content": table["content"],
        "node": nodes,
        "root": min_ids[roots],
        "links": link_counts,
    }
    return pa.table(result).filter(link_counts > 0)


def _split_block(blocks: np.ndarray, block: int) -> list[np.ndarray]:
    indices = np.flatnonzero(blocks == block)
    return [
        indices[start : start + _SUB_BLOCK_ROWS]
        for start in range(0, len(indices), _SUB_BLOCK_ROWS)
    ]


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
