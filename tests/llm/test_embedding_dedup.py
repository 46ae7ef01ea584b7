"""Tests for embedding clustering, checked against the full cosine similarity matrix."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct

from bellgap.llm import jobs
from bellgap.llm.embedding_dedup import (
    SimilarityTile,
    cluster_embeddings,
    compute_principal_axes,
)
from bellgap.llm.tiles import replicate_into_tiles
from tests.llm.corpora import reference_component_ids, with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("dimensions", [24, 100])
def test_tiled_clustering_matches_brute_force_on_skewed_labels(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(30, dimensions))[rng.geometric(0.25, 1500) % 30]
    vectors = (centroids + rng.normal(0, 0.16, centroids.shape)).astype(np.float32)
    vectors[rng.choice(1500, 200)] = vectors[0]
    labels = rng.choice(3, 1500, p=[0.8, 0.15, 0.05])
    normed = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (
        (normed @ normed.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(1500, dtype=bool)
    )
    components = reference_component_ids(range(1500), np.argwhere(adjacency).tolist())
    assert 100 < adjacency.any(axis=1).sum() < 1500

    df = spark.createDataFrame(
        zip(range(1500), vectors.tolist(), labels.tolist()), SCHEMA
    )
    actual = sorted(cluster_embeddings(df, block_rows=400).collect())
    assert actual == list(zip(range(1500), adjacency.sum(axis=1), components.values()))


def test_similarity_bound_prunes_unrelated_vectors_before_exact_check():
    vectors = np.random.default_rng(0).normal(size=(200, 64))
    vectors[150] = 3 * vectors[20]
    rows, columns = SimilarityTile(vectors, np.eye(64, 16)).contenders(
        *np.split(np.arange(200), 2), 0.98
    )
    assert (rows.tolist(), columns.tolist()) == ([20], [150])


@pytest.mark.parametrize("dimensions", [3, 64, 700])
def test_similarities_near_threshold_are_classified_correctly(dimensions):
    rng = np.random.default_rng(dimensions)
    planes = np.linalg.qr(rng.normal(size=(300, dimensions, 2))).Q
    cosines = 0.98 + np.tile([1e-12, -1e-12], 150)[:, None]
    rotated = cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1]
    axes = np.linalg.qr(rng.normal(size=(dimensions, dimensions))).Q[:, :64]
    tile = SimilarityTile(np.vstack([planes[..., 0], rotated]), axes)
    left, right = tile.links(*np.split(np.arange(600), 2), 0.98)
    assert left[right == left + 300].tolist() == list(range(0, 300, 2))


def count_blocks_by_label(spark, num_labels: int, max_block_rows) -> list[int]:
    """Return the number of blocks per label, given 2,000 rows for each label."""
    df = spark.range(2000 * num_labels).withColumn("label", col("id") % num_labels)
    tiles = replicate_into_tiles(df, ["label"], "id", 100, max_block_rows)
    block_counts = tiles.groupBy("label").agg(count_distinct("block"))
    return [num_blocks for _, num_blocks in sorted(block_counts.collect())]


def test_labels_are_split_only_as_needed_for_parallelism(spark):
    assert count_blocks_by_label(spark, 1, 10_000) == [8]
    assert count_blocks_by_label(spark, 16, 10_000) == [2] * 16


def test_max_block_size_is_applied_per_label(spark):
    assert count_blocks_by_label(spark, 2, 50 + 150 * col("label")) == [40, 10]


def test_first_principal_axis_has_highest_variance(spark):
    vectors = np.random.default_rng(0).normal([9, 0, 0], [0.1, 0.1, 2], (300, 3))
    axes = compute_principal_axes(
        spark.createDataFrame([(0, v, 0) for v in vectors.tolist()], SCHEMA)
    )
    assert np.abs(axes[:, 0]) == pytest.approx([0, 0, 1], abs=0.05)
    assert axes.T @ axes == pytest.approx(np.eye(3))


def test_invalid_or_incomparable_embeddings_have_no_duplicates(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 2.0], None), (13, [1.0, 2.0], None), (14, [1.0, 2.0], 2)]
    rows += [(15, [1.0, 2.0, 0.0], 1), (16, [1.0] * 3000, 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(20, [1e-30, 2e-30], 1), (21, [1e30, 2e30], 1), (21, [1e30, 2e30], 1)]
    rows += [(None, [1.0, 2.0], 1)]
    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = jobs.embedding_duplicates(spark, str(tmp_path)).orderBy("vec_id").collect()
    duplicates = [(20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False)]
    assert actual == [(None, 0, None, True), *singletons, *duplicates]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
