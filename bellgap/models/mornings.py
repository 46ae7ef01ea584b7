"""Similarity search and clustering of gap-down mornings by recovery shape."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    get,
    lit,
    posexplode,
    transform,
    zip_with,
)

from bellgap.columns import DAY_KEY
from bellgap.operators.neighbours import nearest_earlier_days
from bellgap.operators.shapes import morning_shapes
from bellgap.plans.inputs import Inputs
from bellgap.settings import STANDARD_RULE, GapRule
from bellgap.sources.locations import job_folder, materialize
from bellgap.sources.parquet import write_table

_SHAPES_PER_TASK = 100_000

# Task completion order adds floating-point noise. Round centroids to keep them reproducible.
_CENTROID_DECIMALS = 9


def similar_gap_mornings(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    matches: int = 5,
) -> DataFrame:
    """For each gap-down morning, find the most similar earlier mornings across all tickers."""
    return nearest_earlier_days(
        _load_morning_shapes(Inputs(spark, data_dir, rule)), "shape", matches
    )


def morning_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    clusters: int = 4,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster gap-down mornings by shape, numbering clusters from weakest to strongest recovery."""
    shapes_df = materialize(_load_morning_shapes(Inputs(spark, data_dir, rule)))
    centroids = lit(fit_centroids(shapes_df, clusters)).cast("array<array<double>>")
    write_table(
        spark.range(1, numPartitions=1).select(
            posexplode(centroids).alias("cluster_no", "centre")
        ),
        job_folder(spark, output_dir, "morning_shape_clusters") / "centres",
    )
    distances = transform(
        centroids, lambda centroid: _squared_distance(col("shape"), centroid)
    )
    nearest_cluster = array_position(distances, array_min(distances)).cast("int") - 1
    clustered_df = shapes_df.withColumn("cluster_no", nearest_cluster)
    return clustered_df.withColumn("centre", get(centroids, "cluster_no"))


def fit_centroids(shapes_df: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means and return the centroids in ascending order of their last component.

    Returns fewer than `num_clusters` if there are too few distinct shapes. Seeded initialization
    depends on partitioning and row order, so the input is repartitioned and sorted by key to make
    the result independent of the file layout and the Spark cluster.
    """
    row_count = shapes_df.count()
    if row_count == 0:
        return []
    features_df = (
        shapes_df.repartition(-(-row_count // _SHAPES_PER_TASK), *DAY_KEY)
        .sortWithinPartitions(*DAY_KEY)
        .select(array_to_vector("shape").alias("features"))
    )
    # The block solver fails when there are fewer distinct shapes than clusters.
    model = KMeans(k=num_clusters, seed=0, tol=1e-3, solver="row").fit(features_df)
    centroids = {
        tuple(centroid.round(_CENTROID_DECIMALS).tolist())
        for centroid in model.clusterCenters()
    }
    return sorted(map(list, centroids), key=lambda centroid: centroid[::-1])


def _load_morning_shapes(inputs: Inputs) -> DataFrame:
    return morning_shapes(inputs.gap_days(), inputs.intraday_fetches())


def _squared_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
