"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never increases, and a path of length n converges in about log(n) iterations. The joins are salted
to handle skew, because the centre of a large component ends up on all of its edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from bellgap.operators.skew import salted_join
from bellgap.sources.locations import materialize, release_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its component. `edges` must have no self-loops."""
    endpoints = edges.columns
    edges = materialize(
        edges.select(greatest(*endpoints).alias("high"), least(*endpoints).alias("low"))
    )
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            previous_edges = edges
            edges = materialize(step(edges))
            release_materialized(previous_edges)
    centres = edges.select("low", "low").toDF("node", "component").distinct()
    return edges.select("high", "low").toDF("node", "component").union(centres)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], "high", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    low, min_neighbour = col("low"), col("least")
    new_high = when(low == min_neighbour, col("high")).otherwise(low)
    return (
        salted_join(edges, _min_neighbours(edges), ["high"], "low")
        .select(new_high.alias("high"), min_neighbour.alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("all"), F.sum("is_high").alias("lesser")
    )
    return degrees.filter((col("lesser") > 0) & (col("all") > 1)).isEmpty()
