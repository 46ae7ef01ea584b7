"""Exact k-nearest-neighbour search over points from earlier dates.

The space is partitioned into cells of a few hundred points. At each level, every oversized cell is
split by a small tree fitted on an executor. A query first derives a search radius from its own
cell, then searches all cells within that radius, so no true neighbour is missed.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    get,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    split,
    substring_index,
    unix_date,
    xxhash64,
)

from bellgap.columns import DAY_KEY
from bellgap.operators import cell_search
from bellgap.operators.cell_search import (
    CellTree,
    assign_child_cells,
    find_nearest_in_cell,
    compute_search_radius,
    to_matrix,
)
from bellgap.operators.skew import salted_join
from bellgap.sources.locations import materialize

cloudpickle.register_pickle_by_value(cell_search)

POINTS_PER_CELL = 512

# Bound per-task memory by limiting tree depth, sample size and query batch size.
_DEPTH_PER_LEVEL = 12
_SAMPLES_PER_CELL = 32
_VISITORS_PER_GROUP = 50_000

# Only this many of the oldest points (or k, if larger) are collected to the driver.
_OLDEST_POINTS = 256

_TREE_SCHEMA = "cell string, depth long, rotation array<double>, axis array<long>, cut array<double>"
_POINT_SCHEMA = "id string, point array<double>, day int, cell string"
_QUERY_SCHEMA = "point array<double>, day int, radius double, cell string"
_MATCH_SCHEMA = (
    "point array<double>, day int, match_id string, match_day int, distance double"
)


def nearest_earlier_days(
    days: DataFrame, vector_column: str, k: int, cell_points: int = POINTS_PER_CELL
) -> DataFrame:
    """Find each ticker-day's `k` nearest neighbours by `vector_column` on strictly earlier dates.

    Ties in distance are broken by date, then ticker.
    """
    points = materialize(
        days.select(
            col("ticker").alias("id"),
            unix_date("trade_date").alias("day"),
            col(vector_column).alias("point"),
        )
    )
    distance_window = Window.partitionBy("point", "day").orderBy(
        "distance", "match_day", "match_id"
    )
    matches = (
        _knn_search(points, k, cell_points)
        .withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= k)
    )
    return salted_join(points, matches, ["point", "day"], "id").select(
        col("id").alias(DAY_KEY[0]),
        date_from_unix_date("day").alias(DAY_KEY[1]),
        "place",
        col("match_id").alias("match_ticker"),
        date_from_unix_date("match_day").alias("match_date"),
        "distance",
    )


def _knn_search(points: DataFrame, k: int, cell_points: int) -> DataFrame:
    """Return a superset of the k nearest neighbours for each distinct point and day.

    Among identical points, only the k oldest can be a match, and those on the same day are
    duplicate queries. Dropping the rest prevents duplicates from creating an oversized cell.
    """
    age_rank = row_number().over(Window.partitionBy("point").orderBy("day", "id"))
    candidates = points.withColumn("n", age_rank).filter(col("n") <= k).drop("n")
    queries = points.select("point", "day").distinct()
    combined = candidates.unionByName(queries, allowMissingColumns=True)
    partitioned, levels = _partition_into_cells(
        materialize(combined.withColumn("cell", lit(""))), cell_points
    )
    candidates = partitioned.filter("id IS NOT NULL")
    queries = partitioned.filter("id IS NULL")
    oldest_points = (
        candidates.orderBy("day", xxhash64("id"))
        .limit(max(k, _OLDEST_POINTS))
        .toArrow()
    )

    def with_radius(query_batch: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        radius = pa.array(
            compute_search_radius(query_batch, cell_candidates, oldest_points, k)
        )
        return query_batch.select(["point", "day", "cell"]).append_column(
            "radius", radius
        )

    def route_to_children(query_batch: pa.Table, trees: pa.Table) -> pa.Table:
        (tree_row,) = trees.to_pylist()
        tree = CellTree.from_row(tree_row)
        earliest_days = tree.earliest_below(tree_row["occupied"])
        row_indices, child_ids = tree.cells_near(
            query_batch, query_batch["radius"].to_numpy(), earliest_days
        )
        return assign_child_cells(
            query_batch.select(["point", "day", "radius", "cell"]).take(row_indices),
            child_ids,
        )

    routed_queries = _cogroup_by_cell(
        queries, candidates, with_radius, _QUERY_SCHEMA
    ).withColumn("cell", lit(""))
    for level, trees in enumerate(levels, start=1):
        trees = trees.join(_occupied_children(candidates, level), "cell")
        routed_queries = _route_through_trees(
            materialize(routed_queries), trees, route_to_children, _QUERY_SCHEMA
        )
    return _cogroup_by_cell(
        materialize(routed_queries),
        candidates,
        lambda *tables: find_nearest_in_cell(*tables, k),
        _MATCH_SCHEMA,
    )


def _partition_into_cells(
    rows: DataFrame, cell_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Repeatedly split cells that contain more than `2 * cell_points` candidates.

    Returns the rows with their cell assignments, and the trees for each level. A cell is
    identified by its path, such as `/12/7`. The trees are fitted to samples and affect only how
    the work is distributed, not the search results.
    """

    def fit_tree(sample: pa.Table) -> pa.Table:
        depth = math.ceil(math.log2(sample["count"][0].as_py() / cell_points))
        tree = CellTree.fit(to_matrix(sample["point"]), min(depth, _DEPTH_PER_LEVEL))
        return pa.Table.from_pylist(
            [{"cell": sample["cell"][0].as_py(), **tree.as_row()}]
        )

    def assign_cells(points: pa.Table, trees: pa.Table) -> pa.Table:
        child_ids = CellTree.from_row(*trees.to_pylist()).cells_of(
            to_matrix(points["point"])
        )
        return assign_child_cells(
            points.select(["id", "point", "day", "cell"]), child_ids
        )

    levels = []
    cell_size = col("count")
    previous_stats = None
    while True:
        candidates = rows.filter("id IS NOT NULL")
        oversized = (
            candidates.groupBy("cell").count().filter(cell_size > 2 * cell_points)
        )
        oversized_stats = oversized.agg(count("*"), F.sum(cell_size)).first()
        # Also stop if there is no progress: points that differ only by rounding cannot be split.
        if not oversized_stats[0] or oversized_stats == previous_stats:
            return rows, levels
        child_count = least(ceil(cell_size / cell_points), lit(1 << _DEPTH_PER_LEVEL))
        is_sampled = (
            pmod(xxhash64("id", "day", "cell"), cell_size)
            < child_count * _SAMPLES_PER_CELL
        )
        sample = salted_join(candidates, oversized, ["cell"], "point").filter(
            is_sampled
        )
        levels.append(
            materialize(sample.groupBy("cell").applyInArrow(fit_tree, _TREE_SCHEMA))
        )
        rows = materialize(
            _route_through_trees(rows, levels[-1], assign_cells, _POINT_SCHEMA)
        )
        previous_stats = oversized_stats


def _occupied_children(candidates: DataFrame, level: int) -> DataFrame:
    """List the non-empty children of each cell split at `level`, each with its earliest day."""
    child = get(split("cell", "/"), level).cast("int").alias("child")
    return (
        candidates.groupBy(substring_index("cell", "/", level).alias("cell"), child)
        .agg(F.min("day").alias("day"))
        .dropna()
        .groupBy("cell")
        .agg(collect_list(array("child", "day")).alias("occupied"))
    )


def _route_through_trees(
    rows: DataFrame, trees: DataFrame, route_func: Callable, schema: str
) -> DataFrame:
    """Apply `route_func` to rows in cells that have a tree. Pass other rows through unchanged."""
    split_cells = trees.select("cell", lit(True).alias("is_split"))
    flagged = salted_join(rows, split_cells, ["cell"], "point", "left")
    routed = _cogroup_by_cell(flagged.filter("is_split"), trees, route_func, schema)
    return routed.unionByName(flagged.filter("is_split IS NULL").drop("is_split"))


def _cogroup_by_cell(
    left: DataFrame, right: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Cogroup by cell and apply `func`, salting `left` to bound group size.

    A cell's `right` rows are replicated to every salt bucket.
    """
    salt_count = ceil(count("*") / _VISITORS_PER_GROUP).alias("shares")
    cells = materialize(left.groupBy("cell").agg(salt_count))
    salted = salted_join(left, cells, ["cell"], "point").withColumn(
        "share", pmod(xxhash64("point", "day"), "shares")
    )
    all_salts = explode(sequence(lit(0), col("shares") - 1))
    replicated = right.join(cells, "cell").withColumn("share", all_salts)
    # Both sides share lineage, so re-alias one to avoid ambiguous column references.
    replicated = replicated.toDF(*replicated.columns)
    return (
        salted.groupBy("cell", "share")
        .cogroup(replicated.groupBy("cell", "share"))
        .applyInArrow(
            lambda left_group, right_group: func(left_group, right_group), schema
        )
    )
