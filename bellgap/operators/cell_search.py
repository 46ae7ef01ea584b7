"""Executor-side nearest-neighbour search: a k-d tree of cells, and distances within a cell.

This module is pickled by value for the Python workers, so it imports nothing else from the package.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of distances in memory at once, and the tolerance for rounding in the rotation.
_BLOCK_SIZE = 1 << 17
_TOLERANCE = 1e-9


def to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    combined = (
        points.combine_chunks() if isinstance(points, pa.ChunkedArray) else points
    )
    return combined.flatten().to_numpy().reshape(len(points), -1)


def assign_child_cells(rows: pa.Table, children: np.ndarray) -> pa.Table:
    """Append each row's child cell ID to its `cell` path."""
    path = pc.binary_join_element_wise(
        rows["cell"], pa.array(children).cast(pa.string()), "/"
    )
    return rows.drop(["cell"]).append_column("cell", path)


@dataclass(frozen=True)
class CellTree:
    """A k-d tree over the principal axes, with `2 ** depth` cells of roughly equal point count.

    Nodes use heap indexing: 1 is the root, node n has children 2n and 2n + 1, and the leaves are
    the cells.
    """

    depth: int
    rotation: np.ndarray
    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> CellTree:
        """Fit a tree to a sample by splitting each node at the median of its highest-variance axis."""
        centred = sample - sample.mean(axis=0)
        rotation = np.linalg.eigh(centred.T @ centred)[1]
        axis = np.zeros(1 << depth, dtype=int)
        cut = np.zeros(1 << depth)
        points_by_node = {1: sample @ rotation}
        for node in range(1, 1 << depth):
            points = points_by_node.pop(node)
            if len(points):
                axis[node] = points.var(axis=0).argmax()
                cut[node] = np.median(np.unique(points[:, axis[node]]))
            above = points[:, axis[node]] > cut[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~above],
                points[above],
            )
        return cls(depth, rotation, axis, cut)

    @classmethod
    def from_row(cls, row: dict) -> CellTree:
        """Deserialize a tree from the output of `as_row`."""
        rotation = np.reshape(row["rotation"], (math.isqrt(len(row["rotation"])), -1))
        return cls(row["depth"], rotation, np.array(row["axis"]), np.array(row["cut"]))

    def as_row(self) -> dict:
        """Serialize the tree to scalars and flat arrays for storage as a table row."""
        return {**asdict(self), "rotation": self.rotation.ravel()}

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        rotated = points @ self.rotation
        rows = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int32)
        for _ in range(self.depth):
            node = 2 * node + (rotated[rows, self.axis[node]] > self.cut[node])
        return node

    def earliest_below(self, occupied_cells: list[list[int]]) -> np.ndarray:
        """Return the earliest day in each node's subtree, given (cell, earliest day) pairs."""
        cells, days = np.transpose(occupied_cells)
        earliest_days = np.full(2 << self.depth, np.inf)
        for level in range(self.depth + 1):
            np.minimum.at(earliest_days, cells >> level, days)
        return earliest_days

    def cells_near(
        self, queries: pa.Table, radius: np.ndarray, earliest_days: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query index, cell) pairs for cells within the radius that have an earlier day."""
        rotated = to_matrix(queries["point"]) @ self.rotation
        days = queries["day"].to_numpy()
        query_idx = np.arange(len(days))
        node = np.ones(len(days), dtype=np.int32)
        offsets = np.zeros_like(rotated)
        for _ in range(self.depth):
            split_offset = rotated[query_idx, self.axis[node]] - self.cut[node]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(query_idx)), self.axis[node]] = split_offset
            near_child = 2 * node + (split_offset > 0)
            query_idx = np.tile(query_idx, 2)
            node = np.concatenate([near_child, near_child ^ 1])
            offsets = np.concatenate([offsets, far_offsets])
            mask = np.linalg.norm(offsets, axis=1) <= radius[query_idx] + _TOLERANCE
            mask &= earliest_days[node] < days[query_idx]
            query_idx = query_idx[mask]
            node = node[mask]
            offsets = offsets[mask]
        return query_idx, node


def compute_search_radius(
    queries: pa.Table, cell_points: pa.Table, oldest_points: pa.Table, k: int
) -> np.ndarray:
    """Return a radius per query that is guaranteed to contain its k nearest earlier points.

    Any k earlier points give an upper bound, and those in the query's own cell usually give a
    tight one. The fallback is the globally oldest points, which include either k earlier points
    or every earlier point that exists.
    """
    radius = np.full(queries.num_rows, np.inf)
    if cell_points.num_rows >= k:
        for rows, distances in _distances_to_earlier(queries, cell_points):
            radius[rows] = np.partition(distances, k - 1, axis=1)[:, k - 1]
    unbounded = np.flatnonzero(np.isinf(radius))
    for rows, distances in _distances_to_earlier(
        queries.take(unbounded), oldest_points
    ):
        nearest = np.sort(distances, axis=1)[:, :k]
        radius[unbounded[rows]] = np.where(np.isfinite(nearest), nearest, 0).max(axis=1)
    return radius


def find_nearest_in_cell(queries: pa.Table, cell_points: pa.Table, k: int) -> pa.Table:
    """Return each query's k nearest earlier points in a cell within its radius, including ties."""
    radius = queries["radius"].to_numpy()
    kth = min(k, cell_points.num_rows) - 1
    matches = [(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))]
    for rows, distances in _distances_to_earlier(queries, cell_points):
        max_distance = np.minimum(
            np.partition(distances, kth, axis=1)[:, kth], radius[rows]
        )
        query_idx, match_idx = np.nonzero(distances <= max_distance[:, None])
        matches.append((rows[query_idx], match_idx, distances[query_idx, match_idx]))
    query_idx, match_idx, distance = map(np.concatenate, zip(*matches))
    return (
        queries.select(["point", "day"])
        .take(query_idx)
        .append_column("match_id", cell_points["id"].take(match_idx))
        .append_column("match_day", cell_points["day"].take(match_idx))
        .append_column("distance", pa.array(distance))
    )


def _distances_to_earlier(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of query row indices with their distances to `candidates`.

    The distance is infinite unless the candidate's day is earlier than the query's.
    """
    if not queries.num_rows or not candidates.num_rows:
        return
    points = to_matrix(queries["point"])
    days = queries["day"].to_numpy()
    coordinates = to_matrix(candidates["point"]).T.copy()
    candidate_days = candidates["day"].to_numpy()
    block_rows = max(1, _BLOCK_SIZE // candidates.num_rows)
    for start in range(0, len(points), block_rows):
        rows = np.arange(start, min(start + block_rows, len(points)))
        squared_distances = np.where(candidate_days < days[rows, None], 0.0, np.inf)
        for query_coords, candidate_coords in zip(points[rows].T, coordinates):
            squared_distances += np.square(query_coords[:, None] - candidate_coords)
        yield rows, np.sqrt(squared_distances)
