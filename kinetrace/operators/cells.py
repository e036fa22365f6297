"""Cluster vectors into Voronoi cells to prune nearest-neighbour searches.

Centroids keep only as many features as fit in ``CENTRE_BYTES``, so any number of cells is allowed.
Dropping features can only shorten a distance, so a cell outside the search radius on the selected
features is also outside it on the full feature set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, transform

from kinetrace.functions.matrices import iter_slices, squared_distances, to_matrix
from kinetrace.functions.randomness import DEFAULT_SEED, uniform
from kinetrace.operators.blocks import Block, BlockDataset

GRID_BITS = 18
CENTRE_BYTES = 64 << 20
DISTANCES_AT_ONCE = 1 << 22
VARIANCE_SAMPLE_SIZE = 1024
NUM_PRINCIPAL_AXES = 32
FEATURES_PER_AXIS = 16


def sample_vectors(
    rows: DataFrame, size: int, count: int, purpose: str, seed: int = DEFAULT_SEED
) -> np.ndarray:
    """Return the feature matrix of a seeded random sample of ``count`` out of ``size`` rows."""
    random_df = rows.select("features", uniform(seed, purpose, "row_id").alias("draw"))
    # Pre-filter so that each partition does not send ``count`` candidates to the final sort.
    candidates_df = random_df.filter(col("draw") < (2 * count + 100) / size)
    return to_matrix(candidates_df.orderBy("draw").limit(count).toArrow()["features"])


def init_centroids(rows: DataFrame, size: int, width: int, count: int) -> Centroids:
    """Sample ``count`` centroids, keeping the highest-variance features within ``CENTRE_BYTES``."""
    columns = np.arange(width)
    max_features = max(1, CENTRE_BYTES // (8 * count))
    if max_features < width:
        variances = sample_vectors(rows, size, VARIANCE_SAMPLE_SIZE, "spreads").var(
            axis=0
        )
        columns = np.sort(np.argsort(-variances, kind="stable")[:max_features])
        selected = transform(
            lit(columns.tolist()), lambda column: get("features", column)
        )
        rows = rows.withColumn("features", selected)
    return Centroids.at(sample_vectors(rows, size, count, "centres"), columns)


@dataclass(frozen=True)
class Centroids:
    """Cell centroids quantized to a fine grid, over the features indexed by ``columns``.

    Rows are quantized to the same grid, which makes the matrix product exact. A row equidistant
    from two centroids is thus assigned to the same cell in every pass, regardless of batching.
    """

    points: np.ndarray
    columns: np.ndarray
    step: float

    @classmethod
    def at(cls, points: np.ndarray, columns: np.ndarray) -> Centroids:
        """Create centroids by quantizing ``points`` to the grid."""
        step = 2.0 ** (np.frexp(np.abs(points).max())[1] - GRID_BITS)
        return cls(np.rint(points / step) * step, columns, step)

    def squares(self, vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield row slices of ``vectors`` with their squared distances to all centroids."""
        quantized = np.rint(vectors.take(self.columns, axis=1) / self.step) * self.step
        for row_slice in iter_slices(
            len(quantized), max(1, DISTANCES_AT_ONCE // len(self.points))
        ):
            yield row_slice, squared_distances(quantized[row_slice], self.points)

    def closest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each row's nearest centroid."""
        return np.concatenate(
            [sq_dists.argmin(axis=1) for _, sq_dists in self.squares(vectors)]
        )

    def tour(self) -> np.ndarray:
        """Order all cells by a greedy nearest-neighbour traversal of their centroids."""
        sq_norms = np.vecdot(self.points, self.points)
        order = [0]
        for _ in range(len(self.points) - 1):
            unvisited = np.setdiff1d(
                np.arange(len(self.points)), order, assume_unique=True
            )
            relative_sq_dists = sq_norms - 2 * (self.points @ self.points[order[-1]])
            order.append(unvisited[relative_sq_dists[unvisited].argmin()])
        return np.array(order)

    def main_axes(self, width: int) -> np.ndarray:
        """Return the top principal axes as orthonormal columns; far fewer than ``width``."""
        num_axes = min(
            NUM_PRINCIPAL_AXES,
            len(self.columns) // FEATURES_PER_AXIS,
            len(self.points) - 1,
        )
        sample = self.points[:VARIANCE_SAMPLE_SIZE]
        components = np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False).Vh
        axes = np.zeros((width, num_axes))
        axes[self.columns] = components[:num_axes].T
        return axes

    def census(self, points: BlockDataset) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each cell's vector sum, point count and radius."""

        def compute_block_stats(block: Block):
            cells = self.closest(block["features"])
            features = block["features"].take(self.columns, 1)
            sums = np.zeros_like(self.points)
            radii = np.zeros(len(self.points))
            np.add.at(sums, cells, features)
            np.maximum.at(
                radii, cells, np.linalg.norm(features - self.points[cells], axis=1)
            )
            return sums, np.bincount(cells, minlength=len(self.points)), radii

        def merge_stats(left, right):
            return left[0] + right[0], left[1] + right[1], np.maximum(left[2], right[2])

        return points.total(compute_block_stats, self.points.nbytes, merge_stats)


@dataclass(frozen=True)
class Cells:
    """Centroids with each cell's point count and radius (the distance to its farthest point)."""

    centres: Centroids
    sizes: np.ndarray
    radii: np.ndarray

    @classmethod
    def around(
        cls,
        points: BlockDataset,
        centroids: Centroids,
        iterations: int = 2,
        guides: BlockDataset | None = None,
    ) -> Cells:
        """Run k-means, on ``guides`` if given, then compute cell statistics over all ``points``."""
        for _ in range(iterations):
            sums, sizes, _ = centroids.census(guides or points)
            centroids = Centroids.at(
                sums[sizes > 0] / sizes[sizes > 0, None], centroids.columns
            )
        return cls(centroids, *centroids.census(points)[1:])

    @classmethod
    def single(cls, size: int) -> Cells:
        """Create a single cell, for datasets too small to benefit from clustering."""
        origin = Centroids.at(np.zeros((1, 1)), np.arange(1))
        return cls(origin, np.array([size]), np.array([np.inf]))

    def nearest(self, block: Block, num_probes: int = 1) -> np.ndarray:
        """Return a rows x cells mask of each row's ``num_probes`` nearest cells."""
        if num_probes == 1:
            return self.centres.closest(block["features"])[:, None] == np.arange(
                len(self.sizes)
            )
        mask = np.empty((len(block["features"]), len(self.sizes)), np.bool_)
        for row_slice, sq_dists in self.centres.squares(block["features"]):
            mask[row_slice] = (
                sq_dists
                <= np.partition(sq_dists, num_probes - 1)[:, num_probes - 1, None]
            )
        return mask

    def within_reach(self, block: Block, reach: np.ndarray) -> np.ndarray:
        """Return a rows x cells mask of cells that may hold a point within each row's ``reach``.

        Pruning uses two lower bounds on distance: the cell's bounding sphere, and the hyperplane
        halfway between its centroid and the row's nearest centroid.
        """
        centroids = self.centres.points
        tolerance = 2 * self.centres.step * np.sqrt(centroids.shape[1])
        mask = np.empty((len(reach), len(centroids)), np.bool_)
        for row_slice, sq_dists in self.centres.squares(block["features"]):
            centroid_dists = np.sqrt(
                squared_distances(centroids[sq_dists.argmin(axis=1)], centroids)
            )
            plane_dists = (sq_dists - sq_dists.min(axis=1, keepdims=True)) / (
                2 * (centroid_dists + tolerance)
            )
            lower_bound = np.maximum(np.sqrt(sq_dists) - self.radii, plane_dists)
            mask[row_slice] = lower_bound <= reach[row_slice, None] + tolerance
        return mask

    def probes_for(
        self, recall: float, sample: np.ndarray, points: BlockDataset, k: int
    ) -> int:
        """Estimate the probes needed for ``recall`` from the exact neighbours of a ``sample``."""

        def merge_nearest(*candidates):
            sq_dists, cells = (np.hstack(parts) for parts in zip(*candidates))
            indices = sq_dists.argsort(kind="stable")[:, : k + 1]
            return np.take_along_axis(sq_dists, indices, 1), np.take_along_axis(
                cells, indices, 1
            )

        def search_block(block: Block):
            sq_dists = squared_distances(sample, block["features"])
            cells = self.centres.closest(block["features"])
            return merge_nearest((sq_dists, np.broadcast_to(cells, sq_dists.shape)))

        _, cells = points.total(search_block, combine=merge_nearest)
        # Skip the nearest point: it may be the query itself, which would overestimate recall.
        required_probes = [
            np.take_along_axis(sq_dists.argsort().argsort(), cells[row_slice, -k:], 1)
            + 1
            for row_slice, sq_dists in self.centres.squares(sample)
        ]
        return int(
            np.quantile(np.concatenate(required_probes), recall, method="higher")
        )
