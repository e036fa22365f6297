"""Incremental k-nearest-neighbour search for a block of queries over successive blocks of points.

Float32 products, with a margin for rounding error, are used only for pruning. Distances for the
remaining candidate pairs are computed directly in float64. Most pairs are pruned by projecting onto
a subset of the axes: the farther a block is from a query, the fewer axes are needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from kinetrace.functions.matrices import iter_slices

Columns = dict[str, np.ndarray]

# Distances within this tolerance are ties, which are broken by ascending row id.
TIE_TOLERANCE = 1e-9
QUERY_BATCH_SIZE = 512
PAIR_BATCH_SIZE = 64
PROJECTION_SAMPLE_SIZE = 4096
# Approximate cost of a standalone dot product, relative to one pair in a matrix multiplication.
SINGLE_PAIR_COST = 16
# Squared values below this, or above its reciprocal, risk float32 underflow or overflow.
EPSILON = 1e-30


@dataclass(frozen=True)
class SearchScope:
    """Neighbour filter: points must match the query on ``same`` and differ on ``different``.

    Each field names a column. Points with 0 in the ``among`` column are excluded for all queries.
    """

    same: str | None = None
    different: str | None = None
    among: str | None = None

    def admits(
        self,
        queries: Columns,
        query_idx: np.ndarray,
        points: Columns,
        point_idx: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the (``query_idx``, ``point_idx``) pairs that are in scope."""
        mask = np.ones(np.broadcast_shapes(query_idx.shape, point_idx.shape), np.bool_)
        for column, predicate in (
            (self.same, np.equal),
            (self.different, np.not_equal),
        ):
            if column:
                mask &= predicate(queries[column][query_idx], points[column][point_idx])
        return mask & (points[self.among][point_idx] != 0) if self.among else mask


def _center_float32(
    vectors: np.ndarray, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return float32 vectors centred on ``origin`` and their squared norms (NaN if too large)."""
    with np.errstate(over="ignore"):
        centred = np.subtract(vectors, origin, out=np.empty(vectors.shape, np.float32))
        sq_norms = np.vecdot(centred, centred)
    too_large = sq_norms > 1 / EPSILON
    centred[too_large], sq_norms[too_large] = 0, np.nan
    return centred, sq_norms


def _extend_basis(axes: np.ndarray, centred: np.ndarray, n_axes: int) -> np.ndarray:
    """Extend ``axes`` to ``n_axes`` orthonormal columns using the residuals' principal axes."""
    residuals = centred[:: len(centred) // PROJECTION_SAMPLE_SIZE + 1].astype(float)
    residuals -= residuals @ axes @ axes.T
    extra_axes = np.linalg.eigh(residuals.T @ residuals).eigenvectors[:, ::-1]
    return np.linalg.qr(np.hstack([axes, extra_axes])[:, :n_axes]).Q


class TopKNeighbours:
    """Track the ``k`` nearest neighbours and their ``payload_cols`` for each scope and query.

    ``axes`` holds a few high-variance directions as orthonormal columns. They speed up pruning
    without affecting results. For large query blocks, extra axes are derived from the queries.
    """

    def __init__(
        self,
        queries: Columns,
        k: int,
        scopes: Sequence[SearchScope],
        payload_cols: Sequence[str],
        axes: np.ndarray | None = None,
    ):
        self.queries = queries
        self.k = k
        self.scopes = scopes
        self.carry = payload_cols
        n_queries, width = queries["features"].shape
        self.origin = np.median(
            queries["features"][:: n_queries // 64 + 1], axis=0
        ).astype(float)
        self.offsets, self.squares = _center_float32(queries["features"], self.origin)
        axes = np.empty((width, 0)) if axes is None else axes
        self.main = axes.shape[1]
        if self.main and n_queries > width:
            axes = _extend_basis(axes, self.offsets, max(self.main, 2 * width // 3))
        self.axes = np.asarray(axes, np.float32)
        self.shadows = self.offsets @ self.axes
        # Expected cumulative contribution of the extra axes to a squared distance.
        self.gains = 2 * self.shadows[:, self.main :].var(axis=0, dtype=float).cumsum()
        # Error bound for a float32 squared distance, relative to the sum of both squared norms.
        self.blur = (width + 16) * float(np.finfo(np.float32).eps)
        self.distances = np.full((len(scopes), n_queries, k), np.inf)
        self.farthest = np.full((len(scopes), n_queries), np.inf)
        self.tags = {
            name: np.zeros(self.distances.shape, np.int64)
            for name in ("row_id", *payload_cols)
        }

    def reach(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return each query's search radius: the maximum distance that can enter any top k."""
        return self.farthest[:, rows].max(axis=0) + TIE_TOLERANCE

    def offer(self, rows: np.ndarray, points: Columns) -> None:
        """Update the neighbours of the queries at ``rows`` with a block of candidate ``points``.

        If all scopes share a ``same`` column, only pairs that match on it are generated.
        """
        join_key, *other_keys = {scope.same for scope in self.scopes}
        if other_keys or not join_key:
            return self._compare(rows, points)
        query_keys = self.queries[join_key][rows]
        for key in np.intersect1d(query_keys, points[join_key]):
            matches = points[join_key] == key
            self._compare(
                rows[query_keys == key],
                {name: points[name][matches] for name in points},
            )

    def _compare(self, rows: np.ndarray, points: Columns) -> None:
        centred, sq_norms = _center_float32(points["features"], self.origin)
        max_norm = np.sqrt(sq_norms.max())
        if self.main:
            rows, query_idx, point_idx = self._sift(rows, centred, max_norm)
            self._compare_pairs(query_idx, points, point_idx, centred, sq_norms)
        else:
            rows = self._near_along_line(rows, self.offsets, centred, max_norm)
        for batch in iter_slices(len(rows), QUERY_BATCH_SIZE):
            lower_bounds = (-2 * self.offsets[rows[batch]]) @ centred.T
            lower_bounds += (1 - self.blur) * sq_norms
            for scope_idx in range(len(self.scopes)):
                query_idx, point_idx = self._contenders(
                    scope_idx, rows[batch], points, lower_bounds, sq_norms
                )
                if len(query_idx):
                    self._merge(scope_idx, query_idx, points, point_idx)

    def _near_along_line(
        self, rows: np.ndarray, queries: np.ndarray, points: np.ndarray, max_norm: float
    ) -> np.ndarray:
        """Prune ``rows`` by projecting onto the line between the query and point centroids.

        Projection never increases distances. Both inputs must be centred vectors, or both must be
        projections onto the main axes.
        """
        centroid, candidate_rows = points.mean(axis=0), []
        for batch in iter_slices(len(rows), QUERY_BATCH_SIZE):
            batch_rows = rows[batch]
            vectors = queries[rows[batch]]
            direction = (centroid - vectors.mean(axis=0)).astype(float)
            direction = (direction / (np.linalg.norm(direction) or 1)).astype(
                np.float32
            )
            gaps = (points @ direction).min() - vectors @ direction
            candidate_rows.append(
                batch_rows[~(gaps > self._rough_reach(batch_rows, self.main, max_norm))]
            )
        return np.concatenate(candidate_rows)

    def _rough_reach(
        self, rows: np.ndarray, n_axes: int, max_norm: float
    ) -> np.ndarray:
        """Return the search radius plus a rounding margin for a projection onto ``n_axes`` axes."""
        margin = (
            self.blur * (1 + n_axes**0.5) * (max_norm + np.sqrt(self.squares[rows]))
        )
        return self.reach(rows) + margin + EPSILON**0.5

    def _along_axes(
        self, rows: np.ndarray, projections: np.ndarray, max_norm: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-pair squared-distance lower bounds and per-query pruning thresholds.

        Both are offset by a per-query term. Only the axes present in ``projections`` are used.
        """
        n_axes = projections.shape[1]
        shrink_factor = 1 - self.blur
        vectors = self.shadows[rows, :n_axes]
        # An extra column adds the points' squared norms within the matrix product, saving a pass.
        augmented = np.column_stack(
            [-2 * vectors, np.full(len(rows), shrink_factor, np.float32)]
        )
        lower_bounds = (
            augmented
            @ np.column_stack([projections, np.vecdot(projections, projections)]).T
        )
        with np.errstate(over="ignore"):
            thresholds = (1 + self.blur) * self._rough_reach(
                rows, n_axes, max_norm
            ) ** 2
            return lower_bounds, (
                thresholds - shrink_factor * np.vecdot(vectors, vectors)
            ).astype(np.float32)

    def _sift(
        self, rows: np.ndarray, centred: np.ndarray, max_norm: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune by projection; return full-scan queries and candidate pairs for the rest."""
        projections = centred @ self.axes[:, : self.main]
        rows = self._near_along_line(
            rows, self.shadows[:, : self.main], projections, max_norm
        )
        slack = np.empty(len(rows))
        for batch in iter_slices(len(rows), QUERY_BATCH_SIZE):
            lower_bounds, thresholds = self._along_axes(
                rows[batch], projections, max_norm
            )
            slack[batch] = thresholds - lower_bounds.min(axis=1)
        # Values outside the safe float32 range are NaN, so they sort last and get a full scan.
        order = np.argsort(slack)[np.count_nonzero(slack < 0) :]
        rows = rows[order]
        # Estimate how many axes each query needs to prune even its closest point.
        axis_counts = self.main + 1 + np.searchsorted(self.gains, slack[order])
        axis_counts = axis_counts[axis_counts <= self.axes.shape[1]]
        # Projecting the points onto one axis costs as much as comparing them with one query.
        if (1 - axis_counts / centred.shape[1]).sum() <= axis_counts.max(initial=0):
            return rows, rows[:0], rows[:0]
        projections = centred @ self.axes[:, : axis_counts[-1]]
        full_scan_rows = [rows[len(axis_counts) :]]
        query_idx = [rows[:0]]
        point_idx = [rows[:0]]
        for batch in iter_slices(len(axis_counts), QUERY_BATCH_SIZE):
            lower_bounds, thresholds = self._along_axes(
                rows[batch], projections[:, : axis_counts[batch][-1]], max_norm
            )
            local_idx, candidates = np.divmod(
                np.flatnonzero(lower_bounds <= thresholds[:, None]), len(centred)
            )
            needs_scan = SINGLE_PAIR_COST * np.bincount(
                local_idx, minlength=len(thresholds)
            ) > len(centred)
            full_scan_rows.append(rows[batch][needs_scan])
            query_idx.append(rows[batch][local_idx[~needs_scan[local_idx]]])
            point_idx.append(candidates[~needs_scan[local_idx]])
        return (
            np.concatenate(full_scan_rows),
            np.concatenate(query_idx),
            np.concatenate(point_idx),
        )

    def _compare_pairs(
        self,
        query_idx: np.ndarray,
        points: Columns,
        point_idx: np.ndarray,
        centred: np.ndarray,
        sq_norms: np.ndarray,
    ) -> None:
        """Compute per-pair lower bounds and merge pairs that may be within the search radius."""
        lower_bounds = (1 - self.blur) * (
            self.squares[query_idx].astype(float) + sq_norms[point_idx]
        )
        for batch in iter_slices(len(query_idx), PAIR_BATCH_SIZE):
            lower_bounds[batch] -= 2 * np.vecdot(
                self.offsets[query_idx[batch]], centred[point_idx[batch]]
            )
        min_distances = np.sqrt((lower_bounds - EPSILON).clip(min=0))
        for scope_idx, scope in enumerate(self.scopes):
            radius = self.farthest[scope_idx, query_idx] + TIE_TOLERANCE
            is_candidate = ~(min_distances > radius) & scope.admits(
                self.queries, query_idx, points, point_idx
            )
            if is_candidate.any():
                self._merge(
                    scope_idx, query_idx[is_candidate], points, point_idx[is_candidate]
                )

    def _contenders(
        self,
        scope_idx: int,
        rows: np.ndarray,
        points: Columns,
        lower_bounds: np.ndarray,
        sq_norms: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and point indices of the candidate pairs for one scope.

        ``lower_bounds`` plus a per-query term bound the squared distances from below.
        """
        scope = self.scopes[scope_idx]
        query_sq_norms = self.squares[rows]
        radius = self.farthest[scope_idx, rows] + TIE_TOLERANCE
        with np.errstate(over="ignore"):
            thresholds = (
                (1 + self.blur) * radius**2 - (1 - self.blur) * query_sq_norms + EPSILON
            ).astype(np.float32)
        is_candidate = ~(lower_bounds > thresholds[:, None])
        pairs = np.flatnonzero(is_candidate)
        counts = np.diff(
            np.searchsorted(pairs, np.arange(len(rows) + 1) * len(sq_norms))
        )
        if len(dense_idx := np.flatnonzero(counts > 2 * self.k)):
            is_candidate[dense_idx] &= scope.admits(
                self.queries, rows[dense_idx, None], points, np.arange(len(sq_norms))
            )
            upper_bounds = np.where(
                is_candidate[dense_idx],
                lower_bounds[dense_idx] + 2 * self.blur * sq_norms,
                np.inf,
            )
            upper_bounds.partition(self.k - 1)
            kth_bound = (
                upper_bounds[:, self.k - 1].astype(float)
                + (1 + self.blur) * query_sq_norms[dense_idx]
                + EPSILON
            )
            thresholds = (
                np.square(np.sqrt(kth_bound) + TIE_TOLERANCE)
                - (1 - self.blur) * query_sq_norms[dense_idx]
                + EPSILON
            )
            is_candidate[dense_idx] &= ~(lower_bounds[dense_idx] > thresholds[:, None])
            pairs = np.flatnonzero(is_candidate)
        local_idx, point_idx = np.divmod(pairs, len(sq_norms))
        in_scope = scope.admits(self.queries, rows[local_idx], points, point_idx)
        return rows[local_idx[in_scope]], point_idx[in_scope]

    def _merge(
        self,
        scope_idx: int,
        query_idx: np.ndarray,
        points: Columns,
        point_idx: np.ndarray,
    ) -> None:
        """Compute exact distances for candidate pairs and merge them into each query's top k."""
        exact_distances = np.empty(len(query_idx))
        for batch in iter_slices(len(query_idx), PAIR_BATCH_SIZE):
            diffs = self.queries["features"][query_idx[batch]].astype(float, copy=False)
            diffs -= points["features"][point_idx[batch]]
            exact_distances[batch] = np.sqrt(np.vecdot(diffs, diffs))
        rows = np.unique(query_idx)
        pair_rows = np.concatenate([rows.repeat(self.k), query_idx])
        distances = np.concatenate(
            [self.distances[scope_idx, rows].ravel(), exact_distances]
        )
        payload = {
            name: np.concatenate(
                [values[scope_idx, rows].ravel(), points[name][point_idx]]
            )
            for name, values in self.tags.items()
        }
        order = np.lexsort((distances, pair_rows))
        sorted_distances = distances[order]
        pair_rows = pair_rows[order]
        is_new_rank = (sorted_distances[1:] > sorted_distances[:-1] + TIE_TOLERANCE) | (
            pair_rows[1:] != pair_rows[:-1]
        )
        if not is_new_rank.all():
            order = order[
                np.lexsort(
                    (payload["row_id"][order], np.append(0, is_new_rank.cumsum()))
                )
            ]
        top_k = order[np.searchsorted(pair_rows, rows)[:, None] + np.arange(self.k)]
        self.distances[scope_idx, rows] = distances[top_k]
        self.farthest[scope_idx, rows] = distances[top_k].max(axis=1)
        for name, values in self.tags.items():
            values[scope_idx, rows] = payload[name][top_k]

    def pairs(self) -> Iterator[Columns]:
        """Yield query-neighbour pairs in batches of queries, skipping unfilled top-k slots."""
        for batch in iter_slices(len(self.offsets), QUERY_BATCH_SIZE):
            filled = np.isfinite(self.distances[:, batch])
            scope_idx, local_idx, rank = np.nonzero(filled)
            yield {
                "row_id": self.queries["row_id"][batch][local_idx],
                "scope": scope_idx.astype(np.int32),
                "neighbour_id": self.tags["row_id"][:, batch][filled],
                "distance": self.distances[:, batch][filled],
                **{
                    f"neighbour_{name}": self.tags[name][:, batch][filled]
                    for name in self.carry
                },
                "rank_no": rank.astype(np.int32) + 1,
            }
