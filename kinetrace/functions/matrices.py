"""Dense algebra for use inside tasks, and conversions from and to Arrow list columns."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Solving through a few rows loses as many digits as their squares outweigh the ridge.
MAX_CONDITION_NUMBER = 1e12


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """One matrix row per vector. Null, ragged and non-finite vectors are refused."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    if width is None:
        width = int(lengths.max(initial=0))
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if vectors.null_count or (lengths != width).any() or not np.isfinite(values).all():
        raise ValueError(f"every vector must hold exactly {width} finite numbers")
    return values.reshape(len(vectors), width)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """One Arrow list per matrix row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ravel(matrix))


def iter_slices(length: int, step: int) -> Iterator[slice]:
    """Successive slices of at most ``step`` items that cover ``length`` items."""
    return (slice(start, min(start + step, length)) for start in range(0, length, step))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of two matrices, by one matrix product."""
    squares = (-2 * left) @ right.T
    squares += np.einsum("ij,ij->i", left, left)[:, None]
    squares += np.einsum("ij,ij->i", right, right)
    return np.maximum(squares, 0, out=squares)


def softmax_rows(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Softmax along ``axis``; a logit of minus infinity gets probability 0."""
    mass = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return mass / mass.sum(axis=axis, keepdims=True)


def splitmix64_hash(keys: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Non-negative 63-bit hashes of integer ``keys`` and ``salt`` (the SplitMix64 finaliser)."""
    mixed = np.array(salt, ndmin=1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = mixed + keys.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return ((mixed ^ (mixed >> 31)) >> 1).view(np.int64)


@dataclass(frozen=True)
class OuterProducts:
    """The sum of some rows' outer products: the ``rows`` while they are few, else ``square``."""

    rows: np.ndarray
    square: np.ndarray | int = 0

    @classmethod
    def of(cls, rows: np.ndarray, square: np.ndarray | int = 0) -> OuterProducts:
        """The smaller of the two forms."""
        if np.ndim(square) or len(rows) > rows.shape[1]:
            return cls(rows[:0], square + rows.T @ rows)
        return cls(rows)

    def __add__(self, other: OuterProducts) -> OuterProducts:
        return OuterProducts.of(
            np.concatenate([self.rows, other.rows]), self.square + other.square
        )

    def solve(self, ridge: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """The inverse of this matrix, with ``ridge`` added to its diagonal, times ``vector``."""
        rows = self.rows / np.sqrt(ridge)
        scaled = vector / np.sqrt(ridge)
        if (
            np.ndim(self.square)
            or np.vecdot(rows, rows).max(initial=0) > MAX_CONDITION_NUMBER
        ):
            return np.linalg.solve(
                self.square + self.rows.T @ self.rows + np.diag(ridge), vector
            )
        shares = np.linalg.solve(rows @ rows.T + np.eye(len(rows)), rows @ scaled)
        return (scaled - shares @ rows) / np.sqrt(ridge)

    def principal_axes(self, cutoff: float) -> tuple[np.ndarray, np.ndarray]:
        """The eigenvalues above ``cutoff`` times the largest, and their vectors as columns."""
        is_square = np.ndim(self.square)
        spreads, axes = np.linalg.eigh(
            self.square if is_square else self.rows @ self.rows.T
        )
        kept = spreads > cutoff * spreads[-1]
        spreads, axes = spreads[kept], axes[:, kept]
        return spreads, axes if is_square else self.rows.T @ (axes / np.sqrt(spreads))
