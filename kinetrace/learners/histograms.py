"""Feature binning and the class histograms that Spark aggregates for tree learners."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np

from kinetrace.functions.matrices import splitmix64_hash, iter_slices
from kinetrace.learners.training_set import Examples
from kinetrace.operators.blocks import Block, BlockDataset

NUM_BINS = 32
BIN_SAMPLE_ROWS = 1024
HISTOGRAM_BYTES = 64 << 20
CELL_BATCH_SIZE = 1 << 16


def to_bins(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each value's bin index: the number of its feature's ``edges`` below the value."""
    values = features.astype(np.float32, copy=False)
    bins = np.zeros(features.shape, np.uint8)
    for edge in edges:
        bins += values > edge
    return bins


def compute_bin_edges(data: Examples, edge_rows: int) -> np.ndarray:
    """Compute per-feature quantile bin edges from a seeded sample of at most ``edge_rows`` rows."""

    def build() -> np.ndarray:
        sorted_values = np.sort(
            data.sample_features(edge_rows).T.astype(np.float32, order="C")
        )
        ranks = np.arange(1, NUM_BINS) * sorted_values.shape[1] // NUM_BINS
        pair_sums = (
            sorted_values[:, np.maximum(ranks - 1, 0)].astype(float)
            + sorted_values[:, ranks]
        )
        return np.ascontiguousarray(pair_sums.T / 2, np.float32)

    return data.shared(f"edges:{edge_rows}", build)


def rebin(edges: np.ndarray, block: Block) -> Block:
    """Return the block with its features replaced by one-byte bin indices."""
    return block | {"features": to_bins(block["features"], edges)}


def binned(data: Examples, edge_rows: int) -> BlockDataset:
    """Return cached blocks whose features are one-byte bin indices."""
    bin_block = partial(rebin, compute_bin_edges(data, edge_rows))
    return data.shared(
        f"binned:{edge_rows}", lambda: data.compact().map(bin_block).cached()
    )


def to_flat_bin_indices(bins: np.ndarray) -> np.ndarray:
    """Return each value's index in a flattened features x bins histogram."""
    return bins + np.arange(bins.shape[1]) * NUM_BINS


def build_full_histogram(
    flat_bins: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Build a features x bins histogram over ``rows``, given one weight per row of ``flat_bins``."""
    histogram = np.zeros(flat_bins.shape[1] * NUM_BINS, weights.dtype)
    for batch in iter_slices(
        len(rows), max(1, CELL_BATCH_SIZE // (4 * flat_bins.shape[1]))
    ):
        np.add.at(
            histogram,
            flat_bins[rows[batch]].ravel(),
            weights[rows[batch]].repeat(flat_bins.shape[1]),
        )
    return histogram.reshape(-1, NUM_BINS)


def sample_candidate_features(
    keys: np.ndarray, num_features: int, num_candidates: int
) -> np.ndarray:
    """Sample ``num_candidates`` distinct features per key, one from each contiguous index range."""
    bounds = np.arange(num_candidates + 1) * num_features // num_candidates
    return bounds[:-1] + splitmix64_hash(
        keys[:, None], np.arange(num_candidates)
    ) % np.diff(bounds)


def build_histograms(
    bins: np.ndarray,
    rows: np.ndarray,
    slots: np.ndarray,
    weights: np.ndarray,
    features: np.ndarray,
) -> np.ndarray:
    """Build weighted histograms of ``rows`` grouped by slot, shaped slots x bins x candidates.

    ``features`` lists each slot's candidate features, and ``slots`` must be ascending.
    """
    num_candidates = features.shape[1]
    histograms = np.zeros((len(features), NUM_BINS, num_candidates))
    for batch in iter_slices(
        len(rows), max(CELL_BATCH_SIZE // num_candidates, 8 * NUM_BINS)
    ):
        slot_ids = slots[batch]
        values = bins.take(features[slot_ids] + (rows[batch] * bins.shape[1])[:, None])
        cells = (
            values + ((slot_ids - slot_ids[0]) * NUM_BINS)[:, None]
        ) * num_candidates + np.arange(num_candidates)
        flat_view = histograms[slot_ids[0] : slot_ids[-1] + 1].reshape(-1)
        flat_view += np.bincount(
            cells.ravel(), np.repeat(weights[batch], num_candidates), len(flat_view)
        )
    return histograms


class BestSplits(NamedTuple):
    """The best split per node: candidate feature, last left bin and gain (0 if no split helps).

    ``sides`` has shape 2 x slots and holds each slot's weight in the left and right child.
    """

    candidate: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    sides: np.ndarray


def _x_log_x(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.maximum(values, 1))


def find_entropy_splits(
    histograms: np.ndarray, slot_nodes: np.ndarray, min_leaf: int
) -> BestSplits:
    """Find the split with the highest information gain for each node.

    Slot ``s`` of ``histograms`` holds one class of node ``slot_nodes[s]``.
    """
    nodes = np.arange(slot_nodes[-1] + 1)
    counts = histograms[:, :, 0].sum(axis=1)
    membership = (slot_nodes == nodes[:, None]).astype(float)
    slot_left = (np.tri(NUM_BINS) @ histograms).reshape(len(histograms), -1)
    slot_right = counts[:, None] - slot_left
    left = membership @ slot_left
    right = membership @ slot_right
    entropy = (
        _x_log_x(left)
        + _x_log_x(right)
        - membership @ (_x_log_x(slot_left) + _x_log_x(slot_right))
    )
    parent_entropy = entropy[:, -1]
    gains = np.where(
        np.minimum(left, right) >= min_leaf, parent_entropy[:, None] - entropy, 0
    )

    # Treat gains within floating-point tolerance as ties and pick the first.
    tolerance = 1e-12 * (1 + _x_log_x(left[:, -1]))
    best = (gains >= (gains.max(axis=1) - tolerance)[:, None]).argmax(axis=1)
    split_bin, candidate = np.divmod(best, histograms.shape[2])
    # If empty bins follow the best split, move it to the middle of the gap to generalise better.
    same_split = (
        left.reshape(len(nodes), NUM_BINS, -1)[nodes, :, candidate]
        == left[nodes, best, None]
    )
    split_bin += (same_split.sum(axis=1) - 1) // 2
    gain = np.where(gains[nodes, best] > tolerance, gains[nodes, best], 0)
    best_indices = np.arange(len(slot_nodes)), best[slot_nodes]
    return BestSplits(
        candidate,
        split_bin,
        gain,
        np.stack([slot_left[best_indices], slot_right[best_indices]]),
    )
