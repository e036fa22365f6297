"""Histogram-based gradient boosting and AdaBoost, aggregated by Spark over binned blocks.

Every split considers all features. Each feature has 32 bins, with edges computed from a seeded
sample of at most ``edge_rows`` rows. Tasks are stateless, so training tolerates executor loss.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np

from kinetrace.functions.matrices import iter_slices, softmax_rows
from kinetrace.learners.base import MatrixClassifier
from kinetrace.learners.histograms import (
    NUM_BINS,
    BIN_SAMPLE_ROWS,
    HISTOGRAM_BYTES,
    to_flat_bin_indices,
    compute_bin_edges,
    binned,
    build_full_histogram,
    to_bins,
)
from kinetrace.learners.training_set import Examples
from kinetrace.operators.blocks import Block, BlockDataset

LEAF_L2_PENALTY = 1.0
STAGES_PER_CHECKPOINT = 17
# Gradients are rounded to multiples of this step so their sums are exact in any order.
QUANTIZATION_STEP = 2.0**-24


def _get_node_indices(
    feature_bins: np.ndarray, feature: np.ndarray, threshold: np.ndarray, depth: int
) -> np.ndarray:
    """Return each row's node index within level ``depth`` of complete binary trees (trees x rows).

    ``feature_bins`` is features x rows; ``feature`` and ``threshold`` list nodes in level order.
    """
    trees, rows = np.ogrid[: len(feature), : feature_bins.shape[1]]
    node_indices = np.zeros((len(feature), feature_bins.shape[1]), np.intp)
    for level in range(depth):
        nodes = node_indices + (2**level - 1)
        node_indices += node_indices + (
            feature_bins[feature[trees, nodes], rows] > threshold[trees, nodes]
        )
    return node_indices


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of regression trees, stored as arrays of shape stages x outputs x nodes."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def __getitem__(self, index) -> BoostedTrees:
        return BoostedTrees(self.feature[index], self.cut[index], self.value[index])

    def total(self, bins: np.ndarray) -> np.ndarray:
        """Sum the predictions of all stages into a rows x outputs array."""
        num_outputs, num_leaves = self.value.shape[1:]
        total = np.zeros((num_outputs, len(bins)))
        for feature, threshold, value in zip(self.feature, self.cut, self.value):
            leaf_indices = _get_node_indices(
                bins.T, feature, threshold, num_leaves.bit_length() - 1
            )
            total += np.take_along_axis(value, leaf_indices, axis=1)
        return total.T

    def advance(self, start: np.ndarray, block: Block) -> Block:
        """Return the block with tree predictions added to its ``margins`` (initially ``start``)."""
        return block | {
            "margins": block.get("margins", start) + self.total(block["features"])
        }


@dataclass(frozen=True)
class BoostedScorer:
    """Compute class probabilities from one additive tree ensemble per class."""

    edges: np.ndarray
    start: np.ndarray
    trees: BoostedTrees

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return softmax_rows(
            self.start + self.trees.total(to_bins(features, self.edges))
        )


def _build_gradient_histograms(
    start: np.ndarray,
    recent: BoostedTrees,
    fits: list[int],
    level: int,
    wanted: np.ndarray,
    block,
) -> np.ndarray:
    """Build cumulative histograms (outputs x ``wanted`` nodes x features x bins) for one ``level``.

    The nodes belong to the last stage in ``recent``. Gradients are stored in the real parts and
    Hessians in the imaginary parts, so a single scatter-add sums both.
    """
    bins = block["features"]
    margins = recent[:-1].advance(start, block)["margins"]
    probs = softmax_rows(margins.reshape(len(bins), len(fits), -1))
    one_hot = block["target"][:, None, None] == np.arange(probs.shape[2])
    grad_hess = (
        np.rint((one_hot - probs + 1j * probs * (1 - probs)) / QUANTIZATION_STEP)
        * QUANTIZATION_STEP
    )
    grad_hess = (grad_hess * block["weights"][:, fits, None]).reshape(len(bins), -1).T
    node_indices = _get_node_indices(bins.T, recent.feature[-1], recent.cut[-1], level)
    flat_bins = to_flat_bin_indices(bins)
    histograms = np.empty((*wanted.shape, bins.shape[1], NUM_BINS), complex)
    for (output, slot), node in np.ndenumerate(wanted):
        rows = np.flatnonzero((node_indices[output] == node) & (grad_hess[output] != 0))
        np.cumsum(
            build_full_histogram(flat_bins, rows, grad_hess[output]),
            axis=1,
            out=histograms[output, slot],
        )
    return histograms


def _find_best_split(cum_hist: np.ndarray) -> tuple[int, int]:
    """Return the feature and threshold bin with the highest gain in a cumulative histogram."""
    total_hess = cum_hist[0, -1].imag + 2 * LEAF_L2_PENALTY
    left_hess = cum_hist.imag + LEAF_L2_PENALTY
    # Squared gradient over Hessian, summed for both children, up to a constant offset and scale.
    gains = cum_hist.real - left_hess * (cum_hist[0, -1].real / total_hess)
    gains *= gains
    left_hess *= total_hess - left_hess
    gains /= left_hess
    return divmod(gains.argmax(), NUM_BINS)


@dataclass(eq=False)
class GradientBoosting(MatrixClassifier):
    """Boosted trees with multiclass log loss and Newton steps in the leaves (Friedman 2001).

    Each tree level takes one scan, which builds the histogram only for the child with fewer bins;
    its sibling's is derived by subtraction from the parent. Margins are stored with the blocks and
    checkpointed every few stages, so a scan re-evaluates only the trees since the last checkpoint.
    """

    stages: int = 50
    depth: int = 3
    learning_rate: float = 0.1
    edge_rows: int = BIN_SAMPLE_ROWS

    def _fit_bytes(self, data: Examples) -> int:
        return 8 * 2**self.depth * len(data.classes) * NUM_BINS * data.width

    def fits_at_once(self, data: Examples) -> int:
        return HISTOGRAM_BYTES // self._fit_bytes(data)

    def scorers(self, data: Examples, fits: list[int]) -> list[BoostedScorer]:
        if not 1 <= self.depth <= 8:
            raise ValueError("boosted trees must be 1 to 8 levels deep")
        counts = data.counts[fits]
        with np.errstate(divide="ignore"):
            base_margins = np.log(counts / counts.sum(axis=1, keepdims=True)).ravel()
        shape = (self.stages, len(base_margins), 2**self.depth)
        trees = BoostedTrees(*(np.zeros(shape, dtype) for dtype in ("i4", "u1", "f8")))
        blocks = binned(data, self.edge_rows)
        size_bytes = self._fit_bytes(data) * len(fits)
        for stage_batch in iter_slices(self.stages, STAGES_PER_CHECKPOINT):
            for stage in range(stage_batch.start, stage_batch.stop):
                self._grow_stage(
                    blocks,
                    size_bytes,
                    base_margins,
                    trees[stage_batch.start : stage + 1],
                    fits,
                )
            previous_blocks = blocks
            if stage_batch.stop < self.stages:
                blocks = blocks.map(
                    partial(trees[stage_batch].advance, base_margins)
                ).cached(checkpoint=True)
            if stage_batch.start:
                previous_blocks.release()
        edges = compute_bin_edges(data, self.edge_rows)
        fit_slices = iter_slices(len(base_margins), len(data.classes))
        return [
            BoostedScorer(edges, base_margins[fit_slice], trees[:, fit_slice])
            for fit_slice in fit_slices
        ]

    def _grow_stage(
        self,
        blocks: BlockDataset,
        size_bytes: int,
        start: np.ndarray,
        recent: BoostedTrees,
        fits: list[int],
    ) -> None:
        """Grow the last stage of ``recent`` in place, one tree per output."""
        stage = recent[-1]
        nodes_to_scan = np.zeros((len(start), 1), int)
        parent_hists = {}
        for level in range(self.depth):
            histogram_fn = partial(
                _build_gradient_histograms, start, recent, fits, level, nodes_to_scan
            )
            scanned_hists = blocks.total(histogram_fn, size_bytes)
            level_hists = {}
            for (output, slot), node in np.ndenumerate(nodes_to_scan):
                level_hists[output, node] = scanned_hists[output, slot]
                if level:
                    parent_hists[output, slot] -= scanned_hists[output, slot]
                    level_hists[output, node ^ 1] = parent_hists[output, slot]
            nodes_to_scan = np.zeros((len(start), 2**level), int)
            parent_hists = level_hists
            for (output, node), cum_hist in level_hists.items():
                node_index = (output, 2**level - 1 + node)
                best_split = _find_best_split(cum_hist)
                stage.feature[node_index], stage.cut[node_index] = best_split
                child_sums = np.array(
                    [cum_hist[best_split], cum_hist[0, -1] - cum_hist[best_split]]
                )
                nodes_to_scan[output, node] = 2 * node + (
                    stage.cut[node_index] >= NUM_BINS // 2
                )
                newton_steps = child_sums.real / (child_sums.imag + LEAF_L2_PENALTY)
                stage.value[output, 2 * node : 2 * node + 2] = (
                    self.learning_rate * newton_steps
                )


@dataclass(frozen=True)
class Stumps:
    """Decision stumps. ``votes`` holds centred log probabilities (stages x 2 leaves x classes)."""

    feature: np.ndarray
    cut: np.ndarray
    votes: np.ndarray

    def tally(self, bins: np.ndarray) -> np.ndarray:
        """Sum the votes of all stumps into a rows x classes array."""
        goes_right = bins[:, self.feature] > self.cut
        return self.votes[:, 0].sum(axis=0) + goes_right @ (
            self.votes[:, 1] - self.votes[:, 0]
        )


@dataclass(frozen=True)
class StumpScorer:
    """Compute class probabilities from the stumps' mean vote."""

    edges: np.ndarray
    stumps: Stumps
    fitted: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        mean_vote = self.stumps.tally(to_bins(features, self.edges)) / len(
            self.stumps.votes
        )
        return softmax_rows(np.where(self.fitted, mean_vote, -np.inf))


@dataclass(eq=False)
class AdaBoost(MatrixClassifier):
    """Real multiclass AdaBoost (SAMME.R, Zhu et al. 2009) on stumps chosen by Gini impurity."""

    stages: int = 50
    learning_rate: float = 1.0
    edge_rows: int = BIN_SAMPLE_ROWS

    def _fit_bytes(self, data: Examples) -> int:
        return 8 * len(data.classes) * NUM_BINS * data.width

    def fits_at_once(self, data: Examples) -> int:
        return HISTOGRAM_BYTES // self._fit_bytes(data)

    def scorers(self, data: Examples, fits: list[int]) -> list[StumpScorer]:
        shape = (self.stages, 2, len(data.classes))
        class_masks = data.counts[fits] > 0
        models = {
            fit: Stumps(
                np.zeros(self.stages, "i4"),
                np.zeros(self.stages, "u1"),
                np.zeros(shape),
            )
            for fit in fits
        }
        log_totals = np.zeros(len(fits))
        for stage in range(self.stages):
            histogram_fn = partial(self._weighted_histograms, models, log_totals)
            histograms = binned(data, self.edge_rows).total(
                histogram_fn, self._fit_bytes(data) * len(fits)
            )
            for stumps, histogram, class_mask in zip(
                models.values(), histograms, class_masks
            ):
                self._add_stump(stumps, stage, histogram[class_mask], class_mask)
            log_totals = log_totals + np.log(
                [histogram.sum() for histogram in histograms]
            )
        edges = compute_bin_edges(data, self.edge_rows)
        return [StumpScorer(edges, *args) for args in zip(models.values(), class_masks)]

    def _weighted_histograms(self, models, log_totals, block: Block) -> tuple:
        flat_bins = to_flat_bin_indices(block["features"])
        targets = block["target"]

        def build_fit_histograms(fit: int, log_total: float) -> np.ndarray:
            votes = models[fit].tally(block["features"])
            counts = block["weights"][:, fit]
            # Normalise by the previous total to keep the weights within floating-point range.
            exponents = (
                -self.learning_rate * votes[np.arange(len(votes)), targets] - log_total
            )
            weights = counts * np.exp(np.where(counts > 0, exponents, 0))
            rows_by_class = (
                np.flatnonzero(counts * (targets == target))
                for target in range(votes.shape[1])
            )
            return np.stack(
                [
                    build_full_histogram(flat_bins, rows, weights)
                    for rows in rows_by_class
                ]
            )

        return tuple(map(build_fit_histograms, models, log_totals))

    @staticmethod
    def _add_stump(
        stumps: Stumps, stage: int, histogram: np.ndarray, class_mask: np.ndarray
    ) -> None:
        goes_right = np.tri(NUM_BINS, NUM_BINS - 1, -1)
        leaf_counts = [histogram @ (1 - goes_right), histogram @ goes_right]
        leaf_totals = [
            np.maximum(counts.sum(axis=0), np.finfo(float).tiny)
            for counts in leaf_counts
        ]
        purity = sum(
            np.einsum("kfb,kfb->fb", counts, counts) / total
            for counts, total in zip(leaf_counts, leaf_totals)
        )
        best_split = stumps.feature[stage], stumps.cut[stage] = divmod(
            purity.argmax(), NUM_BINS - 1
        )
        probs = [
            counts[:, *best_split] / total[best_split]
            for counts, total in zip(leaf_counts, leaf_totals)
        ]
        log_probs = np.log(np.maximum(probs, np.finfo(float).eps))
        stumps.votes[stage][:, class_mask] = log_probs - log_probs.mean(
            axis=1, keepdims=True
        )
