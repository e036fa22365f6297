"""Entropy-based decision trees and random forests on quantile-binned features."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np

from kinetrace.functions.matrices import splitmix64_hash, iter_slices
from kinetrace.functions.randomness import DEFAULT_SEED
from kinetrace.learners.base import MODEL_BATCH_BYTES, MatrixClassifier
from kinetrace.learners.growth import (
    NodeSplits,
    GrowthConfig,
    grow_on_sample,
    grow_distributed,
    create_root_nodes,
)
from kinetrace.learners.histograms import (
    NUM_BINS,
    BIN_SAMPLE_ROWS,
    compute_bin_edges,
    binned,
    rebin,
    to_bins,
)
from kinetrace.learners.training_set import Examples
from kinetrace.operators.blocks import Block

ASSIGNMENT_BATCH_SIZE = 1 << 19
NODE_BYTES = 10


@dataclass(frozen=True)
class TreeBatch:
    """A batch of trees, stored with the root nodes first.

    ``outcome`` maps each node to its row of class probabilities in ``shares``.
    """

    trees: int
    branches: NodeSplits
    outcome: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, node_indices: np.ndarray) -> TreeBatch:
        """Build a batch from the ``nodes`` at ``node_indices``, which must form whole trees."""
        selected = nodes[node_indices]
        selected["left"] = np.searchsorted(node_indices, selected["left"])
        counts = selected["counts"]
        num_classes = selected["counts"].shape[1]
        # Most leaves are pure, so they share one probability row per class.
        is_impure = (selected["left"] == 0) & (np.count_nonzero(counts, axis=1) > 1)
        probs = np.vstack(
            [
                np.eye(num_classes),
                counts[is_impure] / counts[is_impure].sum(axis=1)[:, None],
            ]
        )
        prob_index = np.where(
            is_impure, num_classes - 1 + np.cumsum(is_impure), counts.argmax(axis=1)
        )
        num_trees = int(np.count_nonzero(selected["depth"] == 0))
        return cls(
            num_trees,
            NodeSplits.of(selected),
            prob_index.astype(np.min_scalar_type(len(probs))),
            probs,
        )

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf node index, shaped trees x rows."""
        roots, rows = np.indices((self.trees, len(bins))).reshape(2, -1)
        return self.branches.descend(bins, rows, roots).reshape(self.trees, -1)


@dataclass(frozen=True)
class ForestScorer:
    """Scores each row by averaging its leaf class probabilities over all trees."""

    edges: np.ndarray
    groves: list[TreeBatch]

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return each row's leaf node index within its tree batch, shaped trees x rows."""
        return np.vstack(
            [batch.leaves(to_bins(features, self.edges)) for batch in self.groves]
        )

    def __call__(self, features: np.ndarray) -> np.ndarray:
        bins = to_bins(features, self.edges)
        votes = (
            batch.shares[batch.outcome[batch.leaves(bins)]].sum(axis=0)
            for batch in self.groves
        )
        return (sum(votes) / sum(batch.trees for batch in self.groves)).round(12)


@dataclass(eq=False)
class _BaseTreeClassifier(MatrixClassifier):
    """Shared tree hyperparameters. With ``max_leaves``, the highest-gain splits are made first.

    The 32 bins of each feature are computed from a seeded sample of at most ``edge_rows`` rows.
    """

    trees: int = 200
    max_depth: int = 64
    min_leaf: int = 1
    max_leaves: int | None = None
    features_per_split: int | None = None
    edge_rows: int = BIN_SAMPLE_ROWS
    seed: int = DEFAULT_SEED

    def _rules(
        self, num_features: int, fit_ids: np.ndarray, tree_ids: np.ndarray, random: bool
    ) -> GrowthConfig:
        """Build the growth config for the trees identified by ``fit_ids`` and ``tree_ids``."""
        default_candidates = round(math.sqrt(num_features)) if random else num_features
        return GrowthConfig(
            fit_of=fit_ids,
            seeds=splitmix64_hash(splitmix64_hash(fit_ids, self.seed), tree_ids),
            width=num_features,
            candidates=min(self.features_per_split or default_candidates, num_features),
            max_depth=self.max_depth,
            min_leaf=self.min_leaf,
            max_leaves=self.max_leaves,
            bootstrap=random,
        )

    def _tree_bytes(self, num_rows: int) -> int:
        num_leaves = min(
            num_rows // self.min_leaf + 1,
            2**self.max_depth,
            self.max_leaves or num_rows,
        )
        return 2 * num_leaves * NODE_BYTES


@dataclass(eq=False)
class DecisionTree(_BaseTreeClassifier):
    """A single entropy-based decision tree trained on all rows and, by default, all features.

    Each level takes one pass over the table, so limit the leaves or depth on large tables.
    """

    trees: int = field(default=1, init=False, repr=False)

    def model_bytes(self, data: Examples) -> int:
        return self._tree_bytes(data.size) + 4 * NUM_BINS * data.width

    def scorers(self, data: Examples, fits: list[int]) -> list[ForestScorer]:
        config = self._rules(
            data.width, np.array(fits), np.zeros(len(fits)), random=False
        )
        roots = create_root_nodes(config.seeds, data.counts[fits])
        nodes = grow_distributed(config, binned(data, self.edge_rows), roots)
        trees = (
            TreeBatch.of(nodes, np.flatnonzero(nodes["tree"] == i))
            for i in range(len(fits))
        )
        return [
            ForestScorer(compute_bin_edges(data, self.edge_rows), [tree])
            for tree in trees
        ]


@dataclass(eq=False)
class RandomForest(_BaseTreeClassifier):
    """Entropy-based trees, each trained on a bootstrap sample of at most ``max_rows`` labelled rows.

    A fully grown tree scales with its sample, so ``max_rows`` bounds the model size. The trees are
    distributed over ``samples`` samples of the table, which are disjoint if it is large enough, and
    each sample's trees are trained in a separate task. A row is therefore shuffled once per sample
    containing it, at one byte per feature. ``features_per_split`` defaults to the square root of
    the number of features.
    """

    max_rows: int = 1 << 16
    samples: int = 8

    def model_bytes(self, data: Examples) -> int:
        return (
            self.trees * self._tree_bytes(min(data.size, self.max_rows))
            + 4 * NUM_BINS * data.width
        )

    def fits_at_once(self, data: Examples) -> int:
        return MODEL_BATCH_BYTES // self.model_bytes(data)

    def scorers(self, data: Examples, fits: list[int]) -> list[ForestScorer]:
        edges = compute_bin_edges(data, self.edge_rows)
        num_tasks = min(self.samples, self.trees)
        grow_trees = partial(self._groves, data.counts, fits)
        results = data.on_samples(
            num_tasks,
            self.max_rows,
            grow_trees,
            partial(rebin, edges),
            samples=num_tasks,
        )
        results.sort(key=lambda result: result[:2])
        return [
            ForestScorer(
                edges, [batch for fit_id, _, batch in results if fit_id == fit]
            )
            for fit in fits
        ]

    def _groves(
        self, counts: np.ndarray, fits: list[int], task: int, block: Block
    ) -> Iterator[tuple[int, int, TreeBatch]]:
        """Train one task's trees for all fits, yielding ``(fit, first tree id, tree batch)``."""
        num_rows, num_features = block["features"].shape
        tree_ids, fit_ids = map(
            np.ravel, np.meshgrid(range(task, self.trees, self.samples), fits)
        )
        for batch in iter_slices(
            len(fit_ids), max(1, ASSIGNMENT_BATCH_SIZE // num_rows)
        ):
            config = self._rules(
                num_features, fit_ids[batch], tree_ids[batch], random=True
            )
            nodes = grow_on_sample(
                config, block, create_root_nodes(config.seeds, counts[config.fit_of])
            )
            for fit, first_index in zip(*np.unique(config.fit_of, return_index=True)):
                node_indices = np.flatnonzero(config.fit_of[nodes["tree"]] == fit)
                yield fit, tree_ids[batch][first_index], TreeBatch.of(
                    nodes, node_indices
                )
