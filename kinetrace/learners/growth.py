"""Level-wise growth of multiple decision trees from class histograms.

``grow_distributed`` aggregates histograms across Spark partitions, following PLANET (Panda et al.
2009), and ``grow_on_sample`` builds them from a task's local rows. Random choices are hashes of
node paths and row ids, so both produce the same tree and retries are deterministic.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from kinetrace.functions.matrices import splitmix64_hash, iter_slices
from kinetrace.functions.randomness import poisson_cdf
from kinetrace.learners.histograms import (
    NUM_BINS,
    CELL_BATCH_SIZE,
    HISTOGRAM_BYTES,
    sample_candidate_features,
    find_entropy_splits,
    build_histograms,
)
from kinetrace.operators.blocks import Block, BlockDataset

MAX_NODES_PER_PASS = 1024


def create_root_nodes(seeds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Create one root per tree. ``key`` seeds its random choices; ``counts`` are per class."""
    split_fields = [("left", "i4"), ("feature", "i4"), ("cut", "u1"), ("gain", "f8")]
    node_fields = [
        ("tree", "i4"),
        ("key", "i8"),
        ("depth", "i2"),
        ("counts", "f8", counts.shape[1:]),
    ]
    roots = np.zeros(len(seeds), split_fields + node_fields)
    roots["tree"], roots["key"], roots["counts"] = np.arange(len(seeds)), seeds, counts
    return roots


class NodeAssignments(NamedTuple):
    """Row-to-node assignments for a block, with each row's sample weight in that node's tree."""

    rows: np.ndarray
    nodes: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class NodeSplits:
    """Split rules for routing rows. ``left`` is 0 for a leaf; the right child is ``left + 1``."""

    left: np.ndarray
    feature: np.ndarray
    cut: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray) -> NodeSplits:
        """Extract the split rules from node records."""
        return cls(
            *(np.ascontiguousarray(nodes[name]) for name in ("left", "feature", "cut"))
        )

    def descend(
        self, bins: np.ndarray, rows: np.ndarray, start_nodes: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each of ``rows`` reaches from its node in ``start_nodes``."""
        leaves = start_nodes.astype(np.intp)
        active = np.flatnonzero(self.left[leaves])
        while len(active):
            node_ids = leaves[active]
            goes_right = (
                bins.take(rows[active] * bins.shape[1] + self.feature[node_ids])
                > self.cut[node_ids]
            )
            node_ids = leaves[active] = self.left[node_ids] + goes_right
            active = active[self.left[node_ids] > 0]
        return leaves

    def reaching(
        self, node_ids: np.ndarray, block: Block, assignments: NodeAssignments
    ) -> NodeAssignments:
        """Return the rows that reach ``node_ids``, with nodes reindexed by position in it."""
        position_by_node = np.full(len(self.left), -1)
        position_by_node[node_ids] = np.arange(len(node_ids))
        positions = position_by_node[
            self.descend(block["features"], assignments.rows, assignments.nodes)
        ]
        matched = np.flatnonzero(positions >= 0)
        return NodeAssignments(
            assignments.rows[matched], positions[matched], assignments.weights[matched]
        )


@dataclass(frozen=True)
class GrowthConfig:
    """Tree growth settings. Tree ``t`` is trained on the rows of fit ``fit_of[t]``."""

    fit_of: np.ndarray
    seeds: np.ndarray
    width: int
    candidates: int
    max_depth: int
    min_leaf: int
    max_leaves: int | None
    bootstrap: bool

    def members(self, block: Block, tree_ids: np.ndarray) -> NodeAssignments:
        """Assign the training rows of each tree in ``tree_ids`` to its root node."""
        weights = block["weights"].T[self.fit_of[tree_ids]]
        if self.bootstrap:
            draws = (
                splitmix64_hash(self.seeds[tree_ids, None], block["row_id"]) * 2.0**-63
            )
            rates, weights = weights, np.zeros_like(weights)
            for rate in range(1, rates.max(initial=0) + 1):
                weights[rates == rate] = np.searchsorted(
                    poisson_cdf(rate), draws[rates == rate]
                )
        tree_positions, rows = np.nonzero(weights)
        return NodeAssignments(
            rows, tree_ids[tree_positions], weights[tree_positions, rows].astype(float)
        )

    def tally(
        self, block: Block, nodes: np.ndarray, assignments: NodeAssignments, step: int
    ) -> Iterator:
        """Yield histograms in batches of ``step`` nodes, one slot per non-empty (node, class)."""
        class_mask = nodes["counts"] > 0
        slot_nodes = np.nonzero(class_mask)[0]
        slot_lookup = (np.cumsum(class_mask) - 1).reshape(class_mask.shape)
        slots = slot_lookup[assignments.nodes, block["target"][assignments.rows]]
        order = np.argsort(slots)
        rows = assignments.rows[order]
        slots = slots[order]
        weights = assignments.weights[order]
        for batch in iter_slices(len(nodes), step):
            slot_start, slot_stop = np.searchsorted(
                slot_nodes, [batch.start, batch.stop]
            )
            row_slice = slice(*np.searchsorted(slots, [slot_start, slot_stop]))
            features = self._features(nodes[batch])[
                slot_nodes[slot_start:slot_stop] - batch.start
            ]
            batch_args = (
                rows[row_slice],
                slots[row_slice] - slot_start,
                weights[row_slice],
            )
            yield build_histograms(block["features"], *batch_args, features)

    def _features(self, nodes: np.ndarray) -> np.ndarray:
        return sample_candidate_features(nodes["key"], self.width, self.candidates)

    def add_level(
        self, nodes: np.ndarray, histogram_batches: Iterable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each (node ids, histograms) batch; return all nodes and the new frontier."""
        node_arrays, num_nodes = [nodes], len(nodes)
        for node_ids, histograms in histogram_batches:
            nodes[node_ids], children = self._split(
                nodes[node_ids], histograms, num_nodes
            )
            node_arrays.append(children)
            num_nodes += len(children)
        all_nodes = np.concatenate(node_arrays)
        children = all_nodes[len(nodes) :]
        is_impure = np.count_nonzero(children["counts"], axis=1) > 1
        has_min_samples = children["counts"].sum(axis=1) >= 2 * self.min_leaf
        frontier = len(nodes) + np.flatnonzero(
            is_impure & has_min_samples & (children["depth"] < self.max_depth)
        )
        return all_nodes, self.prune(all_nodes, frontier)

    def _split(self, nodes: np.ndarray, histograms: np.ndarray, first_child: int):
        slot_nodes, slot_classes = np.nonzero(nodes["counts"] > 0)
        splits = find_entropy_splits(histograms, slot_nodes, self.min_leaf)
        nodes["feature"] = self._features(nodes)[
            np.arange(len(nodes)), splits.candidate
        ]
        nodes["cut"], nodes["gain"] = splits.cut, splits.gain

        children = np.repeat(nodes, 2).reshape(-1, 2)
        children["key"] = splitmix64_hash(children["key"], [-1, -2])
        children["depth"] += 1
        children["counts"][slot_nodes, :, slot_classes] = splits.sides.T
        # A root starts with its fit's class counts; keep them if its bootstrap sample is empty.
        sampled_counts = children["counts"].sum(axis=1)
        nodes["counts"] = np.where(
            sampled_counts.any(axis=1, keepdims=True), sampled_counts, nodes["counts"]
        )
        parents = np.flatnonzero(splits.gain)
        nodes["left"][parents] = first_child + 2 * np.arange(len(parents))
        return nodes, children[parents].ravel()

    def prune(self, nodes: np.ndarray, frontier: np.ndarray) -> np.ndarray:
        """Prune splits that best-first growth would not make; return the remaining ``frontier``.

        A split excluded by ``max_leaves`` cannot qualify later, as growth only adds candidates.
        """
        if not self.max_leaves:
            return frontier
        left = nodes["left"]
        gain = nodes["gain"]
        leaves = []
        first_child = left[left > 0].min(initial=len(nodes))
        for root in range(first_child):
            heap = [(not left[root], -gain[root], root)]
            while len(heap) < self.max_leaves and not heap[0][0]:
                parent = heapq.heappop(heap)[2]
                for child in (left[parent], left[parent] + 1):
                    heapq.heappush(heap, (not left[child], -gain[child], child))
            leaves += [node for *_, node in heap]
        left[leaves] = 0
        return np.intersect1d(frontier, leaves)


def grow_distributed(
    config: GrowthConfig, data: BlockDataset, nodes: np.ndarray
) -> np.ndarray:
    """Fully grow trees from the root ``nodes`` by scanning all binned rows, without moving them."""
    frontier = np.arange(len(nodes))
    while len(frontier):
        histogram_batches = _aggregate_histograms(
            config, data, nodes, _sort_by_tree(nodes, frontier)
        )
        nodes, frontier = config.add_level(nodes, histogram_batches)
    return nodes


def _sort_by_tree(nodes: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    return node_ids[np.argsort(nodes["tree"][node_ids], kind="stable")]


def _aggregate_histograms(
    config: GrowthConfig, data: BlockDataset, nodes: np.ndarray, frontier: np.ndarray
) -> Iterator:
    """Yield (node ids, histograms) for ``frontier``, sizing each scan to the memory budget."""
    splits = NodeSplits.of(nodes)
    node_bytes = 8 * NUM_BINS * config.candidates * nodes["counts"].shape[1]

    def build_block_histograms(
        node_ids: np.ndarray, batch_nodes: np.ndarray, block: Block
    ) -> np.ndarray:
        assignments = splits.reaching(
            node_ids, block, config.members(block, np.unique(batch_nodes["tree"]))
        )
        return next(config.tally(block, batch_nodes, assignments, len(batch_nodes)))

    for batch in iter_slices(
        len(frontier), np.clip(HISTOGRAM_BYTES // node_bytes, 1, MAX_NODES_PER_PASS)
    ):
        node_ids = frontier[batch]
        histogram_fn = partial(build_block_histograms, node_ids, nodes[node_ids])
        yield node_ids, data.total(histogram_fn, node_bytes * len(node_ids))


def grow_on_sample(config: GrowthConfig, block: Block, nodes: np.ndarray) -> np.ndarray:
    """Fully grow trees from the root ``nodes`` using one block that holds all their rows."""
    batch_size, frontier = max(
        1, CELL_BATCH_SIZE // (3 * NUM_BINS * config.candidates)
    ), np.arange(len(nodes))
    assignments = config.members(block, frontier)
    while len(frontier):
        frontier_assignments = NodeSplits.of(nodes).reaching(
            frontier, block, assignments
        )
        assignments = frontier_assignments._replace(
            nodes=frontier[frontier_assignments.nodes]
        )
        node_batches = [
            frontier[batch] for batch in iter_slices(len(frontier), batch_size)
        ]
        histograms = config.tally(
            block, nodes[frontier], frontier_assignments, batch_size
        )
        nodes, frontier = config.add_level(nodes, zip(node_batches, histograms))
    return nodes
