"""Test that exact search prunes most distant pairs before computing full dot products."""

import numpy as np
import pytest

from kinetrace.functions.matrices import iter_slices
from kinetrace.functions.shortlists import TopKNeighbours
from kinetrace.operators.blocks import take
from kinetrace.operators.cells import Centroids
from kinetrace.operators.neighbours import OTHER_POINTS, SearchScope
from tests.test_neighbours import find_neighbours_excluding_self


class CountingShortlists(TopKNeighbours):
    multiplied = 0

    def _contenders(self, scope_idx, rows, points, lower_bounds, sq_norms):
        self.multiplied += lower_bounds.size
        return super()._contenders(scope_idx, rows, points, lower_bounds, sq_norms)


def main_axes(vectors):
    return Centroids.at(vectors[::10], np.arange(vectors.shape[1])).main_axes(
        vectors.shape[1]
    )


def test_prunes_distant_points_on_both_sides_of_queries():
    vectors = np.random.default_rng(0).normal(size=(300, 64))
    vectors[100:200] += 10
    vectors[200:] = -vectors[100:200]
    block = {"row_id": np.arange(300), "features": vectors}
    top_k = CountingShortlists(
        take(block, slice(100)), 5, [SearchScope()], (), main_axes(vectors)
    )
    for batch_slice in (slice(100), slice(100, 300)):
        top_k.offer(np.arange(100), take(block, batch_slice))
    assert top_k.multiplied == 100 * 100


@pytest.mark.parametrize(
    "scale, outlier", [(1.0, 0.0), (1e-5, 1e3), (1.0, 1e25), (1e18, 0.0)]
)
def test_search_is_exact_when_principal_axes_span_all_points(scale, outlier):
    vectors = np.pad(
        np.random.default_rng(1).normal(size=(300, 3)) * scale, ((0, 0), (0, 61))
    )
    axes = main_axes(vectors)
    vectors[::3, 0] += outlier
    block = {"row_id": np.arange(300), "features": vectors}
    top_k = TopKNeighbours(block, 5, [OTHER_POINTS], (), axes)
    for batch_slice in iter_slices(300, 2):
        top_k.offer(block["row_id"], take(block, batch_slice))
    (actual,) = top_k.pairs()
    expected = [find_neighbours_excluding_self(vectors, i, 5) for i in block["row_id"]]
    assert list(actual["neighbour_id"]) == list(np.ravel(expected))


def test_within_class_search_skips_cross_class_pairs():
    vectors = np.random.default_rng(2).normal(size=(300, 20))
    labels = np.arange(300) % 3
    block = {"row_id": np.arange(300), "label": labels, "features": vectors}
    top_k = CountingShortlists(
        block, 5, [SearchScope(same="label", different="row_id")], ()
    )
    top_k.offer(block["row_id"], block)
    (actual,) = top_k.pairs()
    expected = [
        find_neighbours_excluding_self(vectors, i, 5, labels == labels[i])
        for i in block["row_id"]
    ]
    assert list(actual["neighbour_id"]) == list(np.ravel(expected))
    assert top_k.multiplied == 3 * 100 * 100


def make_overlapping_rows(scale=1.0):
    """Build one cluster whose variance decays too slowly for a few principal axes to separate points."""
    vectors = (
        np.random.default_rng(3).normal(size=(2000, 64)) * 0.93 ** np.arange(64) * scale
    )
    return {
        "row_id": np.arange(2000),
        "label": np.arange(2000) % 2,
        "features": vectors,
    }


def run_search(block, scopes, axes):
    top_k = CountingShortlists(take(block, slice(400)), 5, scopes, (), axes)
    for batch_slice in iter_slices(2000, 200):
        top_k.offer(np.arange(400), take(block, batch_slice))
    return top_k


def test_partial_projection_prunes_most_pairs_within_one_cluster():
    block = make_overlapping_rows()
    top_k = run_search(block, [OTHER_POINTS], main_axes(block["features"]))
    assert top_k.multiplied < 400 * 2000 / 2


@pytest.mark.parametrize(
    "scale, outlier", [(1.0, 0.0), (1e-5, 1e3), (1.0, 1e25), (1e12, 0.0)]
)
def test_search_with_partial_projection_is_exact_in_every_scope(scale, outlier):
    block = make_overlapping_rows(scale)
    vectors = block["features"]
    labels = block["label"]
    axes = main_axes(vectors)
    vectors[1500:1700] = vectors[1000:1200]
    vectors[[7, 1301], 0] += outlier
    (actual,) = run_search(
        block, [OTHER_POINTS, SearchScope("label", "row_id")], axes
    ).pairs()
    expected = [find_neighbours_excluding_self(vectors, i, 5) for i in range(400)]
    expected += [
        find_neighbours_excluding_self(vectors, i, 5, labels == labels[i])
        for i in range(400)
    ]
    assert list(actual["neighbour_id"]) == list(np.ravel(expected))
