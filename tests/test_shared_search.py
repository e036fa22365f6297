"""Test that the exact search shared by the oversamplers needs few full passes in Python."""

import numpy as np
from kinetrace.operators.cells import Centroids
from kinetrace.operators.neighbours import OTHER_POINTS, nearest_neighbours
from tests.support import frame
from tests.test_neighbours import find_neighbours_excluding_self, table


def test_centroids_are_fitted_on_a_sample_and_search_is_exact(spark, monkeypatch):
    def census_spy(centroids, points):
        totals = original_census(centroids, points)
        row_counts.append(totals[1].sum())
        return totals

    row_counts = []
    original_census = Centroids.census
    vectors = np.random.default_rng(2).normal(size=(900, 4))
    monkeypatch.setattr(Centroids, "census", census_spy)
    monkeypatch.setattr(
        "kinetrace.operators.neighbours.GUIDES_PER_CELL", 8, raising=False
    )
    df = table(spark, vectors, [0] * 900)
    graph = nearest_neighbours(df, df, 5, [OTHER_POINTS], tile_rows=200)
    expected = [find_neighbours_excluding_self(vectors, i, 5) for i in range(900)]
    assert list(frame(graph, "row_id", "rank_no").neighbour_id) == list(
        np.ravel(expected)
    )
    assert row_counts[-1] == 900 and sum(row_counts) < 1.5 * 900
