"""Test nearest-neighbour search and oversampling against brute-force references."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from kinetrace.functions.matrices import iter_slices
from kinetrace.functions.shortlists import TopKNeighbours
from kinetrace.operators import cells
from kinetrace.operators.blocks import take
from kinetrace.operators.neighbours import OTHER_POINTS, nearest_neighbours
from kinetrace.plans import neighbours
from tests import brute_force
from tests.support import frame, stack_vectors, traffic, load_usable_windows


def table(spark, vectors, labels):
    rows = [
        (i, int(label), vector.tolist())
        for i, (label, vector) in enumerate(zip(labels, vectors))
    ]
    return spark.createDataFrame(rows, "row_id long, label int, features array<double>")


def find_neighbours_excluding_self(vectors, query_idx, k, candidate_mask=True):
    candidates = np.flatnonzero((np.arange(len(vectors)) != query_idx) & candidate_mask)
    return candidates[
        brute_force.neighbours(vectors[query_idx], vectors[candidates], candidates, k)[
            0
        ]
    ]


def test_knn_join_matches_brute_force(spark, any_dir):
    train = load_usable_windows(any_dir, labelled=False)
    test = load_usable_windows(any_dir, "test_windows")
    points = stack_vectors(train.features)
    ids = train.row_id.to_numpy()
    indices, distances = zip(
        *(brute_force.neighbours(query, points, ids, 30) for query in test.features)
    )
    actual = frame(neighbours.knn_join(spark, any_dir), "test_row_id", "rank_no")
    assert list(actual.test_row_id) == list(np.repeat(test.row_id, 30))
    assert list(actual.train_row_id) == list(ids[np.ravel(indices)])
    np.testing.assert_allclose(actual.distance, np.ravel(distances), atol=1e-10)


def test_neighbours_stay_within_well_separated_clusters(spark):
    vectors = np.repeat(np.arange(40.0), 3)[:, None] * 100
    df = table(spark, vectors, [0] * len(vectors))
    actual = frame(nearest_neighbours(df, df, 2, [OTHER_POINTS], tile_rows=8), "row_id")
    assert (
        len(actual) == 2 * len(vectors)
        and (actual.row_id // 3 == actual.neighbour_id // 3).all()
    )


@pytest.fixture
def clustered(spark, monkeypatch):
    """Build vectors that vary most in features 2, 5 and 7; cap centroid storage at 60 values."""
    monkeypatch.setattr(cells, "CENTRE_BYTES", 8 * 60)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 8))
    vectors[:, [2, 5, 7]] += 8 * rng.integers(0, 3, (900, 3))
    return vectors, table(spark, vectors, [0] * len(vectors))


def test_centroid_memory_limit_preserves_count_and_drops_low_variance_features(
    clustered,
):
    vectors, df = clustered
    centroids = cells.init_centroids(df, *vectors.shape, count=20)
    assert centroids.points.shape == (20, 3) and list(centroids.columns) == [2, 5, 7]


@pytest.mark.parametrize("recall, least", [(1.0, 1.0), (0.95, 0.93)])
def test_reduced_dimension_centroids_meet_target_recall(clustered, recall, least):
    vectors, df = clustered
    graph = nearest_neighbours(df, df, 5, [OTHER_POINTS], recall=recall, tile_rows=60)
    actual = set(graph.select("row_id", "neighbour_id").collect())
    expected = {
        (i, j)
        for i in range(len(vectors))
        for j in find_neighbours_excluding_self(vectors, i, 5)
    }
    assert (
        len(actual) == len(expected) and len(actual & expected) / len(expected) >= least
    )


def test_cell_selection_is_independent_of_distance_batch_size(monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(50, 4))
    centroids = cells.Centroids.at(vectors[:9, :2], np.arange(2))
    cell_index = cells.Cells(centroids, np.ones(9), np.ones(9))
    block = {"features": vectors}

    def select_cells():
        radii = np.linspace(0, 1, len(vectors))
        return [
            cell_index.nearest(block),
            cell_index.nearest(block, 3),
            cell_index.within_reach(block, radii),
        ]

    expected = select_cells()
    monkeypatch.setattr(cells, "DISTANCES_AT_ONCE", 9 * 7)
    np.testing.assert_array_equal(select_cells(), expected)


def test_distance_ties_within_tolerance_are_broken_by_lowest_id(spark):
    points_df = table(
        spark, np.array([[1 + 8e-10], [1.0], [1 - 1e-8], [1 + 1e-8]]), [0] * 4
    )
    query_df = table(spark, np.zeros((1, 1)), [0])
    assert list(
        frame(nearest_neighbours(query_df, points_df, 2), "rank_no").neighbour_id
    ) == [2, 0]
    assert nearest_neighbours(query_df, points_df, 9).count() == 4
    assert nearest_neighbours(query_df, points_df.limit(0), 9).count() == 0


@pytest.mark.parametrize("tile_rows", [None, 1200])
def test_approx_knn_graph_meets_target_recall(spark, large_dir, tile_rows):
    windows = load_usable_windows(large_dir, labelled=False).set_index("row_id")
    vectors = stack_vectors(windows.features)
    sq_norms = np.square(vectors).sum(axis=1)
    kth_distances = np.sqrt(
        np.partition(sq_norms[:, None] + sq_norms - 2 * vectors @ vectors.T, 5)[:, 5]
    )
    graph = neighbours.approx_knn_graph(spark, large_dir, tile_rows=tile_rows)
    actual = frame(graph, "row_id", "rank_no")
    assert list(actual.row_id) == list(np.repeat(windows.index, 5))
    assert (actual.row_id != actual.neighbour_id).all()
    assert not actual.duplicated(["row_id", "neighbour_id"]).any()
    diffs = stack_vectors(windows.features[actual.row_id]) - stack_vectors(
        windows.features[actual.neighbour_id]
    )
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(diffs, axis=1), atol=1e-5
    )
    assert (actual.distance <= np.repeat(kth_distances, 5) + 1e-5).mean() >= 0.93


@pytest.mark.parametrize("recall", [0.95, 1.0])
def test_vectors_are_shuffled_once_regardless_of_cells_probed(spark, recall):
    vectors = np.random.default_rng(4).normal(size=(1500, 200))
    df = table(spark, vectors, [0] * len(vectors))
    with traffic(spark) as metrics:
        graph = nearest_neighbours(
            df, df, 5, [OTHER_POINTS], recall=recall, tile_rows=200
        )
        assert len(graph.collect()) == 5 * len(vectors)
    assert metrics["shuffled"] < 3 * vectors.nbytes


@pytest.mark.parametrize("scale, outlier", [(1e-5, 1e3), (1.0, 1e25), (1e18, 0.0)])
def test_neighbours_are_exact_when_float32_precision_is_insufficient(scale, outlier):
    vectors = np.random.default_rng(5).normal(size=(300, 20)) * scale
    vectors[::3, 0] += outlier
    block = {"row_id": np.arange(len(vectors)), "features": vectors}
    top_k = TopKNeighbours(block, 5, [OTHER_POINTS], ())
    for batch_slice in iter_slices(len(vectors), 70):
        top_k.offer(block["row_id"], take(block, batch_slice))
    (actual,) = top_k.pairs()
    expected = [find_neighbours_excluding_self(vectors, i, 5) for i in block["row_id"]]
    assert list(actual["neighbour_id"]) == list(np.ravel(expected))


def assert_interpolated_within_class(windows, synthetic, parent_col):
    vectors = stack_vectors(windows.features)
    index_by_id = dict(zip(windows.row_id, windows.index))
    for row in synthetic.itertuples():
        parent_idx = index_by_id[getattr(row, parent_col)]
        neighbour_idx = index_by_id[row.neighbour_id]
        assert windows.focus[parent_idx] == row.label and 0 <= row.gap <= 1
        assert neighbour_idx in find_neighbours_excluding_self(
            vectors, parent_idx, 5, windows.focus == row.label
        )
        expected = vectors[parent_idx] + row.gap * (
            vectors[neighbour_idx] - vectors[parent_idx]
        )
        np.testing.assert_allclose(row.features, expected, atol=1e-12)
    assert synthetic.gap.mean() == pytest.approx(0.5, abs=0.15)


def test_smote_oversamples_each_class_to_majority_size(spark, any_dir, tmp_path):
    windows = load_usable_windows(any_dir)
    synthetic = frame(
        neighbours.smote_oversample(spark, any_dir, str(tmp_path)), "synthetic_no"
    )
    class_sizes = windows.focus.value_counts()
    for label, size in class_sizes.items():
        sequence_numbers = synthetic.synthetic_no[synthetic.label == label]
        assert list(sequence_numbers) == list(range(1, class_sizes.max() - size + 1))
    assert_interpolated_within_class(windows, synthetic, "parent_id")
    stored = pd.read_parquet(tmp_path / "balanced_windows")
    assert sorted(stored.row_id[~stored.synthetic]) == list(windows.row_id)


def get_expected_quotas(windows):
    vectors = stack_vectors(windows.features)
    labels = windows.focus.to_numpy()
    difficulties = [
        int((labels[find_neighbours_excluding_self(vectors, i, 5)] != label).sum())
        for i, label in enumerate(labels)
    ]
    class_sizes = np.bincount(labels).tolist()
    class_totals = np.bincount(labels, difficulties).astype(int).tolist()
    quotas = (
        Fraction(difficulty, class_totals[label] or 1)
        * (max(class_sizes) - class_sizes[label])
        for difficulty, label in zip(difficulties, labels)
    )
    return pd.Series(map(round, quotas))


def test_adasyn_generates_expected_sample_count_per_window(spark, any_dir):
    windows = load_usable_windows(any_dir)
    balanced_df = neighbours.adasyn_oversample(spark, any_dir)
    expected = [
        (row_id, copy_no)
        for row_id, quota in zip(windows.row_id, get_expected_quotas(windows))
        for copy_no in range(quota + 1)
    ]
    assert sorted(balanced_df.select("row_id", "copy_no").collect()) == expected
    assert_interpolated_within_class(
        windows, frame(balanced_df.where("copy_no > 0"), "row_id"), "row_id"
    )


def test_only_sitting_and_standing_are_replaced(spark, any_dir):
    windows = load_usable_windows(any_dir)
    quotas_by_label = get_expected_quotas(windows).groupby(windows.label)
    expected = [
        (label, len(quotas), quotas.sum() * (label in (4, 5)))
        for label, quotas in quotas_by_label
    ]
    assert (
        sorted(neighbours.replace_focus_classes(spark, any_dir).collect()) == expected
    )
