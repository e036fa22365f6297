"""Estimator tests on small synthetic datasets, using reference results and held-out accuracy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from kinetrace.learners.boosting import AdaBoost, GradientBoosting
from kinetrace.learners.folds import NestedFolds
from kinetrace.learners.gaussian import (
    GaussianNaiveBayes,
)
from kinetrace.learners.histograms import to_bins
from kinetrace.learners.training_set import TrainingSet
from kinetrace.learners.trees import DecisionTree, RandomForest
from kinetrace.operators.blocks import MERGE_BYTES, DataFrameBlocks
from kinetrace.session import materialize
from tests.brute_force import boosted_scores, softmax
from tests.support import frame, stack_vectors


def make_blobs(size=360, width=6, gap=3.5, seed=0):
    rng = np.random.default_rng(seed)
    class_indices = rng.integers(0, 3, size)
    return (
        rng.normal(size=(size, width)) + gap * np.eye(3, width)[class_indices],
        np.array([2, 5, 9])[class_indices],
    )


def table(spark, features, labels):
    rows = [
        (row_id, int(label), row.tolist())
        for row_id, (row, label) in enumerate(zip(features, labels))
    ]
    return materialize(
        spark.createDataFrame(rows, "row_id long, label int, features array<double>")
    )


def scores(model, df):
    return stack_vectors(frame(model.transform(df), "row_id").scores)


@pytest.mark.parametrize(
    "learner", [DecisionTree(), RandomForest(trees=41, features_per_split=2)]
)
def test_trees_predict_singleton_class_in_large_table(spark, learner):
    df = spark.range(40_000).selectExpr(
        "id row_id", "int(id = 7) label", "array(double(id = 7), sin(id)) features"
    )
    misclassified_df = learner.fit(df).transform(df).where("prediction != label")
    assert misclassified_df.isEmpty()


def test_forest_max_rows_applies_per_tree(spark):
    features, labels = make_blobs(size=2000, gap=0)
    df = table(spark, features, labels)
    model = RandomForest(trees=4, max_rows=50).fit(df)
    assert all(20 < len(tree_group.outcome) < 100 for tree_group in model.scorer.groves)
    with TrainingSet(df) as training_set:
        sampled_ids = training_set.on_samples(
            4, 50, lambda _, block: block["row_id"], dict, samples=4
        )
    assert len(sampled_ids) == len(set(sampled_ids)) == 200


def entropy(labels):
    counts = np.unique(labels, return_counts=True)[1]
    return -counts @ np.log(counts / len(labels))


def get_candidate_splits(bins):
    return [column <= threshold for column in bins.T for threshold in range(31)]


def test_decision_tree_grows_best_first(spark):
    features, labels = make_blobs(gap=1.5)
    model = DecisionTree(max_leaves=6, min_leaf=12).fit(table(spark, features, labels))
    expected_leaves = np.zeros(len(labels), int)
    for new_leaf in range(1, 6):
        candidates = [
            (
                entropy(labels[in_leaf])
                - entropy(labels[in_leaf & split])
                - entropy(labels[in_leaf & ~split]),
                in_leaf & split,
            )
            for in_leaf in expected_leaves == np.arange(new_leaf)[:, None]
            for split in get_candidate_splits(to_bins(features, model.scorer.edges))
            if 12 <= (in_leaf & split).sum() <= in_leaf.sum() - 12
        ]
        expected_leaves[max(candidates, key=lambda candidate: candidate[0])[1]] = (
            new_leaf
        )
    actual_leaves = model.scorer.leaves(features)[0]
    assert len(set(zip(expected_leaves, actual_leaves))) == len(set(actual_leaves)) == 6


def test_adaboost_matches_the_published_algorithm(spark):
    features, labels = make_blobs(gap=1.0)
    df = table(spark, features, labels)
    model = AdaBoost(stages=6).fit(df)
    one_hot = labels[:, None] == model.classes
    weights, votes = np.ones(len(labels)), 0

    def class_probs(mask):
        return weights[mask] @ one_hot[mask] / weights[mask].sum()

    def purity(split):
        return sum(
            weights[mask].sum() * class_probs(mask) @ class_probs(mask)
            for mask in (split, ~split)
        )

    for _ in range(6):
        split = max(
            get_candidate_splits(to_bins(features, model.scorer.edges)), key=purity
        )
        log_probs = np.log(
            np.where(split[:, None], class_probs(split), class_probs(~split)).clip(
                np.finfo(float).eps
            )
        )
        votes += log_probs - log_probs.mean(axis=1, keepdims=True)
        weights *= np.exp(
            -2 / 3 * (np.where(one_hot, 1, -1 / 2) * log_probs).sum(axis=1)
        )
    np.testing.assert_allclose(scores(model, df), softmax(votes / 6), atol=1e-9)


def test_boosted_trees_learn_an_interaction_that_stumps_cannot(spark):
    features = np.random.default_rng(0).normal(size=(600, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.3)
    df = table(spark, features, labels)
    tree_scores, stump_scores = (
        scores(GradientBoosting(stages=20, depth=n).fit(df), df) for n in (3, 1)
    )
    assert (
        (tree_scores.argmax(axis=1) == labels).mean()
        > 0.95
        > 0.8
        > (stump_scores.argmax(axis=1) == labels).mean()
    )


def test_boosting_matches_sequential_reference_on_all_features(spark, monkeypatch):
    monkeypatch.setattr("kinetrace.learners.boosting.STAGES_PER_CHECKPOINT", 2)
    features, labels = make_blobs(width=70, gap=1.0)
    df = table(spark, features, labels)
    model = GradientBoosting(stages=5).fit(df)
    splits = np.array(get_candidate_splits(to_bins(features, model.scorer.edges)))
    expected = boosted_scores(splits, labels[:, None] == model.classes, stages=5)
    np.testing.assert_allclose(scores(model, df), expected, atol=1e-6)


@pytest.mark.parametrize("paired", [False, True])
def test_nested_folds_exclude_test_fold_from_training_and_are_balanced(spark, paired):
    folds = NestedFolds(
        table(spark, *make_blobs(size=203)), count=4, repeats=2, paired=paired
    )
    assignments = frame(folds.rows, "row_id")
    scoring_fits, train_flags, weights = (
        stack_vectors(assignments[name]) for name in ("judges", "teach", "weights")
    )
    assert (
        weights.shape[1] == 2 * (4 + (6 if paired else 16)) + 1 and weights[:, -1].all()
    )
    assert ((train_flags == 0).reshape(-1, 2, 4).sum(axis=2) == 1).all()
    for fit_ids, train_mask in zip(scoring_fits.T, train_flags.T == 1):
        for fit_id in np.unique(fit_ids):
            assert (weights[:, fit_id] == (train_mask & (fit_ids != fit_id))).all()
        class_counts = pd.crosstab(fit_ids[train_mask], assignments.label[train_mask])
        assert len(class_counts) == 4 - paired and np.ptp(class_counts.sum(axis=1)) <= 1
        assert np.ptp(class_counts.to_numpy(), axis=0).max() <= 1


def test_invalid_input_raises_descriptive_error(spark):
    df = spark.range(4).selectExpr(
        "id row_id", "int(id % 2) label", "array(1D, id) features"
    )
    with pytest.raises(ValueError, match="no rows"):
        GaussianNaiveBayes().fit(df.limit(0))
    with pytest.raises(ValueError, match="must not be null"):
        GaussianNaiveBayes().fit(
            df.selectExpr("row_id", "nullif(label, 1) label", "features")
        )
    for invalid_expr in (
        "array(1D)",
        "array(1D, double('NaN'))",
        "array(1D, NULL)",
        "NULL",
    ):
        invalid_df = df.selectExpr(
            "row_id", "label", f"if(row_id = 2, {invalid_expr}, features) features"
        )
        with pytest.raises(PythonException, match="exactly 2 finite numbers"):
            GaussianNaiveBayes().fit(invalid_df)


def test_tree_aggregation_of_large_totals_is_exact(spark):
    df = spark.range(0, 9, numPartitions=11).selectExpr(
        "array(double(id), 1D) features"
    )
    blocks = DataFrameBlocks.of(df, 2, 11)
    total = blocks.total(lambda block: block["features"].sum(axis=0), MERGE_BYTES)
    assert list(total) == [36, 9]
