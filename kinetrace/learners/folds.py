"""Training sets for k-fold and nested cross-validation.

In a *trial*, every row is scored by a fit that held it out. In k-fold cross-validation, each repeat
is one trial. In nested cross-validation, each outer fold is one trial: its rows are scored by the
fit trained on all other folds. Only the remaining rows are eligible for training in that trial, and
they are scored by fits that also held out their inner fold.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, concat, from_json, lit, when

from kinetrace.functions.randomness import DEFAULT_SEED
from kinetrace.learners.training_set import TrainingSet
from kinetrace.operators.joins import shuffle_join
from kinetrace.operators.splits import assign_folds
from kinetrace.session import materialize, materialize_as_parquet


def _assign_stratified_folds(
    rows: DataFrame, count: int, repeats: int, seed: int
) -> DataFrame:
    """Add a ``folds`` array column with each row's random stratified fold for every repeat."""
    assignments_df = assign_folds(
        materialize(rows.select("row_id", "label")), count, repeats, seed=seed
    )
    fold_cols = (
        F.max(when(col("repeat_no") == repeat, col("fold_no")))
        for repeat in range(repeats)
    )
    folds_df = assignments_df.groupBy("row_id").agg(array(*fold_cols).alias("folds"))
    return materialize_as_parquet(shuffle_join(rows, folds_df), "folds")


def _get_matrix_row(matrix: np.ndarray, row_index: Column) -> Column:
    """Return one row of a small integer matrix as an array column."""
    return from_json(lit(str(matrix.tolist())), "array<array<int>>")[row_index]


class Folds(TrainingSet):
    """A training set for cross-validation. The ``folds`` column holds each row's fold per repeat.

    Fit ``repeat * per_repeat + fold`` holds out that fold. The last fit, ``full``, uses all rows.
    Per trial, ``judges`` gives the fit that scores the row and ``teach`` flags training rows.
    """

    def __init__(self, rows: DataFrame, count: int, repeats: int = 1):
        self.count, self.repeats = count, repeats
        scoring_fits, train_mask = self._layout()
        # A fit excludes the rows it scores in a trial and all of that trial's non-training rows.
        weights = np.ones((len(scoring_fits), scoring_fits.max() + 1), int)
        for trial_fits, is_train in zip(scoring_fits.T, train_mask.T):
            weights[np.arange(len(trial_fits)), trial_fits] = weights[
                np.ix_(is_train == 0, trial_fits)
            ] = 0
        self.per_repeat = weights.shape[1]
        self.trials = repeats * scoring_fits.shape[1]
        self.full = repeats * self.per_repeat

        def lookup_by_fold(matrix: np.ndarray, stride: int = 0) -> Column:
            repeat_cols = (
                _get_matrix_row(matrix + repeat * stride, col("folds")[repeat])
                for repeat in range(repeats)
            )
            return concat(*repeat_cols)

        trial_cols = {
            "judges": lookup_by_fold(scoring_fits, self.per_repeat),
            "teach": lookup_by_fold(train_mask),
        }
        super().__init__(
            rows.withColumns(trial_cols), array_append(lookup_by_fold(weights), 1)
        )

    def _layout(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one repeat's scoring fits and training mask, each ``folds`` values x trials."""
        return np.arange(self.count)[:, None], np.ones((self.count, 1), int)

    @classmethod
    def stratified(
        cls,
        rows: DataFrame,
        count: int = 10,
        repeats: int = 1,
        seed: int = DEFAULT_SEED,
    ) -> Folds:
        """Split ``rows`` into random stratified folds."""
        return cls(_assign_stratified_folds(rows, count, repeats, seed), count, repeats)

    @classmethod
    def given(cls, rows: DataFrame, count: int) -> Folds:
        """Use the predefined folds in the ``fold_no`` column."""
        return cls(materialize(rows.withColumn("folds", array("fold_no"))), count)

    def testable(self) -> list[int]:
        """Return the fits that have both training rows and held-out rows."""
        return [
            fit for fit in range(self.full) if 0 < self.counts[fit].sum() < self.size
        ]


class NestedFolds(Folds):
    """Nested stratified folds; trial ``repeat * count + fold`` tests that outer fold.

    With ``paired``, the other outer folds serve as inner folds. A fit holding out two folds is then
    shared by both trials, which halves the fits. Otherwise each trial has ``count`` inner folds.
    """

    def __init__(
        self,
        rows: DataFrame,
        count: int,
        repeats: int,
        paired: bool,
        seed: int = DEFAULT_SEED,
    ):
        # With only two folds, holding out a pair would leave no training data.
        self.paired = paired and count > 2
        super().__init__(
            _assign_stratified_folds(rows, count**2, repeats, seed), count, repeats
        )

    def testable_trials(self) -> list[int]:
        """Return the trials with a test row and at least two training rows in two inner folds."""
        train_sizes = (
            self.counts[: self.full]
            .sum(axis=1)
            .reshape(self.repeats, -1)[:, : self.count]
        )
        return np.flatnonzero((train_sizes > 1) & (train_sizes < self.size)).tolist()

    def _layout(self) -> tuple[np.ndarray, np.ndarray]:
        """Map the ``count ** 2`` round-robin buckets to folds cyclically to keep folds balanced."""
        num_folds = self.count
        outer_fold, test_fold = np.ix_(
            np.arange(num_folds**2) % num_folds, np.arange(num_folds)
        )
        train_mask = outer_fold != test_fold
        if self.paired:
            pair_ids = np.zeros((num_folds, num_folds), int)
            for pair_id, (fold_a, fold_b) in enumerate(
                combinations(range(num_folds), 2)
            ):
                pair_ids[fold_a, fold_b] = pair_ids[fold_b, fold_a] = pair_id
            inner_fits = pair_ids[outer_fold, test_fold]
        else:
            inner_fits = (
                test_fold * num_folds + (train_mask.cumsum(axis=0) - 1) % num_folds
            )
        return np.where(
            train_mask, num_folds + inner_fits, test_fold
        ), train_mask.astype(int)
