"""Test that results are unchanged after task failures or loss of cached blocks."""

import numpy as np
import pytest
from pyspark import TaskContext

from kinetrace.learners.boosting import GradientBoosting
from kinetrace.learners.trees import DecisionTree, RandomForest
from kinetrace.operators.blocks import CachedBlocks
from kinetrace.operators.splits import hold_out
from kinetrace.operators.windows import lag_features
from tests.support import frame, stack_vectors


@pytest.fixture
def rows(spark):
    return spark.range(0, 200, numPartitions=2).selectExpr(
        "id row_id",
        "id % 2 subject",
        "int(id % 5 = 0) label",
        "array(sin(id), cos(3 * id)) features",
    )


def forest_verdicts(rows):
    return RandomForest(trees=3).fit(rows).transform(rows)


@pytest.mark.parametrize("operator", [hold_out, lag_features, forest_verdicts])
def test_results_are_unchanged_after_task_retry_with_reordered_rows(rows, operator):
    def fail_then_reorder(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[:50]
                raise RuntimeError("executor lost")
            yield batch.take(np.random.permutation(batch.num_rows))

    retried_df = operator(rows.mapInArrow(fail_then_reorder, rows.schema))
    assert sorted(retried_df.collect()) == sorted(operator(rows).collect())


@pytest.mark.parametrize(
    "learner",
    [GradientBoosting(stages=19, depth=1), DecisionTree(max_depth=3)],
)
def test_scores_are_unchanged_after_cache_eviction_between_passes(
    spark, rows, learner, monkeypatch
):
    def fit_and_score():
        return stack_vectors(frame(learner.fit(rows).transform(rows), "row_id").scores)

    def evict_then_aggregate(*args):
        evictions.append(list(spark.sparkContext._jsc.getPersistentRDDs().values()))
        for rdd in evictions[-1]:
            rdd.unpersist(True)
        return original_aggregate(*args)

    expected = fit_and_score()
    original_aggregate = CachedBlocks.total_of_partitions
    evictions = []
    monkeypatch.setattr(CachedBlocks, "total_of_partitions", evict_then_aggregate)
    np.testing.assert_array_equal(fit_and_score(), expected)
    assert any(evictions)
