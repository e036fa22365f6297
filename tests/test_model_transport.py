"""Tests that a Python worker keeps only one copy of a large model's arrays in memory."""

import numpy as np
from pyspark.core import broadcast

from kinetrace.learners.base import MatrixModel


def test_worker_does_not_retain_pickled_copy_of_large_model(spark):
    weights = np.arange(1 << 20, dtype=float)

    def get_weight_sum_and_overhead(features):
        values = [
            broadcast_var.value
            for broadcast_var in broadcast._broadcastRegistry.values()
        ]
        buffers = [
            buf
            for value in values
            for buf in (value if isinstance(value, list) else [value])
        ]
        unshared_buffers = (
            buf
            for buf in buffers
            if not np.shares_memory(np.frombuffer(buf, "u1"), weights)
        )
        return np.tile(
            [weights.sum(), sum(map(len, unshared_buffers))], (len(features), 1)
        )

    model = MatrixModel(
        np.arange(2, dtype=np.int32), np.ones(2, bool), 1, get_weight_sum_and_overhead
    )
    (scored_row,) = model.transform(
        spark.range(1).selectExpr("array(double(id)) features")
    ).collect()
    weight_sum, overhead_bytes = scored_row.scores
    assert weight_sum == weights.sum() and overhead_bytes < weights.nbytes / 100
