"""Mergeable quantile sketches with a relative error bound (DDSketch: Masson, Rim and Lee 2019).

A sketch is a set of rows that count values in logarithmic buckets. Merging sums the counts, so the
result is independent of partitioning, and sketches from separate batches can be stored and merged
later.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    lit,
    log,
    sort_array,
    struct,
    when,
)

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
MIN_INDEXABLE_VALUE = 1e-9
ZERO_BUCKET = math.floor(math.log(MIN_INDEXABLE_VALUE, BUCKET_GROWTH_FACTOR)) - 1


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of ``bucket`` and ``count`` rows for each group.

    Nulls are skipped, and values below ``MIN_INDEXABLE_VALUE`` are treated as 0.
    """
    log_index = ceil(log(BUCKET_GROWTH_FACTOR, value_col)).cast("int")
    bucket = when(col(value_col) >= MIN_INDEXABLE_VALUE, log_index).otherwise(
        ZERO_BUCKET
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial or finer-grained sketches into one sketch per combination of ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's ``size`` and estimated value at rank ``ceil(p * size)`` per probability.

    Each sketch is collected into a single row, with 230 buckets per order of magnitude.
    """

    def estimate_quantile(probability: float) -> Column:
        def accumulate_to_rank(acc: Column, entry: Column) -> Column:
            next_acc = entry.withField("count", acc["count"] + entry["count"])
            return when(acc["count"] < probability * col("size"), next_acc).otherwise(
                acc
            )

        initial = col("buckets")[0].withField("count", lit(0).cast("bigint"))
        bucket = aggregate("buckets", initial, accumulate_to_rank)["bucket"]
        bucket_value = (
            2 * F.pow(lit(BUCKET_GROWTH_FACTOR), bucket) / (BUCKET_GROWTH_FACTOR + 1)
        )
        return when(bucket == ZERO_BUCKET, 0.0).otherwise(bucket_value)

    buckets = sort_array(collect_list(struct("bucket", "count")))
    aggregated = sketches.groupBy(*keys).agg(
        F.sum("count").alias("size"), buckets.alias("buckets")
    )
    return aggregated.select(
        *keys,
        "size",
        *(estimate_quantile(probabilities[name]).alias(name) for name in probabilities),
    )
