"""Utilities for spans: half-open ranges within documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
)

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def coalesce_spans(spans_col: str) -> Column:
    """Return ``spans_col`` with nulls replaced by an empty array."""
    return coalesce(spans_col, array().cast(SPANS_SCHEMA))


def merge_spans(ranges: DataFrame, output_col: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges into a sorted array per document ``key``."""
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("island", count_if("opens").over(doc_window))
        .groupBy("key", "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", "end")))
            .cast(SPANS_SCHEMA)
            .alias(output_col)
        )
    )
