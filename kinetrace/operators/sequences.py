"""Run-length encoding of each subject's labels, and the continuity rules built on it.

An activity usually lasts many windows, so short runs and postural transitions that return to the
same posture are likely errors. Rows with a null label are dropped before the series is processed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from kinetrace.functions.arrays import all_of
from kinetrace.functions.labels import TRANSITION
from kinetrace.operators.metrics import build_class_grid
from kinetrace.operators.ordering import (
    CHUNK_COL,
    with_bounded_window_columns,
    range_chunks,
)


def find_runs(
    df: DataFrame, label_col: str, key: str = "subject", order_col: str = "row_id"
) -> DataFrame:
    """Return one row per maximal run of a label, with its number, bounds, length and adjacent labels.

    Partial runs are first found within each chunk of the series. A per-chunk summary then determines
    which of them continue across a chunk boundary and how many runs precede the chunk.
    """
    chunk = range_chunks(df, order_col)
    series_df = df.select(
        key, order_col, col(label_col).alias("label"), chunk.alias(CHUNK_COL)
    )
    row_window = Window.partitionBy(key, CHUNK_COL).orderBy(order_col)
    partial_runs_df = (
        series_df.filter(col("label").isNotNull())
        .withColumn("starts", ~lag("label").over(row_window).eqNullSafe(col("label")))
        .withColumn("piece", count_if("starts").over(row_window))
        .groupBy(key, CHUNK_COL, "piece", "label")
        .agg(
            F.min(order_col).alias("first"),
            F.max(order_col).alias("last"),
            count("*").alias("length"),
        )
    )

    key_window = Window.partitionBy(key).orderBy(CHUNK_COL)
    continues_run = col("label_before").eqNullSafe(col("opening")).cast("int")
    chunk_summary_df = (
        partial_runs_df.groupBy(key, CHUNK_COL)
        .agg(
            count("*").alias("pieces"),
            min_by("label", "piece").alias("opening"),
            max_by("label", "piece").alias("closing"),
        )
        .withColumn("label_before", lag("closing").over(key_window))
        .withColumn("label_after", lead("opening").over(key_window))
        .withColumn(
            "offset",
            F.sum(col("pieces") - continues_run).over(key_window) - col("pieces"),
        )
    )

    run_window = Window.partitionBy(key, CHUNK_COL).orderBy("piece")
    return (
        partial_runs_df.withColumn("previous", lag("label").over(run_window))
        .withColumn("next", lead("label").over(run_window))
        .join(chunk_summary_df, [key, CHUNK_COL])
        .groupBy(key, (col("offset") + col("piece")).alias("run_no"), "label")
        .agg(
            F.min("first").alias(f"first_{order_col}"),
            F.max("last").alias(f"last_{order_col}"),
            F.sum("length").alias("windows"),
            min_by(coalesce("previous", "label_before"), "first").alias(
                "previous_label"
            ),
            max_by(coalesce("next", "label_after"), "last").alias("next_label"),
        )
    )


def find_invalid_transitions(
    runs: DataFrame, transition_class: int = TRANSITION
) -> DataFrame:
    """Return the postural transition runs that have the same ``surrounding_class`` on both sides."""
    adjacent_labels_match = col("previous_label") == col("next_label")
    return (
        runs.filter((col("label") == transition_class) & adjacent_labels_match)
        .withColumnRenamed("previous_label", "surrounding_class")
        .drop("run_no", "label", "next_label")
    )


def smooth_short_runs(
    df: DataFrame,
    label_col: str,
    output_col: str = "smoothed_class",
    max_length: int = 1,
    key: str = "subject",
    order_col: str = "row_id",
    chunk: Column | None = None,
) -> DataFrame:
    """Relabel runs of up to ``max_length`` rows that lie between longer runs of the same label.

    Smoothing is a single pass over the original labels: 4 4 5 4 4 becomes all 4, while
    4 4 5 4 5 5 is unchanged.
    """
    chunk = range_chunks(df, order_col) if chunk is None else chunk
    context_offsets = range(1, max_length + 2)

    def build_smoothed_column(window_spec: WindowSpec) -> dict[str, Column]:
        def label_at(offset: int) -> Column:
            return (
                lead(label_col, offset).over(window_spec) if offset else col(label_col)
            )

        replacements = []
        for first in range(1 - max_length, 1):
            for last in range(first + max_length):
                outer_label = label_at(first - 1)
                run_checks = (
                    label_at(offset) == label_at(0)
                    for offset in range(first, last + 1)
                    if offset
                )
                context_checks = (
                    (label_at(first - i) == outer_label)
                    & (label_at(last + i) == outer_label)
                    for i in context_offsets
                )
                replacements.append(
                    when(all_of([*run_checks, *context_checks]), outer_label)
                )
        return {output_col: coalesce(*replacements, label_at(0))}

    labelled_df = df.filter(col(label_col).isNotNull())
    return with_bounded_window_columns(
        labelled_df,
        key,
        order_col,
        build_smoothed_column,
        2 * max_length,
        2 * max_length,
        chunk,
    )


def count_transitions(
    df: DataFrame,
    label_cols: Mapping[str, str],
    classes: Sequence[int],
    key: str = "subject",
    order_col: str = "row_id",
) -> DataFrame:
    """Count how often ``to_class`` directly follows ``from_class``, including zero counts.

    ``label_cols`` maps each output count column to its source label column.
    """

    def build_transition_pairs(window_spec: WindowSpec) -> dict[str, Column]:
        pairs = (
            struct(
                lit(name).alias("counted"),
                lag(label_col).over(window_spec).alias("from_class"),
                col(label_col).alias("to_class"),
            )
            for name, label_col in label_cols.items()
        )
        return {"_steps": array(*pairs)}

    counts_df = (
        with_bounded_window_columns(
            df, key, order_col, build_transition_pairs, before=1
        )
        .select(inline("_steps"))
        .groupBy("from_class", "to_class")
        .agg(*(count_if(col("counted") == name).alias(name) for name in label_cols))
    )
    grid_df = build_class_grid(
        df.sparkSession.range(1), lit(list(classes)), "from_class", "to_class"
    )
    return grid_df.join(counts_df, ["from_class", "to_class"], "left").fillna(
        0, list(label_cols)
    )
