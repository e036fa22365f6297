"""Nearest-neighbour search and neighbour-based oversampling jobs for feature windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from kinetrace.functions.labels import (
    FOCUS_ACTIVITIES,
    collapse_labels,
    decode_focus_labels,
)
from kinetrace.functions.randomness import DEFAULT_SEED
from kinetrace.operators.neighbours import GOOD_RECALL, OTHER_POINTS, nearest_neighbours
from kinetrace.operators.rebalancing import adasyn, replace_classes, smote
from kinetrace.operators.windows import filter_valid_windows
from kinetrace.plans.windows import read_scoring_windows, read_training_windows
from kinetrace.sources.outputs import JobOutput
from kinetrace.sources.tables import read_table


def _read_training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_windows(
        read_table(spark, data_dir, "train_windows").drop("activity")
    )


def knn_join(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Find the exact ``k`` nearest training windows, labelled or not, for every test window."""
    pairs = nearest_neighbours(
        read_scoring_windows(spark, data_dir),
        _read_training_vectors(spark, data_dir),
        k,
    )
    return pairs.select(
        col("row_id").alias("test_row_id"),
        "rank_no",
        col("neighbour_id").alias("train_row_id"),
        "distance",
    )


def approx_knn_graph(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    recall: float = GOOD_RECALL,
    tile_rows: int | None = None,
) -> DataFrame:
    """Build an approximate k-NN graph of training windows, probing only the nearest clusters."""
    windows = _read_training_vectors(spark, data_dir)
    pairs = nearest_neighbours(
        windows, windows, k, [OTHER_POINTS], recall=recall, tile_rows=tile_rows
    )
    return pairs.select("row_id", "rank_no", "neighbour_id", "distance")


def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample focus classes to the majority class size with SMOTE; return the synthetic windows.

    The ``balanced_windows`` table stores them alongside the originals, with a ``synthetic`` flag.
    """
    out = JobOutput.open(spark, output, "smote_oversample")
    balanced = smote(read_training_windows(spark, data_dir, "focus"), seed=seed)
    synthetic = out.table("balanced_windows", balanced).filter("synthetic")
    parent_id = col("row_id").alias("parent_id")
    return synthetic.select(
        "label", "synthetic_no", parent_id, "neighbour_id", "gap", "features"
    )


def adasyn_oversample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rebalance the focus classes with ADASYN, oversampling most where the classes overlap."""
    balanced = adasyn(read_training_windows(spark, data_dir, "focus"), seed=seed)
    return balanced.withColumn("copy_no", col("copy_no").cast("int")).drop("synthetic")


def replace_focus_classes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the seven-class table with sitting and standing oversampled; return counts per class."""
    out = JobOutput.open(spark, output, "replace_focus_classes")
    windows = read_training_windows(spark, data_dir, "focus")
    originals = windows.select(
        "row_id",
        lit(0).alias("copy_no"),
        collapse_labels("activity").alias("seven_class"),
        lit(False).alias("synthetic"),
        "features",
    )
    oversampled = adasyn(windows, seed=seed).withColumn(
        "seven_class", decode_focus_labels("label")
    )
    rebuilt = replace_classes(originals, oversampled, FOCUS_ACTIVITIES, "seven_class")
    return (
        out.table("rebuilt_windows", rebuilt)
        .groupBy("seven_class")
        .agg(
            count_if(~col("synthetic")).alias("original_rows"),
            count_if("synthetic").alias("synthetic_rows"),
        )
    )
