"""Classification metrics and cross-validation score summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    percentile,
    struct,
    try_divide,
    when,
)

from kinetrace.functions.arrays import as_column

STACK_MODEL = "stack"
SCORE_TOLERANCE = 1e-9
MAX_CLASSES = 255


def label_counts(
    df: DataFrame, label_col: str = "label", by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows per group and label."""
    return df.groupBy(*by, label_col).agg(count("*").alias("rows"))


def per_class(df: DataFrame, *agg_exprs: Column) -> list[Row]:
    """Collect ``agg_exprs`` per ``label``, ascending. Raise on null labels or too many classes."""
    class_stats = (
        df.groupBy("label").agg(*agg_exprs).orderBy("label").take(MAX_CLASSES + 1)
    )
    if len(class_stats) > MAX_CLASSES or any(row.label is None for row in class_stats):
        raise ValueError(
            f"labels must not be null, and at most {MAX_CLASSES} may occur"
        )
    return class_stats


def accuracy(
    df: DataFrame,
    label_col: str = "label",
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute counts and accuracy over labelled rows. Null predictions count as incorrect."""
    counts_df = df.groupBy(*by).agg(
        count(label_col).alias("tested"),
        count_if(col(label_col) == col(prediction_col)).alias("correct"),
    )
    return counts_df.withColumn("accuracy", try_divide("correct", "tested"))


def agreement(
    df: DataFrame,
    first_col: str,
    second_col: str,
    label_col: Column | str | None = None,
) -> DataFrame:
    """Summarize in one row how often two prediction columns agree where both are non-null.

    With ``label_col``, ``<column>_right`` counts the disagreements in which that column is correct.
    """
    is_match = col(first_col) == col(second_col)
    agg_exprs = [
        count("*").alias("windows"),
        count(is_match).alias("compared"),
        count_if(is_match).alias("agreed"),
        try_divide(count_if(is_match), count(is_match)).alias("agreement"),
    ]
    if label_col is not None:
        agg_exprs += [
            count_if(~is_match & (col(name) == as_column(label_col))).alias(
                f"{name}_right"
            )
            for name in (first_col, second_col)
        ]
    return df.agg(*agg_exprs)


def build_class_grid(
    groups: DataFrame,
    classes: Column,
    row_key: str,
    column_key: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the Cartesian product of the ``classes`` array with itself, per row of ``groups``."""
    return groups.withColumn(row_key, explode(classes)).select(
        *by, row_key, explode(classes).alias(column_key)
    )


def confusion_matrix(
    df: DataFrame,
    label_col: str = "label",
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
    classes: Sequence | None = None,
    name: str = "windows",
    groups: DataFrame | None = None,
) -> DataFrame:
    """Count the rows per label and prediction for each group, including zero counts.

    The matrix spans ``classes``, or else every value that occurs in either column. With fixed
    ``classes``, ``groups`` may list the groups to report, so that empty ones get a matrix too.
    """
    keys = [*by, label_col, prediction_col]
    counts_df = (
        df.dropna(subset=[label_col, prediction_col])
        .groupBy(*keys)
        .agg(count("*").alias(name))
    )
    if classes is None:
        observed = array_union(collect_set(label_col), collect_set(prediction_col))
        groups = counts_df.groupBy(*by).agg(observed.alias("_classes"))
        classes_col = col("_classes")
    else:
        groups = counts_df.groupBy(*by).count() if groups is None else groups
        classes_col = lit(list(classes))
    grid_df = build_class_grid(groups, classes_col, label_col, prediction_col, by)
    return grid_df.join(counts_df, keys, "left").fillna(0, [name])


def with_label_share(matrix_df: DataFrame) -> DataFrame:
    """Add ``label_share``, the count normalized by true label; on the diagonal it is the recall."""
    row_total = F.sum("windows").over(Window.partitionBy("label"))
    return matrix_df.withColumn("label_share", try_divide("windows", row_total))


def matrix_accuracy(matrix_df: DataFrame) -> DataFrame:
    """Compute the total count, correct count and accuracy from a confusion matrix."""
    diagonal = when(col("label") == col("prediction"), col("windows"))
    totals_df = matrix_df.agg(
        F.sum("windows").alias("tested"), F.sum(diagonal).alias("correct")
    )
    return totals_df.withColumn("accuracy", try_divide("correct", "tested"))


def majority_vote(
    df: DataFrame, by: Sequence[str], prediction_col: str = "prediction"
) -> DataFrame:
    """Return each group's most frequent prediction (smallest on ties), its votes and the total."""
    counts_df = df.groupBy(*by, prediction_col).agg(count("*").alias("votes"))
    return counts_df.groupBy(*by).agg(
        F.sum("votes").alias("voters"),
        min_by(prediction_col, struct(-col("votes"), prediction_col)).alias(
            "prediction"
        ),
        F.max("votes").alias("votes"),
    )


def get_latest_successful_folds(attempts_df: DataFrame) -> DataFrame:
    """Return each fold's accuracy from its latest successful attempt, the highest on ties."""
    return (
        attempts_df.filter(col("accuracy").between(0, 1))
        .groupBy("run_id", "model", "repeat_no", "fold_no")
        .agg(F.max(struct("finished_at", "accuracy"))["accuracy"].alias("accuracy"))
    )


def summarize_scores(
    folds_df: DataFrame, by: Sequence[str] = ("run_id", "model")
) -> DataFrame:
    """Compute the mean and five-number summary of fold accuracies."""
    quartiles = percentile("accuracy", [0.25, 0.5, 0.75])
    return folds_df.groupBy(*by).agg(
        count("accuracy").alias("folds"),
        avg("accuracy").alias("mean_accuracy"),
        F.min("accuracy").alias("min_accuracy"),
        quartiles[0].alias("lower_quartile"),
        quartiles[1].alias("median_accuracy"),
        quartiles[2].alias("upper_quartile"),
        F.max("accuracy").alias("max_accuracy"),
    )


def score_whiskers(
    folds_df: DataFrame, by: Sequence[str] = ("run_id", "model")
) -> DataFrame:
    """Compute box plot whiskers and count the outlier folds using the 1.5 IQR rule."""
    score = col("accuracy")
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    margin = 1.5 * (q3 - q1) + SCORE_TOLERANCE
    is_low_outlier = score < q1 - margin
    is_high_outlier = score > q3 + margin
    return (
        folds_df.join(summarize_scores(folds_df, by), list(by))
        .groupBy(*by)
        .agg(
            F.min(least(when(~is_low_outlier, score), q1)).alias("lower_whisker"),
            F.max(greatest(when(~is_high_outlier, score), q3)).alias("upper_whisker"),
            count_if(is_low_outlier).alias("low_outliers"),
            count_if(is_high_outlier).alias("high_outliers"),
        )
    )


def select_best_models(scores_df: DataFrame) -> DataFrame:
    """Return each run's best model by mean accuracy (first name on ties) and the stack's score."""
    score = col("mean_accuracy")
    runs_df = scores_df.groupBy("run_id").agg(
        count("*").alias("models"),
        F.max(score).alias("best_accuracy"),
        F.max(when(col("model") == STACK_MODEL, score)).alias("stack_accuracy"),
    )
    return (
        scores_df.join(runs_df, "run_id")
        .filter(score >= col("best_accuracy") - SCORE_TOLERANCE)
        .groupBy(*runs_df.columns)
        .agg(F.min("model").alias("best_model"))
        .select("run_id", "models", "best_model", "best_accuracy", "stack_accuracy")
    )
