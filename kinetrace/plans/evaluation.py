"""Reports on archived predictions, cross-validation scores and training logs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    when,
)

from kinetrace.functions.arrays import is_finite_vector
from kinetrace.functions.labels import (
    FOCUS_CLASSES,
    SEVEN_CLASSES,
    binary_label,
    collapse_labels,
    is_activity,
)
from kinetrace.functions.scores import top_class, top_probability
from kinetrace.operators import curves, metrics
from kinetrace.sources.outputs import JobOutput
from kinetrace.sources.run_logs import score_log
from kinetrace.sources.tables import read_table
from kinetrace.sources.text import read_scores, write_matrix, write_scores

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY per group.
QUANTILE_ACCURACY = 1000


def confusion_matrix_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the stack's confusion matrix and write it as a dense text matrix."""
    out = JobOutput.open(spark, output, "confusion_matrix_export")
    labelled_predictions = (
        read_table(spark, data_dir, "scored_windows")
        .filter(is_activity("activity"))
        .withColumns(
            {"label": collapse_labels("activity"), "prediction": col("stack_class")}
        )
    )
    counts = metrics.with_label_share(metrics.confusion_matrix(labelled_predictions))
    matrix = out.table("confusion_counts", counts)
    write_matrix(out, "confusion_matrix", matrix)
    return matrix


def accuracy_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stack's and the forest's seven-class and binary accuracy for every subject."""
    predictions = (
        read_table(spark, data_dir, "scored_windows")
        .withColumnsRenamed({"stack_class": "stack", "forest_class": "forest"})
        .unpivot(["subject", "activity"], ["stack", "forest"], "model", "prediction")
    )
    prediction = col("prediction")
    is_evaluable = is_activity("activity") & prediction.isNotNull()
    is_correct = prediction == collapse_labels("activity")
    is_binary_correct = prediction.isin(*SEVEN_CLASSES) & (
        binary_label(prediction) == binary_label("activity")
    )
    return predictions.groupBy("subject", "model").agg(
        count_if(is_evaluable).alias("judged"),
        avg(when(is_evaluable, is_correct.cast("double"))).alias("accuracy"),
        avg(when(is_evaluable, is_binary_correct.cast("double"))).alias(
            "binary_accuracy"
        ),
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the stack and the forest agree, and which is correct when they differ."""
    windows = read_table(spark, data_dir, "scored_windows").withColumnsRenamed(
        {"stack_class": "stack", "forest_class": "forest"}
    )
    true_label = when(is_activity("activity"), collapse_labels("activity"))
    return metrics.agreement(windows, "stack", "forest", true_label)


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's fold accuracies per model with the mean and box-plot statistics."""
    return metrics.summarize_scores(
        metrics.get_latest_successful_folds(read_table(spark, data_dir, "fold_scores"))
    )


def fold_score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot whiskers and outlier counts to identify models with unstable fold scores."""
    return metrics.score_whiskers(
        metrics.get_latest_successful_folds(read_table(spark, data_dir, "fold_scores"))
    )


def log_run_scores(
    spark: SparkSession,
    deliveries: Iterable[DataFrame],
    log_path: str,
    task: str = "archive",
) -> DataFrame:
    """Append each run's mean scores to the run log, and return the best model per run.

    Each batch in ``deliveries`` must contain all ``fold_scores`` rows for its runs. Runs that are
    already logged are skipped.
    """
    log = score_log(spark, log_path)
    for batch in deliveries:
        mean_scores = (
            metrics.get_latest_successful_folds(batch)
            .groupBy(col("run_id").cast("string").alias("run_id"), "model")
            .agg(avg("accuracy").alias("mean_accuracy"))
        )
        log.append(
            mean_scores.withColumns({"task": lit(task), "description": col("model")})
        )
    return metrics.select_best_models(log.read().filter(col("task") == task))


def _read_evaluated_examples(
    spark: SparkSession, data_dir: str, phase: str | None = None
) -> DataFrame:
    logits = read_table(spark, data_dir, "training_logits")
    if phase:
        logits = logits.filter(col("phase") == phase)
    return curves.judge_logits(logits).dropDuplicates([*curves.EXAMPLE_KEY, "phase"])


def epoch_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted, class-weighted and focal loss per run, epoch and phase from logged logits."""
    return curves.epoch_metrics(_read_evaluated_examples(spark, data_dir)).drop(
        "last_batch_no", "accuracy"
    )


def running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative training accuracy over the batches of each epoch."""
    return curves.cumulative_accuracy(
        _read_evaluated_examples(spark, data_dir, "train")
    )


def best_epoch_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's best validation accuracy and lowest loss so far, for epoch selection."""
    epochs = (
        curves.epoch_metrics(
            _read_evaluated_examples(spark, data_dir, "valid"), by=["run_id", "epoch"]
        )
        .filter(col("used") > 0)
        .select("run_id", "epoch", "accuracy", "focal_loss")
    )
    return curves.best_so_far(epochs, "accuracy", "focal_loss")


def epoch_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the specialist's validation confusion matrix for every run and epoch."""
    return metrics.confusion_matrix(
        _read_evaluated_examples(spark, data_dir, "valid"),
        by=["run_id", "epoch"],
        classes=FOCUS_CLASSES,
        name="examples",
    )


def export_epoch_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each validation epoch's classes and confidences as line-aligned text files.

    A rerun overwrites the epochs present in its input. The result is read back from the files.
    """
    out = JobOutput.open(spark, output, "export_epoch_scores")
    scores = (
        read_table(spark, data_dir, "training_logits")
        .filter(
            (col("phase") == "valid") & is_finite_vector("logits", len(FOCUS_CLASSES))
        )
        .withColumns(
            {
                "focus_class": top_class("logits"),
                "confidence": top_probability("logits"),
            }
        )
        .dropDuplicates(list(curves.EXAMPLE_KEY))
    )
    write_scores(out, "epoch_scores", scores, by=["run_id", "epoch"], order="sample_id")
    return read_scores(
        spark, out.path("epoch_scores"), by={"run_id": "bigint", "epoch": "int"}
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each specialist's confidence quantiles per class, for threshold tuning."""
    quantiles = percentile_approx("confidence", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        read_table(spark, data_dir, "specialist_scores")
        .filter(
            col("focus_class").isin(*FOCUS_CLASSES) & col("confidence").between(0, 1)
        )
        .dropDuplicates(["row_id", "model", "epoch"])
        .groupBy("model", "epoch", "focus_class")
        .agg(
            count("*").alias("scores"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p10", "p50", "p90"])
            ),
        )
    )
