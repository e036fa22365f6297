"""Jobs that correct archived predictions with specialist overrides and temporal smoothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from kinetrace.functions.labels import (
    FOCUS_ACTIVITIES,
    SEVEN_CLASSES,
    collapse_labels,
    is_activity,
)
from kinetrace.operators import overrides, sequences
from kinetrace.operators.metrics import confusion_matrix
from kinetrace.operators.ordering import add_row_numbers, range_chunks
from kinetrace.operators.overrides import Specialist
from kinetrace.session import run_concurrently
from kinetrace.sources.outputs import JobOutput
from kinetrace.sources.tables import read_table
from kinetrace.sources.text import attach_column, read_column, write_column

# Specialist configurations: model, epoch and exclusive confidence threshold.
MAIN_SPECIALIST = Specialist("residual_focal", 1, 0.8)
CAPPED_SPECIALIST = Specialist("conv", 9, 0.8)
CASCADE = (
    Specialist("conv", 9, 0.9),
    Specialist("residual", 9, 0.8),
    Specialist("conv_focal", 9, 0.6),
)


def _read_scored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_windows")


def _read_specialist_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specialist_scores")


def publish_corrections(
    out: JobOutput, corrected: DataFrame, name: str, order: str
) -> None:
    """Write the final labels to the text file ``name`` and report override statistics."""
    focus_matrix = confusion_matrix(
        corrected, "stack_class", "specialist_class", classes=FOCUS_ACTIVITIES
    )
    run_concurrently(
        out.spark,
        lambda: write_column(out, name, corrected, "final_class", order),
        lambda: out.report("sitting_or_standing", focus_matrix),
        lambda: out.report(
            "overrides", corrected.agg(count_if("changed").alias("changes"))
        ),
    )


def correct_predictions_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = MAIN_SPECIALIST.model,
    epoch: int = MAIN_SPECIALIST.epoch,
    threshold: float = MAIN_SPECIALIST.threshold,
) -> DataFrame:
    """Change standing to sitting where a specialist is confident, and write the corrected file."""
    out = JobOutput.open(spark, output, "correct_predictions")
    specialist_scores = Specialist(model, epoch).opinions(
        _read_specialist_scores(spark, data_dir)
    )
    joined = add_row_numbers(_read_scored_windows(spark, data_dir)).join(
        specialist_scores, "row_id", "left"
    )
    corrected = overrides.override_above_threshold(joined, threshold).select(
        "row_id", "line_no", "stack_class", "specialist_class", "final_class", "changed"
    )
    stored = out.table("corrected_windows", corrected)
    publish_corrections(out, stored, "corrected_labels", "line_no")
    return stored


def correct_prediction_files(
    spark: SparkSession,
    primary_file: str,
    class_file: str,
    confidence_file: str,
    output: str | None = None,
    threshold: float = MAIN_SPECIALIST.threshold,
) -> DataFrame:
    """Correct a prediction file using a specialist's line-aligned class and confidence files."""
    out = JobOutput.open(spark, output, "correct_prediction_files")
    lines = read_column(spark, primary_file, "stack_class", "int")
    lines = attach_column(lines, read_column(spark, class_file, "focus_class", "int"))
    lines = attach_column(
        lines, read_column(spark, confidence_file, "confidence", "double")
    )
    corrected = overrides.override_above_threshold(
        overrides.decode_scores(lines), threshold
    )
    stored = out.table("corrected_windows", corrected.drop("focus_class", "confidence"))
    publish_corrections(out, stored, "corrected_labels", "line_no")
    return stored


def shared_focus_windows(
    spark: SparkSession,
    data_dir: str,
    model: str = MAIN_SPECIALIST.model,
    epoch: int = MAIN_SPECIALIST.epoch,
) -> DataFrame:
    """List for review the windows both the stack and a specialist predict as sitting or standing."""
    specialist_scores = _read_specialist_scores(spark, data_dir).filter(
        Specialist(model, epoch).wrote()
    )
    candidates = overrides.shared_candidates(
        _read_scored_windows(spark, data_dir), specialist_scores
    )
    return candidates.select("row_id", "subject", "stack_class", "specialist_class")


def disagreement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stack with each specialist on windows both predict as sitting or standing."""
    return overrides.build_disagreement_matrix(
        _read_scored_windows(spark, data_dir), _read_specialist_scores(spark, data_dir)
    )


def override_cascade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply three specialists' standing-to-sitting overrides in order; report changes per stage."""
    out = JobOutput.open(spark, output, "override_cascade")
    corrected = overrides.override_in_stages(
        _read_scored_windows(spark, data_dir),
        _read_specialist_scores(spark, data_dir),
        CASCADE,
    )
    stored = out.table(
        "cascade", corrected.select("row_id", "stack_class", "final_class", "stage_no")
    )
    stage_metrics = (
        struct(
            lit(stage_no).alias("stage_no"),
            lit(specialist.model).alias("model"),
            count_if(col("stage_no") == stage_no).alias("changes"),
        )
        for stage_no, specialist in enumerate(CASCADE, 1)
    )
    changes = stored.agg(array(*stage_metrics).alias("stages")).select(inline("stages"))
    out.report("changes_per_stage", changes)
    return stored


def capped_override(
    spark: SparkSession, data_dir: str, max_changes: int = 10
) -> DataFrame:
    """Apply only the ``max_changes`` most confident overrides, to limit specialist errors."""
    corrected = overrides.override_most_confident(
        _read_scored_windows(spark, data_dir),
        _read_specialist_scores(spark, data_dir),
        CAPPED_SPECIALIST,
        max_changes,
    )
    return corrected.select("row_id", "final_class", "changed")


def override_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes, fixes and regressions each specialist and threshold would produce."""
    return overrides.threshold_sweep(
        _read_scored_windows(spark, data_dir), _read_specialist_scores(spark, data_dir)
    )


def label_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-length encode each subject's predicted activities."""
    return sequences.find_runs(_read_scored_windows(spark, data_dir), "stack_class")


def smooth_labels(spark: SparkSession, data_dir: str, max_length: int = 1) -> DataFrame:
    """Smooth isolated prediction errors, such as one standing window within a run of sitting."""
    smoothed = sequences.smooth_short_runs(
        _read_scored_windows(spark, data_dir), "stack_class", max_length=max_length
    )
    is_changed = col("smoothed_class") != col("stack_class")
    return smoothed.select(
        "row_id", "subject", "smoothed_class", is_changed.alias("changed")
    )


def transition_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag predicted postural transitions that are preceded and followed by the same activity."""
    return sequences.find_invalid_transitions(label_runs(spark, data_dir))


def activity_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count class-to-class transitions in the true and predicted labels."""
    valid_windows = (
        _read_scored_windows(spark, data_dir)
        .filter(is_activity("activity") & col("stack_class").isin(*SEVEN_CLASSES))
        .withColumn("label", collapse_labels("activity"))
    )
    count_columns = {"true_pairs": "label", "predicted_pairs": "stack_class"}
    return sequences.count_transitions(valid_windows, count_columns, SEVEN_CLASSES)


def correction_gain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy at each stage: forest, stack, override and smoothing."""
    windows = _read_scored_windows(spark, data_dir)
    joined = windows.join(
        MAIN_SPECIALIST.objections(_read_specialist_scores(spark, data_dir)),
        "row_id",
        "left",
    )
    overridden = overrides.override_above_threshold(joined, MAIN_SPECIALIST.threshold)
    smoothed = sequences.smooth_short_runs(
        overridden, "final_class", chunk=range_chunks(windows, "row_id")
    )
    prediction_columns = {
        "forest": "forest_class",
        "stack": "stack_class",
        "override": "final_class",
        "smoothed": "smoothed_class",
    }
    stage_metrics = (
        struct(
            lit(stage).alias("stage"),
            count("*").alias("judged"),
            count_if(col(prediction_col) == collapse_labels("activity")).alias(
                "correct"
            ),
        )
        for stage, prediction_col in prediction_columns.items()
    )
    return (
        smoothed.filter(is_activity("activity"))
        .agg(array(*stage_metrics).alias("stages"))
        .select(inline("stages"))
        .withColumn("accuracy", try_divide("correct", "judged"))
    )
