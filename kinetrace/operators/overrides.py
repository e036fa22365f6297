"""Override a primary model's predictions with high-confidence specialist predictions.

The primary model's most common error is misclassifying sitting as standing. A specialist model that
only predicts sitting, standing and other may override it, in that direction only.

``scores`` tables contain ``row_id``, ``model``, ``epoch``, ``focus_class`` and ``confidence``.
Scores are deduplicated before any join to avoid row fan-out and task skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnan,
    lit,
    when,
)

from kinetrace.functions.labels import (
    FOCUS_ACTIVITIES,
    FOCUS_CLASSES,
    SITTING,
    STANDING,
    decode_focus_labels,
)
from kinetrace.operators.metrics import confusion_matrix
from kinetrace.operators.windows import filter_classes

SPECIALIST_KEY = ["model", "epoch"]


def is_confident(threshold: Column | float, target_class: int = SITTING) -> Column:
    """Check that ``specialist_class`` is ``target_class`` with confidence strictly above ``threshold``."""
    confidence = col("confidence")
    return (
        (col("specialist_class") == target_class)
        & (confidence > threshold)
        & ~isnan(confidence)
    )


def decode_scores(scores: DataFrame) -> DataFrame:
    """Add ``specialist_class``, the activity code decoded from ``focus_class``."""
    return scores.withColumn("specialist_class", decode_focus_labels("focus_class"))


def _decode_valid_scores(scores: DataFrame) -> DataFrame:
    """Decode scores, dropping invalid classes that could be mistaken for activity codes."""
    return decode_scores(filter_classes(scores, FOCUS_CLASSES, "focus_class"))


@dataclass(frozen=True)
class Specialist:
    """A model at a given epoch, and the confidence threshold its predictions must exceed."""

    model: str
    epoch: int
    threshold: float = 0.8

    def wrote(self) -> Column:
        """Return a predicate that matches this specialist's scores."""
        return (col("model") == self.model) & (col("epoch") == self.epoch)

    def opinions(self, scores: DataFrame) -> DataFrame:
        """Return this specialist's predicted class and confidence, one row per window."""
        predictions_df = decode_scores(scores.filter(self.wrote()))
        return predictions_df.select(
            "row_id", "specialist_class", "confidence"
        ).dropDuplicates(["row_id"])

    def objections(self, scores: DataFrame, target_class: int = SITTING) -> DataFrame:
        """Return the predictions of ``target_class`` above the threshold. Supports streaming."""
        return self.opinions(
            _decode_valid_scores(scores).filter(
                is_confident(self.threshold, target_class)
            )
        )


def _apply_override(
    df: DataFrame, should_override: Column, target_class: int
) -> DataFrame:
    final_class = when(should_override, target_class).otherwise(col("stack_class"))
    return df.withColumns(
        {"final_class": final_class, "changed": coalesce(should_override, lit(False))}
    )


def override_above_threshold(
    aligned_df: DataFrame,
    threshold: float = 0.8,
    source_class: int = STANDING,
    target_class: int = SITTING,
) -> DataFrame:
    """Add ``final_class`` and ``changed`` to rows that contain both models' predictions."""
    should_override = (col("stack_class") == source_class) & is_confident(
        threshold, target_class
    )
    return _apply_override(aligned_df, should_override, target_class)


def corrections(
    windows: DataFrame,
    scores: DataFrame,
    specialist: Specialist,
    source_class: int = STANDING,
    target_class: int = SITTING,
) -> DataFrame:
    """Return only the windows that ``specialist`` overrides. Either input may be a stream."""
    candidates_df = windows.filter(col("stack_class") == source_class)
    overridden_df = candidates_df.join(
        specialist.objections(scores, target_class), "row_id"
    )
    return overridden_df.withColumnRenamed("specialist_class", "final_class")


def override_most_confident(
    windows: DataFrame,
    scores: DataFrame,
    specialist: Specialist,
    max_changes: int = 10,
    source_class: int = STANDING,
    target_class: int = SITTING,
) -> DataFrame:
    """Apply the ``max_changes`` most confident corrections, breaking ties by lowest row id."""
    top_corrections_df = (
        corrections(windows, scores, specialist, source_class, target_class)
        .orderBy(desc("confidence"), "row_id")
        .limit(max_changes)
        .select("row_id", lit(True).alias("changed"))
    )
    return _apply_override(
        windows.join(top_corrections_df, "row_id", "left"), col("changed"), target_class
    )


def override_in_stages(
    windows: DataFrame,
    scores: DataFrame,
    stages: Sequence[Specialist],
    source_class: int = STANDING,
    target_class: int = SITTING,
) -> DataFrame:
    """Apply specialists in order; the 1-based ``stage_no`` records which one overrode a window.

    Later stages cannot change a corrected window, so only the first confident stage applies
    and a single join covers all stages.
    """
    confident_stages = (
        when(stage.wrote() & is_confident(stage.threshold, target_class), stage_no)
        for stage_no, stage in enumerate(stages, 1)
    )
    first_stage_df = (
        _decode_valid_scores(scores)
        .filter(col("model").isin([stage.model for stage in stages]))
        .filter(col("epoch").isin([stage.epoch for stage in stages]))
        .select("row_id", coalesce(*confident_stages).alias("stage_no"))
        .dropna()
        .groupBy("row_id")
        .agg(F.min("stage_no").alias("stage_no"))
    )
    joined_df = windows.join(first_stage_df, "row_id", "left").withColumn(
        "stage_no", when(col("stack_class") == source_class, col("stage_no"))
    )
    return _apply_override(joined_df, col("stage_no").isNotNull(), target_class)


def shared_candidates(
    windows: DataFrame, scores: DataFrame, classes: Sequence[int] = FOCUS_ACTIVITIES
) -> DataFrame:
    """Return, per specialist, the windows that both it and the primary model assign to ``classes``."""
    predictions_df = filter_classes(
        _decode_valid_scores(scores), classes, "specialist_class"
    )
    distinct_df = predictions_df.select(
        "row_id", *SPECIALIST_KEY, "specialist_class"
    ).distinct()
    return filter_classes(windows, classes, "stack_class").join(distinct_df, "row_id")


def build_disagreement_matrix(
    windows: DataFrame, scores: DataFrame, classes: Sequence[int] = FOCUS_ACTIVITIES
) -> DataFrame:
    """Build a confusion matrix of each specialist's predictions against the primary model's."""
    return confusion_matrix(
        shared_candidates(windows, scores, classes),
        "stack_class",
        "specialist_class",
        by=SPECIALIST_KEY,
        classes=classes,
        groups=scores.select(*SPECIALIST_KEY).distinct(),
    )


def threshold_sweep(
    windows: DataFrame,
    scores: DataFrame,
    threshold_pcts: Sequence[int] = (60, 80, 90),
    source_class: int = STANDING,
    target_class: int = SITTING,
) -> DataFrame:
    """Count the predictions each specialist would change, fix and make incorrect, per threshold."""
    exploded_thresholds = explode(lit(list(threshold_pcts)))
    group_cols = [*SPECIALIST_KEY, "threshold_pct"]
    counts_df = (
        _decode_valid_scores(scores)
        .filter(is_confident(min(threshold_pcts) / 100, target_class))
        .dropDuplicates(["row_id", *SPECIALIST_KEY])
        .join(windows.filter(col("stack_class") == source_class), "row_id")
        .withColumn("threshold_pct", exploded_thresholds)
        .filter(is_confident(col("threshold_pct") / 100, target_class))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("changes"),
            count_if(col("activity") == target_class).alias("repaired"),
            count_if(col("activity") == source_class).alias("broken"),
        )
    )
    grid_df = (
        scores.select(*SPECIALIST_KEY)
        .distinct()
        .withColumn("threshold_pct", exploded_thresholds)
    )
    return (
        grid_df.join(counts_df, group_cols, "left")
        .fillna(0, ["changes", "repaired", "broken"])
        .withColumn("net_gain", col("repaired") - col("broken"))
    )
