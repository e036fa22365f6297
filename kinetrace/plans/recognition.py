"""Classification jobs that train on raw signals and are evaluated on held-out subjects."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64

from kinetrace.functions.labels import collapse_labels, is_activity
from kinetrace.functions.randomness import DEFAULT_SEED
from kinetrace.functions.rhythms import rhythm_measures
from kinetrace.learners.base import Classifier
from kinetrace.learners.trees import RandomForest
from kinetrace.operators.feature_vectors import build_feature_vectors
from kinetrace.operators.joins import salted_join
from kinetrace.operators.metrics import majority_vote
from kinetrace.operators.readings import array_mode, build_motion_frames
from kinetrace.operators.recordings import (
    FOUR_RHYTHMS,
    Segmenting,
    catalogue,
    cut_segments,
    measure_segments,
)
from kinetrace.operators.splits import hold_out
from kinetrace.plans.recordings import recording_tables
from kinetrace.session import materialize
from kinetrace.sources.tables import read_table

log = logging.getLogger(__name__)


def _fit_predict(
    classifier: Classifier, train_df: DataFrame, rows: DataFrame, first: int
) -> DataFrame:
    """Fit on ``train_df`` and classify ``rows``; predict ``first`` if ``train_df`` is empty."""
    if train_df.isEmpty():
        log.warning(
            "nothing is labelled outside the holdout, so every prediction is %d", first
        )
        return rows.withColumn("prediction", lit(first))
    return classifier.fit(train_df).transform(rows)


def classify_raw_sensor_frames(
    spark: SparkSession,
    data_dir: str,
    classifier: Classifier | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Classify frames of raw readings into seven classes, holding out 20% of the subjects."""
    samples = read_table(spark, data_dir, "sensor_samples")
    annotated = samples.withColumn(
        "activity", when(is_activity("activity"), col("activity"))
    )
    motion_frames = build_motion_frames(annotated, jerks=True)
    labelled = motion_frames.withColumn(
        "label", collapse_labels(array_mode("activity"))
    )
    frames = materialize(build_feature_vectors(labelled.drop("activity")))
    subjects = materialize(
        hold_out(frames.select("subject").distinct(), key="subject", seed=seed)
    )
    frames_with_id = frames.withColumn("row_id", xxhash64("subject", "frame_no"))
    split_df = materialize(salted_join(frames_with_id, subjects, "subject", "frame_no"))
    train_df = split_df.filter(~col("held_out") & col("label").isNotNull())
    predictions = _fit_predict(
        classifier or RandomForest(trees=100, seed=seed), train_df, split_df, first=1
    )
    return predictions.select("subject", "frame_no", "label", "held_out", "prediction")


def recording_rhythm_classifier(
    spark: SparkSession,
    data_dir: str,
    classifier: Classifier | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on class-balanced segments and predict each recording's rhythm by majority vote.

    Holds out 10% of the recordings. Segments used for prediction share a fixed stride, because a
    label-dependent stride would leak the label.
    """
    segmenting = Segmenting()
    manifest, signals, labels = recording_tables(spark, data_dir)
    eligible_df = catalogue(manifest, signals, labels, FOUR_RHYTHMS).filter(
        segmenting.count(col("length")) > 0
    )
    split_df = materialize(hold_out(materialize(eligible_df), 0.1, "record_name", seed))

    def extract_features(
        recordings: DataFrame, stride: Column | None = None
    ) -> DataFrame:
        selected_signals = signals.join(recordings, "record_name")
        segments = cut_segments(selected_signals, segmenting, stride, compressed=True)
        segments_with_id = segments.withColumnRenamed("shuffle_key", "row_id")
        return measure_segments(segments_with_id, rhythm_measures, segmenting)

    class_stride = FOUR_RHYTHMS.stride("label", segmenting.stride)
    train_df = materialize(
        extract_features(split_df.filter(~col("held_out")), class_stride)
    )
    classifier = classifier or RandomForest(trees=50, min_leaf=5, seed=seed)
    segment_predictions = _fit_predict(
        classifier, train_df, extract_features(split_df), first=0
    )
    votes = majority_vote(segment_predictions, by=["record_name", "label", "held_out"])
    count_columns = {name: col(name).cast("int") for name in ("voters", "votes")}
    return votes.withColumns(count_columns).withColumnRenamed("voters", "segments")
