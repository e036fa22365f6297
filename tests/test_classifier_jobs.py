"""Tests for classifier and cross-validation jobs.

Closed-form models are checked exactly; other models are checked against accuracy thresholds.
"""

import math

import numpy as np
import pandas as pd
import pytest
from kinetrace.plans import models, recognition
from tests.support import (
    frame,
    stack_vectors,
    predict_nearest_centroid,
    report,
    load_usable_windows,
)


def load_train_test_arrays(data_dir):
    train = load_usable_windows(data_dir)
    test = load_usable_windows(data_dir, "test_windows")
    return (
        stack_vectors(train.features),
        train.label.to_numpy(),
        stack_vectors(test.features),
    )


def held_out_accuracy(predictions):
    held_out = predictions[predictions.held_out & predictions.label.notna()]
    return (held_out.label == held_out.prediction).mean()


def test_saved_model_scores_table(spark, data_dir, tmp_path):
    models.train_model(spark, data_dir, str(tmp_path), "knn10")
    actual = frame(models.apply_model(spark, data_dir, str(tmp_path)), "row_id")
    assert (actual.prediction == predict_nearest_centroid(data_dir)).mean() > 0.85


def test_classifies_activities_from_raw_readings_of_held_out_subjects(spark, large_dir):
    actual = frame(recognition.classify_raw_sensor_frames(spark, large_dir), "subject")
    held_out_fractions = actual.groupby("subject").held_out.mean()
    assert set(held_out_fractions) == {0, 1} and held_out_fractions.sum() == math.ceil(
        len(held_out_fractions) / 5
    )
    assert actual.prediction.between(1, 7).all() and held_out_accuracy(actual) > 0.8


def test_classifies_rhythms_by_segment_voting(spark, large_dir):
    actual = frame(
        recognition.recording_rhythm_classifier(spark, large_dir), "record_name"
    )
    signals = (
        pd.read_parquet(f"{large_dir}/ecg_signals.parquet")
        .set_index("record_name")
        .samples
    )
    assert list(actual.segments) == [
        len(range(0, len(signals[name]) - 3000, 500)) for name in actual.record_name
    ]
    assert actual.held_out.sum() == math.ceil(len(actual) / 10)
    assert actual.votes.between(actual.segments / 4, actual.segments).all()
    assert held_out_accuracy(actual) > 0.8


@pytest.mark.parametrize(
    "job",
    [recognition.classify_raw_sensor_frames, recognition.recording_rhythm_classifier],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_single_recording_is_held_out_and_defaults_to_first_class(spark, make_tables):
    input_dir = make_tables(
        ecg_signals=[("a", [1, 2] * 2000)],
        ecg_manifest=[(1, "a")],
        ecg_labels=[("a", 1, "O")],
    )
    actual = recognition.recording_rhythm_classifier(spark, input_dir).collect()
    assert actual == [("a", 2, True, 2, 0, 2)]
