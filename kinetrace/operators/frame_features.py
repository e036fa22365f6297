"""Time- and frequency-domain features of sensor frames. None of these requires a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from kinetrace.functions import signals
from kinetrace.operators.measures import Measure, measure_signals
from kinetrace.operators.readings import (
    CHANNELS,
    FRAME_SIZE,
    MOTION_CHANNELS,
    SENSORS,
    axes,
)

FRAME_KEY = ["subject", "frame_no"]


def _measure_per_channel(frames_df: DataFrame, measure_fn: Measure) -> DataFrame:
    channels_df = frames_df.unpivot(FRAME_KEY, CHANNELS, "channel", "values")
    return measure_signals(channels_df, ["values"], measure_fn, FRAME_SIZE)


def time_features(frames_df: DataFrame) -> DataFrame:
    """Compute mean, deviation, min, max, energy, MAD, IQR and entropy per raw frame and channel."""
    return _measure_per_channel(frames_df, signals.time_measures)


def ar_features(frames_df: DataFrame) -> DataFrame:
    """Compute fourth-order autoregression coefficients per raw frame and channel."""
    return _measure_per_channel(frames_df, signals.burg_measures)


def spectral_features(frames_df: DataFrame) -> DataFrame:
    """Compute magnitude spectrum statistics and band energies per raw frame and channel."""
    features_df = _measure_per_channel(frames_df, signals.spectral_measures)
    return features_df.withColumn("peak_bin", col("peak_bin").cast("int"))


def axis_features(frames_df: DataFrame) -> DataFrame:
    """Compute signal magnitude area and inter-axis correlations per raw frame and sensor."""
    sensor_structs = (
        struct(
            lit(sensor).alias("sensor"), *(col(n).alias(n[-1]) for n in axes(sensor))
        )
        for sensor in SENSORS
    )
    sensors_df = frames_df.select(*FRAME_KEY, inline(array(*sensor_structs)))
    return measure_signals(
        sensors_df, ["x", "y", "z"], signals.axis_measures, FRAME_SIZE
    )


def angle_features(motion_df: DataFrame) -> DataFrame:
    """Compute the angles of the motion vectors and device axes to gravity, per motion frame."""

    def compute_angles(*channels: np.ndarray) -> dict[str, np.ndarray]:
        return signals.gravity_angles(*np.split(np.stack(channels, axis=1), 3, axis=1))

    return measure_signals(
        motion_df.drop("activity"), MOTION_CHANNELS, compute_angles, FRAME_SIZE
    )


def core_features(motion_df: DataFrame) -> DataFrame:
    """Compute ``means`` and ``deviations`` of the nine motion channels per motion frame."""

    def compute_moments(*channels: np.ndarray) -> dict[str, np.ndarray]:
        moments = signals.moments(np.stack(channels, axis=1))
        return {"means": moments["mean_value"], "deviations": moments["deviation"]}

    return measure_signals(motion_df, MOTION_CHANNELS, compute_moments, FRAME_SIZE)
