"""Extract the 561 time- and frequency-domain features of each motion window.

The layout follows Anguita et al. (2013): 40 features for each of five three-axis signals, 13
for each of their magnitudes, 79 for each of three three-axis spectra, 13 for each of four spectra
of magnitudes, and seven angles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    transform,
    try_divide,
    zeroifnull,
)

from kinetrace.functions import signals
from kinetrace.operators.measures import measure_signals
from kinetrace.operators.readings import FRAME_SIZE, axes

TIME_SIGNALS = ("body", "gravity", "body_jerk", "gyro", "gyro_jerk")
SPECTRAL_SIGNALS = (
    "body",
    "body_jerk",
    "gyro",
    "body_magnitude",
    "body_jerk_magnitude",
    "gyro_magnitude",
    "gyro_jerk_magnitude",
)

Features = Iterator[tuple[str, np.ndarray]]


def _flatten_by_axis(measures: dict[str, np.ndarray], *names: str) -> Features:
    """Flatten the named frames x axes measures into features, ordered by axis (x, y, z) first."""
    suffixes = ["_x", "_y", "_z"] if measures[names[0]].shape[1] == 3 else [""]
    for axis, suffix in enumerate(suffixes):
        for name in names:
            yield name + suffix, measures[name][:, axis]


def _distribution_features(signal: np.ndarray) -> Features:
    measures = signals.time_measures(signal)
    for name in ("mean_value", "deviation", "mad", "max_value", "min_value"):
        yield from _flatten_by_axis(measures, name)
    yield "magnitude_area", np.abs(signal).mean(axis=2).sum(axis=1)
    for name in ("energy", "iqr", "entropy"):
        yield from _flatten_by_axis(measures, name)


def _time_domain_features(signal: np.ndarray) -> Features:
    yield from _distribution_features(signal)
    coefficients = signals.burg_measures(signal)
    yield from _flatten_by_axis(coefficients, *coefficients)
    if signal.shape[1] == 3:
        measures = signals.axis_measures(*signal.swapaxes(0, 1))
        yield from (
            (name, measures[name]) for name in ("corr_xy", "corr_xz", "corr_yz")
        )


def _frequency_domain_features(signal: np.ndarray) -> Features:
    yield from _distribution_features(signals.magnitude_spectrum(signal))
    measures = signals.spectral_measures(signal)
    yield from _flatten_by_axis(measures, "peak_bin")
    yield from _flatten_by_axis(measures, "mean_frequency")
    yield from _flatten_by_axis(measures, "skewness", "kurtosis")
    if signal.shape[1] == 3:
        bands = {
            f"band_{low + 1}_{high}": measures["band_energy"][..., band]
            for band, (low, high) in enumerate(signals.BANDS)
        }
        yield from _flatten_by_axis(bands, *bands)


def _all_features(motion: np.ndarray) -> Features:
    vectors = dict(zip(TIME_SIGNALS, np.split(motion, len(TIME_SIGNALS), axis=1)))
    series = dict(vectors)
    for name, signal in vectors.items():
        series[f"{name}_magnitude"] = np.linalg.norm(signal, axis=1, keepdims=True)
    for name, signal in series.items():
        for measure, values in _time_domain_features(signal):
            yield f"time.{name}.{measure}", values
    for name in SPECTRAL_SIGNALS:
        for measure, values in _frequency_domain_features(series[name]):
            yield f"spectrum.{name}.{measure}", values
    yield from signals.gravity_angles(**vectors).items()


def feature_names() -> list[str]:
    """Return the names of features F1 to F561, in order."""
    return [
        name
        for name, _ in _all_features(np.zeros((1, 3 * len(TIME_SIGNALS), FRAME_SIZE)))
    ]


def build_feature_vectors(motion_df: DataFrame) -> DataFrame:
    """Replace the channel and jerk columns with ``features``, setting undefined values to 0."""

    def extract_features(*channels: np.ndarray) -> dict[str, np.ndarray]:
        columns = [values for _, values in _all_features(np.stack(channels, axis=1))]
        return {"features": np.nan_to_num(np.stack(columns, axis=1))}

    return measure_signals(motion_df, axes(*TIME_SIGNALS), extract_features, FRAME_SIZE)


def feature_ranges(windows_df: DataFrame) -> DataFrame:
    """Compute the minimum (``low``) and maximum (``high``) for each one-based ``feature_no``."""
    return (
        windows_df.select(posexplode("features").alias("place", "value"))
        .groupBy((col("place") + 1).alias("feature_no"))
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )


def scale_features(windows_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Min-max scale each feature to [-1, 1]; constant features become 0.

    ``ranges_df`` has one row per feature. It may come from other windows, such as the training set.
    """
    bounds = sorted(ranges_df.select("feature_no", "low", "high").collect())
    lows = lit(np.array([low for _, low, _ in bounds], dtype=float))
    spans = lit(np.array([high - low for _, low, high in bounds], dtype=float))
    scaled = transform(
        "features",
        lambda value, index: zeroifnull(
            try_divide(value - lows[index], spans[index]) * 2 - 1
        ),
    )
    return windows_df.withColumn("features", scaled)
