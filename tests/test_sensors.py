"""Test filters and frame features against per-series reference calculations."""

from datetime import datetime
from functools import cache

import numpy as np
import pandas as pd

from kinetrace.operators.feature_vectors import feature_names
from kinetrace.operators.readings import CHANNELS, axes
from kinetrace.plans import sensors
from tests.brute_force import burg, butterworth, window_features
from tests.support import frame, stack_vectors, report


def assert_close(actual, expected, atol=1e-9):
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), 1e-9, atol
    )


@cache
def stretches(data_dir):
    samples = pd.read_parquet(f"{data_dir}/sensor_samples.parquet")
    valid = samples[np.isfinite(samples[CHANNELS]).all(axis=1)]
    ordered = valid.drop_duplicates(["subject", "sample_no"]).sort_values(
        ["subject", "sample_no"]
    )
    key_diffs = np.diff(ordered[["subject", "sample_no"]].to_numpy(), axis=0)
    starts = np.flatnonzero((key_diffs != [0, 1]).any(axis=1)) + 1
    return list(
        zip(
            *(
                np.split(ordered[cols].to_numpy(), starts)
                for cols in ("sample_no", CHANNELS)
            )
        )
    )


def frames(data_dir, preprocess=lambda values: values):
    """Return an array of shape (frames, samples, channels), ordered by subject and frame number."""
    all_frames = []
    for sample_numbers, raw in stretches(data_dir):
        values = preprocess(raw)
        all_frames += [
            values[start : start + 128]
            for start in np.flatnonzero(sample_numbers % 64 == 0)
            if start + 128 <= len(sample_numbers)
        ]
    return np.array(all_frames)


def load_channel_signals(data_dir):
    return frames(data_dir).transpose(0, 2, 1).reshape(-1, 128)


def collect_by_channel(df):
    return frame(df, "subject", "frame_no", "channel")


def separated(values):
    gravity = butterworth(values[:, :3], 0.3)
    return np.hstack([values[:, :3] - gravity, gravity, values[:, 3:]])


def cleaned(values):
    despiked = values.copy()
    despiked[1:-1] = np.median([values[:-2], values[1:-1], values[2:]], axis=0)
    return separated(butterworth(despiked, 20))


def test_gravity_matches_recursive_filter_across_tile_boundaries(spark, any_dir):
    actual = frame(sensors.separate_gravity(spark, any_dir), "subject", "sample_no")
    expected = np.vstack(
        [separated(butterworth(values, 20)) for _, values in stretches(any_dir)]
    )
    assert_close(actual[axes("body", "gravity")], expected[:, :6], atol=1e-10)


def test_time_features(spark, any_dir):
    actual = collect_by_channel(sensors.frame_time_features(spark, any_dir))
    signals = load_channel_signals(any_dir)
    q1, median, q3 = np.quantile(signals, [0.25, 0.5, 0.75], axis=1)
    assert_close(actual.mean_value, signals.mean(axis=1))
    assert_close(actual.deviation, signals.std(axis=1))
    assert_close(
        actual[["min_value", "max_value"]].T, [signals.min(axis=1), signals.max(axis=1)]
    )
    assert_close(actual.energy, (signals**2).mean(axis=1))
    assert_close(actual.mad, np.median(np.abs(signals - median[:, None]), axis=1))
    assert_close(actual.iqr, q3 - q1)
    assert actual.entropy.between(0, np.log(128) + 1e-9).all()


def test_autoregression(spark, any_dir):
    actual = collect_by_channel(sensors.frame_ar_features(spark, any_dir))
    assert_close(
        actual[["ar1", "ar2", "ar3", "ar4"]],
        list(map(burg, load_channel_signals(any_dir))),
    )


def test_spectral_features(spark, any_dir):
    actual = collect_by_channel(sensors.frame_spectral_features(spark, any_dir))
    signals = load_channel_signals(any_dir)
    bins = np.arange(1, 65)
    spectra = np.abs(signals @ np.exp(-2j * np.pi * np.outer(range(128), bins) / 128))
    bands = [(1 + 8 * n, 8 + 8 * n) for n in range(8)] + [
        (1 + 16 * n, 16 + 16 * n) for n in range(4)
    ]
    energies = [
        (spectra[:, a - 1 : b] ** 2).mean(axis=1)
        for a, b in [*bands, (1, 24), (25, 48)]
    ]
    assert_close(stack_vectors(actual.band_energy).T, energies)
    assert_close(
        actual[["mean_value", "deviation"]].T,
        [spectra.mean(axis=1), spectra.std(axis=1)],
    )

    non_constant = np.ptp(signals, axis=1) > 0
    shape_cols = ["skewness", "kurtosis", "peak_bin", "mean_frequency"]
    assert actual.loc[~non_constant, shape_cols].isna().all(axis=None)
    spectra = spectra[non_constant]
    z_scores = (spectra - spectra.mean(axis=1, keepdims=True)) / spectra.std(
        axis=1, keepdims=True
    )
    expected = [
        (z_scores**3).mean(axis=1),
        (z_scores**4).mean(axis=1) - 3,
        bins[spectra.argmax(axis=1)],
        spectra @ (bins * 50 / 128) / spectra.sum(axis=1),
    ]
    assert_close(actual.loc[non_constant, shape_cols].T, expected)


def test_undefined_features_are_null_rather_than_nan(spark, odd_dir):
    features_df = sensors.frame_ar_features(spark, odd_dir)
    null_count, nan_count = features_df.selectExpr(
        "count_if(ar1 IS NULL)", "count_if(isnan(ar1))"
    ).first()
    assert null_count > 0 and nan_count == 0


def test_angles(spark, any_dir):
    expected = []
    for frame_values in frames(any_dir, separated):
        body, gravity, gyro = np.hsplit(frame_values, 3)
        unit_gravity = gravity.mean(axis=0) / np.linalg.norm(gravity.mean(axis=0))
        vectors = [
            body.mean(axis=0),
            body[-1] - body[0],
            gyro.mean(axis=0),
            gyro[-1] - gyro[0],
            *np.eye(3),
        ]
        norms = np.linalg.norm(vectors, axis=1)
        expected.append(
            np.arccos(vectors @ unit_gravity / np.where(norms < 1e-6, np.nan, norms))
        )
    actual = frame(sensors.frame_angle_features(spark, any_dir), "subject", "frame_no")
    assert_close(actual.iloc[:, 2:], expected, atol=1e-7)


def test_window_table_and_quality_report(spark, any_dir, tmp_path):
    actual = frame(
        sensors.sensor_window_table(spark, any_dir, str(tmp_path)),
        "subject",
        "frame_no",
    )
    expected = frames(any_dir, cleaned)
    assert_close(stack_vectors(actual.means), expected.mean(axis=1))
    assert_close(stack_vectors(actual.deviations), expected.std(axis=1))
    labelled = frame(sensors.frame_samples(spark, any_dir), "subject", "frame_no")
    assert actual.activity.equals(labelled.activity)

    samples = pd.read_parquet(f"{any_dir}/sensor_samples.parquet")
    num_distinct = len(samples.drop_duplicates(["subject", "sample_no"]))
    num_valid = sum(len(sample_numbers) for sample_numbers, _ in stretches(any_dir))
    expected_counts = {
        "readings": num_distinct,
        "repeated": len(samples) - num_distinct,
        "invalid": num_distinct - num_valid,
    }
    assert report(tmp_path, "reading_quality") == [expected_counts]


def test_feature_names_follow_the_published_layout():
    names = dict(enumerate(feature_names(), 1))
    assert len(set(names.values())) == 561
    assert {
        number: names[number]
        for number in (1, 16, 27, 41, 201, 266, 298, 303, 503, 555)
    } == {
        1: "time.body.mean_value_x",
        16: "time.body.magnitude_area",
        27: "time.body.ar2_x",
        41: "time.gravity.mean_value_x",
        201: "time.body_magnitude.mean_value",
        266: "spectrum.body.mean_value_x",
        298: "spectrum.body.kurtosis_x",
        303: "spectrum.body.band_1_8_x",
        503: "spectrum.body_magnitude.mean_value",
        555: "body_angle",
    }


def test_full_feature_table_is_scaled_and_can_be_unscaled(spark, any_dir, tmp_path):
    actual = frame(
        sensors.extract_window_features(spark, any_dir, str(tmp_path)),
        "subject",
        "frame_no",
    )
    features = stack_vectors(actual.features)
    signals = frames(any_dir, cleaned)
    assert list(actual.row_id) == list(range(1, len(signals) + 1))
    assert features.shape[1] == 561 and np.abs(features).max() <= 1
    ranges = (
        pd.read_parquet(tmp_path / "feature_ranges")
        .sort_values("feature_no")
        .set_index("name")
    )
    unscaled = (pd.DataFrame(features, columns=ranges.index) + 1) / 2 * (
        ranges.high - ranges.low
    ) + ranges.low
    assert_close(unscaled["time.gravity.max_value_y"], signals[..., 4].max(axis=1))
    assert_close(
        unscaled["time.gyro_magnitude.energy"],
        (signals[..., 6:] ** 2).sum(axis=2).mean(axis=1),
    )
    assert_close(
        unscaled["spectrum.body.mean_value_z"],
        np.abs(np.fft.rfft(signals[..., 2]))[:, 1:].mean(axis=1),
    )


def make_synthetic_readings(sample_numbers, stddev):
    values = np.random.default_rng(0).normal(0.3, stddev, (len(sample_numbers), 6))
    ts = datetime(2020, 1, 1)
    return [
        (1, sample_no, ts, ts, 4, *reading)
        for sample_no, reading in zip(sample_numbers, values.tolist())
    ]


def unscale_features(df, output_dir):
    ranges = pd.read_parquet(output_dir / "feature_ranges").sort_values("feature_no")
    unit_scaled = (stack_vectors(frame(df, "frame_no").features) + 1) / 2
    return unit_scaled * (ranges.high - ranges.low).to_numpy() + ranges.low.to_numpy()


def test_features_match_per_segment_reference_and_reuse_saved_ranges(
    spark, make_tables, tmp_path
):
    def clean_and_add_jerk(values):
        body, gravity, gyro = np.split(cleaned(values), 3, axis=1)
        idx = np.maximum(np.arange(len(values)), 1)
        body_jerk, gyro_jerk = (
            50 * (signal[idx] - signal[idx - 1]) for signal in (body, gyro)
        )
        return np.hstack([body, gravity, body_jerk, gyro, gyro_jerk])

    # One segment starts on a frame boundary; the other crosses the tile boundary at 8192.
    sample_numbers = [*range(640, 900), *range(7990, 8400)]
    for stddev, ranges_path in ((1.0, None), (3.0, str(tmp_path / "feature_ranges"))):
        input_dir = make_tables(
            sensor_samples=make_synthetic_readings(sample_numbers, stddev)
        )
        result = sensors.extract_window_features(
            spark, input_dir, str(tmp_path), ranges_path
        )
        expected = list(map(window_features, frames(input_dir, clean_and_add_jerk)))
        np.testing.assert_allclose(
            unscale_features(result, tmp_path), expected, 1e-6, 1e-6
        )
    assert np.abs(stack_vectors(frame(result, "frame_no").features)).max() > 1


def test_no_feature_is_constant(spark, data_dir):
    actual = frame(sensors.extract_window_features(spark, data_dir), "row_id")
    assert np.ptp(stack_vectors(actual.features), axis=0).min() > 1.99
