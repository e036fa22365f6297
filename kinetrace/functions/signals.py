"""Vectorised feature extraction for short signals. Time is the last axis; NaN means undefined."""

from __future__ import annotations

import math
from functools import cache

import numpy as np

SAMPLE_RATE = 50
BURG_ORDER = 4
# Frequency bands as zero-based ranges over bins 1-64: eight of width 8, four of 16 and two of 24.
BANDS = [
    (start, start + width)
    for width, count in ((8, 8), (16, 4), (24, 2))
    for start in range(0, width * count, width)
]


def moving_median(values: np.ndarray) -> np.ndarray:
    """Apply a three-point median filter, leaving the endpoints unchanged."""
    left = values[..., :-2]
    right = values[..., 2:]
    smoothed = values.copy()
    smoothed[..., 1:-1] = values[..., 1:-1].clip(
        np.minimum(left, right), np.maximum(left, right)
    )
    return smoothed


def jerk(values: np.ndarray) -> np.ndarray:
    """Compute the backward difference per second; the first sample uses a forward difference."""
    if values.shape[-1] < 2:
        return np.zeros_like(values)
    derivative = np.diff(values) * SAMPLE_RATE
    return np.concatenate([derivative[..., :1], derivative], axis=-1)


def settling_samples(corner: float) -> int:
    """Return how many samples the low-pass response takes to decay below double precision."""
    analog_pole = math.tan(math.pi * corner / SAMPLE_RATE) * complex(
        -0.5, math.sqrt(0.75)
    )
    pole_radius = abs((1 + analog_pole) / (1 - analog_pole))
    return math.ceil(math.log(2.0**-56) / math.log(pole_radius))


@cache
def _filter_spectrum(corner: float, size: int) -> np.ndarray:
    """Return the spectrum of the low-pass impulse response, truncated to ``size / 2`` samples."""
    frequencies = np.fft.rfftfreq(4 * settling_samples(corner))
    s = 1j * np.tan(np.pi * frequencies) / math.tan(math.pi * corner / SAMPLE_RATE)
    impulse_response = np.fft.irfft(1 / ((s + 1) * (s * s + s + 1)))
    return np.fft.rfft(
        impulse_response[: min(size // 2, settling_samples(corner))], size
    )


def low_pass(values: np.ndarray, corner: float) -> np.ndarray:
    """Apply a causal third-order Butterworth filter, assuming steady state at the first sample."""
    n_samples = values.shape[-1]
    initial = values[..., :1]
    fft_size = 2 << (n_samples - 1).bit_length()
    spectrum = np.fft.rfft(values - initial, fft_size) * _filter_spectrum(
        corner, fft_size
    )
    return initial + np.fft.irfft(spectrum, fft_size)[..., :n_samples]


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, valid: np.ndarray
) -> np.ndarray:
    return numerator / np.where(valid, denominator, np.nan)


def _subtract_mean(values: np.ndarray) -> np.ndarray:
    """Subtract the mean, returning exactly zero for a constant signal."""
    shifted = values - values[..., :1]
    return shifted - shifted.mean(axis=-1, keepdims=True)


def _quantile(sorted_values: np.ndarray, q: float) -> np.ndarray:
    position = q * (sorted_values.shape[-1] - 1)
    low = sorted_values[..., math.floor(position)]
    high = sorted_values[..., math.ceil(position)]
    return low + (high - low) * (position % 1)


def moments(values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the mean and population standard deviation."""
    std = np.sqrt(np.square(_subtract_mean(values)).mean(axis=-1))
    return {"mean_value": values.mean(axis=-1), "deviation": std}


def time_measures(values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute time-domain features: location, dispersion, energy and energy entropy."""
    sorted_values = np.sort(values)
    abs_deviations = np.sort(
        np.abs(sorted_values - _quantile(sorted_values, 0.5)[..., None])
    )
    power = np.square(values)
    rel_power = power / np.maximum(
        power.sum(axis=-1, keepdims=True), np.finfo(float).tiny
    )
    return {
        **moments(values),
        "min_value": sorted_values[..., 0],
        "max_value": sorted_values[..., -1],
        "energy": power.mean(axis=-1),
        "mad": _quantile(abs_deviations, 0.5),
        "iqr": _quantile(sorted_values, 0.75) - _quantile(sorted_values, 0.25),
        "entropy": np.abs(
            np.vecdot(rel_power, np.log(np.where(rel_power > 0, rel_power, 1)))
        ),
    }


def axis_measures(x: np.ndarray, y: np.ndarray, z: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the signal magnitude area and pairwise Pearson correlations of the three axes."""
    centred = dict(zip("xyz", map(_subtract_mean, (x, y, z))))
    features = {"magnitude_area": (np.abs(x) + np.abs(y) + np.abs(z)).mean(axis=-1)}
    for a, b in ("xy", "xz", "yz"):
        norm_product = np.linalg.norm(centred[a], axis=-1) * np.linalg.norm(
            centred[b], axis=-1
        )
        correlation = _safe_divide(
            np.vecdot(centred[a], centred[b]), norm_product, norm_product > 0
        )
        features[f"corr_{a}{b}"] = np.clip(correlation, -1, 1)
    return features


def burg_measures(values: np.ndarray) -> dict[str, np.ndarray]:
    """Estimate autoregressive coefficients with Burg's method: ``x[t] ~ ar1 * x[t-1] + ...``."""
    forward = backward = _subtract_mean(values)
    coeffs = np.empty((*values.shape[:-1], 0))
    for _ in range(BURG_ORDER):
        forward = forward[..., 1:]
        backward = backward[..., :-1]
        error = np.vecdot(forward, forward) + np.vecdot(backward, backward)
        reflection = _safe_divide(
            2 * np.vecdot(forward, backward), error, error >= 1e-18
        )[..., None]
        coeffs = np.concatenate(
            [coeffs - reflection * coeffs[..., ::-1], reflection], axis=-1
        )
        forward, backward = (
            forward - reflection * backward,
            backward - reflection * forward,
        )
    return {f"ar{lag + 1}": coeffs[..., lag] for lag in range(BURG_ORDER)}


def magnitude_spectrum(values: np.ndarray) -> np.ndarray:
    """Return the unscaled one-sided FFT magnitudes, excluding the DC bin."""
    return np.abs(np.fft.rfft(_subtract_mean(values))[..., 1:])


def spectral_measures(values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute magnitude spectrum features: moments, peak bin, mean frequency and band energies."""
    spectrum = magnitude_spectrum(values)
    features = moments(spectrum)
    std = features["deviation"][..., None]
    total = spectrum.sum(axis=-1)
    z_scores = _safe_divide(_subtract_mean(spectrum), std, std >= 1e-9)
    squares = np.square(z_scores)
    power = np.square(spectrum)
    peak_bin = (
        np.argmax(spectrum >= spectrum.max(axis=-1, keepdims=True) - 1e-9, axis=-1) + 1
    )
    frequencies = np.fft.rfftfreq(values.shape[-1], 1 / SAMPLE_RATE)[1:]
    return {
        **features,
        "skewness": (squares * z_scores).mean(axis=-1),
        "kurtosis": (squares * squares).mean(axis=-1) - 3,
        "peak_bin": np.where(total > 0, peak_bin, np.nan),
        "mean_frequency": _safe_divide(
            np.vecdot(spectrum, frequencies), total, total > 0
        ),
        "band_energy": np.stack(
            [power[..., low:high].mean(axis=-1) for low, high in BANDS], -1
        ),
    }


def gravity_angles(
    body: np.ndarray, gravity: np.ndarray, gyro: np.ndarray, **jerks: np.ndarray
):
    """Compute the angle in radians between mean gravity and each motion vector and device axis.

    Each argument has shape (frames, 3, time). Unless ``body_jerk`` and ``gyro_jerk`` are
    provided, mean jerk is taken as the difference between a frame's last and first samples.
    """
    mean_gravity = gravity.mean(axis=-1)
    vectors = {
        "body": body.mean(axis=-1),
        "body_jerk": body[..., -1] - body[..., 0],
        "gyro": gyro.mean(axis=-1),
        "gyro_jerk": gyro[..., -1] - gyro[..., 0],
        **dict(zip("xyz", np.eye(3))),
        **{name: signal.mean(axis=-1) for name, signal in jerks.items()},
    }
    angles = {}
    for name, vector in vectors.items():
        angle = np.arctan2(
            np.linalg.norm(np.cross(vector, mean_gravity), axis=-1),
            np.vecdot(vector, mean_gravity),
        )
        min_norm = np.minimum(
            np.linalg.norm(vector, axis=-1), np.linalg.norm(mean_gravity, axis=-1)
        )
        angles[f"{name}_angle"] = np.where(min_norm >= 1e-6, angle, np.nan)
    return angles
