"""Polarity-invariant ECG features for heart-rhythm classification."""

from __future__ import annotations

import numpy as np

HEART_SAMPLE_RATE = 300
BAND_EDGES_HZ = (0.1, 0.5, 1, 2, 3, 4, 5, 6, 7, 8, 10, 13, 17, 22, 30, 45, 70)
# Plausible inter-beat intervals, in seconds.
BEAT_INTERVAL_RANGE = (0.3, 1.8)


def rhythm_measures(signals: np.ndarray) -> dict[str, np.ndarray]:
    """Compute ``features`` for each row: band power, waveform shape and beat regularity."""
    n_samples = signals.shape[1]
    centred = signals - signals.mean(axis=1, keepdims=True)
    z_scores = centred / np.maximum(centred.std(axis=1, keepdims=True), 1e-12)
    squares = np.square(z_scores)

    power = np.square(np.abs(np.fft.rfft(z_scores)))
    band_starts = np.searchsorted(
        np.fft.rfftfreq(n_samples, 1 / HEART_SAMPLE_RATE), BAND_EDGES_HZ
    )
    log_band_power = np.log1p(np.add.reduceat(power, band_starts, axis=1))

    # Squaring emphasises the beats, so a regular rhythm's autocorrelation peaks at its interval.
    autocorr = np.fft.irfft(np.square(np.abs(np.fft.rfft(squares - 1))), n_samples)
    min_lag, max_lag = (
        int(interval * HEART_SAMPLE_RATE) for interval in BEAT_INTERVAL_RANGE
    )
    beat_autocorr = autocorr[:, min_lag:max_lag] / np.maximum(autocorr[:, :1], 1e-12)
    time_features = [
        np.abs(np.vecdot(squares, z_scores)) / n_samples,
        np.vecdot(squares, squares) / n_samples,
        np.abs(np.diff(z_scores)).mean(axis=1),
        beat_autocorr.max(axis=1),
        beat_autocorr.argmax(axis=1),
    ]
    return {"features": np.column_stack([log_band_power, *time_features])}
