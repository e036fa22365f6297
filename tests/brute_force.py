"""Brute-force reference implementations, written from their textbook definitions."""

from __future__ import annotations

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def butterworth(values: np.ndarray, cutoff_hz: float) -> np.ndarray:
    """Apply a low-pass Butterworth filter along the first axis using its difference equation."""
    analog_poles = np.tan(np.pi * cutoff_hz / 50) * np.exp(
        1j * np.pi * np.array([2, 3, 4]) / 3
    )
    feedback = np.poly((1 + analog_poles) / (1 - analog_poles)).real.astype(
        np.longdouble
    )
    feedforward = np.array([1, 3, 3, 1]) * feedback.sum() / 8
    padded = np.concatenate([values[:1]] * 3 + [values]).astype(np.longdouble)
    result = padded.copy()
    for t in range(3, len(padded)):
        result[t] = (
            feedforward @ padded[t - 3 : t + 1] - feedback[:0:-1] @ result[t - 3 : t]
        )
    return result[3:].astype(float)


def burg(values: np.ndarray, order: int = 4) -> np.ndarray:
    """Estimate AR coefficients with Burg's method, recomputing prediction errors at each stage."""
    signal = values - values.mean()
    coeffs = np.ones(1)
    for _ in range(order):
        forward_error = np.convolve(signal, coeffs, "valid")[1:]
        backward_error = np.convolve(signal, coeffs[::-1], "valid")[:-1]
        power = forward_error @ forward_error + backward_error @ backward_error
        if power < 1e-18:
            return np.full(order, np.nan)
        padded = np.append(coeffs, 0)
        coeffs = padded - 2 * (forward_error @ backward_error) / power * padded[::-1]
    return -coeffs[1:]


def neighbours(query: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int):
    """Return the indices and distances of the k nearest points, breaking ties by lowest id."""
    distances = np.linalg.norm(points - query, axis=1)
    nearest = np.lexsort((ids, distances.round(9)))[:k]
    return nearest, distances[nearest]


def naive_bayes(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray, classes=range(1, 8)
):
    """Return the Gaussian naive Bayes joint log-likelihood for each of ``classes``."""
    scores = np.full((len(test), len(classes)), -np.inf)
    for class_idx, label in enumerate(classes):
        class_rows = train[labels == label]
        if len(class_rows):
            variance = class_rows.var(axis=0) + 1e-9 * train.var(axis=0).max()
            terms = (
                np.log(2 * np.pi * variance)
                + (test - class_rows.mean(axis=0)) ** 2 / variance
            )
            scores[:, class_idx] = (
                np.log(len(class_rows) / len(train)) - terms.sum(axis=1) / 2
            )
    return scores


def out_of_fold_bayes(
    features: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    scores = np.empty((len(labels), 7))
    for fold in np.unique(folds):
        is_test = folds == fold
        scores[is_test] = naive_bayes(
            features[~is_test], labels[~is_test], features[is_test]
        )
    return softmax(scores)


def logistic_regression(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray
) -> np.ndarray:
    """Fit to convergence with Newton-CG and return class probabilities for ``test``."""
    mean = train.mean(axis=0)
    inputs = np.column_stack([train - mean, np.ones(len(train))])
    one_hot = labels[:, None] == np.unique(labels)
    l2_penalty = np.append(np.ones(train.shape[1]), 1e-9)[:, None]
    weights = np.zeros((inputs.shape[1], one_hot.shape[1]))
    for iteration in range(40):
        probs = softmax(inputs @ weights)
        residual = -(inputs.T @ (probs - one_hot) + l2_penalty * weights)
        if np.linalg.norm(residual) < 1e-6:
            return softmax((test - mean) @ weights[:-1] + weights[-1])
        step = np.zeros_like(weights)
        direction = residual
        tolerance = 1e-4 * np.vdot(residual, residual)
        while (prev_sq_norm := np.vdot(residual, residual)) > tolerance:
            weighted_delta = probs * (inputs @ direction)
            hessian_product = inputs.T @ (
                weighted_delta - probs * weighted_delta.sum(axis=1, keepdims=True)
            )
            hessian_product += l2_penalty * direction
            alpha = prev_sq_norm / np.vdot(direction, hessian_product)
            step = step + alpha * direction
            residual = residual - alpha * hessian_product
            direction = (
                residual + np.vdot(residual, residual) / prev_sq_norm * direction
            )
        weights += step * (0.5 if iteration < 6 else 1.0)
    raise AssertionError("Newton's method did not converge")


def boosted_scores(
    splits: np.ndarray, one_hot: np.ndarray, stages: int, max_depth: int = 3
) -> np.ndarray:
    """Return gradient-boosted class probabilities; ``splits`` has a row mask per candidate split."""
    splits = np.vstack([splits, np.ones(len(one_hot), bool)])

    def fit_predict_tree(
        node_mask: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
    ) -> np.ndarray:
        if not depth:
            return (
                node_mask * residuals[node_mask].sum() / (hessians[node_mask].sum() + 1)
            )
        gains = sum(
            (child @ residuals) ** 2 / (child @ hessians + 1)
            for child in (node_mask & splits, node_mask & ~splits)
        )
        # Break ties by taking the first split, allowing for platform-dependent rounding.
        best_split = splits[(gains >= gains.max() * (1 - 1e-12)).argmax()]
        return sum(
            fit_predict_tree(node_mask & side, residuals, hessians, depth - 1)
            for side in (best_split, ~best_split)
        )

    margins = np.tile(np.log(one_hot.mean(axis=0)), (len(one_hot), 1))
    root_mask = splits[-1]
    for _ in range(stages):
        for class_idx, probs in enumerate(softmax(margins).T):
            residuals, hessians = one_hot[:, class_idx] - probs, probs * (1 - probs)
            margins[:, class_idx] += 0.1 * fit_predict_tree(
                root_mask, residuals, hessians, max_depth
            )
    return softmax(margins)


def svm_dual_value(kernel: np.ndarray, labels: np.ndarray) -> float:
    """Return a lower bound on the SVM objective (C = 1), using SMO on the maximal violating pair."""
    dual_coeffs = np.zeros(len(labels))
    errors = labels.copy()
    lower = np.minimum(labels, 0)
    upper = np.maximum(labels, 0)
    while True:
        i = np.where(dual_coeffs < upper, errors, -np.inf).argmax()
        j = np.where(dual_coeffs > lower, errors, np.inf).argmin()
        if errors[i] - errors[j] < 1e-3:
            return labels @ dual_coeffs - dual_coeffs @ kernel @ dual_coeffs / 2
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        max_step = min(upper[i] - dual_coeffs[i], dual_coeffs[j] - lower[j])
        step = min((errors[i] - errors[j]) / curvature, max_step)
        dual_coeffs[[i, j]] += step, -step
        errors -= step * (kernel[i] - kernel[j])


def window_features(motion: np.ndarray) -> list[float]:
    """Compute a frame's 561 features from samples x (body, gravity, body jerk, gyro, gyro jerk) axes."""

    def entropy(values):
        probs = values[values != 0] ** 2 / (values @ values)
        return -probs @ np.log(probs)

    def summary_stats(axes):
        leading_stats = (
            np.mean,
            np.std,
            lambda v: np.median(np.abs(v - np.median(v))),
            np.max,
            np.min,
        )
        trailing_stats = (
            lambda v: v @ v / len(v),
            lambda v: np.ptp(np.quantile(v, [0.25, 0.75])),
            entropy,
        )
        magnitude_area = np.abs(axes).sum(axis=0).mean()
        return [
            *(f(v) for f in leading_stats for v in axes),
            magnitude_area,
            *(f(v) for f in trailing_stats for v in axes),
        ]

    def time_domain_features(axes):
        correlations = np.corrcoef(axes)[[0, 0, 1], [1, 2, 2]] if len(axes) == 3 else []
        return [
            *summary_stats(axes),
            *(coeff for values in axes for coeff in burg(values)),
            *correlations,
        ]

    def frequency_domain_features(axes):
        bins = np.arange(1, 65)
        spectra = np.abs(
            axes @ np.exp(-2j * np.pi * np.outer(np.arange(128), bins) / 128)
        )
        z_scores = [(v - v.mean()) / v.std() for v in spectra]
        moments = [
            moment for v in z_scores for moment in (np.mean(v**3), np.mean(v**4) - 3)
        ]
        bands = [
            (low, size) for size in (8, 16, 24) for low in range(0, 65 - size, size)
        ]
        energies = [
            np.mean(v[low : low + size] ** 2) for v in spectra for low, size in bands
        ]
        centroids = spectra @ bins / spectra.sum(axis=1) * 50 / 128
        peaks = bins[spectra.argmax(axis=1)]
        return [
            *summary_stats(spectra),
            *peaks,
            *centroids,
            *moments,
            *energies * (len(axes) == 3),
        ]

    body, gravity, body_jerk, gyro, gyro_jerk = vectors = np.split(motion.T, 5)
    magnitudes = [np.linalg.norm(axes, axis=0)[None] for axes in vectors]
    features = [
        value
        for axes in (*vectors, *magnitudes)
        for value in time_domain_features(axes)
    ]
    for axes in (body, body_jerk, gyro, magnitudes[0], *magnitudes[2:]):
        features += frequency_domain_features(axes)
    unit_gravity = gravity.mean(axis=1) / np.linalg.norm(gravity.mean(axis=1))
    means = [axes.mean(axis=1) for axes in (body, body_jerk, gyro, gyro_jerk)]
    return features + [
        np.arccos(unit_gravity @ v / np.linalg.norm(v)) for v in (*means, *np.eye(3))
    ]


def network_logits(weights, name: str, signal: np.ndarray) -> np.ndarray:
    units = weights[weights.network == name].sort_values("unit_no")
    conv = units[units.layer == "conv"]
    dense = units[units.layer == "dense"]
    pooled = [
        np.maximum(np.correlate(signal, unit.weights)[::2] + unit.bias, 0).mean()
        for unit in conv.itertuples()
    ]
    return np.array([unit.bias + unit.weights @ pooled for unit in dense.itertuples()])
