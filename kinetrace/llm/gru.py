"""A bidirectional GRU (Cho et al. 2014) that classifies every byte in a window."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

PADDING = 256
UPDATE, RESET, CANDIDATE = range(3)
# Padding forces the update gate to zero, leaving the hidden state unchanged in both directions.
CLOSED_GATE_LOGIT = -1e4
MAX_GRADIENT_NORM = 1.0


class StepCache(NamedTuple):
    """Activations for one time step in one direction, cached for backpropagation."""

    state: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


@dataclass(frozen=True)
class ByteTagger:
    """Byte-level GRU tagger with weights indexed by direction and gate.

    ``symbols`` arguments are arrays of byte values with shape (position, window).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden: int, num_classes: int, rng: np.random.Generator
    ) -> ByteTagger:
        """Randomly initialise ``hidden`` units per direction, biased towards retaining state."""
        inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, hidden))
        inputs[:, UPDATE] -= np.linspace(-0.5, 1.5, hidden)
        inputs[:, UPDATE, PADDING] = CLOSED_GATE_LOGIT
        recurrent = rng.normal(0, 0.5 / np.sqrt(hidden), (2, 3, hidden, hidden))
        outputs = rng.normal(0, 1 / np.sqrt(hidden), (2, num_classes, hidden))
        weights = (inputs, recurrent, outputs, np.zeros((num_classes, 1)))
        return cls(*(array.astype(np.float32) for array in weights))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        """The trainable parameters."""
        return self.inputs, self.recurrent, self.outputs, self.bias

    def _sweep(
        self, symbols: np.ndarray, direction: int
    ) -> Iterator[tuple[int, StepCache]]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((symbols.shape[1], recurrent.shape[1]), recurrent.dtype)
        for position in range(len(symbols))[:: -1 if direction else 1]:
            gates = inputs.take(symbols[position], axis=1)
            hidden_proj = state @ recurrent
            # The update and reset gates use sigmoid(2x), computed as (tanh(x) + 1) / 2.
            sigmoid_gates = gates[:CANDIDATE]
            candidate = gates[CANDIDATE]
            sigmoid_gates += hidden_proj[:CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += gates[RESET] * hidden_proj[CANDIDATE]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, candidate - state
            state *= gates[UPDATE]
            state += prev_state
            yield position, StepCache(state, prev_state, gates, hidden_proj[CANDIDATE])

    def _classify(self, symbols: np.ndarray, steps_by_direction) -> np.ndarray:
        logits = np.tile(self.bias, (len(symbols), 1, symbols.shape[1]))
        for outputs, steps in zip(self.outputs, steps_by_direction):
            for position, step in steps:
                logits[position] += outputs @ step.state.T
        return _softmax(logits)

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (position, class, window)."""
        return self._classify(
            symbols, [self._sweep(symbols, direction) for direction in (0, 1)]
        )

    def loss_and_gradients(
        self, symbols: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Compute mean cross-entropy per window and its gradients by backpropagation through time."""
        steps_by_direction = [
            list(self._sweep(symbols, direction)) for direction in (0, 1)
        ]
        errors = self._classify(symbols, steps_by_direction)
        window_ids = np.arange(len(labels))
        mask = (symbols != PADDING).astype(errors.dtype)
        loss_weights = mask / (mask.sum(axis=0) * len(labels))
        loss = -(np.log(errors[:, labels, window_ids] + 1e-30) * loss_weights).sum()
        errors[:, labels, window_ids] -= 1
        errors *= loss_weights[:, None]

        d_inputs, d_recurrent, d_outputs, _ = gradients = [
            np.zeros_like(w) for w in self.weights
        ]
        gradients[-1] += errors.sum(axis=(0, 2))[:, None]
        unique_symbols, inverse = np.unique(symbols.ravel(), return_inverse=True)
        one_hot = (inverse == np.arange(len(unique_symbols))[:, None]).astype(
            errors.dtype
        )
        for direction, steps in enumerate(steps_by_direction):
            recurrent_t = self.recurrent[direction].transpose(0, 2, 1).copy()
            d_gates = np.empty((3, *symbols.shape, recurrent_t.shape[1]), errors.dtype)
            d_state = 0
            for position, step in reversed(steps):
                update, reset, candidate = step.gates
                d_outputs[direction] += errors[position] @ step.state
                d_state = d_state + errors[position].T @ self.outputs[direction]
                d_candidate = d_state * update * (1 - candidate * candidate)
                d_update = (
                    d_state * (candidate - step.previous) * 2 * update * (1 - update)
                )
                d_reset = d_candidate * step.recalled * 2 * reset * (1 - reset)
                d_gates[:, position] = d_hidden_proj = np.array(
                    [d_update, d_reset, d_candidate]
                )
                d_hidden_proj[CANDIDATE] *= reset
                d_recurrent[direction] += step.previous.T @ d_hidden_proj
                d_state = d_state * (1 - update) + (d_hidden_proj @ recurrent_t).sum(
                    axis=0
                )
            d_inputs[direction][:, unique_symbols] = one_hot @ d_gates.reshape(
                3, symbols.size, -1
            )
        return float(loss), gradients


def train_tagger(
    symbols: np.ndarray,
    labels: np.ndarray,
    hidden: int,
    steps: int,
    seed: int,
    batch_size: int = 64,
    learning_rate: float = 0.03,
) -> ByteTagger:
    """Train with Adam on class-balanced batches; ``labels`` has one zero-based class per window."""
    rng = np.random.default_rng(seed)
    counts = np.bincount(labels)
    tagger = ByteTagger.random(hidden, len(counts), rng)
    sample_probs = 1 / counts[labels] / len(counts)
    moments = [
        (np.zeros_like(weight), np.zeros_like(weight)) for weight in tagger.weights
    ]
    for step in range(1, steps + 1):
        indices = rng.choice(len(labels), batch_size, p=sample_probs)
        # Randomly truncate some windows so the model also learns one- or two-word texts.
        lengths = np.where(
            rng.random(batch_size) < 0.25, rng.integers(4, 32, batch_size), np.inf
        )
        batch = np.where(
            np.arange(len(symbols))[:, None] < lengths, symbols[:, indices], PADDING
        )
        _, gradients = tagger.loss_and_gradients(batch, labels[indices])
        norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
        clip_scale = MAX_GRADIENT_NORM / max(norm, MAX_GRADIENT_NORM)
        step_size = learning_rate * min(1.0, 2 * (1 - (step - 1) / steps))
        for weight, gradient, (mean, mean_sq) in zip(
            tagger.weights, gradients, moments
        ):
            mean += 0.1 * (clip_scale * gradient - mean)
            mean_sq += 0.01 * ((clip_scale * gradient) ** 2 - mean_sq)
            weight -= (
                step_size
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-6)
            )
    return tagger
