"""Predicted classes, probabilities and losses computed from arrays of logits.

The maximum logit is subtracted first for numerical stability, so large logits do not overflow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    avg,
    exp,
    expm1,
    get,
    lit,
    log,
    transform,
    try_divide,
    when,
)

from kinetrace.functions.arrays import as_column


def _shifted_exp_sum(logits: Column | str) -> Column:
    max_logit = array_max(logits)
    return aggregate(logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit))


def softmax(logits: Column | str) -> Column:
    """Convert logits to class probabilities."""
    return transform(
        logits, lambda logit: exp(logit - array_max(logits)) / _shifted_exp_sum(logits)
    )


def top_class(scores: Column | str) -> Column:
    """Return the zero-based argmax of ``scores``, breaking ties by lowest index."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def top_probability(logits: Column | str) -> Column:
    """Return the probability of the most likely class."""
    return 1.0 / _shifted_exp_sum(logits)


def format_probability(probability: Column | str) -> Column:
    """Cast a probability to the four-decimal format used in score files, e.g. ``0.5000``."""
    return as_column(probability).cast("decimal(5,4)")


def cross_entropy(logits: Column | str, label: Column | str) -> Column:
    """Return the negative log-likelihood (natural log) of the zero-based class ``label``."""
    logit_gap = array_max(logits) - get(logits, as_column(label))
    return logit_gap + log(_shifted_exp_sum(logits))


@dataclass(frozen=True)
class Loss:
    """Focal loss: the mean of ``-weight * (1 - p) ** gamma * ln(p)`` (Lin et al. 2017).

    ``p`` is the true class's probability and ``weight`` its entry in ``class_weights``. With
    ``weighted_mean`` the sum is divided by the total weight instead of the number of rows.
    """

    class_weights: tuple[float, ...] | None = None
    gamma: float = 0.0
    weighted_mean: bool = False

    def mean(self, ce_loss: Column | str, label: Column | str) -> Column:
        """Aggregate per-row cross-entropy values into this loss, ignoring nulls."""
        ce_loss = as_column(ce_loss)
        weight = lit(1.0)
        if self.class_weights:
            weight = get(lit([float(w) for w in self.class_weights]), as_column(label))
        row_loss = weight * F.pow(-expm1(-ce_loss), self.gamma) * ce_loss
        if self.weighted_mean:
            return try_divide(F.sum(row_loss), F.sum(when(ce_loss.isNotNull(), weight)))
        return avg(row_loss)


# Losses for the specialist model. Weights are ordered by focus class: other, sitting, standing.
CROSS_ENTROPY = Loss()
WEIGHTED_CROSS_ENTROPY = Loss(class_weights=(1.0, 5.0, 1.0), weighted_mean=True)
FOCAL_LOSS = Loss(class_weights=(0.2, 1.0, 1.2), gamma=2.0)
