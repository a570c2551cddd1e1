"""Multiple-instance logistic regression, trained on bag labels with a noisy-OR model (Viola et al., 2005).

A bag is positive if any of its instances is positive. Each instance adds a hazard, `-log(1 - p)`, to its bag,
and the bag's probability is `1 - exp(-hazard)`. Hazards are relative to a baseline instance with no evidence,
so a bag cannot become positive from its size alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BIAS = -4.0
# Background hazard that accounts for positive labels not explained by any instance.
_LEAK = 0.005
_TRAINING_STEPS = 400
_INITIAL_LEARNING_RATE = 0.5
_L2_PENALTY = 0.004
_DROPOUT = 0.1


class Bags(NamedTuple):
    """Bag labels and sample weights, plus the instances that have features, stored as one sparse entry per feature."""

    labels: np.ndarray
    importance: np.ndarray
    bag_of_instance: np.ndarray
    instance_of_entry: np.ndarray
    feature_of_entry: np.ndarray


def hazard(evidence: np.ndarray) -> np.ndarray:
    """Compute each instance's hazard from `evidence`, the sum of its feature weights."""
    return np.logaddexp(0, _BIAS + evidence) - np.logaddexp(0, _BIAS)


def probability(hazards: np.ndarray) -> np.ndarray:
    return 1 - np.exp(-hazards)


def fit_noisy_or(bags: Bags, l1_penalties: np.ndarray) -> np.ndarray:
    """Fit non-negative feature weights by maximum likelihood using Adam, with per-feature `l1_penalties`.

    Each step applies feature dropout (Srivastava et al., 2014). Without it, a feature that always co-occurs
    with a stronger one in training would get no weight and be missed when it appears alone.
    """
    rng = np.random.default_rng(0)
    weights, first_moment, second_moment = np.zeros((3, len(l1_penalties)))
    for step in range(1, _TRAINING_STEPS + 1):
        keep_mask = rng.random(len(weights)) >= _DROPOUT
        gradient = (
            _gradient(bags, weights * keep_mask) * keep_mask
            + l1_penalties
            + _L2_PENALTY * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        weights = np.maximum(
            weights - _INITIAL_LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction,
            0,
        )
    return weights


def _gradient(bags: Bags, weights: np.ndarray) -> np.ndarray:
    """Compute the gradient of the negative log-likelihood with respect to the weights."""
    evidence = np.bincount(
        bags.instance_of_entry,
        weights[bags.feature_of_entry],
        len(bags.bag_of_instance),
    )
    bag_hazards = _LEAK + np.bincount(
        bags.bag_of_instance, hazard(evidence), len(bags.labels)
    )
    bag_gradients = bags.importance * (1 - bags.labels / probability(bag_hazards))
    instance_gradients = bag_gradients[bags.bag_of_instance] / (
        1 + np.exp(-_BIAS - evidence)
    )
    return np.bincount(
        bags.feature_of_entry, instance_gradients[bags.instance_of_entry], len(weights)
    )
