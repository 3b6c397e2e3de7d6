"""Positive-unlabelled (PU) learning of a linear classifier, using the non-negative risk of Kiryo et al. (2017).

Unlabelled examples are a mixture of both classes, so the negative-class risk is estimated as the loss of classifying
all unlabelled examples as negative, minus the class prior times the loss of classifying the positives as negative.
Overfitting a small positive set drives this estimate below zero, so training switches to gradient ascent on that term
whenever it is negative.
"""

from dataclasses import dataclass

import numpy as np

from reckonry.llm.arrays import RaggedArray

_STEPS, _STEP_SIZE = 400, 0.25
_MOMENTUM, _SCALE_MEMORY = 0.8, 0.99
# L2 regularisation strength, in units of the risk of one positive example.
_PENALTY = 0.02


@dataclass(frozen=True)
class Examples:
    """A sparse feature matrix, stored as each example's feature indices and their values."""

    features: RaggedArray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute the margin of each example. The last weight is the intercept."""
        sums = np.bincount(
            self.features.row_numbers,
            weights[self.features.values] * self.values,
            len(self.features),
        )
        return sums + weights[-1]

    def mean_gradient(self, margin_grads: np.ndarray, num_weights: int) -> np.ndarray:
        """Compute the gradient of the mean loss, given the loss derivative with respect to each margin."""
        sums = np.bincount(
            self.features.values,
            margin_grads[self.features.row_numbers] * self.values,
            num_weights - 1,
        )
        return np.append(sums, margin_grads.sum()) / len(margin_grads)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def negative_risk(
    positive_scores: np.ndarray, unlabelled_scores: np.ndarray, prior: float
) -> float:
    """Estimate the negative-class risk, weighted by that class's proportion. A negative example's loss is its score."""
    return unlabelled_scores.mean() - prior * positive_scores.mean()


def fit(
    positives: Examples, unlabelled: Examples, prior: float, feature_count: int
) -> np.ndarray:
    """Train the classifier and return its weights, with the intercept last.

    Uses the sigmoid loss, which is bounded and therefore limits the impact of mislabelled examples.
    """
    num_weights = feature_count + 1
    weights = np.append(np.zeros(feature_count), np.log(prior / (1 - prior)))
    l2_penalty = np.append(
        np.full(feature_count, _PENALTY * prior / len(positives.features)), 0
    )
    first_moment = np.zeros(num_weights)
    second_moment = np.zeros(num_weights)
    for step in range(1, _STEPS + 1):
        positive_scores = sigmoid(positives.margins(weights))
        unlabelled_scores = sigmoid(unlabelled.margins(weights))
        positive_grad = -prior * positives.mean_gradient(
            positive_scores * (1 - positive_scores), num_weights
        )
        negative_grad = (
            unlabelled.mean_gradient(
                unlabelled_scores * (1 - unlabelled_scores), num_weights
            )
            + positive_grad
        )
        is_overfitted = negative_risk(positive_scores, unlabelled_scores, prior) < 0
        gradient = (
            -negative_grad if is_overfitted else positive_grad + negative_grad
        ) + l2_penalty * weights

        # Adam update, with the learning rate decaying linearly to zero.
        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradient
        second_moment = (
            _SCALE_MEMORY * second_moment + (1 - _SCALE_MEMORY) * gradient**2
        )
        step_size = (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * np.sqrt(1 - _SCALE_MEMORY**step)
            / (1 - _MOMENTUM**step)
        )
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
    return weights
