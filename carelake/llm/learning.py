"""Small models that are fitted on a bounded sample and then applied to whole batches inside tasks."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50
_SPLITS_PER_FEATURE = 31


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic curve from raw evidence, one row per case, to a probability."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, evidence: np.ndarray, labels: np.ndarray, ridge: float = 1e-3
    ) -> "Calibration":
        """Platt's softened targets keep the curve finite when the classes are separable, or one is absent."""
        positives = labels.sum()
        negatives = (~labels).sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.column_stack([np.ones(len(labels)), evidence])
        weights = np.zeros(design.shape[1])

        def loss(trial: np.ndarray) -> float:
            logits = design @ trial
            return (np.logaddexp(0, logits) - targets * logits).sum() + ridge * (
                trial @ trial
            ) / 2

        for _ in range(_NEWTON_STEPS):
            predicted = sigmoid(design @ weights)
            curvature = (
                design.T * predicted * (1 - predicted)
            ) @ design + ridge * np.eye(len(weights))
            step = np.linalg.solve(
                curvature, design.T @ (predicted - targets) + ridge * weights
            )
            weights = min(
                (weights - step / damping for damping in (1, 4, 16)), key=loss
            )
        return cls(weights)

    def __call__(self, evidence: np.ndarray) -> np.ndarray:
        return sigmoid(
            np.column_stack([np.ones(len(evidence)), evidence]) @ self.weights
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted oblivious trees. All nodes of a level share one split, so scoring is a table lookup."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        rate: float = 0.3,
    ) -> "BoostedTrees":
        """Newton boosting of the logistic loss, with splits chosen from histograms."""
        shares = np.linspace(0, 1, _SPLITS_PER_FEATURE)
        options = [
            np.unique(np.quantile(column, shares, method="lower"))
            for column in examples.T
        ]
        bins = [
            np.searchsorted(cuts, column) for cuts, column in zip(options, examples.T)
        ]
        model = cls(
            np.zeros((trees, depth), int),
            np.zeros((trees, depth)),
            np.zeros((trees, 2**depth)),
        )
        logits = np.zeros(len(labels))
        for tree in range(trees):
            predicted, leaf = sigmoid(logits), np.zeros(len(labels), int)
            slopes = labels - predicted, predicted * (1 - predicted)
            for level in range(depth):
                gains = [
                    _compute_split_gains(leaf, 2**level, binned, len(cuts), slopes)
                    for binned, cuts in zip(bins, options)
                ]
                feature = np.argmax([gain.max() for gain in gains])
                cut = gains[feature].argmax()
                model.features[tree, level], model.cuts[tree, level] = (
                    feature,
                    options[feature][cut],
                )
                leaf |= (bins[feature] > cut) << level
            pull, weight = (np.bincount(leaf, slope, 2**depth) for slope in slopes)
            model.leaves[tree] = rate * pull / (weight + 1)
            logits += model.leaves[tree, leaf]
        return model

    def __call__(self, examples: np.ndarray) -> np.ndarray:
        """The log odds of each row."""
        bits = 1 << np.arange(self.features.shape[1])
        trees = zip(self.features, self.cuts, self.leaves)
        return sum(
            leaves[(examples[:, features] > cuts) @ bits]
            for features, cuts, leaves in trees
        )


def _compute_split_gains(
    leaf: np.ndarray, leaves: int, binned: np.ndarray, bins: int, slopes: tuple
) -> np.ndarray:
    """How well splitting every leaf after each bin would fit."""
    cell = leaf * bins + binned
    pull, weight = (
        np.bincount(cell, slope, leaves * bins).reshape(leaves, bins).cumsum(1)
        for slope in slopes
    )
    return (
        pull**2 / (weight + 1)
        + (pull[:, -1:] - pull) ** 2 / (weight[:, -1:] - weight + 1)
    ).sum(0)
