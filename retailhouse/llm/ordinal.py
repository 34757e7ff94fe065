"""Cumulative-link regression on sparse rows: one weight vector shared by all grades, and ordered thresholds.

A row with score s has a grade above k with probability sigmoid(s - threshold[k]).
With two grades this is logistic regression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class OrdinalModel:
    """``weights`` by feature; ``thresholds`` between neighbouring ``grades``, both ascending."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > grades[k]) in column k."""
        return sigmoid(scores[:, None] - self.thresholds)

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """The expected grade of each score."""
        return self.grades[0] + self.above(scores) @ np.diff(self.grades).astype(float)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit(
    row: np.ndarray, feature: np.ndarray, value: np.ndarray, graded: np.ndarray, size: int,
    penalty: float = 1e-6, steps: int = 150, rate: float = 0.1,
) -> OrdinalModel:
    """Fit to entries (row, feature, value) and one grade a row, by full-batch gradient steps with momentum.

    One grade only, or no row at all, gives a model that always answers with it (0 without rows).
    """
    grades, place = np.unique(graded, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(np.zeros(size), np.zeros(0), grades if len(grades) else np.zeros(1, np.int64))
    share = np.clip(1 - np.cumsum(np.bincount(place))[:-1] / len(place), 1e-6, 1 - 1e-6)
    params = np.concatenate([np.zeros(size), -np.log(share / (1 - share))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        limits = np.concatenate([[-np.inf], np.sort(params[size:]), [np.inf]])
        score = np.bincount(row, params[feature] * value, len(graded))
        low, high = sigmoid(score - limits[place]), sigmoid(score - limits[place + 1])
        chance = np.maximum(low - high, 1e-9)
        slope = (low + high - 1) / len(graded)
        edge = np.bincount(place, low * (1 - low) / chance, len(grades))[1:] - np.bincount(place, high * (1 - high) / chance, len(grades))[:-1]
        gradient = np.concatenate([np.bincount(feature, slope[row] * value, size) + penalty * params[:size], edge / len(graded)])
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        params -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return OrdinalModel(params[:size], np.sort(params[size:]), grades)
