"""Logistic regression on a few low-cardinality features, fitted from grouped counts that Spark aggregates over all rows."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

_MAX_ITERATIONS = 200


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    training_df: DataFrame,
    prior: Mapping[str, float],
    max_effective_rows: float = np.inf,
) -> dict[str, float]:
    """Return the maximum a posteriori weights for predicting the boolean `label` from the columns named in `prior`.

    Each weight has a unit-variance normal prior centred on its given value, so small or single-class datasets move
    the weights little and empty input returns the prior. The total sample weight is capped at `max_effective_rows`.
    Features are rounded to one decimal place and must have small ranges, since their cardinality, not the row count,
    bounds the number of groups collected to the driver.
    """
    rounded_df = training_df.selectExpr(
        "double(label) AS label",
        *(f"round(double({name}), 1) AS {name}" for name in prior),
    )
    grouped_rows = np.array(
        sorted(rounded_df.groupBy(*rounded_df.columns).count().collect()), float
    ).reshape(-1, len(prior) + 2)
    labels = grouped_rows[:, 0]
    features = grouped_rows[:, 1:-1]
    counts = grouped_rows[:, -1]
    counts = counts * min(1, max_effective_rows / max(counts.sum(), 1))

    weights = prior_mean = np.array(list(prior.values()), float)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (labels - probs)) - (weights - prior_mean)
        neg_hessian = (features.T * counts * probs * (1 - probs)) @ features + np.eye(
            len(prior_mean)
        )
        step = np.linalg.solve(neg_hessian, gradient)
        weights = weights + step / max(1, np.abs(features @ step).max(initial=0) / 2)
        if np.abs(step).max() < 1e-9:
            break
    return dict(zip(prior, weights.tolist()))
