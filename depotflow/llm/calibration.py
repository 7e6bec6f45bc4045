"""Turning a few features per document into the likelihood of a label."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> dict[str, np.ndarray]:
    """Logistic regression by Newton steps on standardised features."""
    if not len(features):                                    # nothing learnt: even odds
        return {"mean": np.zeros(features.shape[1]), "spread": np.ones(features.shape[1]),
                "weights": np.zeros(features.shape[1] + 1)}
    mean, spread = features.mean(0), features.std(0) + 1e-9
    x = np.column_stack([(features - mean) / spread, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (labels - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return {"mean": mean, "spread": spread, "weights": w}


def likelihood(model: dict[str, np.ndarray], features: np.ndarray) -> np.ndarray:
    z = (features - model["mean"]) / model["spread"] @ model["weights"][:-1] + model["weights"][-1]
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
