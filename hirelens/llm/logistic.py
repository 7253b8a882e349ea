"""Newton's method for the logistic loss, on a sample that fits in memory."""

from __future__ import annotations

import numpy as np


def minimise_logistic_loss(rows: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """The ``w`` that minimises ``mean(log(1 + exp(-rows @ w))) + penalty * |w|^2 / 2``.

    A row is what speaks for an outcome: a difference of features for a
    preference, or a document's features times +1 or -1 for a label.
    """
    w = np.zeros(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(np.clip(rows @ w, -30, 30)))
        gradient = rows.T @ p / len(rows) - penalty * w
        hessian = (rows * (p * (1 - p))[:, None]).T @ rows / len(rows) + penalty * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w += step * min(1.0, 5 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return w
