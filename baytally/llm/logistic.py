"""Logistic regression on a bounded sample, with support for soft (probabilistic) labels."""

import numpy as np

from baytally.llm.batches import SparseVectors, offsets_to_parent_indices


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray, ridge: float = 0.1
) -> np.ndarray:
    """Fit an intercept and weights for a few dense features, with an L2 penalty ``ridge`` centred on ``prior``.

    Newton steps are clipped to unit norm to avoid overshooting when the classes are separable.
    """
    design = np.column_stack([np.ones(len(features)), features])
    weights = prior.copy()
    for _ in range(200):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - targets) + ridge * (weights - prior)
        hessian = design.T * (probs * (1 - probs)) @ design + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.linalg.norm(step))
        if np.abs(step).max() < 1e-9:
            break
    return weights


def fit_sparse_logistic(
    features: SparseVectors,
    dim: int,
    targets: np.ndarray,
    intercept: float,
    ridge: float = 1e-5,
    num_steps: int = 60,
) -> np.ndarray:
    """Fit weights for ``dim`` sparse features with a fixed intercept, using Rprop (Riedmiller, 1993).

    Each weight has its own step size, which grows while its gradient keeps the same sign, so rare features are
    learned as fast as common ones.
    """
    row_idx = offsets_to_parent_indices(features.offsets)
    num_rows = max(len(targets), 1)
    weights = np.zeros(dim)
    step_sizes = np.full(dim, 0.1)
    prev_signs = np.zeros(dim)
    for _ in range(num_steps):
        logits = intercept + np.bincount(
            row_idx, weights[features.terms] * features.weights, len(targets)
        )
        errors = (sigmoid(logits) - targets)[row_idx] / num_rows
        signs = np.sign(
            np.bincount(features.terms, errors * features.weights, dim)
            + ridge * weights
        )
        sign_changed = signs * prev_signs < 0
        step_sizes *= np.select([sign_changed, signs * prev_signs > 0], [0.5, 1.2], 1.0)
        prev_signs = np.where(sign_changed, 0, signs)
        weights -= prev_signs * step_sizes
    return weights
