"""Fit a cumulative-link model with a logistic link to a bounded sample of binary features."""

import numpy as np

from seatwise.llm.ragged import Ragged


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(level >= j) for each score and level j. This is 1 for the lowest level."""
    return _sigmoid(scores[:, None] - np.append(-np.inf, thresholds))


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters (first threshold, then log gaps) to increasing thresholds."""
    return np.cumsum(np.append(raw_thresholds[:1], np.exp(raw_thresholds[1:])))


def fit_cumulative_link(
    examples: Ragged,
    levels: np.ndarray,
    n_features: int,
    sparsity: float,
    steps: int = 600,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with L1 weight penalty ``sparsity``.

    ``examples`` holds each example's feature indices, and ``levels`` its label, numbered
    consecutively from 0. Features with zero weight after a quarter of the steps are pruned.
    """
    params = np.zeros(n_features + levels.max(initial=0))
    if len(params) > n_features:
        params = _run_proximal_gradient(examples, levels, params, sparsity, steps // 4)
        pruned = examples.where(params[examples.values] != 0)
        params = _run_proximal_gradient(
            pruned, levels, params, sparsity, steps - steps // 4
        )
    return params[:n_features], _to_ordered_thresholds(params[n_features:])


def _run_proximal_gradient(
    examples: Ragged,
    levels: np.ndarray,
    params: np.ndarray,
    sparsity: float,
    steps: int,
) -> np.ndarray:
    """Run accelerated proximal gradient descent with backtracking and adaptive restarts."""
    n_thresholds = int(levels.max())
    row_ids = examples.owners
    n_features = len(params) - n_thresholds

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        raw_thresholds = params[n_features:]
        scores = Ragged(weights.take(examples.values), examples.offsets).sums(
            np.float64
        )
        edges = np.concatenate(
            [[-np.inf], _to_ordered_thresholds(raw_thresholds), [np.inf]]
        )
        p_at_least = _sigmoid(scores - edges[levels])
        p_above = _sigmoid(scores - edges[levels + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-12)
        lower = p_at_least * (1 - p_at_least) / likelihood
        upper = p_above * (1 - p_above) / likelihood
        weight_grad = np.bincount(
            examples.values, (upper - lower).take(row_ids), n_features
        )
        threshold_grad = (
            np.bincount(levels, lower)[1:] - np.bincount(levels, upper)[:-1]
        )
        raw_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(raw_thresholds[1:])
        )
        return -np.log(likelihood).sum(), np.append(weight_grad, raw_grad)

    # Diagonal preconditioning: the loss is flatter along rare features, so they take larger steps.
    feature_counts = np.bincount(examples.values, minlength=n_features)
    curvature = 1 + np.append(feature_counts, [len(levels)] * n_thresholds)
    penalty = np.append(np.full(n_features, sparsity), np.zeros(n_thresholds))
    lookahead = params
    step_size = 4.0
    momentum_steps = 0
    for _ in range(steps):
        loss, gradient = loss_and_gradient(lookahead)
        while True:
            updated = lookahead - step_size * gradient / curvature
            updated = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * penalty / curvature, 0
            )
            delta = updated - lookahead
            loss_bound = (
                loss + gradient @ delta + curvature @ delta**2 / (2 * step_size)
            )
            if loss_and_gradient(updated)[0] <= loss_bound + 1e-9:
                break
            step_size /= 2
        momentum_steps = (
            0 if (curvature * delta) @ (updated - params) < 0 else momentum_steps + 1
        )
        lookahead, params, step_size = (
            updated + momentum_steps / (momentum_steps + 3) * (updated - params),
            updated,
            min(step_size * 1.05, 1e3),
        )
    return params
