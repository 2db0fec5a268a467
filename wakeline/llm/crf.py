"""A binary linear-chain conditional random field (CRF), trained from a single label per chain.

The score of a labelling is the sum of a linear function of the features at each position labelled 1, plus a `coupling`
term for each pair of adjacent positions with the same label.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from wakeline.llm.arrays import lengths_to_offsets, parent_indices

_LABEL_NOISE = 0.01
"""Assumed fraction of incorrect training labels, which limits the influence of any single label."""

_PERTURBATION = 1e-4


class ChainBatch:
    """Chains of the given positive lengths, concatenated for vectorised processing."""

    def __init__(self, lengths: np.ndarray):
        self.offsets = lengths_to_offsets(lengths)
        self.owners = parent_indices(lengths)
        starts_by_length = self.offsets[np.argsort(-lengths)]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
        self._steps = [
            starts_by_length[:count] + step
            for step, count in enumerate(active_counts[1:-1], 1)
        ]

    def marginals(
        self, scores: np.ndarray, coupling: float
    ) -> tuple[np.ndarray, float]:
        """Run forward-backward to get P(label = 1) per position and the expected number of agreeing adjacent pairs."""

        def compute_message(log_odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(0, log_odds + coupling) - np.logaddexp(
                coupling, log_odds
            )

        forward, backward = scores.copy(), scores.copy()
        for positions in self._steps:
            forward[positions] += compute_message(forward[positions - 1])
        for positions in reversed(self._steps):
            backward[positions - 1] += compute_message(backward[positions])
        is_same_chain = self.owners[:-1] == self.owners[1:]
        left = forward[:-1][is_same_chain]
        right = backward[1:][is_same_chain]
        agreement_probs = _sigmoid(
            coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        )
        return _sigmoid(forward + backward - scores), agreement_probs.sum()

    def shares(self, sizes: np.ndarray) -> np.ndarray:
        """Return each position's integer size as a fraction of its chain's total, or 0 if the total is 0."""
        return sizes / self.totals(sizes).clip(min=1)[self.owners]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the values within each chain."""
        return np.bincount(self.owners, values)


@dataclass(frozen=True)
class ChainModel:
    """The learned CRF parameters."""

    weights: np.ndarray
    bias: float = 0.0
    coupling: float = 0.0

    @property
    def is_trained(self) -> bool:
        """Whether the bias or any weight is non-zero."""
        return bool(self.bias or self.weights.any())

    def marginals(self, features: np.ndarray, chains: ChainBatch) -> np.ndarray:
        """Return the marginal probability of label 1 at each position."""
        return chains.marginals(
            (features * self.weights).sum(axis=1) + self.bias, self.coupling
        )[0]


def fit(
    features: np.ndarray,
    sizes: np.ndarray,
    chains: ChainBatch,
    labels: np.ndarray,
    l2: float,
) -> ChainModel:
    """Fit a model in which each chain's mean marginal, weighted by `sizes`, predicts the chain's label."""
    if not len(labels):
        return ChainModel(np.zeros(features.shape[1]))
    mean = features.mean(axis=0, dtype=float)
    std = features.std(axis=0, dtype=float).clip(min=0.05)
    inputs = np.column_stack(((features - mean) / std, np.ones(len(features))))
    loss_fn = make_chain_loss(inputs, chains.shares(sizes), chains, labels, l2)
    *weights, bias, coupling = _minimise_lbfgs(loss_fn, np.zeros(inputs.shape[1] + 1))
    return ChainModel(weights / std, bias - (weights / std) @ mean, coupling)


def make_chain_loss(
    inputs: np.ndarray,
    weights: np.ndarray,
    chains: ChainBatch,
    labels: np.ndarray,
    l2: float,
) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
    """Return a function that computes the L2-regularised cross-entropy and its gradient.

    Its parameter vector holds the feature coefficients followed by the coupling. `weights` gives each position's weight
    within its chain.

    The gradient is a finite difference of the expected features, with the scores perturbed along the loss gradient with
    respect to the marginals (Domke, "Learning Graphical Model Parameters with Approximate Marginal Inference", 2013).
    """

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = inputs @ params[:-1]
        coupling = params[-1]
        probs = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * chains.totals(
            weights * chains.marginals(scores, coupling)[0]
        )
        cross_entropy = -(
            labels * np.log(probs) + (1 - labels) * np.log1p(-probs)
        ).sum()
        marginal_gradient = (
            (1 - 2 * _LABEL_NOISE) * (probs - labels) / (probs * (1 - probs))
        )[chains.owners] * weights
        (marginals_plus, agree_plus), (marginals_minus, agree_minus) = (
            chains.marginals(scores + eps * marginal_gradient, coupling)
            for eps in (_PERTURBATION, -_PERTURBATION)
        )
        gradient = np.append(
            (marginals_plus - marginals_minus) @ inputs, agree_plus - agree_minus
        ) / (2 * _PERTURBATION)
        return cross_entropy + l2 / 2 * params @ params, gradient + l2 * params

    return compute_loss


def _minimise_lbfgs(
    loss_fn: Callable, params: np.ndarray, max_iter: int = 60, history_size: int = 10
) -> np.ndarray:
    """Minimise `loss_fn` using L-BFGS with a backtracking line search."""
    loss, gradient = loss_fn(params)
    history = deque(maxlen=history_size)
    for _ in range(max_iter):
        step = -_lbfgs_direction(gradient, history)
        while (trial := loss_fn(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step and np.abs(step).max() > 1e-9:
            step /= 2
        if step @ (gradient_diff := trial[1] - gradient) > 1e-12:
            history.append((step, gradient_diff))
        params, improvement, (loss, gradient) = params + step, loss - trial[0], trial
        if improvement < 1e-4 * loss:
            break
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, gradient_diff in reversed(history):
        alphas.append(step @ direction / (step @ gradient_diff))
        direction -= alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    direction *= step @ gradient_diff / (gradient_diff @ gradient_diff)
    for (step, gradient_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - gradient_diff @ direction / (step @ gradient_diff))
    return direction


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
