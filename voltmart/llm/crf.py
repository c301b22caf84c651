"""A linear-chain conditional random field with binary tags, over concatenated sequences.

With two tags, the model needs only a per-token score for tag 1 (the sum of the token's feature weights)
and one transition weight for adjacent tokens both tagged 1. All other transition weights can be absorbed
into these. Each forward or backward message is then a scalar: the odds of tag 1.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

LANE_LENGTH = 32

# Features below this count share one weight with unseen features, since separate weights would overfit.
MIN_FEATURE_USES = 3

# Scores are clipped to this magnitude, beyond which probabilities saturate at 0 or 1.
_MAX_SCORE = 30.0


@dataclass(frozen=True)
class ChainCrf:
    """Binary linear-chain CRF.

    ``features`` holds one row of weight indices per template. ``continues_sequence`` is True for tokens
    in the same sequence as the previous token.
    """

    weights: np.ndarray
    bias: float
    transition: float

    def marginals(
        self, features: np.ndarray, continues_sequence: np.ndarray
    ) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its full sequence."""
        return _Posterior(
            self.bias + self.weights[features].sum(axis=0),
            self.transition,
            continues_sequence,
        ).marginals()

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        continues_sequence: np.ndarray,
        tags: np.ndarray,
        size: int,
        penalty: float,
    ) -> "ChainCrf":
        """Maximize the conditional log-likelihood of boolean ``tags`` minus the L2 term ``penalty`` / 2 * ||w||^2."""
        frequent_features = np.flatnonzero(
            np.bincount(features.ravel(), minlength=size) >= MIN_FEATURE_USES
        )
        feature_to_param = np.zeros(size, np.int32)
        feature_to_param[frequent_features] = np.arange(1, len(frequent_features) + 1)
        param_indices = feature_to_param[features].astype(np.intp)
        observed_pairs = np.count_nonzero(tags[:-1] & tags[1:] & continues_sequence[1:])

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            bias, transition = params[-2:]
            scores = bias + params[param_indices].sum(axis=0)
            posterior = _Posterior(scores, transition, continues_sequence)
            residuals = posterior.marginals() - tags
            gradient = (
                sum(
                    np.bincount(template, residuals, len(params))
                    for template in param_indices
                )
                + penalty * params
            )
            gradient[-2:] += (
                residuals.sum(),
                posterior.expected_pairs() - observed_pairs,
            )
            log_likelihood = (
                posterior.scores[tags].sum()
                + transition * observed_pairs
                - posterior.log_partition()
            )
            return penalty / 2 * params @ params - log_likelihood, gradient

        initial_params = np.zeros(len(frequent_features) + 3)
        initial_params[-2] = np.log(
            (tags.sum() + 0.001) / (np.count_nonzero(~tags) + 1)
        )
        fitted_params = (
            minimize(loss_and_gradient, initial_params) if len(tags) else initial_params
        )
        return cls(
            fitted_params.astype(np.float32)[feature_to_param], *fitted_params[-2:]
        )


class _Posterior:
    """Posterior over tags, computed with the forward-backward algorithm."""

    def __init__(
        self, scores: np.ndarray, transition: float, continues_sequence: np.ndarray
    ):
        self.scores = np.clip(scores, -_MAX_SCORE, _MAX_SCORE)
        self._odds = np.exp(self.scores)
        self._chained = continues_sequence
        self._ties = np.where(
            continues_sequence,
            np.exp(np.clip(transition, -_MAX_SCORE, _MAX_SCORE)),
            1.0,
        )
        self._forward = self._odds * _compute_forward_messages(
            self._odds, np.append(self._ties, 1.0)[1:]
        )
        self._backward = (
            self._odds
            * _compute_forward_messages(self._odds[::-1], self._ties[::-1])[::-1]
        )

    def marginals(self) -> np.ndarray:
        odds = self._forward * self._backward / self._odds
        return odds / (1 + odds)

    def expected_pairs(self) -> float:
        left = self._forward[:-1]
        right = self._backward[1:]
        potentials = self._ties[1:]
        joint_weight = left * right * potentials
        return (joint_weight / (1 + left + right + joint_weight))[
            self._chained[1:]
        ].sum()

    def log_partition(self) -> float:
        return np.log1p(self._forward).sum()


def _compute_forward_messages(
    odds: np.ndarray, outgoing_potentials: np.ndarray
) -> np.ndarray:
    """Compute the message each token receives from all preceding tokens.

    The chain is split into fixed-length lanes for vectorization. A lane is recomputed whenever the incoming
    message from the previous lane changes, so the result matches a single sequential pass.
    """

    def split_into_lanes(values: np.ndarray) -> np.ndarray:
        return (
            np.append(values, np.ones(LANE_LENGTH - len(values) % LANE_LENGTH))
            .reshape(-1, LANE_LENGTH)
            .T.copy()
        )

    lane_odds = split_into_lanes(odds)
    lane_potentials = split_into_lanes(outgoing_potentials)
    messages = np.ones((LANE_LENGTH + 1, lane_odds.shape[1]))
    active_lanes = slice(None)
    while True:
        for step in range(LANE_LENGTH):
            belief = lane_odds[step, active_lanes] * messages[step, active_lanes]
            messages[step + 1, active_lanes] = (
                1 + belief * lane_potentials[step, active_lanes]
            ) / (1 + belief)
        active_lanes = np.flatnonzero(messages[0, 1:] != messages[-1, :-1]) + 1
        if not len(active_lanes):
            return messages[:-1].T.ravel()[: len(odds)]
        messages[0, active_lanes] = messages[-1, active_lanes - 1]


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Minimize a strictly convex loss using L-BFGS with a backtracking line search."""
    history = deque(maxlen=6)
    loss, gradient = loss_and_gradient(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * grad_delta
        direction *= (
            history[-1][2] / (history[-1][1] @ history[-1][1])
            if history
            else 1 / (1 + np.abs(gradient).max())
        )
        for (step, grad_delta, curvature), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / curvature) * step

        while (trial := loss_and_gradient(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ) + 1e-9:
            direction /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + direction, trial
        if improvement < 1e-5 * (1 + abs(loss)) or direction @ grad_delta <= 0:
            break
        history.append((direction, grad_delta, direction @ grad_delta))
    return params
