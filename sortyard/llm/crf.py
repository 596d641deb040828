"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with two labels.

Sequences are concatenated, and the ``is_start`` mask marks the first position of each.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np

from sortyard.llm.training import minimize

# Clip log odds to keep every product within floating-point range. Larger ones are near certain.
_MAX_SCORE = 40.0


class Features(Protocol):
    """A feature matrix with one row per position and one column per weight."""

    size: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each position's features."""

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each feature, sum ``values`` over the positions where it is active."""


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with feature ``weights`` for label 1 and transition weights ``moves`` (0->1, 1->0, 1->1)."""

    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Features,
        is_start: np.ndarray,
        labels: np.ndarray,
        penalty: float,
        max_iter: int,
    ) -> ChainCrf:
        """Fit to boolean ``labels`` by maximum likelihood, with an L2 ``penalty`` on the weights."""

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls(params[3:], params[:3]).loss(
                features, is_start, labels
            )
            return (
                loss + penalty / 2 * np.square(params).sum(),
                gradient + penalty * params,
            )

        params = np.zeros(3 + features.size)
        if len(labels):
            params = minimize(objective, params, max_iter)
        return cls(params[3:], params[:3])

    def marginals(self, features: Features, is_start: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 at each position, given its entire sequence."""
        emissions = np.exp(self._scores(features))
        forward, backward = self._sweeps(emissions, is_start)
        product = forward * backward
        return product / (product + emissions)

    def loss(
        self, features: Features, is_start: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log likelihood and its gradient over ``moves``, then ``weights``."""
        scores = self._scores(features)
        emissions = np.exp(scores)
        forward, backward = self._sweeps(emissions, is_start)
        t01, t10, t11 = np.exp(self.moves)
        same_sequence = ~is_start[1:]
        prev_odds = forward[:-1][same_sequence]
        next_odds = backward[1:][same_sequence]
        pair_odds = (t01 * next_odds, t10 * prev_odds, t11 * prev_odds * next_odds)
        normalizer = 1 + sum(pair_odds)
        expected = np.array([(odds / normalizer).sum() for odds in pair_odds])
        observed = np.bincount(
            (np.uint8(2) * labels[:-1] + labels[1:])[same_sequence], minlength=4
        )[1:]
        log_partition = (
            np.log1p(pair_odds[1]).sum()
            + np.log1p(forward[np.roll(is_start, -1)]).sum()
        )
        product = forward * backward
        weight_gradient = features.totals(product / (product + emissions) - labels)
        loss = log_partition - scores[labels].sum() - observed @ self.moves
        return loss, np.concatenate([expected - observed, weight_gradient])

    def _scores(self, features: Features) -> np.ndarray:
        return np.clip(features.scores(self.weights), -_MAX_SCORE, _MAX_SCORE)

    def _sweeps(
        self, emissions: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward odds of label 1. Both include the position's emission."""
        t01, t10, t11 = np.exp(self.moves)
        is_end = np.roll(is_start, -1)
        forward = _compute_chain_odds(emissions, is_start, t01, t10, t11)
        return (
            forward,
            _compute_chain_odds(emissions[::-1], is_end[::-1], t10, t01, t11)[::-1],
        )


def _compute_chain_odds(
    emissions: np.ndarray, is_start: np.ndarray, t01: float, t10: float, t11: float
) -> np.ndarray:
    t01, t10, t11 = (
        np.where(is_start, 1.0, transition) for transition in (t01, t10, t11)
    )
    return _prefix_scan_odds(t01 * emissions, t10, t11 * emissions)


def _prefix_scan_odds(t01: np.ndarray, t10: np.ndarray, t11: np.ndarray) -> np.ndarray:
    """Evaluate the recurrence ``odds -> (t01 + t11 * odds) / (1 + t10 * odds)``, starting from 0.

    Two steps compose into one of the same form. Merging adjacent steps halves the problem, so a
    million positions take twenty levels of array operations rather than a million iterations.
    """
    odds = t01.copy()
    if len(odds) > 1:
        even, odd = slice(0, -1, 2), slice(1, None, 2)
        scale = 1 / (1 + t01[even] * t10[odd])
        odds[odd] = _prefix_scan_odds(
            (t01[odd] + t01[even] * t11[odd]) * scale,
            (t10[even] + t11[even] * t10[odd]) * scale,
            (t10[even] * t01[odd] + t11[even] * t11[odd]) * scale,
        )
        prev_odds = odds[1:-1:2]
        odds[2::2] = (t01[2::2] + t11[2::2] * prev_odds) / (1 + t10[2::2] * prev_odds)
    return odds
