"""Test the CRF forward-backward algorithm against enumeration of all label sequences."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from sortyard.llm.crf import ChainCrf


class Matrix:
    def __init__(self, rows):
        self.rows, self.size = rows, rows.shape[1]

    def scores(self, weights):
        return self.rows @ weights

    def totals(self, values):
        return values @ self.rows


def problem(length):
    rng = np.random.default_rng(length)
    is_start = np.isin(np.arange(length), [0, 3, 4])
    crf = ChainCrf(rng.normal(size=2), rng.normal(size=3))
    return crf, Matrix(rng.normal(size=(length, 2))), is_start, rng.random(length) < 0.5


@pytest.mark.parametrize("length", [1, 2, 3, 7, 10])
def test_marginals_and_likelihood_match_enumeration(length):
    crf, features, is_start, labels = problem(length)
    paths = np.array(list(product([0, 1], repeat=length)))
    transition_scores = np.append(0, crf.moves)[2 * paths[:, :-1] + paths[:, 1:]]
    probs = np.exp(
        paths @ features.scores(crf.weights) + transition_scores @ ~is_start[1:]
    )
    probs /= probs.sum()
    assert crf.marginals(features, is_start) == pytest.approx(probs @ paths)
    (likelihood,) = probs[(paths == labels).all(axis=1)]
    assert crf.loss(features, is_start, labels)[0] == pytest.approx(-np.log(likelihood))


def test_gradient_matches_finite_differences():
    crf, *data = problem(10)
    loss, gradient = crf.loss(*data)
    perturbed = np.append(crf.moves, crf.weights) + 1e-6 * np.eye(5)
    expected = [
        (ChainCrf(params[3:], params[:3]).loss(*data)[0] - loss) / 1e-6
        for params in perturbed
    ]
    assert gradient == pytest.approx(expected, abs=1e-4)


def test_marginals_are_stable_on_long_chain_with_extreme_scores():
    signs = np.repeat([1.0, -1.0, 1.0], 100_000)
    crf = ChainCrf(np.array([1e6]), np.array([-9.0, -9.0, 3.0]))
    marginals = crf.marginals(Matrix(signs[:, None]), np.arange(len(signs)) == 0)
    assert np.allclose(marginals, signs > 0)
