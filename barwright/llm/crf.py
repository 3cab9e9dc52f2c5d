"""A linear-chain conditional random field with two tags: inside a span and outside.

The score of a tag sequence is the sum of the feature weights and a bias for each inside token, plus
a coupling term for each adjacent pair of inside tokens. Sequences are assumed to start and end in
the outside state, so this is as expressive as a full 2x2 transition matrix.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

_LANE_TOKENS = 64
_CHUNK_TOKENS = 2**17
_MAX_LOG_ODDS = 60.0


class Sequences(NamedTuple):
    """Token sequences delimited by ``bounds``; ``words`` indexes the rows of ``features``."""

    words: np.ndarray
    features: np.ndarray
    bounds: np.ndarray

    def stretches(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Chunk whole sequences to limit memory use; yield (sequence slice, token slice, bounds)."""
        chunk_offsets = np.arange(0, self.bounds[-1] + 1, _CHUNK_TOKENS)
        splits = np.union1d(
            np.searchsorted(self.bounds, chunk_offsets), len(self.bounds) - 1
        )
        for start, stop in zip(splits, splits[1:]):
            bounds = self.bounds[start : stop + 1]
            yield slice(start, stop), slice(bounds[0], bounds[-1]), bounds - bounds[0]


class ChainCrf(NamedTuple):
    """Fitted CRF parameters. Features not in ``features`` have zero weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, seqs: Sequences) -> np.ndarray:
        """Return each token's marginal probability of being inside a span, given its sequence."""
        word_idx, feature_idx = _match_known_features(self.features, seqs)
        emissions = (
            np.bincount(word_idx, self.weights[feature_idx], len(seqs.features))
            + self.bias
        )
        probs = np.empty(len(seqs.words))
        for _, token_slice, bounds in seqs.stretches():
            probs[token_slice] = forward_backward(
                emissions[seqs.words[token_slice]], bounds, self.coupling
            )[0]
        return probs


def forward_backward(
    emissions: np.ndarray, bounds: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals P(token is inside) and P(token and previous token are inside)."""
    odds = np.exp(np.minimum(emissions, _MAX_LOG_ODDS))
    pair_potential = np.exp(coupling)
    # Separate sequences with a sentinel token that has zero odds of being inside.
    padded_odds = np.insert(odds, bounds, 0)
    is_token = np.insert(np.ones(len(odds), bool), bounds, False)
    forward = padded_odds * _forward_messages(padded_odds, pair_potential)
    marginals = (forward * _forward_messages(padded_odds[::-1], pair_potential)[::-1])[
        is_token
    ]
    prev_odds = pair_potential * np.roll(forward, 1)[is_token]
    marginals /= 1 + marginals
    return marginals, marginals * prev_odds / (1 + prev_odds)


def fit_crf(
    seqs: Sequences,
    tags: np.ndarray,
    seq_weights: np.ndarray,
    l2: float = 0.5,
    steps: int = 30,
) -> ChainCrf:
    """Maximize the L2-regularized weighted likelihood of per-token boolean ``tags`` with Rprop.

    Only features of positive tokens are learned. With no positive tags, every marginal is zero.
    """
    if not tags.any():
        return ChainCrf(np.zeros(0, np.uint64), np.zeros(0), -np.inf, 0.0)
    features = np.setdiff1d(seqs.features[seqs.words[tags]], np.zeros(1, np.uint64))
    word_idx, feature_idx = _match_known_features(features, seqs)
    params = np.append(np.zeros(len(features)), [np.log(tags.mean()), 0])
    step_size = np.full(len(params), 0.1)
    last_direction = 0
    for _ in range(steps):
        emissions = (
            np.bincount(word_idx, params[feature_idx], len(seqs.features)) + params[-2]
        )
        emission_grad, coupling_grad = _likelihood_gradients(
            seqs, tags, seq_weights, emissions, params[-1]
        )
        feature_grad = np.bincount(feature_idx, emission_grad[word_idx], len(features))
        gradient = np.append(feature_grad, [emission_grad.sum(), coupling_grad])
        direction = np.sign(gradient - l2 * params)
        sign_product = direction * last_direction
        step_size = np.minimum(
            step_size * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            1.0,
        )
        last_direction = np.where(sign_product < 0, 0, direction)
        params += step_size * last_direction
    return ChainCrf(features, params[:-2], *params[-2:])


def _match_known_features(
    features: np.ndarray, seqs: Sequences
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and feature index of every word feature found in ``features``."""
    feature_idx = pd.Index(features).get_indexer(seqs.features.ravel())
    matched = np.flatnonzero(feature_idx >= 0)
    return matched // seqs.features.shape[1], feature_idx[matched]


def _likelihood_gradients(
    seqs: Sequences,
    tags: np.ndarray,
    weights: np.ndarray,
    emissions: np.ndarray,
    coupling: float,
) -> tuple[np.ndarray, float]:
    """Return the per-word emission and the coupling gradients (observed minus expected counts)."""
    emission_grad = np.zeros(len(emissions))
    coupling_grad = 0.0
    for seq_slice, token_slice, bounds in seqs.stretches():
        probs, pair_probs = forward_backward(
            emissions[seqs.words[token_slice]], bounds, coupling
        )
        weight = np.repeat(weights[seq_slice], np.diff(bounds))
        prev_tags = np.append(False, tags[token_slice])
        prev_tags[bounds] = False
        np.add.at(
            emission_grad, seqs.words[token_slice], weight * (tags[token_slice] - probs)
        )
        coupling_grad += (
            weight * ((tags[token_slice] & prev_tags[:-1]) - pair_probs)
        ).sum()
    return emission_grad, coupling_grad


def _forward_messages(odds: np.ndarray, pair_potential: float) -> np.ndarray:
    """Compute the factor by which all preceding tokens scale each token's odds of being inside.

    The recursion is vectorized over fixed-length segments (lanes). Each lane is rerun from the
    previous lane's final message until convergence, which usually takes two passes.
    """
    lanes = (
        np.pad(odds, (0, -len(odds) % _LANE_TOKENS)).reshape(-1, _LANE_TOKENS).T.copy()
    )
    messages = np.ones((_LANE_TOKENS + 1, lanes.shape[1]))
    while True:
        for step, lane_odds in enumerate(lanes):
            forward_odds = lane_odds * messages[step]
            messages[step + 1] = (1 + pair_potential * forward_odds) / (
                1 + forward_odds
            )
        if np.allclose(
            messages[0, 1:], messages[-1, :-1], rtol=1e-12, atol=0, equal_nan=True
        ):
            return messages[:-1].T.ravel()[: len(odds)]
        messages[0, 1:] = messages[-1, :-1]
