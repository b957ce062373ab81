"""A binary linear-chain conditional random field (CRF) over concatenated sequences.

With two tags, a forward or backward message is a scalar, the odds of tag 1, and each step is a
linear fractional transformation. These compose, so each pass is a vectorized prefix scan over all
tokens, and one very long sequence is as fast as many short ones.
"""

from typing import NamedTuple

import numpy as np

from kinfold.llm.batches import concat_ranges

_MAX_LOG_ODDS = 40


class CrfTrainingConfig(NamedTuple):
    """AdaGrad settings. Each mini-batch has up to `stretches` chunks of `stretch_tokens` tokens."""

    steps: int = 200
    stretches: int = 64
    stretch_tokens: int = 256
    learning_rate: float = 0.5
    damping: float = 1.0
    seed: int = 0


class LinearChainCrf(NamedTuple):
    """A token's log-odds are `bias` plus the `weights` of its features; `transitions` is 2 by 2."""

    bias: float
    weights: np.ndarray
    transitions: np.ndarray


def compute_marginals(
    log_odds: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each token's probability of tag 1. `is_start` marks each sequence's first token."""
    return _forward_backward(log_odds, is_start, transitions)[0]


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    is_start: np.ndarray,
    config: CrfTrainingConfig = CrfTrainingConfig(),
) -> LinearChainCrf:
    """Fit a CRF by maximum likelihood. `features` has one row of zero-based indices per token."""
    num_features = features.max(initial=-1) + 1
    parameters = np.zeros(num_features + 5)
    weights = parameters[:num_features]
    bias = parameters[num_features:-4]
    transitions = parameters[-4:]
    bias += np.log((tags.sum() + 1) / (len(tags) - tags.sum() + 1))
    squared_grad_sum = np.full(len(parameters), config.damping)
    rng = np.random.default_rng(config.seed)
    pending_offsets = np.zeros(0, np.intp)
    for _ in range(config.steps if len(tags) else 0):
        if not len(pending_offsets):
            pending_offsets = rng.permutation(
                np.arange(0, len(tags), config.stretch_tokens)
            )
        offsets, pending_offsets = np.split(pending_offsets, [config.stretches])
        token_idx = concat_ranges(
            offsets, np.minimum(config.stretch_tokens, len(tags) - offsets)
        )
        batch_features = features[token_idx]
        batch_tags = tags[token_idx]
        batch_is_start = is_start[token_idx] | (token_idx % config.stretch_tokens == 0)
        marginals, forward, backward = _forward_backward(
            bias + weights[batch_features].sum(axis=1),
            batch_is_start,
            transitions.reshape(2, 2),
        )
        next_idx = np.flatnonzero(~batch_is_start)
        prev_odds = forward[next_idx - 1]
        next_odds = backward[next_idx]
        pair_potentials = np.array(
            [np.ones(len(next_idx)), next_odds, prev_odds, prev_odds * next_odds]
        )
        pair_potentials *= np.exp(transitions)[:, None]
        pair_counts = np.bincount(
            2 * batch_tags[next_idx - 1] + batch_tags[next_idx], minlength=4
        )
        gradient = np.concatenate(
            [
                np.bincount(
                    batch_features.ravel(),
                    np.repeat(batch_tags - marginals, batch_features.shape[1]),
                    num_features,
                ),
                [(batch_tags - marginals).sum()],
                pair_counts
                - (pair_potentials / pair_potentials.sum(axis=0)).sum(axis=1),
            ]
        )
        nonzero = np.flatnonzero(gradient != 0)
        squared_grad_sum[nonzero] += gradient[nonzero] ** 2
        parameters[nonzero] += (
            config.learning_rate
            * gradient[nonzero]
            / np.sqrt(squared_grad_sum[nonzero])
        )
    return LinearChainCrf(float(bias[0]), weights, transitions.reshape(2, 2))


def _forward_backward(
    log_odds: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the marginals and the forward and backward odds, both including the current token."""
    odds = np.exp(log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    factors = np.exp(transitions)
    forward = _messages(odds, is_start, factors)
    backward = _messages(odds[::-1], np.roll(is_start, -1)[::-1], factors.T)[::-1]
    product = forward * backward
    return product / (product + odds), forward, backward


def _messages(
    odds: np.ndarray, is_start: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    (_, factor_01), (factor_10, factor_11) = factors / factors[0, 0]
    return _prefix_scan(
        odds * (factor_11 * ~is_start),
        odds * np.where(is_start, 1, factor_01),
        factor_10 * ~is_start,
    )


def _prefix_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] x[t - 1] + b[t]) / (c[t] x[t - 1] + 1) from x = 0 by a pairwise scan."""
    if len(b) <= 1:
        return b
    even, odd = slice(0, -1, 2), slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = b.copy()
    x[odd] = _prefix_scan(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x
