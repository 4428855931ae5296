"""The scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989).

The recursions are vectorized across sequences: time step t processes the t-th symbol of every sequence that has one.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import lengths_to_offsets, segment_ids, segment_positions

# A high initial self-transition probability helps states specialize in languages and styles within a few iterations.
_INITIAL_SELF_TRANSITION_PROB = 0.95


class Hmm(NamedTuple):
    """The initial state, transition and emission probabilities of a hidden Markov model."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def init_random_hmm(num_states: int, frequencies: np.ndarray, seed: int) -> Hmm:
    """Initialize an HMM whose emissions are random perturbations of the overall symbol frequencies."""
    transitions = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
    )
    emissions = frequencies * np.random.default_rng(seed).gamma(
        2.0, size=(num_states, len(frequencies))
    )
    return Hmm(
        np.full(num_states, 1 / num_states), transitions, _normalize_rows(emissions)
    )


def _to_time_major(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the symbols in time-major order (longest sequence first), their new indices and each step's offset."""
    ranks = np.empty(len(lengths), np.int64)
    ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    steps = segment_positions(lengths)
    offsets = lengths_to_offsets(np.bincount(steps))
    indices = offsets[steps] + np.repeat(ranks, lengths)
    time_major = np.empty_like(symbols)
    time_major[indices] = symbols
    return time_major, indices, offsets.tolist()


def _forward(
    model: Hmm, symbols: np.ndarray, offsets: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's filtered state probabilities and scaling factor, P(symbol | preceding symbols)."""
    emission_probs = np.ascontiguousarray(model.emissions.T)
    ones = np.ones(len(model.initial))
    alpha = emission_probs.take(symbols, axis=0)
    scales = np.empty(len(symbols))
    predicted = model.initial[None, :]
    for start, end in pairwise(offsets):
        alpha_t = alpha[start:end]
        alpha_t *= predicted[: end - start]
        alpha_t /= np.dot(alpha_t, ones, out=scales[start:end])[:, None]
        predicted = alpha_t @ model.transitions
    return alpha, scales


def log10_likelihoods(
    model: Hmm, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the log10 likelihood of each sequence, marginalized over all state paths."""
    time_major, indices, offsets = _to_time_major(symbols, lengths)
    scales = _forward(model, time_major, offsets)[1]
    return np.bincount(segment_ids(lengths), np.log10(scales)[indices], len(lengths))


def expected_counts(model: Hmm, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the expected initial state, transition and emission counts as one flat array (Baum-Welch E-step)."""
    time_major, _, offsets = _to_time_major(symbols, lengths)
    state_probs, scales = _forward(model, time_major, offsets)
    emission_probs = np.ascontiguousarray(model.emissions.T)
    transition_weights = np.zeros_like(model.transitions)
    beta = np.ones((offsets[1], len(model.initial)))
    for step in range(len(offsets) - 2, 0, -1):
        prev_start, start, end = offsets[step - 1 : step + 2]
        weighted_beta = emission_probs.take(time_major[start:end], axis=0)
        weighted_beta *= beta[: end - start]
        weighted_beta /= scales[start:end, None]
        prev_probs = state_probs[prev_start : prev_start + end - start]
        transition_weights += prev_probs.T @ weighted_beta
        prev_probs *= np.dot(
            weighted_beta, model.transitions.T, out=beta[: end - start]
        )
    emissions = [
        np.bincount(time_major, posteriors, len(emission_probs))
        for posteriors in state_probs.T
    ]
    return np.concatenate(
        [
            state_probs[: offsets[1]].sum(axis=0),
            (transition_weights * model.transitions).ravel(),
            *emissions,
        ]
    )


def reestimate(counts: np.ndarray, num_states: int, frequencies: np.ndarray) -> Hmm:
    """Re-estimate the model from summed ``expected_counts`` (M-step), with weak priors to avoid zero probabilities."""
    initial, transitions, emissions = np.split(
        counts, [num_states, num_states + num_states**2]
    )
    prior = len(frequencies) * _normalize_rows(frequencies)
    return Hmm(
        _normalize_rows(initial + 1),
        _normalize_rows(transitions.reshape(num_states, num_states) + 1),
        _normalize_rows(emissions.reshape(num_states, -1) + prior),
    )
