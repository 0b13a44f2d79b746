"""A hidden Markov model with forward and backward passes vectorised across symbol sequences."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from loadcast.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# A high initial value makes states first specialise in features that persist across a passage.
_INITIAL_SELF_TRANSITION_PROB = 0.98


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with ``start[state]``, ``transition[state, next_state]`` and ``emission[state, symbol]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, n_states: int, seed: int) -> Self:
        """Initialise a model whose emissions are randomly perturbed symbol frequencies."""
        noise = np.random.default_rng(seed).lognormal(
            0, 0.5, (n_states, len(frequencies))
        )
        transition = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states),
            transition,
            _normalise_weights(frequencies * noise),
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, prior: np.ndarray) -> Self:
        """Estimate a model from summed :meth:`expected_counts` (the Baum-Welch M-step).

        ``prior`` holds a pseudocount per symbol, split across states in proportion to occupancy.
        """
        n_states = len(counts)
        start_counts, transition_counts, emission_counts = np.split(
            counts, [1, 1 + n_states], axis=1
        )
        occupancy = _normalise_weights(emission_counts.sum(axis=1) + 1)
        emission = _normalise_weights(emission_counts + np.outer(occupancy, prior))
        return cls(
            _normalise_weights(start_counts[:, 0] + occupancy),
            _normalise_weights(transition_counts + occupancy),
            emission,
        )

    def expected_counts(self, symbols, starts, lengths) -> np.ndarray:
        """Compute expected start, transition and emission counts per state by forward-backward.

        Each sequence is ``symbols[start : start + length]`` and must be non-empty.
        """
        _, steps = _pack_by_time_step(symbols, starts, lengths)
        forward_steps = list(self._forward(steps))
        beta = np.ones_like(forward_steps[0][0])
        transition_weights = np.zeros(self.transition.shape)
        posteriors = []
        while forward_steps:
            alpha, emission_probs, scale = forward_steps.pop()
            active_beta = beta[:, : len(scale)]
            posteriors.append(alpha * active_beta)
            if forward_steps:
                weighted_beta = emission_probs * active_beta / scale
                transition_weights += (
                    forward_steps[-1][0][:, : len(scale)] @ weighted_beta.T
                )
                active_beta[:] = self.transition @ weighted_beta
        observations = np.concatenate(steps[::-1])
        n_symbols = self.emission.shape[1]
        emission_counts = [
            np.bincount(observations, posterior, n_symbols)
            for posterior in np.hstack(posteriors)
        ]
        return np.column_stack(
            [
                posteriors[-1].sum(axis=1),
                transition_weights * self.transition,
                emission_counts,
            ]
        )

    def log10_likelihoods(self, symbols, starts, lengths) -> np.ndarray:
        """Return each sequence's exact log10 likelihood, marginalised over all state paths."""
        order, steps = _pack_by_time_step(symbols, starts, lengths)
        totals = np.zeros(len(order))
        for _, _, scale in self._forward(steps):
            totals[: len(scale)] += np.log10(scale)
        return totals[np.argsort(order)]

    def _forward(self, steps: list[np.ndarray]) -> Iterator[tuple]:
        """Yield scaled forward probabilities, emission probabilities and scale factors per step."""
        predicted = self.start[:, None]
        for symbols in steps:
            emission_probs = self.emission.take(symbols, axis=1)
            alpha = predicted[:, : len(symbols)] * emission_probs
            scale = alpha.sum(axis=0)
            alpha /= scale
            yield alpha, emission_probs, scale
            predicted = self.transition.T @ alpha


def _pack_by_time_step(symbols, starts, lengths) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return sequence indices by descending length, and the active sequences' symbols per step."""
    order = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    packed = symbols[
        starts[order][concat_ranges(0, n_active)] + parent_indices(n_active)
    ].astype(np.intp)
    return order, [
        packed[start:end]
        for start, end in pairwise(lengths_to_offsets(n_active).tolist())
    ]


def _normalise_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
