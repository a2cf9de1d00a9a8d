"""Weighted automaton for the subset of a smoothed n-gram model needed to score one block of text.

Each state is a context seen in training, and state 0 is the empty context. A state has an arc for each word that
followed its context. Any other word takes the failure arc, which backs off to the context without its first word
(Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language Models", 2003).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillstream.llm.arrays import segment_positions

# End-of-text token, also prepended to each text as the context for its first word.
BOUNDARY = 0

# Texts are split into lanes of this many tokens and traversed in lockstep, so each step is vectorised.
LANE_TOKENS = 256


@dataclass(frozen=True)
class Smoothing:
    """Parameters for P(word | context) = (count + a * P(word | shorter context)) / (context count + a).

    Uses hierarchical Dirichlet priors (MacKay and Peto, 1995) over an add-one smoothed unigram model. The prior weight
    a = ``strength`` * context count ^ ``growth`` scales like the number of distinct next words under Heaps' law.
    """

    strength: float = 10.0
    growth: float = 0.75

    def prior_weight(self, counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(counts, 1) ** self.growth


class NgramLevel(NamedTuple):
    """The distinct n-grams of one order. ``context`` and ``suffix`` are indices into the (n-1)-gram level."""

    context: np.ndarray
    suffix: np.ndarray
    word: np.ndarray
    count: np.ndarray


class BackoffAutomaton:
    """N-gram scorer built from ``levels``, unigrams first. ``normalizer`` is the add-one unigram denominator."""

    def __init__(
        self, levels: Sequence[NgramLevel], normalizer: int, smoothing: Smoothing
    ):
        self._order = len(levels)
        self._words = int(levels[0].word.max()) + 1
        labels, weights, targets = [], [], []
        failures = [np.zeros(1, np.int32)]
        failure_weights = [np.zeros(1)]
        states = np.zeros(1, np.int32)
        n_states = 1
        probs = None
        prev_level = None
        for order, level in enumerate(levels, 1):
            if prev_level is None:
                # Every word has an arc from the empty context, so backoff always terminates there.
                probs = (level.count + 1) / normalizer
                has_arc = slice(None)
            else:
                prior = smoothing.prior_weight(prev_level.count)[level.context]
                probs = (level.count + prior * probs[level.suffix]) / (
                    prev_level.count[level.context] + prior
                )
                has_arc = level.count > 0
            source_states = states[level.context]
            target_states = states[level.suffix]
            if order < self._order:
                observed = np.flatnonzero(level.count)
                prior = smoothing.prior_weight(level.count[observed])
                failures.append(target_states[observed])
                failure_weights.append(
                    np.log10(prior / (level.count[observed] + prior))
                )
                target_states[observed] = n_states + np.arange(len(observed))
                n_states += len(observed)
            labels.append(self._label(source_states[has_arc], level.word[has_arc]))
            weights.append(np.log10(probs[has_arc]))
            targets.append(target_states[has_arc])
            states, prev_level = target_states, level

        by_label = np.argsort(np.concatenate(labels))
        self._labels, self._weights, self._targets = (
            np.concatenate(x)[by_label] for x in (labels, weights, targets)
        )
        self._failures = np.concatenate(failures)
        self._failure_weights = np.concatenate(failure_weights)

    def traverse(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text. Each text's ``tokens`` must start and end with ``BOUNDARY``.

        A state depends only on the last order - 1 tokens. Each lane warms up on those tokens without scoring them,
        which reproduces the final state of the previous lane.
        """
        lanes_per_text = (lengths - 2) // LANE_TOKENS + 1
        text_indices = np.repeat(np.arange(len(lengths)), lanes_per_text)
        text_end = np.cumsum(lengths)[text_indices]
        text_start = text_end - lengths[text_indices]
        lane_start = text_start + 1 + segment_positions(lanes_per_text) * LANE_TOKENS
        states = np.zeros(len(text_indices), np.int32)
        totals = np.zeros(len(text_indices))
        for offset in range(1 - self._order, min(LANE_TOKENS, lengths.max())):
            lanes = np.flatnonzero(
                (lane_start + offset >= text_start) & (lane_start + offset < text_end)
            )
            states[lanes], log_probs = self._step(
                states[lanes], tokens[lane_start[lanes] + offset]
            )
            if offset >= 0:
                totals[lanes] += log_probs
        return np.bincount(text_indices, totals)

    def _step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word, backing off as needed. Return the new states and log10 probabilities."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            labels = self._label(states[pending], words[pending])
            arcs = np.minimum(
                np.searchsorted(self._labels, labels), len(self._labels) - 1
            )
            has_arc = self._labels[arcs] == labels
            log_probs[pending] += np.where(
                has_arc, self._weights[arcs], self._failure_weights[states[pending]]
            )
            states[pending] = np.where(
                has_arc, self._targets[arcs], self._failures[states[pending]]
            )
            pending = pending[~has_arc]
        return states, log_probs

    def _label(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._words + words
