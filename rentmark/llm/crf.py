"""A linear-chain conditional random field (Lafferty et al., 2001) over categorical token features.

Sequences are concatenated and processed as a batch, one time step at a time.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from rentmark.llm.texts import sizes_to_offsets


class _TimeMajorLayout:
    """Orders tokens by time step, longest sequence first, so that each step is a contiguous slice."""

    def __init__(self, lengths: np.ndarray):
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        position = np.arange(lengths.sum()) - np.repeat(
            sizes_to_offsets(lengths)[:-1], lengths
        )
        bounds = sizes_to_offsets(np.bincount(position))
        self.place = bounds[position] + np.repeat(rank, lengths)
        self._bounds = bounds.tolist()

    def arrange(self, scores: np.ndarray) -> np.ndarray:
        """Convert ``(n_tokens, n_tags)`` scores in text order to ``(n_tags, n_tokens)`` in time-major order."""
        order = np.empty_like(self.place)
        order[self.place] = np.arange(len(order))
        return np.ascontiguousarray(scores.take(order, axis=0).T)

    def steps(self, backwards: bool = False) -> Iterable[tuple[slice, slice]]:
        """Yield a pair of slices per time step: the tokens that have a successor, and those successors."""
        positions = range(len(self._bounds) - 2)
        for position in reversed(positions) if backwards else positions:
            start, next_start, next_end = self._bounds[position : position + 3]
            yield slice(start, start + next_end - next_start), slice(
                next_start, next_end
            )


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission weights ``weights[feature, tag]`` and transition scores ``transitions[tag, next_tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def token_scores(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return ``(n_tokens, n_tags)`` emission scores. Each array in ``features`` holds one feature id per token."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def decode(self, features: Iterable[np.ndarray], lengths: np.ndarray) -> np.ndarray:
        """Return the most likely tags for each sequence using Viterbi decoding. Ties resolve to the lowest tag id."""
        layout = _TimeMajorLayout(lengths)
        scores = layout.arrange(self.token_scores(features))
        transitions = self.transitions[:, :, None]
        for prev, curr in layout.steps():
            scores[:, curr] += (scores[:, None, prev] + transitions).max(axis=0)
        tags = scores.argmax(axis=0)
        for prev, curr in layout.steps(backwards=True):
            tags[prev] = (
                scores[:, prev] + self.transitions.take(tags[curr], axis=1)
            ).argmax(axis=0)
        return tags[layout.place]

    def expectations(
        self, features: Iterable[np.ndarray], lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
        layout = _TimeMajorLayout(lengths)
        scores = layout.arrange(self.token_scores(features)).astype(np.float64)
        emissions = np.exp(scores - scores.max(axis=0))
        transitions = np.exp(self.transitions.astype(np.float64))
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        transition_counts = np.zeros_like(transitions)
        for prev, curr in layout.steps():
            forward[:, curr] *= transitions.T @ forward[:, prev]
            forward[:, curr] /= forward[:, curr].sum(axis=0)
        for prev, curr in layout.steps(backwards=True):
            message = emissions[:, curr] * backward[:, curr]
            message /= (forward[:, prev] * (transitions @ message)).sum(axis=0)
            backward[:, prev] = transitions @ message
            transition_counts += transitions * (forward[:, prev] @ message.T)
        marginals = forward * backward
        return (marginals / marginals.sum(axis=0)).T[layout.place], transition_counts


def fit_crf(
    features: Sequence[np.ndarray],
    lengths: np.ndarray,
    tags: np.ndarray,
    shape: tuple[int, int],
    n_steps: int = 60,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.05,
) -> LinearChainCRF:
    """Maximise the L2-regularised log-likelihood of ``tags`` with AdaGrad. ``shape`` is ``(n_features, n_tags)``."""
    n_features, n_tags = shape
    successor_idx = np.setdiff1d(np.arange(len(tags)), sizes_to_offsets(lengths))
    observed_transitions = np.bincount(
        tags[successor_idx - 1] * n_tags + tags[successor_idx], minlength=n_tags**2
    ).reshape(n_tags, n_tags)
    observed_tags = np.eye(n_tags)[tags]
    feature_ids = np.concatenate(features)

    parameters = np.zeros((n_features + n_tags, n_tags), np.float32)
    model = LinearChainCRF(parameters[:n_features], parameters[n_features:])
    squared_grad_sum = np.ones_like(parameters)
    for _ in range(n_steps):
        expected_tags, expected_transitions = model.expectations(features, lengths)
        residuals = (observed_tags - expected_tags).T
        feature_grads = [
            np.bincount(feature_ids, np.tile(residual, len(features)), n_features)
            for residual in residuals
        ]
        gradient = (
            np.vstack(
                [
                    np.column_stack(feature_grads),
                    observed_transitions - expected_transitions,
                ]
            )
            - l2_penalty * parameters
        )
        squared_grad_sum += gradient**2
        parameters += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return model
