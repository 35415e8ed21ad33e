"""A linear-chain conditional random field (CRF) that labels lines as 0 (bad) or 1 (good)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ambit.kernels.shapes import local_indices
from ambit.llm.kernels.batches import list_array, segment_sums
from ambit.llm.kernels.line_features import extract_line_features

# Clip each line's emission score (log-odds) to this magnitude so that products of odds cannot overflow.
MAX_EVIDENCE = 100.0


class LineCrf(NamedTuple):
    """CRF parameters: weights on standardized line features, and `transitions[a, b]` from label a to label b.

    The four rows of `weights` apply to the current line's features, those features times its log length, the
    previous line's features and the next line's features. At a text boundary, a line is its own neighbor.
    """

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    bias: float

    def good_probabilities(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the marginal probability that each line is good. `offsets` must delimit non-empty sequences."""
        emissions = self.evidence(
            (features - self.mean) / self.scale, _neighbours(offsets)
        )
        forward, backward = _forward_backward(emissions, self.transitions, offsets)
        return _normalize(forward * backward)[1]

    def evidence(
        self, standardized: np.ndarray, neighbors: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        line_scores, length_scores, prev_scores, next_scores = (
            self.weights @ standardized.T
        )
        total = (
            self.bias
            + line_scores
            + length_scores * standardized[:, 0]
            + prev_scores[neighbors[0]]
            + next_scores[neighbors[1]]
        )
        return total.clip(-MAX_EVIDENCE, MAX_EVIDENCE)


def _neighbours(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    prev_indices = np.arange(offsets[-1]) - 1
    next_indices = np.arange(offsets[-1]) + 1
    prev_indices[offsets[:-1]] += 1
    next_indices[offsets[1:] - 1] -= 1
    return prev_indices, next_indices


def _normalize(values: np.ndarray) -> np.ndarray:
    """Normalize each line's entries to sum to 1. Lines are indexed by the last axis."""
    return values / values.reshape(-1, values.shape[-1]).sum(0)


def _forward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute P(label | lines so far) with a prefix scan over the potential matrices, in log n passes for n lines."""
    positions = local_indices(offsets)
    potentials = np.where(positions > 0, np.exp(transitions)[:, :, None], 1.0)
    potentials[:, 1] *= np.exp(emissions)
    for stride in 1 << np.arange(int(positions.max()).bit_length()):
        left = potentials[:, :, :-stride]
        right = potentials[:, :, stride:]
        product = _normalize(left[:, :1] * right[:1] + left[:, 1:] * right[1:])
        np.copyto(right, product, where=positions[stride:] >= stride)
    return _normalize(potentials[0])


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's forward message (from lines up to and including it) and backward message (from later lines)."""
    reverse_pass = _forward(
        emissions[::-1], transitions.T, offsets[-1] - offsets[::-1]
    )[:, ::-1]
    backward = np.exp(transitions) @ np.roll(reverse_pass, -1, axis=1)
    backward[:, offsets[1:] - 1] = 1
    return _forward(emissions, transitions, offsets), backward


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, l2_penalty: float
) -> LineCrf:
    """Fit a CRF to labeled sequences, maximizing log-likelihood minus `l2_penalty` times half the squared weight norm."""
    n_features = features.shape[1]
    if not len(labels):
        return LineCrf(
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros((4, n_features)),
            np.zeros((2, 2)),
            0.0,
        )
    mean = features.mean(0, float)
    scale = np.maximum(features.std(0, float), 0.05)
    standardized = (features - mean) / scale
    neighbors = _neighbours(offsets)
    non_initial = np.flatnonzero(local_indices(offsets))
    transition_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )

    def build_model(params: np.ndarray) -> LineCrf:
        return LineCrf(
            mean,
            scale,
            params[:-5].reshape(4, -1),
            params[-5:-1].reshape(2, 2),
            params[-1],
        )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        crf = build_model(params)
        emissions = crf.evidence(standardized, neighbors)
        forward, backward = _forward_backward(emissions, crf.transitions, offsets)
        pair_scores = (
            np.roll(forward, 1, axis=1)[:, None] * np.exp(crf.transitions)[:, :, None]
        )
        pair_scores[:, :, offsets[:-1]] = 0.5
        pair_scores[:, 1] *= np.exp(emissions)
        loss = (
            np.log(pair_scores.sum((0, 1))).sum()
            - emissions @ labels
            - crf.transitions.ravel() @ transition_counts
        )
        pair_marginals = _normalize(pair_scores * backward)
        residuals = pair_marginals[:, 1].sum(0) - labels
        d_scores = [
            residuals,
            residuals * standardized[:, 0],
            *(np.bincount(idx, residuals, len(labels)) for idx in neighbors),
        ]
        d_transitions = (
            pair_marginals[:, :, non_initial].sum(2).ravel() - transition_counts
        )
        gradient = np.concatenate(
            [
                (np.array(d_scores) @ standardized).ravel(),
                d_transitions,
                [residuals.sum()],
            ]
        )
        return loss + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    return build_model(
        _minimize(compute_loss_and_gradient, np.zeros(4 * n_features + 5))
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex, positive function with L-BFGS, stopping when the relative improvement is at most 1e-5."""
    (loss, gradient), history = objective(params), deque(maxlen=30)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction *= (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / (1 + np.linalg.norm(gradient))
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        if not loss - trial[0] > 1e-5 * loss:
            return params + direction
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial


def text_quality(texts: pa.Array, crf: LineCrf) -> pa.Array:
    """Return each text's `line_scores` (probability of being good) and `score` (their mean weighted by visible length)."""
    lines = extract_line_features(texts)
    line_scores = crf.good_probabilities(lines.features, lines.offsets)
    scores = segment_sums(line_scores * lines.lengths, lines.offsets) / np.maximum(
        segment_sums(lines.lengths, lines.offsets), 1
    )
    columns = {
        "score": scores.clip(0, 1),
        "line_scores": list_array(line_scores, lines.offsets),
    }
    return pa.record_batch(columns).to_struct_array()
