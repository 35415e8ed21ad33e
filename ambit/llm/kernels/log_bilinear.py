"""A class-factored log-bilinear language model with noise-contrastive estimation (NCE) training and exact scoring.

Based on Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models" (2012).
The model predicts vocabulary units by ID. A text is encoded as a sequence of little-endian 16-bit unit IDs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ambit.kernels.shapes import parent_indices
from ambit.kernels.vectors import as_lists
from ambit.llm.kernels.batches import sizes_to_offsets, run_offsets, segment_sums
from ambit.llm.kernels.words import text_bytes

UNIT_DTYPE = np.dtype("<u2")

# Number of same-class tokens that share noise samples, which lets them be scored in one matrix product.
GROUP_SIZE = 32
TOKENS_PER_PRODUCT = 1024
# Clip scores to this magnitude so that their exponentials, and sums of those, fit in float32.
MAX_SCORE = 60.0


class LogBilinear:
    """P(unit | context) = P(class | context) * P(unit | class, context), each a softmax over `q . r + bias`.

    q is the sum of the preceding units' input embeddings, each scaled by its position weights, and r is
    the output embedding of a node (a unit or a class). The biases are the context-independent
    log-probabilities, so the untrained model is a unigram model. `mass` holds the unigram frequencies in
    descending order. `weights` stacks the output embeddings, input embeddings and position weights.
    """

    def __init__(self, mass: np.ndarray, weights: np.ndarray):
        self.mass = mass
        self.weights = weights
        self.n_units = len(mass)
        self.class_offsets = self._classes(mass)
        self.class_of = parent_indices(self.class_offsets).astype(np.uint16)
        self.n_nodes = self.n_units + len(self.class_offsets) - 1
        self.context_size = len(weights) - self.n_nodes - self.n_units - 1

    @staticmethod
    def _classes(mass: np.ndarray) -> np.ndarray:
        """Return class offsets that split the total square-root frequency evenly, so frequent units get small classes."""
        prefix_sums = np.cumsum(sqrt_mass := np.sqrt(mass)) - sqrt_mass
        return run_offsets(
            (prefix_sums / sqrt_mass.sum() * math.sqrt(len(mass) / 2)).astype(int)
        )

    @classmethod
    def untrained(
        cls, mass: np.ndarray, context_size: int, dimensions: int, seed: int
    ) -> LogBilinear:
        outputs = np.zeros((len(mass) + len(cls._classes(mass)) - 1, dimensions))
        inputs = np.random.default_rng(seed).normal(0, 0.1, (len(mass) + 1, dimensions))
        positions = np.full((context_size, dimensions), context_size**-0.5)
        return cls(mass, np.vstack([outputs, inputs, positions], dtype=np.float32))

    def _parts(self, stacked: np.ndarray) -> list[np.ndarray]:
        return np.split(stacked, [self.n_nodes, self.n_nodes + self.n_units + 1])

    def _contexts(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the context matrix. Row k holds the unit k + 1 positions before each token, padded with a start-of-text ID."""
        contexts = np.empty((self.context_size, len(units)), UNIT_DTYPE)
        previous = units
        for context in contexts:
            context[1:] = previous[:-1]
            context[offsets[:-1]] = self.n_units
            previous = context
        return contexts

    def log10_probabilities(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the normalized log10 probability of each token. Every text must be non-empty."""
        outputs, inputs, positions = self._parts(self.weights)
        class_mass = segment_sums(self.mass, self.class_offsets)
        bias = np.log(
            np.concatenate(
                [self.mass / class_mass[self.class_of], class_mass / class_mass.sum()]
            )
        )
        # Append a dimension to fold the bias into the matrix product.
        outputs = np.hstack([outputs, bias[:, None]], dtype=np.float32)
        bias_input = np.full((len(inputs), 1), 1 / self.context_size)
        inputs = [
            np.hstack([inputs * scale, bias_input], dtype=np.float32)
            for scale in positions
        ]

        order = np.argsort(classes := self.class_of[units], kind="stable")
        units, contexts = units[order], self._contexts(units, offsets).take(
            order, axis=1
        )
        probabilities = np.empty(len(units))
        n_classes = len(class_mass)
        for class_id, (class_start, class_end) in enumerate(
            pairwise(sizes_to_offsets(np.bincount(classes)))
        ):
            low, high = self.class_offsets[class_id : class_id + 2]
            node_vectors = np.vstack([outputs[self.n_units :], outputs[low:high]])
            for start in range(class_start, class_end, TOKENS_PER_PRODUCT):
                batch = slice(start, min(start + TOKENS_PER_PRODUCT, class_end))
                predicted = sum(
                    table.take(context, axis=0)
                    for table, context in zip(inputs, contexts[:, batch])
                )
                odds = node_vectors @ predicted.T
                np.exp(odds.clip(-MAX_SCORE, MAX_SCORE, out=odds), out=odds)
                target_odds = (
                    odds[
                        n_classes + (units[batch] - low), np.arange(len(predicted))
                    ].astype(float)
                    * odds[class_id]
                )
                probabilities[order[batch]] = (
                    target_odds / odds[:n_classes].sum(0) / odds[n_classes:].sum(0)
                )
        return np.log10(probabilities)

    def trained(
        self,
        units: np.ndarray,
        offsets: np.ndarray,
        n_steps: int,
        n_noise: int,
        rate: float,
        seed: list[int],
    ) -> np.ndarray:
        """Return the weights after one epoch over the shuffled tokens, in `n_steps` steps of row-wise AdaGrad."""
        rng = np.random.default_rng(seed)
        weights = self.weights.copy()
        groups, classes = self._groups(units, rng)
        nodes = self._rivals(classes, n_noise, rng)
        examples = np.vstack([units, self._contexts(units, offsets)]).T.copy()
        squared_grad_sums = np.ones(len(weights), np.float32)
        for batch in np.array_split(
            rng.permutation(len(groups)), min(n_steps, len(groups))
        ):
            token_indices = groups[batch]
            gradient = self._gradient(
                weights,
                examples.take(token_indices.ravel(), axis=0).T,
                nodes[batch],
                token_indices >= 0,
            )
            squared_grad_sums += np.vecdot(gradient, gradient)
            gradient *= (rate / np.sqrt(squared_grad_sums))[:, None]
            weights += gradient
        return weights

    def _groups(
        self, units: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return random groups of same-class token indices, padded with -1, and the class of each group."""
        shuffled = rng.permutation(len(units)).astype(np.int32)
        classes = self.class_of[units][shuffled]
        by_class = np.split(
            shuffled[np.argsort(classes, kind="stable")],
            np.cumsum(np.bincount(classes))[:-1],
        )
        padded = [
            np.pad(indices, (0, -len(indices) % GROUP_SIZE), constant_values=-1)
            for indices in by_class
        ]
        return np.concatenate(padded).reshape(-1, GROUP_SIZE), parent_indices(
            sizes_to_offsets([len(indices) // GROUP_SIZE for indices in padded])
        )

    def _rivals(
        self, classes: np.ndarray, n_noise: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Return each group's node IDs: its true class, then noise classes and in-class noise units sampled by frequency."""
        cumulative_mass = np.cumulative_sum(self.mass, include_initial=True)
        low = cumulative_mass[self.class_offsets[classes], None]
        high = cumulative_mass[self.class_offsets[classes + 1], None]
        shape = len(classes), n_noise
        global_samples = np.searchsorted(
            cumulative_mass[1:-1], rng.uniform(0, cumulative_mass[-1], shape), "right"
        )
        in_class_samples = np.searchsorted(
            cumulative_mass[1:-1], rng.uniform(low, high, shape), "right"
        )
        return np.hstack(
            [
                self.n_units
                + np.column_stack([classes, self.class_of[global_samples]]),
                in_class_samples,
            ]
        )

    def _gradient(
        self,
        weights: np.ndarray,
        examples: np.ndarray,
        nodes: np.ndarray,
        valid_mask: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood of distinguishing each token's class and unit from noise.

        The biases equal the noise log-probabilities, so the data-to-noise odds reduce to exp(q . r) / k.
        """
        outputs, inputs, positions = self._parts(weights)
        d_outputs, d_inputs, d_positions = self._parts(
            gradient := np.zeros_like(weights)
        )
        targets, *contexts = examples.astype(np.intp)
        n_noise = nodes.shape[1] // 2
        group_shape = (len(nodes), GROUP_SIZE, -1)

        def noise_probability(scores: np.ndarray) -> np.ndarray:
            return n_noise / (n_noise + np.exp(np.minimum(scores, MAX_SCORE)))

        context_vectors = [inputs.take(context, axis=0) for context in contexts]
        predicted = sum(
            vectors @ np.diag(scale)
            for vectors, scale in zip(context_vectors, positions)
        )
        target_vectors = outputs.take(targets, axis=0)
        node_vectors = outputs.take(nodes, axis=0)
        d_target_scores = (
            noise_probability(np.einsum("nd,nd->n", predicted, target_vectors))
            * valid_mask.ravel()
        )[:, None]
        is_noise = (np.arange(nodes.shape[1]) > 0).astype(np.float32)[:, None]
        d_node_scores = (
            noise_probability(node_vectors @ predicted.reshape(group_shape).mT)
            - is_noise
        ) * valid_mask[:, None]

        _scatter_add(d_outputs, targets, d_target_scores * predicted)
        _scatter_add(
            d_outputs, nodes.ravel(), d_node_scores @ predicted.reshape(group_shape)
        )
        d_predicted = d_target_scores * target_vectors + (
            d_node_scores.mT @ node_vectors
        ).reshape(target_vectors.shape)
        for k, (context, vectors) in enumerate(zip(contexts, context_vectors)):
            _scatter_add(d_inputs, context, d_predicted @ np.diag(positions[k]))
            d_positions[k] = np.diag(vectors.T @ d_predicted)
        return gradient


def _scatter_add(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Apply `table[row_indices] += values`, accumulating over duplicate indices.

    NumPy's fast path requires 1-D arrays and its built-in dtype objects, not unpickled copies of them.
    """
    width = table.shape[1]
    scalar_type = table.dtype.type
    flat_indices = (row_indices[:, None] * width + np.arange(width)).ravel()
    np.add.at(
        table.reshape(-1).view(scalar_type),
        flat_indices,
        values.astype(scalar_type, copy=False).ravel().view(scalar_type),
    )


def _decode_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    return data.view(UNIT_DTYPE), offsets // UNIT_DTYPE.itemsize


def text_scores(texts: pa.Array, model: Callable[[], LogBilinear]) -> pa.Array:
    units, offsets = _decode_units(texts)
    return pa.array(segment_sums(model().log10_probabilities(units, offsets), offsets))


def train_shard(
    shard: pa.Table, model: LogBilinear, seed: list[int], **options: float
) -> pa.Table:
    """Train for one epoch on a shard (shard, units) and return the weight rows. Input order does not affect the result."""
    units, offsets = _decode_units(shard.sort_by("units")["units"].combine_chunks())
    weights = model.trained(
        units, offsets, seed=[*seed, shard["shard"][0].as_py()], **options
    )
    n_tokens = np.full(len(weights), len(units))
    return pa.table(
        {
            "row": np.arange(len(weights)),
            "n_tokens": n_tokens,
            "weights": as_lists(weights),
        }
    )
