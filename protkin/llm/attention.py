"""A small causal self-attention network in NumPy: forward pass, gradients and optimiser.

A single head attends over the embeddings in a window, with a learned relative position bias and a
residual connection from the current token's embedding. The output is a class-factored softmax
(Goodman, 2001): the network reweights each token class, and a class's probability is split among
its tokens by corpus frequency. This gives a normalised distribution over the whole vocabulary at
the cost of a small softmax.
"""

import math
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from protkin.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Logits are base 2. Attention scores are clipped, so exponentiating them needs no max subtraction.
_SCORE_LIMIT = np.float32(36)
_LN2 = math.log(2)
_MIN_ODDS = np.finfo(np.float32).tiny
_SCORING_WINDOWS_PER_BATCH = 128
_TARGET_STEPS = 300
# Multiplication by the weight matrices is fastest with about this many windows at a time.
_TILE_SIZE = 16


@dataclass(frozen=True)
class Architecture:
    """Network dimensions.

    ``width`` is the embedding dimension. The ``embedded_tokens`` most frequent tokens have their
    own embeddings; the rest share one per class. Scoring windows of ``window`` tokens advance by
    ``stride``, and the overlap is context that an earlier window has already scored.
    """

    width: int = 16
    window: int = 32
    stride: int = 24
    classes: int = 64
    embedded_tokens: int = 2048

    def __post_init__(self) -> None:
        if self.width % 2 or not 0 < self.stride <= self.window:
            raise ValueError(
                "the width must be even, and the stride between 1 and the window"
            )


class _Weights(NamedTuple):
    embedding: np.ndarray
    query_key: np.ndarray
    value: np.ndarray
    output: np.ndarray
    distance_bias: np.ndarray


class _Activations(NamedTuple):
    embedded: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    shares: np.ndarray
    mixed: np.ndarray
    states: np.ndarray


class Network:
    """The non-trainable part of a model. Weights are passed to its methods as a flat vector."""

    def __init__(
        self,
        architecture: Architecture,
        counts: np.ndarray,
        alphabetical_ids: np.ndarray,
    ) -> None:
        """Build token classes from ``counts``, the corpus frequency of each token id.

        The last id is the end-of-text token. Classes are contiguous ranges of ``alphabetical_ids``
        with roughly equal total frequency, so they group tokens by prefix.
        """
        self.shape = architecture
        self.end_id = len(counts) - 1
        self.corpus_tokens = int(counts.sum())
        frequency = (counts + 0.1) / (counts + 0.1).sum()
        midpoints = (
            np.cumsum(frequency[alphabetical_ids]) - frequency[alphabetical_ids] / 2
        )
        self._class_of = np.empty(len(counts), np.intp)
        _, self._class_of[alphabetical_ids] = np.unique_inverse(
            (midpoints * architecture.classes).astype(int)
        )
        self._priors = np.bincount(self._class_of, frequency).astype(np.float32)
        self._log_frequency = np.log10(frequency)

        embedded_ids = np.argsort(-counts, kind="stable")[
            : architecture.embedded_tokens
        ]
        self._row_of = self._class_of + len(embedded_ids)
        self._row_of[embedded_ids] = np.arange(len(embedded_ids))
        self._distances = np.abs(
            np.subtract.outer(*[np.arange(architecture.window)] * 2)
        )
        self._causal = np.tri(architecture.window, dtype=np.float32)
        width = architecture.width
        num_classes = len(self._priors)
        square_shape = (width, width)
        self._sizes = [
            (len(embedded_ids) + num_classes, width),
            square_shape,
            square_shape,
            (width, num_classes),
        ]
        self._sizes.append((architecture.window,))
        self._embedding_pairs = np.arange(math.prod(self._sizes[0]) // 2).reshape(
            -1, width // 2
        )
        self._bounds = lengths_to_offsets(
            [np.prod(shape) for shape in self._sizes]
        ).tolist()

    def initial_weights(self) -> np.ndarray:
        """Return initial weights that predict corpus frequencies and favour recent tokens."""
        flat_weights = (
            np.random.default_rng(0).normal(0, 0.1, self._bounds[-1]).astype(np.float32)
        )
        weights = self._parts(flat_weights)
        weights.output[:] = 0
        weights.distance_bias[:] = -0.5 * np.abs(np.arange(self.shape.window) - 1)
        return flat_weights

    def token_log_probabilities(
        self, flat_weights: np.ndarray, texts: Ragged
    ) -> np.ndarray:
        """Return the log10 probability of every token in ``texts``.

        Each text must end with the end-of-text id. A window scores its last ``stride`` tokens, so
        every token is scored exactly once. Positions before the start of a text are masked.
        """
        weights = self._parts(flat_weights)
        stride = self.shape.stride
        context_size = self.shape.window - stride
        window_counts = -(-texts.lengths // stride)
        window_offsets = lengths_to_offsets(window_counts)
        # Pad each text to a multiple of the stride, so that windows are plain overlapping views.
        positions = concat_ranges(window_offsets[:-1] * stride, texts.lengths)
        rows, classes = np.zeros(
            (2, window_offsets[-1] * stride + context_size), np.int32
        )
        rows[context_size:][positions] = self._row_of.take(np.roll(texts.values, 1))
        classes[context_size:][positions] = self._class_of.take(texts.values)
        rows = sliding_window_view(rows, self.shape.window)[::stride]
        classes = classes[context_size:].reshape(-1, stride)
        is_first_window = np.isin(np.arange(len(rows)), window_offsets)
        lifts = np.empty(classes.shape, np.float32)
        for start in range(0, len(rows), _SCORING_WINDOWS_PER_BATCH):
            batch = slice(start, start + _SCORING_WINDOWS_PER_BATCH)
            states = self._attend(
                weights, rows[batch], context_size, is_first_window[batch]
            ).states
            odds, normalisers = _softmax_parts(states, weights.output, self._priors)
            lifts[batch] = (
                odds.take(_flat_class_indices(odds, classes[batch])) / normalisers
            )
        log_lifts = np.log10(np.maximum(lifts.take(positions), _MIN_ODDS))
        return self._log_frequency.take(texts.values) + log_lifts

    def train(
        self,
        flat_weights: np.ndarray,
        token_ids: np.ndarray,
        max_batch_size: int,
        learning_rate: float,
        seed: int,
    ) -> np.ndarray:
        """Run one epoch of Adam over shuffled windows of ``token_ids`` and return the new weights.

        Small inputs use a smaller batch size, so that there are enough update steps to learn from.
        """
        shape = (-(-len(token_ids) // self.shape.window), self.shape.window)
        inputs = np.resize(np.roll(token_ids, 1), shape)
        targets = np.resize(token_ids, shape)
        order = np.random.default_rng(seed).permutation(len(inputs))
        batch_size = min(
            max_batch_size,
            _TILE_SIZE * max(len(order) // _TARGET_STEPS // _TILE_SIZE, 1),
        )
        num_steps = math.ceil(len(order) / batch_size)
        flat_weights, first_moment, second_moment = (
            flat_weights.copy(),
            np.zeros_like(flat_weights),
            np.zeros_like(flat_weights),
        )
        for step, batch in enumerate(
            np.split(order, range(batch_size, len(order), batch_size)), 1
        ):
            gradient = self.gradient(
                flat_weights, inputs.take(batch, 0), targets.take(batch, 0)
            )
            # The offset keeps the moments of unused embeddings from decaying into denormals.
            gradient += 1e-15
            first_moment *= 0.9
            first_moment += gradient
            second_moment *= 0.99
            second_moment += np.square(gradient, out=gradient)
            # The moments are stored scaled by 10 and 100; the factors cancel in the update ratio.
            update = np.sqrt(second_moment, out=gradient)
            update += 1e-5
            np.divide(first_moment, update, out=update)
            lr_decay = min(1.0, 2 * (num_steps + 1 - step) / num_steps)
            update *= (
                learning_rate * lr_decay * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            )
            flat_weights -= update
        return flat_weights

    def gradient(
        self, flat_weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood over windows of token ids."""
        weights = self._parts(flat_weights)
        rows = self._row_of.take(inputs)
        embedded, keys, queries, attention, attention_scale, attended, states = (
            self._attend(weights, rows)
        )
        gradient = np.zeros_like(flat_weights)
        d_weights = self._parts(gradient)

        # Neither softmax is normalised explicitly; its scale is applied to the narrow matrices.
        odds, normalisers = _softmax_parts(states, weights.output, self._priors)
        classes = self._class_of.take(targets)
        odds.reshape(-1)[
            _flat_class_indices(odds, classes)
        ] -= normalisers / self._priors.take(classes)
        scale = _broadcast_like(_LN2 / inputs.size / normalisers, states)
        states *= scale
        d_weights.output[:] = _outer_sum(states, odds) * self._priors
        d_states = _project(odds, (weights.output * self._priors).T)
        d_states *= scale

        d_weights.value[:] = _outer_sum(attended, d_states)
        d_attended = _project(d_states, weights.value.T)
        d_attended *= attention_scale
        attended *= d_attended
        d_scores = d_attended @ keys
        d_scores -= _row_sums(attended)[..., None]
        d_scores *= attention
        d_scores_by_distance = np.bincount(
            self._distances.ravel(), d_scores.sum(axis=0).ravel()
        )
        d_weights.distance_bias[:] = _LN2 * d_scores_by_distance

        d_queries = d_scores @ embedded
        d_weights.query_key[:] = _LN2 * _outer_sum(embedded, d_queries)
        queries *= _LN2
        d_states += attention.mT @ d_attended
        d_states += d_scores.mT @ queries
        d_states += _project(d_queries, _LN2 * weights.query_key.T)
        # Scatter-add costs the same for any element size, so view float pairs as complex numbers.
        complex_dtype = np.result_type(flat_weights, 1j)
        indices = self._embedding_pairs.take(rows, axis=0)
        np.add.at(
            d_weights.embedding.view(complex_dtype).ravel(),
            indices.ravel(),
            d_states.view(complex_dtype).ravel(),
        )
        return gradient

    def _attend(
        self,
        weights: _Weights,
        rows: np.ndarray,
        context_size: int = 0,
        mask_context: Any = False,
    ) -> _Activations:
        """Run the attention forward pass for all but each window's first ``context_size`` tokens.

        ``mask_context`` selects the windows that must not attend to those context tokens.
        """
        embedded = weights.embedding.take(rows, axis=0)
        queries = _project(embedded, weights.query_key)[:, context_size:]
        keys = embedded.mT.copy()
        attention = queries @ keys
        np.exp2(
            attention.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=attention), out=attention
        )
        attention *= (
            np.exp2(weights.distance_bias).take(self._distances) * self._causal
        )[context_size:]
        attention[mask_context, :, :context_size] = 0
        attended = attention @ embedded
        attention_scale = _broadcast_like(1 / _row_sums(attention), attended)
        attended *= attention_scale
        states = _project(attended, weights.value)
        states += embedded[:, context_size:]
        return _Activations(
            embedded, keys, queries, attention, attention_scale, attended, states
        )

    def _parts(self, vector: np.ndarray) -> _Weights:
        segments = zip(self._bounds, self._bounds[1:], self._sizes)
        return _Weights(
            *(vector[start:end].reshape(shape) for start, end, shape in segments)
        )


def _softmax_parts(
    states: np.ndarray, output_weights: np.ndarray, priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exponentiated class logits and their prior-weighted sum for each token.

    Subtracting the maximum logit is expensive, so it is done only if a sum leaves the safe range.
    """
    odds = _project(states, output_weights)
    with np.errstate(over="ignore", invalid="ignore"):
        normalisers = _project(np.exp2(odds, out=odds), priors)
    if not 1e-20 < normalisers.min() <= normalisers.max() < 1e24:
        odds = np.exp2(
            (logits := states @ output_weights) - logits.max(axis=-1, keepdims=True)
        )
        normalisers = odds @ priors
    return odds, normalisers


def _row_sums(windows: np.ndarray) -> np.ndarray:
    return _project(windows, np.ones(windows.shape[-1], windows.dtype))


def _broadcast_like(per_token: np.ndarray, like: np.ndarray) -> np.ndarray:
    return per_token.repeat(like.shape[-1]).reshape(like.shape)


def _flat_class_indices(odds: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return the flat index into ``odds`` of each token's class."""
    return np.arange(0, odds.size, odds.shape[-1]).reshape(classes.shape) + classes


def _split_into_tiles(windows: np.ndarray) -> np.ndarray:
    return windows.reshape(
        len(windows) // math.gcd(len(windows), _TILE_SIZE), -1, windows.shape[-1]
    )


def _project(windows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply each token's vector by ``weights``."""
    projected = _split_into_tiles(windows) @ np.ascontiguousarray(weights)
    return projected.reshape(*windows.shape[:2], *weights.shape[1:])


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of each token's ``left`` and ``right`` vectors."""
    return (_split_into_tiles(left).mT @ _split_into_tiles(right)).sum(axis=0)
