"""A causal self-attention network in NumPy, small enough to train on and score every token of a corpus on CPUs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pollbook.llm.blocks import Ragged, offsets_from_sizes, ragged_arange

_MAX_ATTENTION_LOGIT = 40.0
# Logits are converted to base 2 because exp2 is faster than exp.
_BITS_PER_NAT = 1 / math.log(2)
# Small enough for a batch to fit in the CPU cache.
_TOKENS_PER_BATCH = 3584


@dataclass(frozen=True)
class ModelConfig:
    """The dimensions of the network.

    A token attends to itself and up to ``context - 1`` preceding tokens. Scoring windows advance by ``stride``.
    Subwords share ``embeddings`` input vectors of dimension ``width``, and the network predicts one of ``classes``
    subword classes.
    """

    width: int = 16
    context: int = 16
    stride: int = 12
    embeddings: int = 2048
    classes: int = 32

    def __post_init__(self):
        if (
            not 0 < self.stride <= self.context
            or min(self.width, self.embeddings, self.classes) < 2
        ):
            raise ValueError(
                "The stride must be from 1 to the context, and the other sizes at least 2."
            )


class WindowBatch(NamedTuple):
    """A batch of windows, with each window's text index, global token offset and mask of scored positions."""

    texts: np.ndarray
    starts: np.ndarray
    scored: np.ndarray


def iter_window_batches(
    texts: Ragged,
    context: int,
    stride: int,
    shuffle_rng: np.random.Generator | None = None,
) -> Iterator[WindowBatch]:
    """Yield batches of sliding windows that score each token exactly once.

    After a text's first window, the overlap serves as context only. Positions past the end of a text are never
    scored, and the causal mask hides them from scored positions. Without ``shuffle_rng``, the first windows of
    all texts come before the rest.
    """
    overlap = context - stride
    prefix_masks = np.tri(context + 1, context, -1, bool)
    windows = ragged_arange(np.maximum(-((overlap - texts.sizes) // stride), 1))
    order = (
        shuffle_rng.permutation(len(windows.values))
        if shuffle_rng
        else np.argsort(windows.values > 0, kind="stable")
    )
    text_indices = windows.owners[order]
    window_indices = windows.values[order]
    starts = texts.bounds[text_indices] + window_indices * stride
    in_text = prefix_masks.take(
        np.minimum(texts.bounds[text_indices + 1] - starts, context), axis=0
    )
    loss_mask = in_text & ~prefix_masks.take(overlap * (window_indices > 0), axis=0)
    batch_size = max(_TOKENS_PER_BATCH // context, 1)
    for offset in range(0, len(starts), batch_size):
        yield WindowBatch(
            *(
                array[offset : offset + batch_size]
                for array in (text_indices, starts, loss_mask)
            )
        )


def sliding_windows(values: np.ndarray, context: int) -> np.ndarray:
    """Return a view whose row ``i`` is the zero-padded window starting at position ``i``."""
    return sliding_window_view(np.pad(values, (0, context)), context)


class AttentionNetwork:
    """One attention layer over token and position embeddings, with a residual connection and a softmax output.

    With a single head, only the product of the query and key matrices matters, so it is stored as one parameter.
    All parameters are views into the flat ``weights`` vector, so that they can be updated and averaged together.
    """

    def __init__(self, config: ModelConfig, weights: np.ndarray | None = None):
        width = config.width
        param_shapes = [
            (config.embeddings, width),
            (config.context, width),
            *[(width, width)] * 2,
            (config.classes, width),
        ]
        offsets = offsets_from_sizes([np.prod(shape) for shape in param_shapes])
        self.weights = (
            np.empty(offsets[-1] + config.classes, np.float32)
            if weights is None
            else weights.copy()
        )
        *flat_params, self.bias = np.split(self.weights, offsets[1:])
        self._tokens, self._positions, self._query, self._value, self._output = map(
            np.reshape, flat_params, param_shapes
        )
        self._scale = width**-0.5
        self._token_cells = np.arange(self._tokens.size).reshape(self._tokens.shape)
        self._mask = np.tri(config.context, dtype=self.weights.dtype)
        self._ones = np.ones_like(self._mask)
        if weights is None:
            self._initialise(width)

    def _initialise(self, width: int) -> None:
        """Start with uniform attention, a scaled orthogonal value matrix and an output dominated by the bias."""
        self.weights[:] = np.random.default_rng(0).normal(
            0, width**-0.5, len(self.weights)
        )
        self._query[:] = 0
        self._value[:] = 2 * np.linalg.qr(self._value).Q
        self._output /= 4

    def _forward(self, inputs: np.ndarray, start: int = 0) -> tuple[np.ndarray, tuple]:
        """Return exp(logits) from position ``start`` on, excluding the bias, and the activations for backprop."""
        embedded = self._tokens.take(inputs, axis=0)
        embedded += self._positions
        query_inputs = np.ascontiguousarray(embedded[:, start:])
        query = _chunked_matmul(
            query_inputs, self._query * (self._scale * _BITS_PER_NAT)
        )
        attention = query @ _batch_transpose(embedded).copy()
        np.exp2(
            attention.clip(-_MAX_ATTENTION_LOGIT, _MAX_ATTENTION_LOGIT, out=attention),
            out=attention,
        )
        attention *= self._mask[start:]
        attention /= _chunked_matmul(attention, self._ones)
        attended = attention @ embedded
        hidden = _chunked_matmul(attended, self._value)
        hidden += query_inputs
        logits = _chunked_matmul(
            np.tanh(hidden, out=hidden), self._output.T.copy() * _BITS_PER_NAT
        )
        return np.exp2(logits, out=logits), (
            embedded,
            query,
            attention,
            attended,
            hidden,
        )

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each target's natural log probability, given the inputs of its window up to its position.

        The targets align with the last positions of each window. Earlier positions serve as context only.
        """
        exp_logits, _ = self._forward(inputs, inputs.shape[1] - targets.shape[1])
        exp_logits = exp_logits.reshape(targets.size, -1)
        target_scores = exp_logits.take(_flat_target_indices(exp_logits, targets)) / (
            exp_logits @ np.exp(self.bias)
        )
        return np.log(target_scores).reshape(targets.shape) + self.bias.take(targets)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over the positions in ``loss_mask``."""
        d_logits, (embedded, query, attention, attended, hidden) = self._forward(inputs)
        # Fold exp(bias) into the small matrices to save a pass over all positions.
        d_logits_flat = d_logits.reshape(targets.size, -1)
        exp_bias = np.exp(self.bias)
        normalizers = d_logits_flat @ exp_bias
        d_logits_flat.ravel()[
            _flat_target_indices(d_logits_flat, targets)
        ] -= normalizers / exp_bias.take(targets.ravel())
        row_scales = loss_mask.ravel() / normalizers
        d_bias = exp_bias * (row_scales @ d_logits_flat)
        d_logits_flat *= row_scales[:, None]
        d_output = exp_bias[:, None] * _sum_outer_products(d_logits, hidden)
        d_embedded = _chunked_matmul(d_logits, exp_bias[:, None] * self._output)
        d_embedded *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        d_value = _sum_outer_products(attended, d_embedded)
        # Reuse arrays that are no longer needed as output buffers, so that the batch stays in the CPU cache.
        d_attended = _chunked_matmul(d_embedded, self._value.T.copy(), out=attended)
        d_embedded += np.matmul(_batch_transpose(attention), d_attended, out=hidden)
        d_scores = d_attended @ _batch_transpose(embedded).copy()
        d_scores *= attention
        d_scores -= np.multiply(
            _chunked_matmul(d_scores, self._ones), attention, out=attention
        )
        d_query = np.matmul(d_scores, embedded, out=d_attended)
        query *= 1 / _BITS_PER_NAT
        d_embedded += np.matmul(_batch_transpose(d_scores), query, out=hidden)
        d_embedded += _chunked_matmul(
            d_query, self._query.T.copy() * self._scale, out=hidden
        )
        d_tokens = np.zeros(self._tokens.size, d_embedded.dtype)
        np.add.at(
            d_tokens, self._token_cells.take(inputs, axis=0).ravel(), d_embedded.ravel()
        )
        gradients = [
            d_tokens,
            d_embedded.sum(axis=0),
            _sum_outer_products(embedded, d_query) * self._scale,
            d_value,
            d_output,
        ]
        return np.concatenate([*gradients, d_bias], axis=None)


def _flat_target_indices(class_scores: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.arange(0, class_scores.size, class_scores.shape[1]) + targets.ravel()


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.transpose(0, 2, 1)


def _split_into_chunks(vectors: np.ndarray) -> np.ndarray:
    """Reshape the vectors of all windows into a few matrices, each small enough to multiply without repacking."""
    return vectors.reshape(vectors.shape[1], -1, vectors.shape[2])


def _chunked_matmul(
    vectors: np.ndarray, matrix: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    product = np.matmul(
        _split_into_chunks(vectors),
        matrix,
        out=None if out is None else _split_into_chunks(out),
    )
    return product.reshape(*vectors.shape[:2], -1)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_batch_transpose(_split_into_chunks(left)) @ _split_into_chunks(right)).sum(
        axis=0
    )


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Update the weights using one batch's gradient."""
        self._steps += 1
        # The epsilon keeps the moments of unused embeddings from decaying into slow subnormal numbers.
        gradient = gradient + 1e-15
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (np.square(gradient) - self._square)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-4)
