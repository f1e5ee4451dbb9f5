"""A small causal self-attention network in NumPy, with manual backpropagation.

It takes windows of subwords and predicts the class of each next subword, using an embedding, one attention head with
a learned relative position bias, a ReLU hidden layer and a softmax. Windows overlap, and each predicts only its last
``stride`` positions, so every subword is predicted once, with at least ``window - stride + 1`` subwords of context.
A low-dimensional projection of the hidden layer (the summary) is passed to ``subword_trees``, which predicts the
subword within its class.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

# Logits are clipped to this magnitude instead of subtracting each row's maximum, which is slow for short rows.
_MAX_SCORE = 25
_LOG2_E = math.log2(math.e)
_CACHE_LINE_BYTES = 64
_NUM_STACKS = 3
_MIN_SCALE = 1e-6

# Takes a step's summaries and returns the gradient of an auxiliary loss with respect to them.
SummaryLoss = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. The defaults are small enough to train on and score every token on CPUs."""

    window: int = 24
    stride: int = 16
    embeddings: int = 4096
    width: int = 16
    hidden: int = 32
    classes: int = 32
    summary: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                f"stride must be between 1 and the window, {self.window}, not {self.stride}"
            )
        if self.width % 2:
            raise ValueError(f"width must be even, not {self.width}")
        if self.summary % 2:
            raise ValueError(f"summary must be even, not {self.summary}")

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.embeddings, self.width),
            "query_key": (self.width, self.width),
            "distance_bias": (self.window,),
            "to_hidden": (2 * self.width, self.hidden),
            "output": (self.hidden, self.classes),
            "to_summary": (self.hidden, self.summary),
        }

    def parts(self, values: np.ndarray) -> SimpleNamespace:
        """Return named views into a flat parameter or gradient array."""
        ends = np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        chunks = zip(self.shapes.items(), np.split(values, ends))
        return SimpleNamespace(
            **{name: chunk.reshape(shape) for (name, shape), chunk in chunks}
        )

    def initial_values(self, class_priors: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return initial parameters that predict the class priors and attend more to nearby subwords."""
        size = sum(map(math.prod, self.shapes.values()))
        values = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, size)
            .astype(np.float32)
        )
        params = self.parts(values)
        params.distance_bias[:] = -np.log1p(np.arange(self.window))
        params.output[:-1], params.output[-1] = 0, np.log(
            np.maximum(class_priors, 1e-10)
        )
        return values


class Network:
    """Causal self-attention model that predicts the class of the next subword.

    Each window is one row: ``window`` embedding indices in ``inputs`` and ``stride`` class ids in ``targets``.
    """

    def __init__(self, architecture: Architecture, values: np.ndarray):
        self.architecture = architecture
        flat = self.values, self._gradient, squares = [
            _aligned_zeros(values.shape, values.dtype) for _ in range(3)
        ]
        self.values[:] = values
        self._parts, self._gradient_parts, self._square_parts = map(
            architecture.parts, flat
        )
        self._beside_embedding = [array[self._parts.embedding.size :] for array in flat]
        positions = np.arange(architecture.window)
        distances = positions[-architecture.stride :] - positions[:, None]
        self._visible = (distances >= 0).astype(values.dtype)
        self._distances = np.maximum(distances, 0)
        self._layers = _LayerBuffers(architecture, 0, values.dtype)
        self._rms_prop = RmsProp(squares)
        self._slots = np.zeros(architecture.embeddings, np.intp)

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural logarithm of each target's probability."""
        s = self._forward(inputs)
        return np.log(
            s.odds.all.take(s.flat_places(targets)) / s.odds.sums()[: targets.size]
        ).reshape(targets.shape)

    @property
    def summaries(self) -> np.ndarray:
        """Per-target projection of the hidden layer from the last forward pass. The last component is always 1."""
        return self._layers.summary_rows[: self._layers.windows]

    def gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        aux_grad_fn: SummaryLoss = np.zeros_like,
    ) -> np.ndarray:
        """Return the gradient of the weighted negative log-likelihood plus the auxiliary loss.

        The next call overwrites the returned array.
        """
        rows, row_grads = self._backward(inputs, targets, weights, aux_grad_fn)
        self._gradient_parts.embedding[:] = 0
        self._gradient_parts.embedding[rows] = row_grads
        return self._gradient

    def learn(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        learning_rate: float,
        aux_grad_fn: SummaryLoss = np.zeros_like,
    ) -> None:
        """Run one RMSProp step. Embeddings not used in the batch have no gradient and are not updated."""
        rows, row_grads = self._backward(inputs, targets, weights, aux_grad_fn)
        step_weight = self._rms_prop.next_step()
        embedding = self._parts.embedding
        embedding_squares = self._square_parts.embedding
        row_values = embedding.take(rows, axis=0)
        row_squares = embedding_squares.take(rows, axis=0)
        for values, gradient, squares in (
            (row_values, row_grads, row_squares),
            self._beside_embedding,
        ):
            squares += step_weight * gradient * gradient
            values -= gradient * self._rms_prop.rates(squares, learning_rate)
        embedding[rows], embedding_squares[rows] = row_values, row_squares

    def _forward(self, inputs: np.ndarray) -> _LayerBuffers:
        if self._layers.windows != len(inputs):
            self._layers = _LayerBuffers(
                self.architecture, len(inputs), self.values.dtype
            )
        params, s = self._parts, self._layers
        params.embedding.take(inputs, axis=0, out=s.seen[: s.windows], mode="clip")
        np.matmul(s.last_seen.mT, s.same_targets, out=s.own.windows)
        np.matmul((params.query_key * _LOG2_E).T, s.own.stacks, out=s.queries.stacks)
        np.matmul(s.seen, s.queries.windows, out=s.attention.windows)
        attention = _exp2_in_place(s.attention.all)
        distance_weights = np.exp(params.distance_bias).take(self._distances)
        attention *= (
            (distance_weights * self._visible)
            .repeat(len(s.seen), axis=0)
            .reshape(attention.shape)
        )
        attention *= 1 / s.attention.sums()
        np.matmul(s.seen.mT, s.attention.windows, out=s.context.windows)
        np.matmul(params.to_hidden.T, s.joined.stacks, out=s.hidden.stacks)
        np.maximum(s.hidden.all, s.zeros, out=s.hidden.all)
        # The last hidden unit is constant and provides the output layer's bias.
        s.hidden.all[-1] = 1
        np.matmul(s.hidden.stacks.mT, params.to_summary, out=s.summary_stacks)[
            ..., -1
        ] = 1
        np.matmul((params.output * _LOG2_E).T, s.hidden.stacks, out=s.odds.stacks)
        _exp2_in_place(s.odds.all)
        return s

    def _backward(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        aux_grad_fn: SummaryLoss,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and gradients of the embedding rows used. All other gradients are written in place.

        Each layer's gradient reuses a buffer that is no longer needed, which keeps the working set in the CPU cache.
        """
        params = self._parts
        grads = self._gradient_parts
        s = self._forward(inputs)
        d_logits = s.odds
        d_summaries = s.d_summaries
        d_hidden = s.hidden
        d_scores = s.d_scores
        s.weights[: weights.size] = weights.ravel()
        d_logits.all *= s.weights / s.odds.sums()
        np.subtract.at(
            d_logits.all.ravel(), s.flat_places(targets), s.weights[: weights.size]
        )
        _sum_outer_products(s.hidden, d_logits, out=grads.output)
        d_summaries.windows[: s.windows, :-1] = aux_grad_fn(self.summaries)[..., :-1].mT
        np.matmul(s.hidden.all, d_summaries.all.T, out=grads.to_summary)
        # Apply the 0/1 ReLU mask to the integer view of the buffer, which avoids a dtype conversion.
        relu_mask = np.sign(s.hidden_bits)
        np.matmul(
            np.concatenate([params.output, params.to_summary], axis=1),
            s.outputs.stacks,
            out=d_hidden.stacks,
        )
        s.hidden_bits *= relu_mask
        d_hidden.all[-1] = 0
        _sum_outer_products(s.joined, d_hidden, out=grads.to_hidden)

        d_context = d_queries = s.queries
        w_token = params.to_hidden[: len(params.query_key)]
        w_context = params.to_hidden[len(params.query_key) :]
        np.matmul(w_context, d_hidden.stacks, out=d_context.stacks)
        np.matmul(s.seen, d_context.windows, out=d_scores.windows)
        s.context.all *= d_context.all
        d_scores.all -= s.context.sums()
        d_scores.all *= s.attention.all
        d_pair_bias = s.over_windows @ d_scores.windows.swapaxes(0, 1)
        grads.distance_bias[:] = np.bincount(
            self._distances.ravel(), d_pair_bias.ravel()
        )
        np.matmul(d_context.stacks.mT, s.same_units, out=s.row_stacks)
        np.matmul(s.seen.mT, d_scores.windows, out=d_queries.windows)
        d_embeds = np.matmul(s.attention.windows, s.rows, out=s.seen)

        np.matmul(s.own.stacks.mT, params.query_key, out=s.row_stacks)
        d_embeds += np.matmul(
            d_scores.windows, s.rows, out=s.attention.all.reshape(d_embeds.shape)
        )
        np.matmul(s.own.all, d_queries.all.T, out=grads.query_key)
        np.matmul(
            s.from_own.stacks.mT,
            np.concatenate([w_token, params.query_key], axis=1).T.copy(),
            out=s.row_stacks,
        )
        s.last_seen += s.rows
        [rows] = (np.bincount(inputs.ravel()) > 0).nonzero()
        self._slots[rows] = np.arange(len(rows))
        row_grads = np.zeros((len(rows), self.architecture.width), self.values.dtype)
        scatter_add_rows(
            d_embeds[: s.windows].reshape(inputs.size, -1),
            self._slots.take(inputs.ravel()),
            out=row_grads,
        )
        return rows, row_grads


class RmsProp:
    """RMSProp state. ``squares`` holds the running mean of squared gradients, up to a scale factor.

    Decay is lazy: new terms are scaled up instead of old ones down, so a step only touches entries with a gradient.
    """

    def __init__(self, squares: np.ndarray):
        self.squares = squares
        self._scale = 1.0
        self._steps = 0

    def next_step(self) -> float:
        """Advance one step and return the weight for accumulating its squared gradients."""
        self._steps += 1
        step_weight = 1 / min(self._steps, 50)
        self._scale *= 1 - step_weight
        if self._scale < _MIN_SCALE:
            self.squares *= self._scale
            self._scale = 1.0
        return step_weight / self._scale

    def rates(self, squares: np.ndarray, learning_rate: float) -> np.ndarray:
        """Return per-parameter learning rates, given those parameters' accumulated ``squares``."""
        return (
            learning_rate
            / math.sqrt(self._scale)
            / np.sqrt(squares + 1e-3 / self._scale)
        )


class _LayerViews:
    """Views of an array with one row per unit and one column per target, because NumPy is slow over short rows.

    ``stacks`` splits the columns and ``bands`` splits the rows into blocks that BLAS multiplies without copying.
    """

    def __init__(self, array: np.ndarray, stride: int):
        n_units, n_columns = array.shape
        self.all = array
        self._ones = np.ones(n_units, array.dtype)
        self.windows = array.reshape(n_units, -1, stride).swapaxes(0, 1)
        self.stacks = array.reshape(n_units, _NUM_STACKS, -1).swapaxes(0, 1)
        self.bands = array.reshape(math.gcd(n_units, 4), -1, n_columns)

    def sums(self) -> np.ndarray:
        return self._ones @ self.all


class _LayerBuffers:
    """Preallocated buffers for one step, reused while the number of windows stays the same.

    ``joined``, ``from_own`` and ``outputs`` each concatenate two layers for a single matmul. Zero-weight padding
    windows give every stack the same odd number of windows, which avoids cache conflicts between a layer's rows.
    """

    def __init__(self, arch: Architecture, n_windows: int, dtype: np.dtype):
        self.windows = n_windows
        n_padded = _NUM_STACKS * (math.ceil(n_windows / _NUM_STACKS) | 1)
        n_columns = n_padded * arch.stride

        def alloc_layer(n_units: int) -> _LayerViews:
            return _LayerViews(_aligned_zeros((n_units, n_columns), dtype), arch.stride)

        def alloc_layer_pair(
            n_first: int, n_second: int
        ) -> tuple[_LayerViews, _LayerViews, _LayerViews]:
            fused = alloc_layer(n_first + n_second)
            return (
                fused,
                _LayerViews(fused.all[:n_first], arch.stride),
                _LayerViews(fused.all[n_first:], arch.stride),
            )

        self.seen = _aligned_zeros((n_padded, arch.window, arch.width), dtype)
        self.last_seen = self.seen[:, -arch.stride :]
        self.attention = alloc_layer(arch.window)
        self.joined, self.own, self.context = alloc_layer_pair(arch.width, arch.width)
        self.from_own, self.hidden, self.queries = alloc_layer_pair(
            arch.hidden, arch.width
        )
        self.outputs, self.odds, self.d_summaries = alloc_layer_pair(
            arch.classes, arch.summary
        )
        fits = arch.window <= arch.classes
        self.d_scores = (
            _LayerViews(self.odds.all[: arch.window], arch.stride)
            if fits
            else alloc_layer(arch.window)
        )
        self.hidden_bits = self.hidden.all.view(f"i{dtype.itemsize}")

        # These have one row per target. Multiplying by an identity matrix transposes a layer faster than copying.
        self.rows = self.context.all.reshape(self.last_seen.shape)
        self.summary_rows = _aligned_zeros((n_padded, arch.stride, arch.summary), dtype)
        self.row_stacks = self.rows.reshape(_NUM_STACKS, -1, arch.width)
        self.summary_stacks = self.summary_rows.reshape(_NUM_STACKS, -1, arch.summary)
        self.same_targets = np.identity(arch.stride, dtype)
        self.same_units = np.identity(arch.width, dtype)

        self.zeros, self.weights = _aligned_zeros((2, n_columns), dtype)
        self.over_windows = np.ones(n_padded, dtype)
        self._used = np.arange(n_windows * arch.stride)

    def flat_places(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of each target's class in the flattened ``odds``."""
        return targets.ravel() * np.intp(len(self.zeros)) + self._used


def with_builtin_dtypes(fields: dict) -> dict:
    """Return ``fields`` with each array viewed as its built-in NumPy dtype.

    An unpickled array has a copy of its dtype. Derived arrays inherit that copy, which makes ``np.add.at`` very slow.
    """
    return {
        name: val.view(val.dtype.type) if isinstance(val, np.ndarray) else val
        for name, val in fields.items()
    }


@contextmanager
def disable_ufunc_buffering() -> Iterator[None]:
    """Temporarily shrink the ufunc buffer. Intended to wrap many steps.

    NumPy copies a broadcast row into its buffer if several rows fit, which is slower.
    """
    with np.errstate():
        np.setbufsize(512)
        yield


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate cache-line-aligned zeros. With NumPy's default alignment, most SIMD loads and stores span two lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[start : start + n_bytes].view(dtype).reshape(shape)


def _sum_outer_products(
    layer: _LayerViews, d_next: _LayerViews, out: np.ndarray
) -> None:
    np.matmul(
        layer.bands, d_next.all.T, out=out.reshape(len(layer.bands), -1, out.shape[1])
    )


def _exp2_in_place(scores: np.ndarray) -> np.ndarray:
    """Clip and exponentiate scores in place. ``exp2`` is faster than ``exp``, so scores are pre-scaled by log2(e)."""
    return np.exp2(
        scores.clip(-_MAX_SCORE * _LOG2_E, _MAX_SCORE * _LOG2_E, out=scores), out=scores
    )


def scatter_add_rows(values: np.ndarray, rows: np.ndarray, out: np.ndarray) -> None:
    """Scatter-add ``values`` into ``out[rows]``. A complex view lets each slow ``np.add.at`` pass add two columns."""
    complex_dtype = np.result_type(values, np.complex64)
    for column, updates in zip(out.view(complex_dtype).T, values.view(complex_dtype).T):
        np.add.at(column, rows, updates)
