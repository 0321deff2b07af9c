"""The arithmetic of a small feed-forward classifier, for one batch of rows inside a task."""

from __future__ import annotations

import itertools
import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

DENSE = "dense"
BATCH_NORM = "batch_norm"
RELU = "relu"
DROPOUT = "dropout"
SOFTMAX = "softmax"

# The arrays that each kind of layer owns, in the order in which they are stored.
TENSORS = {
    DENSE: ("kernel", "bias"),
    BATCH_NORM: ("gamma", "beta", "moving_mean", "moving_variance"),
    RELU: (),
    DROPOUT: (),
    SOFTMAX: (),
}

NORM_EPSILON = 1e-3
NORM_MOMENTUM = 0.99
# Cross-entropy clips probabilities to [PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR].
PROBABILITY_FLOOR = 1e-7
# The standard deviation of a unit normal distribution that is cut off at two deviations.
_TRUNCATED_SD = 0.8796256610342398
# Predicting this many rows at a time keeps the intermediate arrays in the processor's cache.
_PREDICTION_ROWS = 256
_CACHE_LINE_BYTES = 64

Arrays = dict[str, np.ndarray]
Tensors = list[Arrays]
# Features, labels and row weights.
Batch = tuple[np.ndarray, np.ndarray, np.ndarray]
_Operations = list[Callable[[], object]]


class Layer(NamedTuple):
    """One layer. ``units`` and ``he_normal`` apply to dense layers, ``rate`` to dropout."""

    kind: str
    units: int = 0
    rate: float = 0.0
    he_normal: bool = False


def _tensor_shapes(
    inputs: int, layers: Sequence[Layer]
) -> Iterator[dict[str, tuple[int, ...]]]:
    for layer in layers:
        units = layer.units if layer.kind == DENSE else inputs
        yield {
            name: (inputs, units) if name == "kernel" else (units,)
            for name in TENSORS[layer.kind]
        }
        inputs = units


def _count_parameters(inputs: int, layers: Sequence[Layer]) -> int:
    return sum(
        math.prod(shape)
        for shapes in _tensor_shapes(inputs, layers)
        for shape in shapes.values()
    )


@dataclass(frozen=True)
class Network:
    """Layers that end in a softmax, with all their numbers in one flat vector that is easy to average."""

    inputs: int
    layers: tuple[Layer, ...]
    weights: np.ndarray

    def __post_init__(self):
        if not self.layers or self.layers[-1].kind != SOFTMAX:
            raise ValueError("A network must end in a softmax layer.")
        if len(self.weights) != _count_parameters(self.inputs, self.layers):
            raise ValueError("The weights do not fit the inputs and layers.")

    @classmethod
    def initial(
        cls, inputs: int, hidden: Sequence[Layer], classes: int, seed: int
    ) -> Network:
        """An untrained network. Kernels are He-normal where a layer asks for it, else Glorot-uniform."""
        layers = (*hidden, Layer(DENSE, classes), Layer(SOFTMAX))
        network = cls(
            inputs,
            layers,
            np.zeros(_count_parameters(inputs, layers), dtype=np.float32),
        )
        random = np.random.default_rng(seed)
        for layer, tensors in zip(layers, network.tensors(), strict=True):
            if layer.kind == DENSE:
                tensors["kernel"][:] = _initial_kernel(
                    random, *tensors["kernel"].shape, layer.he_normal
                )
            elif layer.kind == BATCH_NORM:
                tensors["gamma"][:] = tensors["moving_variance"][:] = 1
        return network

    def tensors(self, flat: np.ndarray | None = None) -> Tensors:
        """Each layer's arrays, as views into the weights or into another vector of their length.

        For a stack of such vectors, each array is a stack of matrices.
        """
        rest = self.weights if flat is None else flat
        views: Tensors = []
        for shapes in _tensor_shapes(self.inputs, self.layers):
            views.append({})
            for name, shape in shapes.items():
                own, rest = np.split(rest, [math.prod(shape)], axis=-1)
                views[-1][name] = own.reshape(
                    shape if own.ndim == 1 else (len(own), -1, shape[-1])
                )
        return views

    def stack_order(self, count: int) -> np.ndarray:
        """The positions in a stack of ``count`` weight vectors, array by array instead of network by network."""
        positions = self.tensors(
            np.arange(count * len(self.weights)).reshape(count, -1)
        )
        return np.concatenate(
            [array.ravel() for own in positions for array in own.values()]
        )

    def stacked_tensors(self, flat: np.ndarray) -> Tensors:
        """``tensors`` for a stack in ``stack_order``. The views have no gaps, so NumPy takes its fastest loops."""
        count, views = len(flat) // len(self.weights), []
        for shapes in _tensor_shapes(self.inputs, self.layers):
            views.append({})
            for name, shape in shapes.items():
                size = count * math.prod(shape)
                views[-1][name], flat = (
                    flat[:size].reshape(count, -1, shape[-1]),
                    flat[size:],
                )
        return views

    def folded(self) -> Network:
        """A network that predicts the same, up to rounding, but sooner: dense layers absorb their normalisation."""
        layers, kept = [], []
        for layer, own in zip(self.layers, self.tensors(), strict=True):
            if layer.kind == BATCH_NORM and layers and layers[-1].kind == DENSE:
                scale = own["gamma"] / np.sqrt(own["moving_variance"] + NORM_EPSILON)
                kernel, bias = kept[-1].values()
                kept[-1] = {
                    "kernel": kernel * scale,
                    "bias": (bias - own["moving_mean"]) * scale + own["beta"],
                }
            else:
                layers.append(layer)
                kept.append(own)
        arrays = [array.ravel() for own in kept for array in own.values()]
        return Network(self.inputs, tuple(layers), np.concatenate(arrays))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Class probabilities, without dropout and with the moving batch statistics."""
        tensors = self.tensors()
        parts = np.array_split(x, len(x) // _PREDICTION_ROWS + 1)
        return np.concatenate([self._forward(part, tensors) for part in parts])

    def _forward(self, x: np.ndarray, tensors: Tensors) -> np.ndarray:
        for layer, own in zip(self.layers, tensors, strict=True):
            if layer.kind == DENSE:
                x = x @ own["kernel"]
                x += own["bias"]
            elif layer.kind == BATCH_NORM:
                scale = own["gamma"] / np.sqrt(own["moving_variance"] + NORM_EPSILON)
                x = x - own["moving_mean"]
                x *= scale
                x += own["beta"]
            elif layer.kind == RELU:
                x = np.maximum(x, np.zeros(x.shape[-1], x.dtype))
        return _softmax(x)


def _initial_kernel(
    random: np.random.Generator, inputs: int, units: int, he_normal: bool
) -> np.ndarray:
    if not he_normal:
        return random.uniform(-1, 1, (inputs, units)) * math.sqrt(6 / (inputs + units))
    kernel = random.standard_normal((inputs, units))
    while (outside := np.abs(kernel) > 2).any():
        kernel[outside] = random.standard_normal(outside.sum())
    return kernel * math.sqrt(2 / inputs) / _TRUNCATED_SD


def _softmax(scores: np.ndarray) -> np.ndarray:
    # NumPy finds the maxima of a few long rows far sooner than those of many short ones.
    odds = np.exp(scores - scores.mT.copy().max(axis=-2)[..., None])
    return odds / odds.sum(axis=-1, keepdims=True)


def cross_entropy(probabilities: np.ndarray, labels: np.ndarray) -> np.ndarray:
    right = probabilities[np.arange(len(labels)), labels].astype(np.float64)
    return -np.log(np.clip(right, PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR))


def aligned_zeros(shape: Sequence[int], dtype: np.dtype) -> np.ndarray:
    """Zeros that begin on a cache line, which matrix products and vector instructions read fastest."""
    size = math.prod(shape) * np.dtype(dtype).itemsize
    memory = np.zeros(size + _CACHE_LINE_BYTES, np.uint8)
    return (
        memory[-memory.ctypes.data % _CACHE_LINE_BYTES :][:size]
        .view(dtype)
        .reshape(shape)
    )


def _dropout_masks(
    dropouts: Sequence[tuple[float, tuple[int, ...]]],
    randoms: Sequence[np.random.Generator],
    batches: int,
) -> list[np.ndarray]:
    """The values that are kept, batch by batch, by dropouts that are each given as a rate and a shape."""
    sizes = [math.prod(shape) // len(randoms) for _, shape in dropouts]
    masks = [np.empty((batches, len(randoms), size), bool) for size in sizes]
    # One draw serves four values.
    starts = list(
        itertools.accumulate((size // 4 * 4 + 4 for size in sizes), initial=0)
    )
    for index, random in enumerate(randoms):
        draws = random.bit_generator.random_raw((batches, starts[-1] // 4)).view(
            np.uint16
        )
        for (rate, _), start, size, mask in zip(
            dropouts, starts, sizes, masks, strict=False
        ):
            np.greater_equal(
                draws[:, start : start + size], int(rate * 2**16), mask[:, index]
            )
    shaped = [
        mask.reshape(batches, *shape)
        for mask, (_, shape) in zip(masks, dropouts, strict=True)
    ]
    return [mask[batch] for batch in range(batches) for mask in shaped]


def _activation_mask(
    run: Sequence[Layer],
    randoms: Sequence[np.random.Generator],
    x: np.ndarray,
    out: np.ndarray | None = None,
    drawn: deque[np.ndarray] | None = None,
) -> np.ndarray:
    """What a ReLU, a dropout or the two in a row multiply by: 0, or the factor that keeps the dropout's mean.

    A dropout takes the next of the masks that were ``drawn`` ahead, or else draws its own.
    """
    gate = np.empty_like(x) if out is None else out
    if run[-1].kind == RELU:
        gate[...] = (x > 0).view(np.uint8)
        return gate
    rate = run[-1].rate
    is_open = (
        drawn.popleft() if drawn else _dropout_masks([(rate, x.shape)], randoms, 1)[0]
    )
    if run[0].kind == RELU:
        is_open &= x > 0
    gate[...] = is_open.view(np.uint8)
    gate *= 1 / (1 - rate)
    return gate


def _ones_row(x: np.ndarray) -> np.ndarray:
    """The left factor that sums the rows of ``x``."""
    return np.ones(x.shape[-2] if x.ndim == 2 else (1, x.shape[-2]), x.dtype)


def _build_dense_ops(
    x: np.ndarray, y: np.ndarray, own: Arrays, gradient: Arrays, is_first: bool
) -> tuple[_Operations, _Operations]:
    forward = [
        partial(np.matmul, x, own["kernel"], y),
        partial(np.add, y, own["bias"], y),
    ]
    backward = [
        partial(np.matmul, x.mT, y, gradient["kernel"]),
        partial(np.matmul, _ones_row(y), y, gradient["bias"]),
    ]
    return forward, (
        backward
        if is_first
        else [*backward, partial(np.matmul, y, own["kernel"].mT, x)]
    )


def _build_batch_norm_ops(
    x: np.ndarray, own: Arrays, gradient: Arrays, products: np.ndarray
) -> tuple[_Operations, _Operations]:
    ones = _ones_row(x)
    normalised = aligned_zeros(x.shape, x.dtype)
    mean, variance, inverse_sd, spare = (
        aligned_zeros(own["gamma"].shape, x.dtype) for _ in range(4)
    )
    rows, epsilon, power, pace = (
        np.array(n, x.dtype)
        for n in (x.shape[-2], NORM_EPSILON, -0.5, 1 - NORM_MOMENTUM)
    )
    forward = [
        partial(np.matmul, ones / rows, x, mean),
        partial(np.subtract, x, mean, normalised),
        partial(np.square, normalised, x),
        partial(np.matmul, ones / rows, x, variance),
        partial(np.add, variance, epsilon, spare),
        partial(np.power, spare, power, inverse_sd),
        partial(np.multiply, normalised, inverse_sd, normalised),
        partial(np.multiply, normalised, own["gamma"], x),
        partial(np.add, x, own["beta"], x),
    ]
    for current, moving in (
        (mean, own["moving_mean"]),
        (variance, own["moving_variance"]),
    ):
        forward += [
            partial(np.subtract, current, moving, spare),
            partial(np.multiply, spare, pace, spare),
            partial(np.add, moving, spare, moving),
        ]
    backward = [
        partial(np.multiply, x, normalised, products),
        partial(np.matmul, ones, products, gradient["gamma"]),
        partial(np.matmul, ones, x, gradient["beta"]),
        partial(np.divide, gradient["gamma"], rows, spare),
        partial(np.multiply, normalised, spare, normalised),
        partial(np.divide, gradient["beta"], rows, spare),
        partial(np.add, normalised, spare, normalised),
        partial(np.subtract, x, normalised, x),
        partial(np.multiply, own["gamma"], inverse_sd, spare),
        partial(np.multiply, x, spare, x),
    ]
    return forward, backward


class TrainingPass:
    """Does what ``backpropagate`` describes, for batch after batch of features with one ``shape``.

    On small batches, making arrays and looking them up costs a good part of a step. So every layer gets its
    working arrays once, and becomes a list of NumPy calls for each direction. On the way back, an array that
    held a layer's values holds their error.
    """

    def __init__(
        self,
        layers: Sequence[Layer],
        tensors: Tensors,
        gradients: Tensors,
        shape: Sequence[int],
        randoms: Sequence[np.random.Generator],
    ):
        dtype = next(array.dtype for own in tensors for array in own.values())
        x = self._features = aligned_zeros(shape, dtype)
        self._forward: _Operations = []
        self._backward: _Operations = []
        self._randoms = randoms
        self._dropouts = []
        self._drawn = deque()
        spare = aligned_zeros(
            [
                math.prod(shape[:-1])
                * max(shape[-1], *(layer.units for layer in layers))
            ],
            dtype,
        )
        for index, (layer, own, gradient) in enumerate(
            zip(layers[:-1], tensors, gradients, strict=False)
        ):
            if layer.kind == DENSE:
                inputs = x
                x = aligned_zeros((*shape[:-1], layer.units), dtype)
                forward, backward = _build_dense_ops(
                    inputs, x, own, gradient, is_first=not index
                )
            elif layer.kind == BATCH_NORM:
                forward, backward = _build_batch_norm_ops(
                    x, own, gradient, spare[: x.size].reshape(x.shape)
                )
            elif layer.kind == RELU and layers[index + 1].kind == DROPOUT:
                continue
            else:
                first = (
                    index - 1
                    if layer.kind == DROPOUT and layers[index - 1].kind == RELU
                    else index
                )
                forward, backward = self._gate_calls(x, layers[first : index + 1])
            self._forward += forward
            self._backward[:0] = backward
        self._scores = x
        self._classes = np.eye(x.shape[-1], dtype=dtype)

    def _gate_calls(
        self, x: np.ndarray, run: Sequence[Layer]
    ) -> tuple[_Operations, _Operations]:
        if run[-1].kind == DROPOUT:
            self._dropouts.append((run[-1].rate, x.shape))
        gate = aligned_zeros(x.shape, x.dtype)
        through_gate = partial(np.multiply, x, gate, x)
        return [
            partial(_activation_mask, run, self._randoms, x, gate, self._drawn),
            through_gate,
        ], [through_gate]

    def draw_ahead(self, batches: int) -> None:
        """Draw in one go the very dropout masks that the next ``batches`` would draw one by one."""
        if self._dropouts and batches:
            self._drawn.extend(_dropout_masks(self._dropouts, self._randoms, batches))

    def __call__(self, batch: Batch) -> np.ndarray:
        self._features[...], labels, row_weights = batch
        for call in self._forward:
            call()
        probabilities = _softmax(self._scores)
        error = np.subtract(
            probabilities, self._classes.take(labels, axis=0), self._scores
        )
        error *= (row_weights / labels.shape[-1])[..., None]
        for call in self._backward:
            call()
        return probabilities


def backpropagate(
    layers: Sequence[Layer],
    tensors: Tensors,
    gradients: Tensors,
    batch: Batch,
    *randoms: np.random.Generator,
) -> np.ndarray:
    """Pass a batch of features, labels and row weights through in training mode; return its probabilities.

    The gradient of the weighted mean cross-entropy is left in ``gradients``, and the moving batch
    statistics in ``tensors`` are advanced. A stack of networks takes a stack of batches and a generator
    each. Every one gets the numbers that it would get alone, while they share the cost of NumPy's calls.
    """
    return TrainingPass(layers, tensors, gradients, batch[0].shape, randoms)(batch)
