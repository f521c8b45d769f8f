"""Forward and backward pass of the feed-forward network.

Every array has a leading *lane* axis with one entry per model replica. A batch of ten rows is far
too small to use NumPy efficiently, so each task vectorizes over the replicas of many shards.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise, repeat

import numpy as np

from loadcast.operators.scaling import L2_EPSILON

ACTIVATIONS = ("relu", "sigmoid")

# Initial (weight standard deviation, bias) for the first three layers, then for all others.
REGRESSOR_INIT = ((0.09, 0.0), (0.08, 0.0), (0.2, 1.0))
DEFAULT_LAYER_INIT = (0.1, 0.0)

Layers = list[tuple[np.ndarray, np.ndarray]]
# Takes the inputs, the labels and the dropout masks of one batch.
Backpropagation = Callable[[np.ndarray, np.ndarray, Sequence[np.ndarray]], None]

# NumPy converts Python scalars on every call, which takes longer than the arithmetic for a batch.
_ZERO, _ONE = np.array(0.0), np.array(1.0)


def truncated_normal(
    rng: np.random.Generator, shape: Sequence[int], stddev: float
) -> np.ndarray:
    """Sample a normal distribution, resampling values beyond two standard deviations from zero."""
    values = rng.standard_normal(shape)
    while (out_of_range := np.abs(values) > 2).any():
        values[out_of_range] = rng.standard_normal(out_of_range.sum())
    return values * stddev


class Network(ABC):
    """Training interface for an architecture whose parameters form one flat vector."""

    dropout: tuple[float, ...] = ()

    @property
    @abstractmethod
    def shapes(self) -> list[tuple[int, int, int]]:
        """Number of inputs, units and biases of each layer."""

    @abstractmethod
    def start(self, seed: int, typical_input: np.ndarray) -> np.ndarray:
        """Return randomly initialized parameters."""

    @abstractmethod
    def predict(self, layers: Layers, inputs: np.ndarray) -> np.ndarray:
        """Map inputs of shape (lanes, rows, features) to outputs of shape (lanes, rows, units)."""

    @abstractmethod
    def backpropagate(
        self,
        layers: Layers,
        gradients: Layers,
        inputs: np.ndarray,
        labels: np.ndarray,
        masks: Sequence[np.ndarray] = (),
    ) -> None:
        """Write the gradient of each lane's mean batch loss into `gradients`."""

    @property
    def n_parameters(self) -> int:
        return sum(fan_in * units + n_biases for fan_in, units, n_biases in self.shapes)

    def unpack(self, parameters: np.ndarray) -> Layers:
        """View an array of shape (lanes, n_parameters) as the weights and bias of each layer."""
        layers, offset = [], 0
        for fan_in, units, n_biases in self.shapes:
            end = offset + fan_in * units
            weights = parameters[:, offset:end].reshape(-1, fan_in, units)
            layers.append((weights, parameters[:, None, end : end + n_biases]))
            offset = end + n_biases
        return layers


@dataclass(frozen=True)
class FeedForward(Network):
    """Fully connected network with a single shared bias per layer.

    `dropout` lists the dropout rates, starting at the first layer. `l2` is the coefficient of the
    L2 penalty, half the sum of squared first-layer weights. A regressor minimises half the mean
    squared error; a classifier outputs logits and minimises the softmax cross-entropy.

    If `normalized_batch` is set, rows must come in complete batches of that size, and each
    first-layer unit's outputs are divided by their L2 norm over the batch, before dropout.
    """

    n_inputs: int
    units: tuple[int, ...] = (6, 3, 1)
    activation: str = "relu"
    dropout: tuple[float, ...] = (0.5, 0.5)
    l2: float = 0.0
    classifier: bool = False
    normalized_batch: int | None = None

    def __post_init__(self) -> None:
        if self.activation not in ACTIVATIONS:
            raise ValueError(
                f"activation must be one of {ACTIVATIONS}, not {self.activation!r}"
            )
        if len(self.dropout) >= len(self.units) or not all(
            0 <= p < 1 for p in self.dropout
        ):
            raise ValueError(
                "dropout takes at most one share in [0, 1) per hidden layer"
            )

    @property
    def shapes(self) -> list[tuple[int, int, int]]:
        return [
            (fan_in, units, 1)
            for fan_in, units in pairwise((self.n_inputs, *self.units))
        ]

    def start(self, seed: int, typical_input: np.ndarray) -> np.ndarray:
        """Return randomly initialized parameters, avoiding dead units.

        A ReLU that is inactive for the typical input gets almost no gradient, and one with a
        negative weight to a single output unit dies within the first updates. A network this narrow
        needs every unit, so such weights are negated, which gives an equally likely sample.

        Classifiers are wider and deeper. They use He initialization (He et al., 2015) to keep the
        activation scale constant across layers; otherwise one bias could soon deactivate a layer.
        """
        rng = np.random.default_rng(seed)
        if self.classifier:
            layer_inits = [((2 / fan_in) ** 0.5, 0.0) for fan_in, _, _ in self.shapes]
        else:
            layer_inits = chain(REGRESSOR_INIT, repeat(DEFAULT_LAYER_INIT))
        activations = np.asarray(typical_input, dtype=float)
        parts = []
        for (fan_in, units, _), (stddev, bias) in zip(self.shapes, layer_inits):
            weights = truncated_normal(rng, (fan_in, units), stddev)
            if self.activation == "relu" and not self.classifier:
                dead_mask = (
                    weights < 0 if units == 1 else activations @ weights + bias < 0
                )
                weights = np.where(dead_mask, -weights, weights)
                activations = activations @ weights + bias
            parts += [weights.ravel(), [bias]]
        return np.concatenate(parts)

    def penalty(self, parameters: np.ndarray) -> float:
        """Return the L2 penalty for one parameter vector."""
        first_layer = parameters[: self.n_inputs * self.units[0]]
        return self.l2 * float(first_layer @ first_layer) / 2

    def predict(self, layers: Layers, inputs: np.ndarray) -> np.ndarray:
        for depth in range(len(layers)):
            inputs = self._layer_output(layers, depth, inputs)
            if self.normalized_batch and not depth:
                batches = inputs.reshape(
                    len(inputs), -1, self.normalized_batch, self.units[0]
                )
                inputs = (batches / _batch_norms(batches)).reshape(inputs.shape)
        return inputs

    def backpropagate(
        self,
        layers: Layers,
        gradients: Layers,
        inputs: np.ndarray,
        labels: np.ndarray,
        masks: Sequence[np.ndarray] = (),
    ) -> None:
        self.backpropagation(layers, gradients, inputs.shape[1])(inputs, labels, masks)

    def backpropagation(
        self, layers: Layers, gradients: Layers, n_rows: int
    ) -> Backpropagation:
        """Build a `backpropagate` function that reuses its buffers across batches of `n_rows` rows.

        `derivatives` holds the derivative of each output with respect to its pre-activation. For a
        normalized layer it covers only dropout.
        """
        outputs, derivatives, deltas = (
            [np.ones((len(layers[0][0]), n_rows, units)) for units in self.units]
            for _ in range(3)
        )
        forward = list(enumerate(zip(layers, outputs, derivatives)))
        backward = list(enumerate(zip(gradients, derivatives, deltas)))[::-1]
        outputs_t = [x.mT for x in outputs]
        weights_t = [w.mT for w, _ in layers]
        n_activated_layers = len(layers) - self.classifier
        batch_size = np.array(float(n_rows))
        normalized_depth = 0 if self.normalized_batch else None

        def backprop(
            inputs: np.ndarray, labels: np.ndarray, masks: Sequence[np.ndarray]
        ) -> None:
            activations = inputs
            for depth, ((weights, bias), output, derivative) in forward:
                activations = np.matmul(activations, weights, output)
                output += bias
                if depth < n_activated_layers:
                    self._slope(self._activate(output), derivative)
                if depth == normalized_depth:
                    unnormalized = output.copy()
                    output /= _batch_norms(output)
                    derivative.fill(1.0)
                if depth < len(masks):
                    output *= masks[depth]
                    derivative *= masks[depth]
            np.divide(self._output_error(activations, labels), batch_size, deltas[-1])
            for depth, (
                (weight_gradient, bias_gradient),
                derivative,
                delta,
            ) in backward:
                delta *= derivative
                if depth == normalized_depth:
                    delta = self._through_normalization(delta, unnormalized)
                np.matmul(
                    outputs_t[depth - 1] if depth else inputs.mT, delta, weight_gradient
                )
                np.add.reduce(delta, axis=(1, 2), keepdims=True, out=bias_gradient)
                if depth:
                    np.matmul(delta, weights_t[depth], deltas[depth - 1])
                elif self.l2:
                    weight_gradient += self.l2 * layers[0][0]

        return backprop

    def _activate(self, z: np.ndarray) -> np.ndarray:
        """Apply the activation function in place to the pre-activations `z`."""
        if self.activation == "relu":
            return np.maximum(z, _ZERO, out=z)
        return np.divide(_ONE, _ONE + np.exp(-z), z)

    def _slope(self, output: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
        if self.activation == "relu":
            return np.sign(output, out)
        return np.multiply(output, _ONE - output, out)

    def _through_normalization(
        self, delta: np.ndarray, output: np.ndarray
    ) -> np.ndarray:
        """Backpropagate the error from a layer's normalized outputs to its pre-activations."""
        norms = _batch_norms(output)
        proj = (
            (delta * output).sum(axis=1, keepdims=True)
            / norms**2
            * (norms > L2_EPSILON**0.5)
        )
        return (delta - output * proj) / norms * self._slope(output)

    def _layer_output(
        self, layers: Layers, depth: int, inputs: np.ndarray
    ) -> np.ndarray:
        weights, bias = layers[depth]
        z = inputs @ weights
        z += bias
        return z if self.classifier and depth == len(layers) - 1 else self._activate(z)

    def _output_error(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        if not self.classifier:
            return outputs - labels
        exps = np.exp(outputs - outputs.max(axis=2, keepdims=True))
        return exps / exps.sum(axis=2, keepdims=True) - (
            labels == np.arange(self.units[-1])
        )


def _batch_norms(outputs: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum((outputs * outputs).sum(axis=-2, keepdims=True), L2_EPSILON)
    )
