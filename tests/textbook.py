"""Single-machine NumPy reference implementation used to verify the distributed trainers."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq


class ReferenceNetwork:
    """Feedforward network with per-layer weights and scalar bias, plus Adam moment estimates."""

    def __init__(self, layers, sigmoid: bool = False, l2: float = 0.0) -> None:
        self.values = [
            np.array(param, dtype=float) for layer in layers for param in layer
        ]
        self.sigmoid = sigmoid
        self.l2 = l2
        self.updates = 0
        self.first = [np.zeros_like(param) for param in self.values]
        self.second = [np.zeros_like(param) for param in self.values]

    def activations(self, inputs: np.ndarray) -> list[np.ndarray]:
        outputs = [inputs]
        for weights, bias in zip(self.values[::2], self.values[1::2]):
            z = outputs[-1] @ weights + bias
            outputs.append(1 / (1 + np.exp(-z)) if self.sigmoid else np.maximum(z, 0))
        return outputs

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return self.activations(inputs)[-1][:, 0]

    def loss(self, inputs: np.ndarray, labels: np.ndarray) -> float:
        return np.mean((self.predict(inputs) - labels) ** 2) / 2

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        outputs = self.activations(inputs)
        delta = (outputs[-1] - labels[:, None]) / len(labels)
        grads = []
        for layer_idx in reversed(range(len(outputs) - 1)):
            output = outputs[layer_idx + 1]
            delta = delta * (output * (1 - output) if self.sigmoid else output > 0)
            grads = [outputs[layer_idx].T @ delta, delta.sum(), *grads]
            delta = delta @ self.values[2 * layer_idx].T
        grads[0] = grads[0] + self.l2 * self.values[0]
        return grads

    def adam_step(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        self.updates += 1
        for i, grad in enumerate(self.gradients(inputs, labels)):
            self.first[i] = 0.9 * self.first[i] + 0.1 * grad
            self.second[i] = 0.999 * self.second[i] + 0.001 * grad**2
            m_hat = self.first[i] / (1 - 0.9**self.updates)
            v_hat = self.second[i] / (1 - 0.999**self.updates)
            self.values[i] = self.values[i] - 0.003 * m_hat / (np.sqrt(v_hat) + 1e-8)

    def descent_step(self, inputs: np.ndarray, labels: np.ndarray, rate: float) -> None:
        grads = self.gradients(inputs, labels)
        self.values = [param - rate * grad for param, grad in zip(self.values, grads)]

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self.values])


def load_saved_network(
    data_dir: str, name: str, **options
) -> tuple[ReferenceNetwork, np.ndarray]:
    """Load a saved model from the test data and return its network and feature scaling divisors."""
    models = pq.read_table(f"{data_dir}/saved_models.parquet").to_pylist()
    [model] = [row for row in models if row["model_name"] == name]
    layers = [(layer["weights"], layer["bias"]) for layer in model["layers"]]
    return ReferenceNetwork(layers, **options), np.array(model["divisors"])
