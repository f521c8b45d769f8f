"""A bidirectional LSTM that outputs one logit per sequence element.

Sequences are ragged, `inputs[offsets[i]:offsets[i + 1]]`, and are never padded or truncated. Each
timestep processes all sequences that are still active, in both directions at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_DIRECTION_INDEX = np.array([[0], [1]])


class BlockLabeller(NamedTuple):
    """LSTM weights. Axis 0 is the direction; gate order is input, forget, output, candidate."""

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_features: int, units: int, rng: np.random.Generator
    ) -> BlockLabeller:
        """Initialize a model with zero input weights, so unseen features have no effect."""
        weights = (
            np.zeros((2, n_features, 4 * units)),
            rng.normal(0, 0.3 / np.sqrt(units), (2, units, 4 * units)),
            np.zeros((2, 1, 4 * units)),
            rng.normal(0, 0.5, (2, units)),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def logits(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one logit per row, conditioned on the row's entire sequence."""
        return self._read_out(self._states(inputs, offsets))

    def losses_and_gradient(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, BlockLabeller]:
        """Return per-row cross-entropy and the gradient of its mean, backpropagated through time."""
        tape = []
        states = self._states(inputs, offsets, tape)
        logits = self._read_out(states)
        d_logits = (_sigmoid(logits) - labels) / len(labels)
        d_states = d_logits[None, :, None] * self.readout[:, None, :]
        d_gates = np.zeros((2, len(inputs), self.gate_bias.shape[-1]), states.dtype)
        d_from_state = np.zeros_like(self.from_state)
        d_state = self._zeros(offsets)
        d_cell = self._zeros(offsets)
        for indices, prev_state, prev_cell, gates, candidate, cell_tanh in reversed(
            tape
        ):
            n_active = indices.shape[1]
            input_gate, forget_gate, output_gate = _split_gates(gates)
            d_output = d_state[:, :n_active] + d_states[_DIRECTION_INDEX, indices]
            d_total = d_cell[:, :n_active] + d_output * output_gate * (1 - cell_tanh**2)
            d_gate_outputs = np.concatenate(
                [d_total * candidate, d_total * prev_cell, d_output * cell_tanh], 2
            )
            d_preacts = np.concatenate(
                [
                    d_gate_outputs * gates * (1 - gates),
                    d_total * input_gate * (1 - candidate**2),
                ],
                2,
            )
            d_gates[_DIRECTION_INDEX, indices] = d_preacts
            d_from_state += prev_state.mT @ d_preacts
            d_state[:, :n_active], d_cell[:, :n_active] = (
                d_preacts @ self.from_state.mT,
                d_total * forget_gate,
            )
        gradient = BlockLabeller(
            inputs.T @ d_gates,
            d_from_state,
            d_gates.sum(axis=1, keepdims=True),
            d_logits @ states,
            d_logits.sum(keepdims=True),
        )
        return np.logaddexp(0, logits) - labels * logits, gradient

    def _states(
        self, inputs: np.ndarray, offsets: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        units = self.readout.shape[1]
        input_projection = inputs @ self.from_input + self.gate_bias
        states = np.zeros((2, len(inputs), units), input_projection.dtype)
        state = cell = self._zeros(offsets)
        for indices in _iter_timestep_indices(offsets):
            prev_state = state[:, : indices.shape[1]]
            prev_cell = cell[:, : indices.shape[1]]
            preacts = (
                input_projection[_DIRECTION_INDEX, indices]
                + prev_state @ self.from_state
            )
            gates = _sigmoid(preacts[..., :-units])
            candidate = np.tanh(preacts[..., -units:])
            input_gate, forget_gate, output_gate = _split_gates(gates)
            cell = forget_gate * prev_cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            states[_DIRECTION_INDEX, indices] = state = output_gate * cell_tanh
            if tape is not None:
                tape.append(
                    (indices, prev_state, prev_cell, gates, candidate, cell_tanh)
                )
        return states

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        return np.einsum("dru,du->r", states, self.readout) + self.bias

    def _zeros(self, offsets: np.ndarray) -> np.ndarray:
        return np.zeros(
            (2, len(offsets) - 1, self.readout.shape[1]), self.readout.dtype
        )


def _iter_timestep_indices(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices for both directions at each timestep, longest sequence first."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    endpoints = np.stack([offsets[:-1][order], offsets[1:][order] - 1])
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    for step, n_active in enumerate(active_counts.tolist()):
        yield endpoints[:, :n_active] + step * (1 - 2 * _DIRECTION_INDEX)


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    units = gates.shape[-1] // 3
    return gates[..., :units], gates[..., units:-units], gates[..., -units:]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
