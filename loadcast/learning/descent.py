"""Mini-batch gradient descent over the shards assigned to a single task.

A *state* is a flat vector of the parameters, both Adam moments and the step count. The flat layout
lets states be averaged, serialized and stored without knowing the architecture.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from loadcast.learning.network import FeedForward

OPTIMIZERS = ("adam", "gradient_descent")

# Adam's moment decay rates and the epsilon added after the square root (Kingma and Ba, 2015).
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8

# Flush smaller values to zero: moments of inactive weights decay into very slow subnormal floats.
UNDERFLOW_THRESHOLD = 1e-150

# Maximum batches stacked per replica at a time, to avoid copying an entire shard.
SPAN_BATCHES = 128


def init_state(parameters: np.ndarray) -> np.ndarray:
    """Create the initial state, with the moments and step count set to zero."""
    return np.concatenate([parameters, np.zeros(2 * len(parameters) + 1)])


def split_state(state: np.ndarray) -> list[np.ndarray]:
    """Split one or more states into parameters, first moments, second moments and step count."""
    num_params = state.shape[-1] // 3
    return np.split(state, [num_params, 2 * num_params, 3 * num_params], axis=-1)


@dataclass(frozen=True)
class Optimizer:
    """Bias-corrected Adam, or plain gradient descent."""

    method: str = "adam"
    rate: float = 0.003

    def __post_init__(self) -> None:
        if self.method not in OPTIMIZERS:
            raise ValueError(
                f"optimizer must be one of {OPTIMIZERS}, not {self.method!r}"
            )

    def update(self, state_parts: Sequence[np.ndarray], gradient: np.ndarray) -> None:
        """Apply one optimizer step in place to the arrays returned by `split_state`."""
        next(self.updates(state_parts, gradient, 1))

    def updates(
        self, state_parts: Sequence[np.ndarray], gradient: np.ndarray, num_steps: int
    ) -> Iterator[None]:
        """Apply `num_steps` in-place updates, yielding after each.

        Each step reads the current contents of `gradient`. The caller must consume every step,
        because the step count is advanced up front.
        """
        parameters, first_moment, second_moment, step = state_parts
        steps = np.cumsum(
            np.concatenate([step[None], np.ones((num_steps, *step.shape))]), axis=0
        )[1:]
        step[...] = steps[-1]
        delta = np.empty_like(gradient)
        denom = np.empty_like(gradient)
        if self.method == "gradient_descent":
            for _ in range(num_steps):
                parameters -= np.multiply(gradient, self.rate, delta)
                yield
            return
        one_minus_beta1, one_minus_beta2, epsilon = map(
            np.array, (1 - BETA_1, 1 - BETA_2, EPSILON)
        )
        for rate, bias_correction in zip(
            self.rate / (1.0 - BETA_1**steps), 1.0 - BETA_2**steps
        ):
            np.subtract(gradient, first_moment, delta)
            delta *= one_minus_beta1
            first_moment += delta
            np.multiply(gradient, gradient, delta)
            delta -= second_moment
            delta *= one_minus_beta2
            second_moment += delta
            np.sqrt(np.divide(second_moment, bias_correction, denom), denom)
            denom += epsilon
            np.multiply(first_moment, rate, delta)
            delta /= denom
            parameters -= delta
            yield


class ShardTrainer:
    """Trains one network replica per shard, vectorized across replicas.

    A shard is a matrix whose last column is the label. Shards may differ in length, and a partial
    last batch is dropped unless `short_last_batch` is set. Each replica's result is independent
    of the others.
    """

    def __init__(
        self,
        shards: Sequence[np.ndarray],
        batch_size: int,
        short_last_batch: bool = False,
    ) -> None:
        self._batch_size = batch_size
        self._counts = np.array([len(shard) // batch_size for shard in shards])
        # Split at the end of each shard so the set of active replicas is constant within a span.
        bounds = np.unique(
            [0, *self._counts, *range(0, max(self._counts, default=0), SPAN_BATCHES)]
        )
        self._spans = [
            (np.flatnonzero(self._counts >= b), a, b) for a, b in pairwise(bounds)
        ]
        self._inputs = [self._batched(shard[:, :-1]) for shard in shards]
        self._labels = [self._batched(shard[:, -1:]) for shard in shards]
        self._short_batches = {
            replica: ShardTrainer([shard[-remainder:]], remainder)
            for replica, shard in enumerate(shards)
            if short_last_batch and (remainder := len(shard) % batch_size)
        }

    def run_epoch(
        self,
        network: FeedForward,
        optimizer: Optimizer,
        states: np.ndarray,
        dropout_seeds: Sequence[Sequence[int]] = (),
    ) -> None:
        """Update each replica's row of `states` in place, once per batch of its shard."""
        dropout_masks = list(self._kept_units(network, dropout_seeds))
        for span in self._spans:
            replicas, start, end = span
            # Inverted dropout: zero the dropped units and scale up the rest to compensate.
            masks = [
                _stack_batches(keep_masks, *span) * scale
                for keep_masks, scale in dropout_masks
            ]
            batches = zip(
                _stack_batches(self._inputs, *span),
                _stack_batches(self._labels, *span),
                *masks,
            )
            state_parts = [part.copy() for part in split_state(states[replicas])]
            gradient = np.empty_like(state_parts[0])
            layers = network.unpack(state_parts[0])
            gradients = network.unpack(gradient)
            backpropagate = network.backpropagation(layers, gradients, self._batch_size)
            updates = optimizer.updates(state_parts, gradient, end - start)
            with np.errstate(over="ignore", invalid="ignore"):
                for inputs, labels, *batch_masks in batches:
                    backpropagate(inputs, labels, batch_masks)
                    next(updates)
            states[replicas] = np.hstack(state_parts)
        for replica, remainder_trainer in self._short_batches.items():
            seeds = [(*seed, 1) for seed in dropout_seeds[replica : replica + 1]]
            remainder_trainer.run_epoch(
                network, optimizer, states[replica : replica + 1], seeds
            )
        states[np.abs(states) < UNDERFLOW_THRESHOLD] = 0.0

    def _kept_units(
        self, network: FeedForward, seeds: Sequence[Sequence[int]]
    ) -> Iterator[tuple[list[np.ndarray], float]]:
        """Yield the per-replica keep masks and the scale factor for each dropout layer."""
        generators = [np.random.default_rng(seed) for seed in seeds]
        for dropout_rate, (_, units, _) in zip(network.dropout, network.shapes):
            keep_masks = [
                rng.random((num_batches, self._batch_size, units), np.float32)
                >= dropout_rate
                for rng, num_batches in zip(generators, self._counts, strict=True)
            ]
            yield keep_masks, 1.0 / (1.0 - dropout_rate)

    def _batched(self, matrix: np.ndarray) -> np.ndarray:
        """Return a view of the matrix's complete batches with shape (batches, rows, columns)."""
        num_batches = len(matrix) // self._batch_size
        batch_size = self._batch_size
        return matrix[: num_batches * batch_size].reshape(
            num_batches, batch_size, matrix.shape[1]
        )


def _stack_batches(
    batched: Sequence[np.ndarray], replicas: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Stack the replicas' batches `start:end` into shape (batches, replicas, rows, columns)."""
    return np.stack([batched[replica][start:end] for replica in replicas], axis=1)
