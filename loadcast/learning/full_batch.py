"""Full-batch training: every update uses the exact gradient over all examples."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadcast.learning.descent import Optimizer, init_state, split_state
from loadcast.learning.fitting import NoExamplesError
from loadcast.learning.model import Model
from loadcast.learning.network import Network
from loadcast.learning.shards import (
    Sharding,
    Shards,
    build_shards,
    sum_over_train_shards,
)

# The gradient takes one matrix product per shard and does not depend on how rows are sharded.
SHARDING = Sharding(shard_rows=8000, max_shard_rows=8000)


@dataclass(frozen=True)
class StepLoss:
    """Data loss over `n_rows` rows and regularization penalty after `number` updates."""

    number: int
    n_rows: int
    data_loss: float
    penalty: float


def train_full_batch(
    examples: DataFrame, label: str, model: Model, optimizer: Optimizer, num_steps: int
) -> tuple[Model, list[StepLoss]]:
    """Continue training a model on the `label` expression, running one Spark job per step.

    `examples` must be materialized and have a unique `line_id`; row order does not matter. Returns
    the updated model and the loss history: the initial loss, then the loss after each step.
    """
    if not (num_rows := examples.count()):
        raise NoExamplesError(
            f"there are no examples to continue training {model.name} on"
        )
    state = split_state(init_state(model.parameters))
    parameters, loss_history = state[0], []
    expressions = [*model.scaling.expressions(), label]
    split_cols = (
        "'train' AS split",
        "line_id AS position",
        f"{num_rows}L AS split_rows",
    )
    train_df = examples.selectExpr("*", *split_cols)
    with build_shards(
        train_df, expressions, num_rows, SHARDING, together="line_id"
    ).cached() as shards:
        for step in range(num_steps + 1):
            loss, gradient = _loss_and_gradient(shards, model.network, parameters)
            loss_history.append(
                StepLoss(step, num_rows, loss, model.network.penalty(parameters))
            )
            if step < num_steps:
                optimizer.update(state, gradient)
    return replace(model, parameters=parameters), loss_history


def _loss_and_gradient(
    shards: Shards, network: Network, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    def evaluate_shards(
        matrices: list[np.ndarray], shard_rows: pa.RecordBatch
    ) -> Iterator[np.ndarray]:
        gradient = np.empty((1, len(parameters)))
        layers = network.unpack(parameters[None])
        gradients = network.unpack(gradient)
        for matrix, shard_weight in zip(matrices, shard_rows["share"].to_pylist()):
            inputs = matrix[None, :, :-1]
            labels = matrix[None, :, -1:]
            with np.errstate(over="ignore"):
                loss = np.square(network.predict(layers, inputs) - labels).mean() / 2
                network.backpropagate(layers, gradients, inputs, labels)
            yield shard_weight * np.append(loss, gradient)

    total = sum_over_train_shards(shards, evaluate_shards)
    return float(total[0]), total[1:]
