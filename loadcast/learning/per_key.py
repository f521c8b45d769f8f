"""Train an independent model per key, regardless of key cardinality or skew.

No task has to hold all the data for a key. A large key is split into many shards whose replicas are
averaged as for a single model, and small keys share a task. The models are stored in a table and
are never collected into one process.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from loadcast.functions.values import array_of, text_literal
from loadcast.learning.averaging import Schedule, train_copies
from loadcast.learning.descent import init_state
from loadcast.learning.history import loss_history_per_key
from loadcast.learning.model import forward_pass
from loadcast.learning.network import FeedForward
from loadcast.learning.shards import Shards, tree_sum, build_shards, map_shards, vectors
from loadcast.operators.grouping import aggregate, union_all
from loadcast.operators.ordering import join_per_group
from loadcast.operators.scaling import divisor, repeatable
from loadcast.storage.paths import SharedPath
from loadcast.storage.workspace import materialize, write_table


@dataclass(frozen=True)
class KeyedModels:
    """Per-key models. `table` has one row per trained key, with its `divisors` and `parameters`."""

    table: DataFrame
    key: str
    features: tuple[str, ...]
    network: FeedForward
    history: DataFrame | None

    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Score already split examples with their key's model; null if the key has no model."""
        joined_df = join_per_group(
            df, self.table, self.key, "position", "0", "largest_split"
        )
        inputs = [
            f"{name} / divisors[{index}]" for index, name in enumerate(self.features)
        ]
        scored_df = forward_pass(
            joined_df, inputs, self.network, self._parameters, output_col
        )
        return scored_df.selectExpr(*df.columns, output_col)

    def as_model_table(self, target: str) -> DataFrame:
        """Return the models in the schema that `load_models` reads, each named after its key."""
        layers = array_of(
            f"struct({array_of(map(array_of, weights[0]))} AS weights, {bias.item()} AS bias)"
            for weights, bias in self.network.unpack(
                np.array([self._parameters], dtype=object)
            )
        )
        return self.table.selectExpr(
            f"string({self.key}) AS model_name",
            f"{text_literal(target)} AS target",
            f"{array_of(map(text_literal, self.features))} AS inputs",
            "divisors",
            f"{layers} AS layers",
            f"{text_literal(self.network.activation)} AS activation",
        )

    @property
    def _parameters(self) -> list[str]:
        return [
            f"get(parameters, {index})" for index in range(self.network.n_parameters)
        ]


def fit_per_key(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    network: FeedForward | None = None,
    schedule: Schedule = Schedule(),
    history_path: SharedPath | None = None,
) -> KeyedModels:
    """Fit a model per key on examples split within each key; skip keys with no full train batch."""
    network = network or FeedForward(len(features))
    stats_df = _summarize_keys(df, key, features, schedule.sharding.batch_size)
    n_rows, max_rows = stats_df.selectExpr("sum(train_rows)", "max(train_rows)").first()
    input_df = df if history_path else df.filter("split = 'train'")
    raw = build_shards(
        input_df, [*features, "label"], n_rows or 0, schedule.sharding, [key], max_rows
    )

    states_df = _init_random_states(stats_df, key, network, schedule.seed)
    trajectory_dfs, history_df = [], None
    with raw.cached(stats_df) as shards:
        for epochs in schedule.on(shards).stretches():
            states_df = materialize(
                _train_epochs(shards, states_df, network, schedule, epochs)
            )
            trajectory_dfs.append(states_df.drop("state"))
        if history_path:
            losses_df = loss_history_per_key(shards, network, union_all(trajectory_dfs))
            history_df = write_table(losses_df, history_path)

    params_df = states_df.selectExpr(
        key, f"slice(state, 1, {network.n_parameters}) AS parameters"
    )
    models_df = materialize(
        stats_df.select(key, "largest_split", "divisors").join(params_df, key)
    )
    return KeyedModels(models_df, key, tuple(features), network, history_df)


def _summarize_keys(
    df: DataFrame, key: str, features: Sequence[str], min_rows: int
) -> DataFrame:
    train_exprs = [
        f"if(split = 'train', double({feature}), NULL)" for feature in features
    ]
    stats_df = aggregate(
        df,
        [key],
        "count_if(split = 'train') AS train_rows",
        "max(split_rows) AS largest_split",
        f"{array_of(f'avg({expr})' for expr in train_exprs)} AS means",
        f"{array_of(repeatable(divisor(expr)) for expr in train_exprs)} AS divisors",
    )
    return materialize(stats_df.filter(f"train_rows >= {min_rows}"))


def _init_random_states(
    stats_df: DataFrame, key: str, network: FeedForward, seed: int
) -> DataFrame:
    @arrow_udf("array<double>")
    def init_states(typical_inputs: pa.Array) -> pa.Array:
        states = [
            init_state(network.start(seed, means)) for means in vectors(typical_inputs)
        ]
        return pa.array(states, pa.list_(pa.float64()))

    scaled_means = F.expr("zip_with(means, divisors, (mean, by) -> mean / by)")
    return stats_df.select(
        key, "largest_split", init_states(scaled_means).alias("state")
    )


def _train_epochs(
    shards: Shards,
    states_df: DataFrame,
    network: FeedForward,
    schedule: Schedule,
    epochs: range,
) -> DataFrame:
    """Train for `epochs` and return each key's averaged `state` and trajectory (`trail`)."""

    def train_shards(
        matrices: list[np.ndarray], shard_rows: pa.RecordBatch
    ) -> np.ndarray:
        initial_states = np.array(vectors(shard_rows["state"]))
        return train_copies(
            matrices, shard_rows, initial_states, network, schedule, epochs
        )

    model_cols = [*shards.keys, "largest_split"]
    train_df = shards.join(states_df.selectExpr(*model_cols, "state")).filter(
        "split = 'train'"
    )
    replicas_df = map_shards(
        train_df, shards.width, [*model_cols, "shard"], train_shards
    )
    state_size = len(init_state(np.zeros(network.n_parameters)))
    return tree_sum(replicas_df, model_cols, shards.per_model).selectExpr(
        *model_cols,
        f"slice(vector, 1, {state_size}) AS state",
        f"{epochs.start} AS first_epoch",
        f"slice(vector, {state_size + 1}, size(vector)) AS trail",
    )
