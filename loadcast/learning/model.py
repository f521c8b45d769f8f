"""Inference with Spark SQL expressions and persistence for trained networks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from loadcast.functions.hints import isolate_codegen
from loadcast.functions.values import array_of, double_literal, text_literal
from loadcast.learning.network import FeedForward
from loadcast.operators.grouping import union_all
from loadcast.operators.scaling import (
    ScalingParams,
    offset_literal,
    batch_l2_normalize_expr,
)
from loadcast.schemas import PREDICTED
from loadcast.sources.exports import read_export, require_columns
from loadcast.storage.paths import SharedPath
from loadcast.storage.workspace import create_small_dataframe, write_table

# `weights[i][j]` connects input i to unit j. Older tables lack `_OPTIONAL_COLUMNS`.
MODEL_SCHEMA = """model_name string, target string, inputs array<string>, divisors array<double>,
    layers array<struct<weights: array<array<double>>, bias: double>>,
    offsets array<double>, activation string, exact_offsets array<string>, normalized_batch int"""
_OPTIONAL_COLUMNS = ("offsets", "activation", "exact_offsets", "normalized_batch")

# Loaded models are embedded in the query plan, so limit how many can be loaded.
MAX_LOADED_MODELS = 1000

_ACTIVATIONS = {"relu": "greatest(0D, {})", "sigmoid": "1 / (1 + exp(-({})))"}


class ModelNotFoundError(LookupError):
    """Raised when a model table has no model with the requested name."""


@dataclass(frozen=True, eq=False)
class Model:
    """A feed-forward network with its parameters and input scaling."""

    name: str
    target: str
    scaling: ScalingParams
    network: FeedForward
    parameters: np.ndarray

    @classmethod
    def from_row(cls, row: Row) -> Model:
        """Build a model from a model table row. A multi-unit output layer produces logits."""
        # These names are interpolated into queries, so validate them to prevent SQL injection.
        if not all(name.isidentifier() for name in (*row.inputs, row.target)):
            raise ValueError(
                f"the inputs and target of {row.model_name} are not all column names"
            )
        units = tuple(len(layer.weights[0]) for layer in row.layers)
        network = FeedForward(
            len(row.inputs),
            units,
            row.activation or "relu",
            dropout=(),
            classifier=units[-1] > 1,
            normalized_batch=row.normalized_batch,
        )
        parameters = np.concatenate(
            [np.append(layer.weights, layer.bias) for layer in row.layers]
        )
        offsets = row.offsets or [0.0] * len(row.inputs)
        if row.exact_offsets:
            offsets = [
                Decimal(text) if text else x
                for text, x in zip(row.exact_offsets, offsets)
            ]
        scaling = ScalingParams(tuple(row.inputs), tuple(row.divisors), tuple(offsets))
        return cls(row.model_name, row.target, scaling, network, parameters)

    @property
    def layers(self) -> list[tuple[list[list[float]], float]]:
        """The weights and the bias of each layer."""
        unpacked = self.network.unpack(self.parameters[None])
        return [(weights[0].tolist(), bias.item()) for weights, bias in unpacked]

    def transform(
        self, df: DataFrame, output_col: str = "prediction", depth: int | None = None
    ) -> DataFrame:
        """Add the output of the model, or of its first `depth` layers, as `output_col`.

        If the network normalizes over batches, `df` must have a `batch_id` column.
        """
        require_columns(
            df.columns, self.scaling.inputs, f"the input of model {self.name}"
        )
        parameters = [double_literal(value) for value in self.parameters]
        inputs = self.scaling.expressions()
        return forward_pass(df, inputs, self.network, parameters, output_col, depth)


def get_input_columns(models: Iterable[Model]) -> set[str]:
    """Return the union of the models' input columns."""
    return {name for model in models for name in model.scaling.inputs}


def predict_targets(df: DataFrame, models: Iterable[Model]) -> DataFrame:
    """Add each model's output as `predicted_cpu_pct` or `predicted_mem_mb`, based on its target."""
    for model in models:
        df = model.transform(df, PREDICTED[model.target])
    return df


def predict_per_model(df: DataFrame, models: Iterable[Model]) -> DataFrame:
    """Return `model_name`, `target`, `label` and `prediction` for each input row and model.

    Models with the same architecture and inputs share one forward pass that looks up parameters by
    model index, so query plan depth does not grow with the number of models.
    """
    models_by_shape = defaultdict(list)
    for model in models:
        models_by_shape[model.network, model.scaling.inputs].append(model)
    return union_all(
        _predict_same_shape_models(df, group) for group in models_by_shape.values()
    )


def _predict_same_shape_models(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    def select_by_model(values: Iterable[str]) -> str:
        return f"get({array_of(values)}, _model)"

    def select_vector_by_model(vectors: Iterable[Sequence[float]]) -> list[str]:
        return [
            select_by_model(map(double_literal, values)) for values in zip(*vectors)
        ]

    network = models[0].network
    input_cols = models[0].scaling.inputs
    require_columns(df.columns, input_cols, f"the input of model {models[0].name}")
    labels = array_of(f"double({model.target})" for model in models)
    exploded_df = df.selectExpr(*input_cols, f"posexplode({labels}) AS (_model, label)")
    offsets_by_input = zip(*(model.scaling.offsets for model in models))
    offsets = [
        select_by_model(map(offset_literal, values)) for values in offsets_by_input
    ]
    divisors = select_vector_by_model(model.scaling.divisors for model in models)
    inputs = [
        f"double({x} - {offset}) / {divisor}"
        for x, offset, divisor in zip(input_cols, offsets, divisors)
    ]
    parameters = select_vector_by_model(model.parameters for model in models)
    return forward_pass(
        exploded_df, inputs, network, parameters, "prediction"
    ).selectExpr(
        f"{select_by_model(text_literal(model.name) for model in models)} AS model_name",
        f"{select_by_model(text_literal(model.target) for model in models)} AS target",
        "label",
        "prediction",
    )


def forward_pass(
    df: DataFrame,
    inputs: Sequence[str],
    network: FeedForward,
    parameters: Sequence[str],
    output_col: str,
    depth: int | None = None,
) -> DataFrame:
    """Add the network's output as `output_col`: a scalar, or an array for a multi-unit layer.

    Inputs and parameters are SQL expressions, and any null input produces a null output. Each layer
    is one projection, so every unit is computed once per row, entirely within the JVM.
    """
    layers = network.unpack(np.array([parameters], dtype=object))
    values, passthrough = inputs, ["*"]
    for layer_num, (weights, bias) in enumerate(layers[:depth], start=1):
        input_cols = [f"_signal_{layer_num}_{index}" for index in range(len(values))]
        df = df.selectExpr(
            *passthrough, *(f"{x} AS {name}" for x, name in zip(values, input_cols))
        )
        passthrough = [f"* EXCEPT ({', '.join(input_cols)})"]
        if layer_num == 1:
            passthrough.append(
                " OR ".join(f"{col} IS NULL" for col in input_cols) + " AS _unknown"
            )
        products = [
            [f"{x} * {w}" for x, w in zip(input_cols, unit)] for unit in weights[0].T
        ]
        products[0][0] = isolate_codegen(products[0][0])
        values = [" + ".join([*terms, bias.item()]) for terms in products]
        if layer_num < len(layers) or not network.classifier:
            values = [
                _ACTIVATIONS[network.activation].format(total) for total in values
            ]
        if layer_num == 1 and network.normalized_batch:
            df = df.selectExpr(*passthrough, f"{array_of(values)} AS _plain")
            values = [
                batch_l2_normalize_expr(f"_plain[{unit}]")
                for unit in range(len(values))
            ]
            passthrough = ["* EXCEPT (_plain)"]
    result = values[0] if len(values) == 1 else array_of(values)
    return df.selectExpr(*passthrough, f"{result} AS _result").selectExpr(
        "* EXCEPT (_unknown, _result)", f"if(_unknown, NULL, _result) AS {output_col}"
    )


def save_models(models: Iterable[Model], path: SharedPath) -> list[Model]:
    """Write models to a new model table, then reload and return them."""
    rows = [
        (
            model.name,
            model.target,
            model.scaling.inputs,
            model.scaling.divisors,
            model.layers,
            list(map(float, model.scaling.offsets)),
            model.network.activation,
            [str(x) if isinstance(x, Decimal) else None for x in model.scaling.offsets],
            model.network.normalized_batch,
        )
        for model in models
    ]
    write_table(create_small_dataframe(path.spark, rows, MODEL_SCHEMA), path)
    return load_models(path.spark, str(path), [name for name, *_ in rows])


def load_models(spark: SparkSession, path: str, names: Sequence[str]) -> list[Model]:
    """Load models by name from a model table, in the order of `names`."""
    by_name = {
        model.name: model for model in find_models(spark, path, "model_name", names)
    }
    if missing := [name for name in names if name not in by_name]:
        raise ModelNotFoundError(f"{path} has no model named {', '.join(missing)}")
    return [by_name[name] for name in names]


def find_models(
    spark: SparkSession, path: str, column: str, values: Sequence[str]
) -> list[Model]:
    """Load the models in a model table whose `column` is one of `values`."""
    schema = StructType.fromDDL(MODEL_SCHEMA)
    models_df = read_export(spark, path, schema, optional=_OPTIONAL_COLUMNS)
    matching_df = models_df.filter(
        f"{column} IN ({', '.join(map(text_literal, values))})"
    )
    rows = matching_df.take(MAX_LOADED_MODELS + 1)
    if len(rows) > MAX_LOADED_MODELS:
        raise ValueError(
            f"more than {MAX_LOADED_MODELS} models in {path} match; choose fewer"
        )
    return [Model.from_row(row) for row in rows]
