"""Experiments with alternative networks, optimizers and schedules on the exported examples."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadcast.functions.values import double_literal, text_literal
from loadcast.learning.averaging import Progress, Schedule, train
from loadcast.learning.descent import Optimizer
from loadcast.learning.fitting import TrainingSet, train_further, training_set
from loadcast.learning.full_batch import train_full_batch
from loadcast.learning.history import loss_history
from loadcast.learning.model import Model, save_models
from loadcast.learning.network import FeedForward
from loadcast.learning.resumable import train_with_checkpoints
from loadcast.operators import evaluation
from loadcast.operators.examples import (
    CPU_EXAMPLE_COLUMNS,
    index_examples,
    materialize_examples,
)
from loadcast.operators.grouping import union_all
from loadcast.operators.ordering import assign_complete_batches
from loadcast.operators.scaling import NORMALIZATION_PRESETS, FixedNormalization
from loadcast.plans.inputs import (
    OUTDATED_CPU_MODEL,
    UNTRAINED_CPU_MODEL,
    Inputs,
    Source,
)
from loadcast.schemas import CPU_LABEL, FEATURES
from loadcast.session import run_concurrently
from loadcast.storage.workspace import (
    resolve_model_dir,
    resolve_output_dir,
    create_small_dataframe,
)

DEFAULT_NETWORK = FeedForward(len(FEATURES))
GRADIENT_DESCENT = Optimizer("gradient_descent", rate=0.5)
L2_WEIGHT = 0.2


@dataclass(frozen=True)
class Variant:
    """A network and the optimizer that trains it."""

    network: FeedForward = DEFAULT_NETWORK
    optimizer: Optimizer = Optimizer()


VARIANTS = {
    "baseline": Variant(),
    "sigmoid": Variant(replace(DEFAULT_NETWORK, activation="sigmoid")),
    "ten_layers": Variant(
        replace(DEFAULT_NETWORK, units=DEFAULT_NETWORK.units + (1,) * 7)
    ),
    "no_dropout": Variant(replace(DEFAULT_NETWORK, dropout=())),
    "gradient_descent": Variant(optimizer=GRADIENT_DESCENT),
    "l2": Variant(replace(DEFAULT_NETWORK, l2=L2_WEIGHT)),
}

_VARIANT_SCHEMA = """variant string, n_parameters int, train_rows bigint, test_rows bigint,
    mean_guess_loss double, test_loss double"""


def train_variants(
    spark: SparkSession,
    source: Source,
    variants: Mapping[str, Variant] = VARIANTS,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Compare activations, depths, dropout, optimizers and an L2 penalty on one train/test split.

    Variants train concurrently on the same cached examples. The loss is null if a variant diverges.
    """
    split_df = _load_train_test_split(Inputs(spark, source))
    baseline = evaluation.compute_baseline_loss(split_df).first()
    with training_set(
        split_df, FEATURES, schedule.sharding, concurrent=len(variants)
    ) as data:
        losses = run_concurrently(
            spark, partial(_evaluate_variant, data, schedule), variants.values()
        )
    rows = [
        (name, variant.network.n_parameters, *baseline, loss)
        for (name, variant), loss in zip(variants.items(), losses)
    ]
    return create_small_dataframe(spark, rows, _VARIANT_SCHEMA)


def train_normalized(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    schedule: Schedule = Schedule(),
    normalization: FixedNormalization = NORMALIZATION_PRESETS["notebook"],
    model_name: str = UNTRAINED_CPU_MODEL,
) -> DataFrame:
    """Train a saved initial model on normalized inputs, with and without first-layer normalization.

    'fixed' applies the constants of `normalization` to the scaled inputs; 'fixed_l2' also divides
    each first-layer unit by its L2 norm over the batch. Returns the predictions of both, before and
    after training, for the complete batches of the test split. Writes `model` with both networks,
    and `history`/<name>.
    """
    inputs = Inputs(spark, source)
    output_path = resolve_model_dir(spark, output_dir)
    saved_model = inputs.model(model_name)
    network = replace(saved_model.network, dropout=DEFAULT_NETWORK.dropout)
    columns = (*FEATURES, f"{saved_model.target} AS label")
    examples = index_examples(inputs.feature_lines(), columns=columns)
    test_df = assign_complete_batches(
        examples.halves(), schedule.sharding.batch_size
    ).filter("split = 'test'")

    def fit(name: str) -> tuple[Model, Model]:
        initial_model = replace(saved_model, name=name, network=network)
        history_path = output_path / "history" / name
        return train_further(
            initial_model,
            examples,
            schedule,
            normalization,
            name == "fixed_l2",
            history_path,
        )

    initial_models, trained_models = zip(
        *run_concurrently(spark, fit, ["fixed", "fixed_l2"])
    )
    output_columns = ("line_id", "label", "start_prediction", "prediction")
    return union_all(
        model.transform(
            initial_model.transform(test_df, "start_prediction")
        ).selectExpr(f"{text_literal(model.name)} AS normalization", *output_columns)
        for initial_model, model in zip(
            initial_models, save_models(trained_models, output_path / "model")
        )
    )


def resume_training(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    schedule: Schedule = Schedule(),
    stop_after: int = 20,
) -> DataFrame:
    """Show that a run resumed from its last checkpoint matches an uninterrupted run.

    Returns both models' predictions for the test split. Writes `checkpoints` and `history`.
    """
    split_df = _load_train_test_split(Inputs(spark, source))
    output_path = resolve_output_dir(spark, output_dir)
    network = DEFAULT_NETWORK
    test_df = split_df.filter("split = 'test'")

    def train_uninterrupted(data: TrainingSet) -> Progress:
        return train(data.shards, network, schedule, data.start(network, schedule.seed))

    def train_with_restart(data: TrainingSet) -> Progress:
        train_with_checkpoints(data, network, schedule, output_path, stop_after)
        return train_with_checkpoints(data, network, schedule, output_path)

    runs = {
        "unbroken_prediction": train_uninterrupted,
        "resumed_prediction": train_with_restart,
    }
    with training_set(split_df, FEATURES, schedule.sharding) as data:
        final_states = run_concurrently(spark, lambda run: run(data), runs.values())
    for name, state in zip(runs, final_states):
        test_df = Model(
            name, CPU_LABEL, data.scaling, network, state.parameters
        ).transform(test_df, name)
    return test_df.selectExpr("line_id", "label", *runs)


def fine_tune_adam(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    model_name: str = OUTDATED_CPU_MODEL,
    steps: int = 50,
) -> DataFrame:
    """Fine-tune a saved model on all examples with full-batch Adam and return the loss curve.

    Writes `model`, with the result under the name `<model_name>_tuned`.
    """
    inputs = Inputs(spark, source)
    output_path = resolve_model_dir(spark, output_dir)
    initial_model = inputs.model(model_name)
    examples = materialize_examples(inputs.feature_lines())
    tuned_model, loss_curve = train_full_batch(
        examples, initial_model.target, initial_model, Optimizer(), steps
    )
    save_models(
        [replace(tuned_model, name=f"{model_name}_tuned")], output_path / "model"
    )
    rows = [(step.number, step.n_rows, step.data_loss) for step in loss_curve]
    return create_small_dataframe(spark, rows, "step int, n_rows bigint, loss double")


def descend_sigmoid_l2(
    spark: SparkSession,
    source: Source,
    model_name: str = UNTRAINED_CPU_MODEL,
    steps: int = 50,
) -> DataFrame:
    """Train a saved initial model with sigmoid activations, gradient descent and an L2 penalty.

    Sigmoid outputs stay below 1, so the target is divided by its maximum. Returns the data loss and
    the penalty after every step.
    """
    inputs = Inputs(spark, source)
    saved_model = inputs.model(model_name)
    initial_model = replace(
        saved_model,
        network=replace(saved_model.network, activation="sigmoid", l2=L2_WEIGHT),
    )
    examples = materialize_examples(inputs.feature_lines())
    [target_scale] = examples.selectExpr(
        f"greatest(1D, max({initial_model.target}))"
    ).first()
    label = f"{initial_model.target} / {double_literal(target_scale)}"
    _, loss_curve = train_full_batch(
        examples, label, initial_model, GRADIENT_DESCENT, steps
    )
    rows = [(step.number, step.data_loss, step.penalty) for step in loss_curve]
    return create_small_dataframe(
        spark, rows, "step int, data_loss double, penalty double"
    )


def _evaluate_variant(
    data: TrainingSet, schedule: Schedule, variant: Variant
) -> float | None:
    network = variant.network
    initial_state = data.start(variant.network, schedule.seed)
    final_state = train(
        data.shards,
        network,
        replace(schedule, optimizer=variant.optimizer),
        initial_state,
    )
    loss = (
        loss_history(data.shards, network, [final_state.parameters])
        .filter("split = 'test'")
        .first()
        .loss
    )
    return loss if math.isfinite(loss) else None


def _load_train_test_split(inputs: Inputs) -> DataFrame:
    return index_examples(inputs.feature_lines(), columns=CPU_EXAMPLE_COLUMNS).halves()
