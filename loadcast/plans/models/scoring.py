"""Jobs that score telemetry and exported examples with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.learning.model import (
    Model,
    ModelNotFoundError,
    find_models,
    get_input_columns,
    predict_targets,
    predict_per_model,
)
from loadcast.operators import evaluation, features, scaling
from loadcast.operators.examples import index_examples
from loadcast.operators.ordering import BATCH_SIZE
from loadcast.plans.inputs import (
    LIVE_CPU_MODEL,
    LIVE_MEM_MODEL,
    LOAD_CLASS_MODEL,
    Inputs,
    Source,
)
from loadcast.schemas import LABELS, PREDICTED, SAMPLE_KEY
from loadcast.storage.workspace import resolve_output_dir, write_table
from loadcast.time_range import DEFAULT_RANGE, TimeRange


def predict_utilization(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    output_dir: str | None = None,
    cpu_model: str = LIVE_CPU_MODEL,
    mem_model: str = LIVE_MEM_MODEL,
) -> DataFrame:
    """Predict CPU and memory usage for every row of the training table.

    Writes `predictions`.
    """
    scored_df = _predict_usage(Inputs(spark, source), time_range, cpu_model, mem_model)
    return write_table(scored_df, resolve_output_dir(spark, output_dir) / "predictions")


def app_prediction_error(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    cpu_model: str = LIVE_CPU_MODEL,
    mem_model: str = LIVE_MEM_MODEL,
) -> DataFrame:
    """Compare predicted with measured CPU and memory usage for every application.

    Returns one row per application and target, over the samples in which that target was measured;
    `loss` is half the mean squared error. Shows which workloads the models predict poorly.
    """
    scored_df = _predict_usage(Inputs(spark, source), time_range, cpu_model, mem_model)
    return evaluation.compute_application_errors(scored_df).drop("baseline_loss")


def compare_saved_models(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Rank all saved regressors per target, with a constant baseline, in one pass over the data.

    Returns one row per model. A model whose `loss` is not below `baseline_loss` does no better than
    always predicting the mean.
    """
    inputs = Inputs(spark, source)
    models = find_models(spark, inputs.models_path, "target", LABELS)
    if not models:
        raise ModelNotFoundError(
            f"{inputs.models_path} has no model of {' or '.join(LABELS)}"
        )
    scored_df = predict_per_model(
        inputs.wide_rows(time_range, get_input_columns(models)), models
    )
    errors = evaluation.compute_prediction_errors(scored_df, ["model_name", "target"])
    return errors.selectExpr(
        "model_name",
        "target",
        "n_rows",
        "loss",
        "baseline_loss",
        "row_number() OVER (PARTITION BY target ORDER BY loss, model_name) AS model_rank",
    )


def softmax_cross_entropy(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange | None = None,
    model_name: str = LOAD_CLASS_MODEL,
) -> DataFrame:
    """Compute a saved load classifier's mean cross-entropy and accuracy per host.

    The classes are CPU usage below 25 percent of a core, from 25 to below 100, and 100 or above.
    """
    inputs = Inputs(spark, source)
    model = inputs.model(model_name)
    scored_df = model.transform(
        features.build_load_class_examples(inputs.samples(time_range)), "logits"
    )
    return evaluation.compute_classification_metrics(
        scored_df, ["host"], model.network.units[-1]
    )


def squared_error_loss(
    spark: SparkSession,
    source: Source,
    model_name: str = LIVE_CPU_MODEL,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Compute a saved model's row-wise and pairwise loss on each batch of exported examples.

    `loss` is half the mean squared error. `pairwise_loss` compares each prediction with every label
    in its batch, as happens when mismatched array shapes are broadcast. It is included for
    comparison with losses computed that way.
    """
    model, batches = _load_model_and_batches(
        Inputs(spark, source), model_name, batch_size
    )
    return evaluation.compute_batch_losses(model.transform(batches))


def peak_match_accuracy(
    spark: SparkSession,
    source: Source,
    model_name: str = LIVE_CPU_MODEL,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Check whether a saved model identifies the peak-usage row in each batch of exported examples.

    `accuracy` is 1 if the highest prediction and the highest label are on the same line, else 0.
    """
    model, batches = _load_model_and_batches(
        Inputs(spark, source), model_name, batch_size
    )
    return evaluation.compute_peak_matches(model.transform(batches), "line_id")


def l2_normalize(
    spark: SparkSession,
    source: Source,
    model_name: str = LIVE_CPU_MODEL,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Normalize a saved model's first-layer outputs by each unit's L2 norm over its batch.

    The norm is taken along the batch axis rather than per row, so all units share the same scale.
    """
    model, batches = _load_model_and_batches(
        Inputs(spark, source), model_name, batch_size
    )
    df = model.transform(batches, "activations", depth=1)
    df = scaling.l2_normalize_batches(
        df, "activations", model.network.units[0], "normalized"
    )
    return df.selectExpr("line_id", "batch_id", "normalized")


def _predict_usage(
    inputs: Inputs, time_range: TimeRange, *model_names: str
) -> DataFrame:
    models = inputs.models(*model_names)
    scored_df = predict_targets(
        inputs.wide_rows(time_range, get_input_columns(models)), models
    )
    return scored_df.selectExpr(*SAMPLE_KEY, "app_id", *LABELS, *PREDICTED.values())


def _load_model_and_batches(
    inputs: Inputs, name: str, batch_size: int
) -> tuple[Model, DataFrame]:
    model = inputs.model(name)
    batches = index_examples(inputs.feature_lines()).batches(batch_size)
    return model, batches.selectExpr("*", f"{model.target} AS label")
