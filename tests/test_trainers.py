"""Test the distributed trainers against a single-machine reference implementation."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator

from loadcast.learning import shards
from loadcast.learning.estimator import NetworkRegressor
from loadcast.learning.model import (
    Model,
    ModelNotFoundError,
    load_models,
    predict_per_model,
    save_models,
)
from loadcast.learning.network import FeedForward
from loadcast.learning.sequential import SequentialRun
from loadcast.operators.examples import EXAMPLE_COLUMNS, index_examples
from loadcast.operators.ordering import index_rows, split_in_half
from loadcast.operators.scaling import ScalingParams
from loadcast.plans.inputs import Inputs
from loadcast.plans.models.experiments import (
    descend_sigmoid_l2,
    fine_tune_adam,
    train_normalized,
)
from loadcast.plans.models.grouped import training_history
from loadcast.schemas import FEATURES
from loadcast.sources.exports import MissingColumnsError
from loadcast.storage.workspace import create_small_dataframe
from tests.comparison import expected, to_sorted_rows
from tests.textbook import load_saved_network

INPUT_COLUMNS = ["a", "b"]


def line(spark, n_rows: int, n_partitions: int = 3):
    df = spark.range(0, n_rows, 1, n_partitions)
    return df.selectExpr(
        "id", "id * 37 % 101 / 7 AS a", "id % 13 / 3 AS b", "a + 2 * b AS label"
    )


def halves(df):
    return split_in_half(df, "id", str(df.count()))


def load_exported_examples(data_dir: str):
    lines = expected(data_dir, "feature_line_outcomes").to_pandas()
    return lines[lines.outcome == "usable"].sort_values("line_id")


def test_full_batch_adam_matches_reference(spark, odd_dir, tmp_path):
    examples, (reference, divisors) = load_exported_examples(
        odd_dir
    ), load_saved_network(odd_dir, "cpu_old")
    inputs = examples[list(FEATURES)].to_numpy() / divisors
    labels = examples.cpu_avg_pct.to_numpy()
    loss_curve = [
        (0, len(labels), pytest.approx(reference.loss(inputs, labels), rel=1e-9))
    ]
    for step in range(1, 51):
        reference.adam_step(inputs, labels)
        loss_curve.append(
            (step, len(labels), pytest.approx(reference.loss(inputs, labels), rel=1e-9))
        )
    assert to_sorted_rows(fine_tune_adam(spark, odd_dir, str(tmp_path))) == loss_curve
    [tuned_model] = load_models(spark, str(tmp_path / "model"), ["cpu_old_tuned"])
    np.testing.assert_allclose(
        tuned_model.parameters, reference.flat(), rtol=1e-7, atol=1e-12
    )


def test_sigmoid_gradient_descent_matches_reference(spark, built_dir):
    examples = load_exported_examples(built_dir)
    reference, divisors = load_saved_network(
        built_dir, "cpu_start", sigmoid=True, l2=0.2
    )
    inputs = examples[list(FEATURES)].to_numpy() / divisors
    labels = examples.cpu_avg_pct.to_numpy() / examples.cpu_avg_pct.max()
    loss_curve = []
    for step in range(51):
        losses = (
            reference.loss(inputs, labels),
            0.1 * np.sum(reference.values[0] ** 2),
        )
        loss_curve.append(pytest.approx((step, *losses), rel=1e-9))
        reference.descent_step(inputs, labels, rate=0.5)
    assert to_sorted_rows(descend_sigmoid_l2(spark, built_dir)) == loss_curve


def compute_sequential_checkpoints(data_dir: str, epochs: int, every: int) -> list:
    checkpoints = []
    for file_name, examples in load_exported_examples(data_dir).groupby("file_name"):
        reference, divisors = load_saved_network(data_dir, "cpu_start")
        x = examples[list(FEATURES)].to_numpy() / divisors
        y = examples.cpu_avg_pct.to_numpy()
        n_train = len(y) // 2
        for step, (epoch, batch) in enumerate(np.ndindex(epochs, n_train // 10)):
            train_idx = np.arange(10) + 10 * batch
            reference.adam_step(x[train_idx], y[train_idx])
            for split, idx in [("test", train_idx + n_train), ("train", train_idx)] * (
                batch % every == 0
            ):
                argmax_match = int(
                    reference.predict(x[idx]).argmax() == y[idx].argmax()
                )
                loss = pytest.approx(reference.loss(x[idx], y[idx]))
                checkpoints.append((file_name, epoch, step, split, loss, argmax_match))
    return checkpoints


def test_per_file_training_history_matches_reference(spark, built_dir):
    expected_rows = compute_sequential_checkpoints(built_dir, epochs=50, every=5000)
    assert to_sorted_rows(training_history(spark, built_dir)) == expected_rows


def test_chunked_training_on_large_files_matches_reference(spark, built_dir, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "150"})
    inputs = Inputs(spark, built_dir)
    initial_model = inputs.model("cpu_start")
    sort_keys = ["file_name", "line_id"]
    columns = ["file_name", *EXAMPLE_COLUMNS]
    examples = index_examples(inputs.feature_lines(), sort_keys, columns)
    run = SequentialRun(
        initial_model, epochs=2, checkpoint_batches=20, checkpoints_per_leg=2
    )
    result = run.checkpoints(examples, "file_name", "cpu_avg_pct")
    assert to_sorted_rows(result) == compute_sequential_checkpoints(
        built_dir, epochs=2, every=20
    )


@pytest.mark.parametrize(
    "network",
    [
        FeedForward(2, activation="sigmoid"),
        FeedForward(2, (4, 3), dropout=(), classifier=True),
    ],
)
def test_saved_model_spark_predictions_match_numpy_predictions(spark, folder, network):
    scaling = ScalingParams(("a", "b"), (2.0, 4.0), (1.0, -3.0))
    parameters = np.random.default_rng(0).normal(size=network.n_parameters)
    [model] = save_models(
        [Model("it's", "label", scaling, network, parameters)], folder / "model"
    )
    df = create_small_dataframe(spark, [(5.0, -1), (None, 1)], "a double, b int")
    complete_row, null_input_row = model.transform(df).collect()
    expected_prediction = network.predict(
        network.unpack(parameters[None]), np.array([[[2.0, 0.5]]])
    )
    np.testing.assert_allclose(
        complete_row.prediction, expected_prediction.squeeze(), rtol=1e-12
    )
    assert null_input_row.asDict() == {"a": None, "b": 1, "prediction": None}


def test_multi_model_scoring_with_mixed_architectures_matches_individual_scoring(spark):
    rng = np.random.default_rng(0)
    df = line(spark, 5).selectExpr("*", "-label AS other")
    networks = [FeedForward(2), FeedForward(2, (2, 1), "sigmoid", dropout=())]
    models = [
        Model(
            f"model {n}",
            ("label", "other", "label")[n % 3],
            ScalingParams(
                ("a", "b"), tuple(rng.uniform(1, 2, 2)), tuple(rng.normal(size=2))
            ),
            networks[n % 2],
            rng.normal(0.5, 1, networks[n % 2].n_parameters),
        )
        for n in range(200)
    ]
    result = to_sorted_rows(predict_per_model(df, models))
    assert len(result) == 5 * 200
    for model in (models[0], models[4], models[199]):
        expected_rows = to_sorted_rows(
            model.transform(df).select(model.target, "prediction")
        )
        assert [
            row[2:] for row in result if row[:2] == (model.name, model.target)
        ] == expected_rows


def test_missing_model_and_missing_input_raise_descriptive_errors(spark, small_dir):
    path = Inputs(spark, small_dir).models_path
    with pytest.raises(ModelNotFoundError, match="no model named cpu_next"):
        load_models(spark, path, ["cpu_live", "cpu_next"])
    with pytest.raises(MissingColumnsError, match="model cpu_live lacks .*job_id"):
        load_models(spark, path, ["cpu_live"])[0].transform(spark.range(1))


def test_model_table_rejects_sql_injection_in_column_names(spark, folder):
    scaling = ScalingParams.dividing(INPUT_COLUMNS, [1, 1])
    model = Model("m", "raise_error('x')", scaling, FeedForward(2), np.ones(36))
    with pytest.raises(ValueError, match="not all column names"):
        save_models([model], folder / "model")


def test_regressor_works_as_spark_ml_pipeline_stage(spark, tmp_path):
    df = line(spark, 1000)
    stage = NetworkRegressor(
        inputCols=INPUT_COLUMNS, labelCol="label", dropout=[], maxIter=10
    )
    Pipeline(stages=[stage]).fit(df, {stage.stepSize: 0.01}).save(
        str(tmp_path / "saved")
    )
    predictions = PipelineModel.load(str(tmp_path / "saved")).transform(df)
    assert RegressionEvaluator(metricName="r2").evaluate(predictions) > 0.95
