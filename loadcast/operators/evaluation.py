"""Model evaluation metrics. Unless stated otherwise, inputs have `prediction` and `label`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadcast.functions.values import array_of, is_measured
from loadcast.operators.grouping import aggregate
from loadcast.schemas import PREDICTED

HALF_MEAN_SQUARED_ERROR = "avg((prediction - label) * (prediction - label)) / 2"


def compute_prediction_errors(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the means, loss, maximum absolute error and baseline loss for each group.

    The baseline predicts the group's mean label. Rows with a missing label are excluded.
    """
    return aggregate(
        df.filter(is_measured("label")),
        keys,
        "count(*) AS n_rows",
        "avg(label) AS mean_actual",
        "avg(prediction) AS mean_predicted",
        f"{HALF_MEAN_SQUARED_ERROR} AS loss",
        "max(abs(prediction - label)) AS max_abs_error",
        "var_pop(label) / 2 AS baseline_loss",
    )


def compute_application_errors(predictions_df: DataFrame) -> DataFrame:
    """Compute prediction errors per application and target from rows with both predictions."""
    targets_expr = array_of(
        f"struct('{target}' AS target, {column} AS prediction, {target} AS label)"
        for target, column in PREDICTED.items()
    )
    unpivoted_df = predictions_df.selectExpr("app_id", f"inline({targets_expr})")
    return compute_prediction_errors(unpivoted_df, ["app_id", "target"])


def compute_losses(
    df: DataFrame, keys: Sequence[str], prediction_cols: Sequence[str]
) -> DataFrame:
    """Compute each prediction column's half mean squared error per group, as `<column>_loss`."""
    loss_exprs = (
        f"avg(pow({col} - label, 2)) / 2 AS {col}_loss" for col in prediction_cols
    )
    return aggregate(df, keys, *loss_exprs)


def compute_baseline_loss(
    df: DataFrame, keys: Sequence[str] = (), *agg_exprs: str
) -> DataFrame:
    """Compute split sizes and the test loss of predicting the mean train label, per group."""
    train_label, test_label = (
        f"if(split = '{split}', label, NULL)" for split in ("train", "test")
    )
    return aggregate(
        df,
        keys,
        *agg_exprs,
        f"count({train_label}) AS train_rows",
        f"count({test_label}) AS test_rows",
        f"(var_pop({test_label}) + pow(avg({test_label}) - avg({train_label}), 2)) / 2 AS mean_guess_loss",
    )


def compute_batch_losses(df: DataFrame) -> DataFrame:
    """Compute the half mean squared error and `pairwise_loss` for each batch.

    The pairwise loss compares every prediction with every label in the batch. It is derived from
    their means and variances, which avoids a cross join.
    """
    pairwise_mse = (
        "var_pop(prediction) + var_pop(label) + pow(avg(prediction - label), 2)"
    )
    return aggregate(
        df,
        ["batch_id"],
        f"{HALF_MEAN_SQUARED_ERROR} AS loss",
        f"count(*) * ({pairwise_mse}) / 2 AS pairwise_loss",
    )


def compute_peak_matches(df: DataFrame, id_col: str) -> DataFrame:
    """Return the row IDs of each batch's highest prediction and label, and whether they match.

    Ties are broken by the lowest `slot`.
    """
    peaks_df = aggregate(
        df,
        ["batch_id"],
        f"max_by({id_col}, struct(prediction, -slot)) AS predicted_{id_col}",
        f"max_by({id_col}, struct(label, -slot)) AS actual_{id_col}",
    )
    return peaks_df.selectExpr(
        "*", f"int(predicted_{id_col} = actual_{id_col}) AS accuracy"
    )


def argmax_expr(logits: str) -> str:
    """Return a SQL expression for the index of the largest logit, using the first on a tie."""
    return f"int(array_position({logits}, array_max({logits})) - 1)"


def compute_classification_metrics(
    df: DataFrame, keys: Sequence[str], n_classes: int
) -> DataFrame:
    """Compute mean softmax cross-entropy and accuracy per group from `logits` and `label`."""
    # Subtract the largest logit before exponentiating to avoid overflow.
    sum_exp = " + ".join(
        f"exp(logits[{index}] - largest)" for index in range(n_classes)
    )
    return aggregate(
        df.selectExpr("*", "array_max(logits) AS largest"),
        keys,
        "count(*) AS n_rows",
        f"avg(ln({sum_exp}) + (largest - logits[label])) AS cross_entropy",
        f"avg(int({argmax_expr('logits')} = label)) AS accuracy",
    )
