"""Test the training jobs' train/test splits, held-out performance and saved outputs."""

import math

import numpy as np
import pandas as pd
import pytest
from loadcast.learning import shards
from loadcast.learning.descent import Optimizer
from loadcast.learning.network import FeedForward
from loadcast.operators.features import index_by_time
from loadcast.plans.examples.features import features_from_metrics
from loadcast.plans.models import experiments, grouped
from loadcast.schemas import FEATURES
from loadcast.time_range import DAY
from tests.comparison import expected

ORDER = ["time", "host", "container_id", "label"]


@pytest.fixture(scope="module")
def wide(built_dir) -> pd.DataFrame:
    return expected(built_dir, "wide_table").to_pandas()


def labelled(
    wide: pd.DataFrame, target: str = "cpu_avg_pct", whole: bool = False
) -> pd.DataFrame:
    df = wide[wide[target] != -1]
    df = df.assign(label=df[target].astype(int if whole else float))
    df = df.sort_values([*ORDER, *FEATURES], ignore_index=True)
    return df.assign(split=np.where(df.index < len(df) // 2, "train", "test"))


def have_same_rows(left: pd.DataFrame, right: pd.DataFrame, columns: list[str]) -> bool:
    return sorted(left[columns].values.tolist()) == sorted(
        right[columns].values.tolist()
    )


def compute_mse_ratio(predictions, labels, baseline: float) -> float:
    assert np.isfinite(predictions).all() and (predictions >= 0).all()
    return np.mean((predictions - labels) ** 2) / np.mean((baseline - labels) ** 2)


def assert_beats_mean_baseline(result: pd.DataFrame) -> None:
    train = result[result.split == "train"]
    test = result[result.split == "test"]
    assert len(train) == len(result) // 2
    assert compute_mse_ratio(test.prediction, test.label, train.label.mean()) < 0.8


def assert_history_matches_result(result: pd.DataFrame, output_dir) -> None:
    history = pd.read_parquet(output_dir / "history").sort_values("epoch")
    for split, df in result.groupby("split"):
        metrics = history[history.split == split]
        assert metrics.epoch.tolist() == list(range(50))
        assert (
            metrics.accuracy.between(0, 1).all() and (metrics.n_rows == len(df)).all()
        )
        final_loss = np.mean((df.prediction - df.label) ** 2) / 2
        assert metrics.loss.iloc[-1] == pytest.approx(final_loss)


@pytest.fixture(scope="module")
def backtest(spark, built_dir) -> dict:
    result = grouped.backtest_daily_retraining(spark, built_dir)
    return {row.day_start: row for row in result.collect()}


def group_by_day(df: pd.DataFrame) -> dict[int, pd.DataFrame]:
    return dict(list(df.groupby(df.time // DAY * DAY)))


def test_backtest_trains_on_previous_day(built_dir, backtest):
    predictions = (
        expected(built_dir, "predict_utilization")
        .to_pandas()
        .query("cpu_avg_pct != -1")
    )
    rows_by_day = group_by_day(predictions)
    assert backtest.keys() == rows_by_day.keys()
    for day, row in backtest.items():
        test = rows_by_day[day]
        train = rows_by_day.get(day - DAY, predictions[:0])
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        saved_model_mse = np.mean((test.predicted_cpu_pct - test.cpu_avg_pct) ** 2)
        assert row.saved_loss == pytest.approx(saved_model_mse / 2)
        assert (row.retrained_loss is None) == (len(train) < 10)


def test_retrained_model_beats_mean_baseline_on_days_without_new_jobs(wide, backtest):
    job_ids = {day: set(df.job_id) for day, df in group_by_day(labelled(wide)).items()}
    known_job_days = [
        row
        for day, row in backtest.items()
        if job_ids[day] <= job_ids.get(day - DAY, set())
    ]
    assert len(known_job_days) >= 2
    assert all(row.retrained_loss < 0.8 * row.mean_guess_loss for row in known_job_days)


def test_per_page_training_skips_undersized_last_page(spark, built_dir, wide, tmp_path):
    df = labelled(wide, whole=True)
    page_size = (len(df) - 5) // 3
    pages = grouped.train_per_page(
        spark, built_dir, output_dir=str(tmp_path), page_size=page_size
    )
    *full_pages, last_page = pages.orderBy("page").collect()
    for index, page in enumerate(full_pages):
        page_df = df[index * page_size : (index + 1) * page_size]
        train = page_df[: page_size // 2].label
        test = page_df[page_size // 2 :].label
        assert page[:5] == (
            index,
            page_df.time.min(),
            page_df.time.max(),
            len(train),
            len(test),
        )
        assert page.baseline_loss == pytest.approx(
            np.mean((test - train.mean()) ** 2) / 2
        )
        assert page.test_loss < page.baseline_loss
    assert (last_page.page, last_page.train_rows + last_page.test_rows) == (
        3,
        len(df) - 3 * page_size,
    )
    assert last_page.baseline_loss is None and last_page.test_loss is None
    assert len(pd.read_parquet(tmp_path / "history")) == 3 * 50 * 2


def test_train_variants_reports_loss_and_parameter_counts(spark, built_dir):
    unstable = experiments.Variant(
        FeedForward(10, l2=100.0), Optimizer("gradient_descent", 0.5)
    )
    variants = experiments.VARIANTS | {"unstable": unstable}
    result = (
        experiments.train_variants(spark, built_dir, variants)
        .toPandas()
        .set_index("variant")
    )
    loss_ratios = result.test_loss / result.mean_guess_loss
    assert (loss_ratios[["baseline", "no_dropout", "l2"]] < 0.8).all() and loss_ratios[
        "sigmoid"
    ] > 1
    assert np.isnan(loss_ratios["unstable"])
    assert result.n_parameters.to_dict() == dict.fromkeys(variants, 84) | {
        "ten_layers": 98
    }
