"""Jobs that train independent CPU models in parallel: per page, host, day and exported file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.functions.times import period_start
from loadcast.learning.averaging import Schedule
from loadcast.learning.network import FeedForward
from loadcast.learning.per_key import fit_per_key
from loadcast.learning.sequential import SequentialRun
from loadcast.learning.shards import Sharding
from loadcast.operators import evaluation, examples, features
from loadcast.operators.ordering import PAGE_SIZE
from loadcast.plans.inputs import LIVE_CPU_MODEL, UNTRAINED_CPU_MODEL, Inputs, Source
from loadcast.schemas import CPU_LABEL, FEATURES, SAMPLE_KEY
from loadcast.storage.workspace import (
    resolve_model_dir,
    resolve_output_dir,
    write_table,
)
from loadcast.time_range import DAY, DEFAULT_RANGE, TimeRange

# A page's training split fits in one shard, so no parameter averaging takes place.
PAGE_SCHEDULE = Schedule(sharding=Sharding(shard_rows=PAGE_SIZE // 2))

# Dropout biases a network this narrow toward zero, which would unfairly penalize retraining.
NIGHTLY_NETWORK = FeedForward(len(FEATURES), dropout=())


def train_per_page(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    output_dir: str | None = None,
    schedule: Schedule = PAGE_SCHEDULE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Train and test a model on each page of consecutive samples, to see how fit varies over time.

    Returns each page's test loss and the baseline loss from predicting its mean training label.
    Writes `history` with each page's losses after every epoch.
    """
    wide_df = Inputs(spark, source).wide_rows(time_range)
    labelled_df = features.labelled(wide_df, CPU_LABEL, whole=True)
    split_df = features.index_by_time(labelled_df, FEATURES).halves_per_page(page_size)
    history_path = resolve_output_dir(spark, output_dir) / "history"
    models = fit_per_key(
        split_df, "page", FEATURES, schedule=schedule, history_path=history_path
    )
    final_losses = models.history.filter(
        f"split = 'test' AND epoch = {schedule.epochs - 1}"
    )
    time_bounds = ("min(time) AS first_time", "max(time) AS last_time")
    page_baselines = evaluation.compute_baseline_loss(split_df, ["page"], *time_bounds)
    return page_baselines.join(
        final_losses.select("page", "loss"), "page", "left"
    ).selectExpr(
        "* EXCEPT (mean_guess_loss, loss)",
        "if(loss IS NULL, NULL, mean_guess_loss) AS baseline_loss",
        "loss AS test_loss",
    )


def train_per_group(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    output_dir: str | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Train a model on the earlier half of each host's samples, and predict the later half.

    Writes `model`, with one model per host, named after the host. Hosts with less than one batch of
    training rows get no model and have null predictions.
    """
    wide_df = Inputs(spark, source).wide_rows(time_range)
    output_path = resolve_model_dir(spark, output_dir)
    keys = ["host", "time", "container_id"]
    indexed = features.index_by_time(
        features.labelled(wide_df, CPU_LABEL), FEATURES, keys
    )
    split_df = indexed.halves_per_group("host")
    models = fit_per_key(split_df, "host", FEATURES, schedule=schedule)
    write_table(models.as_model_table(CPU_LABEL), output_path / "model")
    scored_df = models.transform(split_df.filter("split = 'test'"))
    return scored_df.selectExpr(
        *keys, "group_rows div 2 AS train_rows", "label", "prediction"
    )


def backtest_daily_retraining(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    schedule: Schedule = Schedule(),
    network: FeedForward = NIGHTLY_NETWORK,
    model_name: str = LIVE_CPU_MODEL,
) -> DataFrame:
    """Backtest nightly retraining by scoring each day with a model trained on the previous day.

    Returns one row per day with labelled samples, comparing `retrained_loss` with a saved model's
    `saved_loss` and the baseline loss from predicting the previous day's mean. The label is the
    saved model's target. `retrained_loss` is null if the previous day had less than one batch of
    rows. All daily models train in parallel.
    """
    inputs = Inputs(spark, source)
    day_column = "day_start"
    saved_model = inputs.model(model_name)
    feature_columns = [*FEATURES, *saved_model.scaling.inputs]
    labelled_df = features.labelled(
        inputs.wide_rows(time_range, feature_columns), saved_model.target
    )
    dated_df = labelled_df.selectExpr(
        "*", f"{period_start('time', DAY)} AS {day_column}"
    )
    # Sorting by time already orders by day, and a low-cardinality leading sort key is slow.
    indexed = features.index_by_time(
        dated_df, feature_columns, [*SAMPLE_KEY, day_column]
    )
    split_df = indexed.rolling_splits(day_column, DAY).filter(
        f"{day_column} <= {time_range.last_second}"
    )
    nightly_models = fit_per_key(split_df, day_column, FEATURES, network, schedule)
    scored_df = nightly_models.transform(split_df.filter("split = 'test'"), "retrained")
    losses = evaluation.compute_losses(
        saved_model.transform(scored_df, "saved"), [day_column], ["saved", "retrained"]
    )
    return evaluation.compute_baseline_loss(split_df, [day_column]).join(
        losses, day_column
    )


def training_history(
    spark: SparkSession,
    source: Source,
    model_name: str = UNTRAINED_CPU_MODEL,
    epochs: int = 50,
) -> DataFrame:
    """Train a saved initial model per exported file with sequential updates; return exact losses.

    Each checkpoint has the loss and peak accuracy of one training batch and one test batch.
    """
    inputs = Inputs(spark, source)
    initial_model = inputs.model(model_name)
    indexed = examples.index_examples(
        inputs.feature_lines(),
        ["file_name", "line_id"],
        ["file_name", *examples.EXAMPLE_COLUMNS],
    )
    return SequentialRun(initial_model, epochs).checkpoints(
        indexed, "file_name", initial_model.target
    )
