"""Streaming jobs that incrementally join, score and train on container samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from loadcast.learning.averaging import Schedule
from loadcast.learning.model import get_input_columns, predict_targets
from loadcast.operators.cleaning import filter_by_time_range
from loadcast.operators.features import labelled
from loadcast.plans.inputs import (
    LIVE_CPU_MODEL,
    LIVE_MEM_MODEL,
    UNTRAINED_CPU_MODEL,
    Inputs,
    Source,
)
from loadcast.schemas import (
    HOST_SAMPLE_COLUMNS,
    NODE_MANAGER,
    PREDICTED,
    SAMPLE_KEY,
    WIDE_SCHEMA,
    fields,
)
from loadcast.storage.journal import record_or_validate_settings
from loadcast.storage.versioned import VersionedTable
from loadcast.storage.workspace import computed, resolve_output_dir
from loadcast.streaming import joins, sinks
from loadcast.streaming.feeds import NUM_DELIVERIES
from loadcast.streaming.training import PER_DELIVERY_SCHEDULE, ContinualLearner
from loadcast.time_range import DEFAULT_CUTOFF, DEFAULT_RANGE, TimeRange


def incremental_wide_table(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Join incoming container samples with static tables and append them to the training table.

    Writes `wide_table`.
    """
    inputs = Inputs(spark, source)
    output_path = resolve_output_dir(spark, output_dir)
    static_join = inputs.stored_partners(time_range)
    table = VersionedTable(output_path / "wide_table", WIDE_SCHEMA)
    for [points] in inputs.each_delivery([NODE_MANAGER.table], output_path, deliveries):
        static_join.catch_up(points, output_path / "checkpoint", table.append)
    return table.read()


def stream_predict_utilization(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
    cpu_model: str = LIVE_CPU_MODEL,
    mem_model: str = LIVE_MEM_MODEL,
) -> DataFrame:
    """Predict CPU and memory usage for container samples as they arrive.

    Writes `predictions`.
    """
    inputs = Inputs(spark, source)
    output_path = resolve_output_dir(spark, output_dir)
    models = inputs.models(cpu_model, mem_model)
    static_join = inputs.stored_partners(None)
    schema = _build_wide_schema([*SAMPLE_KEY, "app_id"], *PREDICTED.values())
    table = VersionedTable(output_path / "predictions", schema)

    def score_batch(wide_df: DataFrame, batch_id: int) -> None:
        table.append(
            predict_targets(
                inputs.with_features(wide_df, get_input_columns(models)), models
            ),
            batch_id,
        )

    for [points] in inputs.each_delivery([NODE_MANAGER.table], output_path, deliveries):
        static_join.catch_up(points, output_path / "checkpoint", score_batch)
    return table.read()


def stream_train_regressor(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
    schedule: Schedule = PER_DELIVERY_SCHEDULE,
    model_name: str = UNTRAINED_CPU_MODEL,
    cutoff: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a model incrementally on each delivery, and score holdout samples at or after `cutoff`.

    Writes `held_out`, plus `models` and `optimizer_state` after each delivery.
    """
    inputs = Inputs(spark, source)
    output_path = resolve_output_dir(spark, output_dir)
    initial_model = inputs.model(model_name)
    record_or_validate_settings(output_path, model_name=model_name, cutoff=cutoff)
    learner = ContinualLearner(output_path, initial_model, schedule)
    static_join = inputs.stored_partners(time_range)
    schema = _build_wide_schema([*SAMPLE_KEY, *initial_model.scaling.inputs], "label")
    holdout_table = VersionedTable(output_path / "held_out", schema)

    def train_on_batch(wide_df: DataFrame, batch_id: int) -> None:
        with computed(
            labelled(wide_df, initial_model.target).select(schema.names)
        ) as examples:
            holdout_table.append(examples.filter(f"time >= {cutoff}"), batch_id)
            learner.learn(examples.filter(f"time < {cutoff}"), f"batch-{batch_id}")

    for [points] in inputs.each_delivery([NODE_MANAGER.table], output_path, deliveries):
        static_join.catch_up(points, output_path / "checkpoint", train_on_batch)
    return learner.model.transform(holdout_table.read()).selectExpr(
        *SAMPLE_KEY, "label", "prediction"
    )


def stream_join_host_containers(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
    max_delay: int = joins.MAX_DELAY,
    salts: int = joins.NUM_SALTS,
) -> DataFrame:
    """Join the container, host CPU and host memory streams, regardless of arrival order.

    Writes `host_containers`, `waiting` with the buffered points that may still be matched, and
    `unpunctual` with those that arrived more than `max_delay` seconds from their event time.
    Resuming a run requires the same `max_delay` and `salts` it started with.
    """
    inputs = Inputs(spark, source)
    output_path = resolve_output_dir(spark, output_dir)
    record_or_validate_settings(
        output_path, max_delay=max_delay, salts=salts, state="waiting"
    )
    joined_table = VersionedTable(
        output_path / "host_containers", _build_wide_schema(HOST_SAMPLE_COLUMNS)
    )
    stream_join = joins.StreamStreamJoin(
        joined_table, output_path / "waiting", max_delay, salts
    )
    tables = [feed.table for feed in joins.LIVE_FEEDS]
    checkpoint_dir = output_path / "checkpoint"
    for streams in inputs.each_delivery(tables, output_path, deliveries):
        feeds = [filter_by_time_range(points, time_range) for points in streams]
        quarantined_df = joins.unpunctual(dict(zip(tables, feeds)), max_delay)
        sinks.run_until_drained(
            spark,
            stream_join.writer(feeds, checkpoint_dir / "host_containers"),
            sinks.parquet_writer(
                quarantined_df,
                checkpoint_dir / "unpunctual",
                output_path / "unpunctual",
            ),
        )
    return joined_table.read()


def _build_wide_schema(
    columns: Sequence[str], *extra_double_columns: str
) -> StructType:
    selected_fields = [field for field in WIDE_SCHEMA if field.name in columns]
    return StructType(selected_fields + fields(DoubleType(), *extra_double_columns))
