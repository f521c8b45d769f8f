"""Streaming jobs that incrementally update tables from a single feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators.quality import compute_daily_coverage
from loadcast.plans.inputs import Inputs, Source
from loadcast.schemas import NODE_MANAGER
from loadcast.storage.workspace import resolve_output_dir
from loadcast.streaming.feeds import NUM_DELIVERIES
from loadcast.streaming.ingest import ResponseIngest
from loadcast.streaming.joins import MAX_DELAY
from loadcast.streaming.summaries import (
    WINDOW_SECONDS,
    ContainerStateAggregator,
    HostWindowAggregator,
    MetricMomentsAggregator,
)


def stream_ingest_responses(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Decode incoming responses into one typed table per measurement, and report daily coverage.

    Writes `cpu`, `mem`, `nodemanager` and `resourcemanager`, plus `quarantine` for invalid records.
    """
    inputs = Inputs(spark, source)
    output_path = resolve_output_dir(spark, output_dir)
    ingest = ResponseIngest(output_path, inputs.sources.fields)
    for [responses] in inputs.each_delivery(
        ["metric_responses"], output_path, deliveries
    ):
        ingest.catch_up(responses)
    return compute_daily_coverage(
        {name: table.read() for name, table in ingest.tables.items()},
        "count(*) AS n_points",
        "count(DISTINCT response_id) AS n_responses",
    )


def stream_host_windows(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
    window_seconds: int = WINDOW_SECONDS,
    max_delay: int = MAX_DELAY,
) -> DataFrame:
    """Aggregate container CPU and memory usage per host and window (five minutes by default).

    Only includes samples that arrive within `max_delay` seconds of their event time. Writes
    `host_windows`.
    """
    inputs = Inputs(spark, source)
    output_path = resolve_output_dir(spark, output_dir)
    aggregator = HostWindowAggregator(output_path, window_seconds, max_delay)
    for [points] in inputs.each_delivery([NODE_MANAGER.table], output_path, deliveries):
        aggregator.catch_up(points)
    return aggregator.table.read()


def stream_container_state(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Track every container's latest and peak usage, handling out-of-order samples.

    Writes `container_states`.
    """
    inputs = Inputs(spark, source)
    output_path = resolve_output_dir(spark, output_dir)
    aggregator = ContainerStateAggregator(output_path)
    for [points] in inputs.each_delivery([NODE_MANAGER.table], output_path, deliveries):
        aggregator.catch_up(points)
    return aggregator.read()


def stream_feature_stddev(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Incrementally update scaling statistics for container metrics without rereading history.

    Writes `metric_moments`.
    """
    inputs = Inputs(spark, source)
    output_path = resolve_output_dir(spark, output_dir)
    aggregator = MetricMomentsAggregator(output_path)
    for [points] in inputs.each_delivery([NODE_MANAGER.table], output_path, deliveries):
        aggregator.catch_up(points)
    return aggregator.table.read()
