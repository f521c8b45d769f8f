"""Filters and projections that prepare raw data points for the joins and models.

The projections fill null metrics with -1 but leave tags unchanged, so a null join key never
matches. Columns listed in `extra_cols` are passed through.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from loadcast.functions.identifiers import (
    encode_application_id,
    extract_application_id,
    extract_host,
)
from loadcast.functions.values import fill_metric_columns, text_literal
from loadcast.schemas import (
    CLUSTER_METRICS,
    CONTAINER_METRICS,
    CPU_METRICS,
    JOB_COLUMNS,
    JVM_METRICS,
    MEM_METRICS,
    Measurement,
)
from loadcast.time_range import TimeRange


class Telemetry(NamedTuple):
    """The cleaned DataFrames that are joined to build the training table."""

    samples: DataFrame
    cpu: DataFrame
    mem: DataFrame
    jobs: DataFrame


def filter_by_time_range(df: DataFrame, time_range: TimeRange | None) -> DataFrame:
    """Filter rows to `time_range`, or return all rows if it is None."""
    return df if time_range is None else df.filter(time_range.holds())


def wanted(df: DataFrame, measurement: Measurement) -> DataFrame:
    """Apply the measurement's tag filters. Matching is case-sensitive and nulls never match."""
    for tag, substring in measurement.wanted.items():
        df = df.filter(f"contains({tag}, {text_literal(substring)})")
    return df


def host_cpu(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select host CPU metrics and the collector's user name, keyed by time and host."""
    return df.selectExpr(
        "time", "host", *fill_metric_columns(CPU_METRICS), "user_name", *extra_cols
    )


def host_mem(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select available host memory, keyed by time and host."""
    return df.selectExpr("time", "host", *fill_metric_columns(MEM_METRICS), *extra_cols)


def samples(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select container samples with the bare host name and the container id's application id."""
    return df.selectExpr(
        "time",
        f"{extract_host('hostname')} AS host",
        *fill_metric_columns(CONTAINER_METRICS),
        "source AS container_id",
        f"{extract_application_id('source')} AS app_id",
        *extra_cols,
    )


def cluster_metrics(df: DataFrame) -> DataFrame:
    """Select the scheduler's cluster-wide metrics, keyed by time and scheduler host."""
    return df.selectExpr(
        "time",
        f"{extract_host('hostname')} AS host",
        *fill_metric_columns(CLUSTER_METRICS),
    )


def jvm_metrics(df: DataFrame) -> DataFrame:
    """Select JVM gauges, keyed by time and application, and add a numeric application id."""
    return df.selectExpr(
        "time",
        "app_id",
        f"{encode_application_id('app_id')} AS app_number",
        *fill_metric_columns(JVM_METRICS),
    )


def jobs(executions_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the job history columns for each application, preserving nulls."""
    return executions_df.selectExpr("app_id", *JOB_COLUMNS, *extra_cols)
