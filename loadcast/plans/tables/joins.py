"""Individual joins for the training table. Duplicate keys fan out; null keys never match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators import joins
from loadcast.operators.skew import skew_safe_join
from loadcast.plans.inputs import Inputs, Source
from loadcast.schemas import HOST_KEY, HOST_SAMPLE_COLUMNS, JOB_COLUMNS, SAMPLE_COLUMNS
from loadcast.time_range import DEFAULT_RANGE, TimeRange


def join_cpu_mem(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Join CPU and memory points on time and host to build the host state."""
    inputs = Inputs(spark, source)
    return joins.join_host_metrics(
        inputs.host_cpu(time_range), inputs.host_mem(time_range)
    )


def join_host_containers(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Join container samples with host state, including samples of jobs that are still running."""
    inputs = Inputs(spark, source)
    cpu_df = inputs.host_cpu(time_range)
    mem_df = inputs.host_mem(time_range)
    joined_df = joins.with_host_state(inputs.samples(time_range), cpu_df, mem_df)
    return joined_df.selectExpr(*HOST_SAMPLE_COLUMNS)


def join_job_history(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Inner join container samples with the job history on application ID."""
    inputs = Inputs(spark, source)
    joined_df = joins.with_jobs(inputs.samples(time_range), inputs.jobs())
    return joined_df.selectExpr(*HOST_KEY, *SAMPLE_COLUMNS, *JOB_COLUMNS)


def join_inner(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Inner join container samples with available host memory on time and host."""
    inputs = Inputs(spark, source)
    return skew_safe_join(
        inputs.samples(time_range), inputs.host_mem(time_range), HOST_KEY
    )


def join_left(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Left join host CPU points with memory points, leaving memory null for unmatched rows."""
    inputs = Inputs(spark, source)
    return joins.join_host_metrics(
        inputs.host_cpu(time_range), inputs.host_mem(time_range), "left"
    )


def join_cluster_metrics(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Join cluster metrics to the container samples from the resource manager's host.

    Samples from other hosts are dropped; `wide_table_all_sources` keeps them.
    """
    inputs = Inputs(spark, source)
    cluster_df = inputs.cluster_metrics(time_range)
    return joins.with_cluster_metrics(inputs.samples(time_range), cluster_df)


def join_driver_jvm(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Left join container samples with the JVM gauges of their Spark application.

    Unmatched samples get zeros. A gauge of -1 means that the application reported at that second
    but omitted this gauge.
    """
    inputs = Inputs(spark, source)
    return joins.with_jvm_metrics(
        inputs.samples(time_range), inputs.jvm_metrics(time_range)
    )
