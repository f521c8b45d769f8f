"""CPU and memory usage reports for applications, jobs and hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators import usage
from loadcast.plans.inputs import Inputs, Source
from loadcast.schemas import GRANT_COLUMNS
from loadcast.storage.workspace import materialize
from loadcast.time_range import DEFAULT_RANGE, TimeRange


def app_utilization(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Aggregate container samples by application and join the latest job history record.

    Returns one row per application, with its containers, hosts and time span, and its mean and peak
    measured usage. The job columns are null for applications with no history.
    """
    inputs = Inputs(spark, source)
    return usage.aggregate_application_usage(
        inputs.samples(time_range), inputs.executions()
    )


def predict_from_earlier_runs(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Predict each application's usage from runs of the same job that finished before it started.

    Returns predicted and actual usage, one row per application with a job. Prior runs are weighted
    equally, and runs still in progress are excluded. The prediction is null until a prior run has
    measurements.
    """
    runs = materialize(
        app_utilization(spark, source, time_range).filter("job_id IS NOT NULL")
    )
    usage_columns = [
        f"{prefix}_{metric}"
        for prefix in ("predicted", "mean")
        for metric in usage.USAGE_EXPRS
    ]
    predictions = usage.with_prior_run_averages(runs)
    return predictions.select(
        "app_id", "job_id", "first_time", "n_earlier", *usage_columns
    )


def host_hourly_load(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Compare each host's hourly CPU and memory metrics with those of its containers.

    Hours covered by only one of the three feeds are included, so collection gaps remain visible.
    """
    inputs = Inputs(spark, source)
    return usage.aggregate_hourly_host_load(
        inputs.samples(time_range),
        inputs.host_cpu(time_range),
        inputs.host_mem(time_range),
    )


def approx_usage_quantiles(
    spark: SparkSession, source: Source, time_range: TimeRange | None = None
) -> DataFrame:
    """Estimate container CPU and memory usage quantiles per job, for sizing allocations.

    Returns one row per job and metric. `p50`, `p90` and `p99` are observed values, within about 0.1
    percent of the exact rank.
    """
    inputs = Inputs(spark, source)
    return usage.estimate_job_usage_quantiles(inputs.samples(time_range), inputs.jobs())


def recommend_container_sizes(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    headroom_pct: int = 10,
    mem_step_mb: int = 512,
) -> DataFrame:
    """Recommend core and memory allocations that cover each job's peak container usage.

    Returns one row per job and allocated container size. The recommendation is the measured peak
    plus `headroom_pct` percent, rounded up to whole cores and multiples of `mem_step_mb`, or null
    if nothing was measured. A recommendation below the current allocation means the job is
    overprovisioned; one above it means the job is underprovisioned.
    """
    inputs = Inputs(spark, source)
    samples = inputs.samples(time_range, *GRANT_COLUMNS)
    return usage.recommend_allocations(
        samples, inputs.jobs(), headroom_pct, mem_step_mb
    )


def approx_active_containers(
    spark: SparkSession, source: Source, time_range: TimeRange | None = None
) -> DataFrame:
    """Estimate how many distinct containers, applications and hosts were active in each hour.

    Counts are exact up to about 16,000, and have a standard error of 0.8 percent above that.
    """
    return usage.estimate_hourly_activity(Inputs(spark, source).samples(time_range))
