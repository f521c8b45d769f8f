"""Jobs that clean each input before joining. Missing metrics are filled with -1."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loadcast.functions.values import MISSING_VALUE, fill_metric_columns
from loadcast.operators import collecting, features
from loadcast.plans.inputs import Inputs, Source
from loadcast.schemas import HOST_CPU, NODE_MANAGER
from loadcast.time_range import DEFAULT_RANGE, TimeRange


def project_host_cpu(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Clean each host's total CPU points, selecting four metrics and the collector's user name."""
    return Inputs(spark, source).host_cpu(time_range)


def project_host_mem(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Clean each host's memory points, selecting the percentage of available memory."""
    return Inputs(spark, source).host_mem(time_range)


def project_containers(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Clean container samples and derive the normalized host and application ID join keys.

    Samples whose container ID contains no application ID are kept with a null `app_id`.
    """
    return Inputs(spark, source).samples(time_range)


def project_cluster_metrics(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Clean the resource manager's cluster-wide points, keyed by time and host."""
    return Inputs(spark, source).cluster_metrics(time_range)


def project_driver_jvm(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Clean the JVM gauges of Spark applications and add an exact numeric application ID."""
    return Inputs(spark, source).jvm_metrics(time_range)


def project_jobs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the job history keyed by application ID. Unlike in metrics, nulls are not filled."""
    return Inputs(spark, source).jobs()


def fill_missing(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange | None = None,
    fill_value: float = MISSING_VALUE,
) -> DataFrame:
    """Replace null node manager metrics with `fill_value`, leaving null tags unchanged."""
    points_df = Inputs(spark, source).points(
        NODE_MANAGER, time_range, only_wanted=False
    )
    return points_df.selectExpr(
        "time",
        *NODE_MANAGER.tags,
        *fill_metric_columns(NODE_MANAGER.metrics, fill_value),
    )


def encode_category(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange | None = None,
    dictionary: DataFrame | Mapping[str, int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Dictionary-encode the collector's user name for each host CPU point.

    `dictionary` defaults to the `user_codes` table. Unknown names are encoded as -1, or fail the
    job if `strict` is set.
    """
    inputs = Inputs(spark, source)
    points_df = inputs.points(HOST_CPU, time_range, only_wanted=False)
    user_codes = inputs.export("user_codes") if dictionary is None else dictionary
    return features.encode(
        points_df.selectExpr("time", *HOST_CPU.tags), user_codes, strict=strict
    )


def merge_by_key(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Collect container samples into one snapshot row per host and second.

    `metrics` concatenates the six metrics of each container in `container_ids` order, without
    summing them. Fails if a snapshot is too large for a single row.
    """
    return collecting.concatenate_samples(Inputs(spark, source).samples(time_range))
