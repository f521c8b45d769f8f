"""Data quality reports on data loss and misleading training inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators import quality
from loadcast.operators.grouping import union_all
from loadcast.operators.joins import CLOCK_TOLERANCE
from loadcast.plans.inputs import Inputs, Source
from loadcast.schemas import (
    CONTAINER_METRICS,
    CPU_METRICS,
    FEATURES,
    HOST_CPU,
    HOST_MEM,
    LABELS,
    MEM_METRICS,
    NODE_MANAGER,
    RESOURCE_MANAGER,
    SPARK_JVM,
)
from loadcast.time_range import DEFAULT_RANGE, TimeRange


def row_counts(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Count rows per source, join and split, to show where a run loses or gains data.

    Returns twelve rows: the six sources, then `cpu_mem`, `host_containers` and `wide` after each
    join, then `labelled`, `train` and `test`.
    """
    inputs = Inputs(spark, source)
    telemetry = inputs.telemetry(time_range)
    other_sources = {
        "cluster": inputs.points(RESOURCE_MANAGER, time_range),
        "driver": inputs.points(SPARK_JVM, time_range),
        "jobs": telemetry.jobs,
    }
    return quality.count_join_stages(telemetry).unionByName(
        quality.count_rows(other_sources)
    )


def join_loss_by_host(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Report per host why samples are dropped by the training table joins.

    Returns one row per host and outcome. Each sample is counted once, under the first matching
    outcome: `no_host`, `bad_id`, `clock_offset` (host state exists within two seconds, but not at
    the sample's timestamp), `no_host_state`, `no_history` or `joined`.
    """
    telemetry = Inputs(spark, source).telemetry_around(time_range, CLOCK_TOLERANCE)
    return quality.join_outcomes(telemetry)


def collection_gaps(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    max_gap_seconds: int = 300,
) -> DataFrame:
    """Find gaps in host CPU or memory collection, which leave samples without host state.

    Returns one row per `feed`, host and gap longer than `max_gap_seconds`, between the reports at
    `last_time` and `next_time`. `next_time` is null if the gap extends to the end of the range.
    """
    inputs = Inputs(spark, source)
    feeds = {
        feed.table: inputs.points(feed, time_range) for feed in (HOST_CPU, HOST_MEM)
    }
    return quality.find_reporting_gaps(
        feeds, max_gap_seconds, until=time_range.last_second
    )


def missing_metric_profile(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Profile missing values per metric and day, to show how much model input is imputed.

    Counts nulls and values that arrived as -1 separately, and reports the range of the rest.
    """
    inputs = Inputs(spark, source)
    metric_groups = (
        (HOST_CPU, CPU_METRICS),
        (HOST_MEM, MEM_METRICS),
        (NODE_MANAGER, CONTAINER_METRICS),
    )
    return union_all(
        quality.profile_missing_values(inputs.points(measurement, time_range), metrics)
        for measurement, metrics in metric_groups
    )


def feature_label_correlation(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Correlate each feature with each label, for feature selection and leakage detection.

    Returns one row per feature and label, over the rows where both were measured. The correlation
    is null if either is constant.
    """
    wide_df = Inputs(spark, source).wide_rows(time_range)
    return quality.compute_correlations(wide_df, FEATURES, LABELS)
