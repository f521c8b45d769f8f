"""Jobs that read and filter the inputs without modifying their values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators import collecting, ordering
from loadcast.plans.inputs import Inputs, Source
from loadcast.schemas import (
    HOST_CPU,
    LABELS,
    MEASUREMENTS,
    NODE_MANAGER,
    RESOURCE_MANAGER,
    SPARK_JVM,
)
from loadcast.time_range import DEFAULT_RANGE, TimeRange


def scan_metrics(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    measurement: str = "host_mem",
) -> DataFrame:
    """Read all points of one measurement between two exclusive nanosecond bounds.

    `measurement` is the table name. Times are epoch seconds; nulls and duplicates are preserved.
    """
    if measurement not in MEASUREMENTS:
        raise ValueError(
            f"no measurement {measurement!r}; choose from {', '.join(MEASUREMENTS)}"
        )
    points_df = Inputs(spark, source).points(
        MEASUREMENTS[measurement], time_range, only_wanted=False
    )
    return points_df.drop("received_at")


def scan_jobs_history(spark: SparkSession, source: Source) -> DataFrame:
    """Read all job executions with their application ID, application master resources and duration.

    Reads from the table export or the job database. Values are not filled or trimmed, and rows
    without an application ID are kept.
    """
    return Inputs(spark, source).executions()


def filter_time_range(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Filter node manager points, including daemon points, to a time range."""
    return scan_metrics(spark, source, time_range, NODE_MANAGER.table)


def filter_cpu_total(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Filter host CPU points to all-core totals, since per-core points would fan out a join."""
    return Inputs(spark, source).points(HOST_CPU, time_range).drop("received_at")


def filter_containers(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Filter node manager points to container metrics, excluding the daemon's own metrics."""
    return Inputs(spark, source).points(NODE_MANAGER, time_range).drop("received_at")


def filter_cluster_metrics(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Filter resource manager points to cluster-wide metrics, excluding queue metrics."""
    return (
        Inputs(spark, source).points(RESOURCE_MANAGER, time_range).drop("received_at")
    )


def filter_driver_jvm(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Filter Spark application points to driver JVM metrics, excluding executor metrics."""
    return Inputs(spark, source).points(SPARK_JVM, time_range).drop("received_at")


def page_rows(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    offset: int = 500,
    limit: int = ordering.PAGE_SIZE,
) -> DataFrame:
    """Return one page of container samples, sorted deterministically so pagination skips no rows.

    Sorts by time, hostname, source, CPU usage and memory usage, with nulls first. Intended for
    previews; no other job paginates a table.
    """
    columns = ["time", *NODE_MANAGER.tags, *LABELS]
    points_df = Inputs(spark, source).points(NODE_MANAGER, time_range)
    return ordering.page(points_df.selectExpr(*columns), columns, offset, limit)


def group_series(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Group node manager points into one time-ordered series per hostname, source and day.

    Times, CPU usage and memory usage are equal-length arrays for plotting. Tags are not normalized,
    and nulls and duplicates are preserved. Fails if a series is too large for a single row.
    """
    points_df = Inputs(spark, source).points(
        NODE_MANAGER, time_range, only_wanted=False
    )
    return collecting.collect_daily_series(points_df, NODE_MANAGER.tags)
