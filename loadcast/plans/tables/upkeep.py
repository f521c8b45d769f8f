"""Jobs that build tables incrementally. Each resumes when rerun with the same `output_dir`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from loadcast.functions.times import arrived_before
from loadcast.operators import joins, quality, upkeep
from loadcast.operators.cleaning import Telemetry
from loadcast.plans.inputs import Inputs, Source
from loadcast.schemas import (
    CONTAINER_METRICS,
    MEASUREMENTS,
    NODE_MANAGER,
    WIDE_SCHEMA,
    Measurement,
)
from loadcast.session import run_concurrently
from loadcast.storage.workspace import resolve_output_dir
from loadcast.time_range import DAY, DEFAULT_RANGE, TimeRange


@dataclass(frozen=True)
class Build:
    """A build of one time range, with an optional exclusive arrival cutoff in epoch seconds."""

    run_no: int
    time_range: TimeRange
    received_before: int | None = None


# A build at 00:00 on 7 August 2017, and a later one that reprocesses 6 August.
DEFAULT_BUILDS = (
    Build(
        1, TimeRange.between_seconds(1501758105, 1502064000), received_before=1502064000
    ),
    Build(2, TimeRange.between_seconds(1501977600, 1502196168)),
)


def extract_metric_range(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    output_dir: str | None = None,
    slice_seconds: int = DAY,
) -> DataFrame:
    """Extract the tag-filtered points of all five measurements, one time slice at a time.

    Writes one table per measurement and returns their daily row counts. Each table tracks its
    completed slices. A slice overwrites its time range, so overlapping runs add no duplicates.
    """
    inputs = Inputs(spark, source)
    output_path = resolve_output_dir(spark, output_dir)

    def extract_measurement(measurement: Measurement) -> DataFrame:
        table = upkeep.open_daily_table(
            output_path / measurement.table, measurement.schema
        )
        for time_slice in time_range.slices(slice_seconds):
            slice_id = f"{time_slice.start_ns}..{time_slice.end_ns}"
            if slice_id not in table.applied:
                upkeep.overwrite_time_range(
                    table, inputs.points(measurement, time_slice), time_slice, slice_id
                )
        return table.read()

    extracted_dfs = run_concurrently(spark, extract_measurement, MEASUREMENTS.values())
    return quality.compute_daily_coverage(
        dict(zip(MEASUREMENTS, extracted_dfs)), "count(*) AS n_rows"
    )


def upsert_container_points(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert container points from daily batches that may contain duplicates and corrections.

    Writes `container_points`. Keeps the latest record per key by `received_at`, breaking ties by
    the greatest metric values, so the result does not depend on batch order.
    """
    keys = ["time", *NODE_MANAGER.tags]
    precedence = ["received_at", *CONTAINER_METRICS]
    points_df = (
        Inputs(spark, source).points(NODE_MANAGER, None).selectExpr(*keys, *precedence)
    )
    deduplicate = partial(upkeep.keep_greatest, keys=keys, precedence=precedence)
    path = resolve_output_dir(spark, output_dir) / "container_points"
    table = upkeep.open_daily_table(path, points_df.schema, combine=deduplicate)
    batches = upkeep.list_pending_batches([points_df], table)
    pending_df = upkeep.sort_into_deliveries(points_df, batches)
    for batch in batches:
        table.append(batch.of(pending_df), batch.name)
    return table.read().drop("received_at")


def upsert_wide_table_range(
    spark: SparkSession,
    source: Source,
    builds: Sequence[Build] = DEFAULT_BUILDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the training table from overlapping builds, each overwriting only its own time range.

    Writes `wide_table`, where `run_no` identifies the build that wrote each row.
    """
    inputs = Inputs(spark, source)
    schema = StructType([*WIDE_SCHEMA, StructField("run_no", IntegerType())])
    table = upkeep.open_daily_table(
        resolve_output_dir(spark, output_dir) / "wide_table", schema
    )
    for build in builds:
        if build.received_before is None:
            telemetry = inputs.telemetry(build.time_range)
        else:
            cutoff_filter = arrived_before(build.received_before)
            arrivals = inputs.arrivals(build.time_range)
            telemetry = Telemetry(
                *(df.filter(cutoff_filter).drop("received_at") for df in arrivals)
            )
        wide_df = joins.wide_rows(telemetry, f"{build.run_no} AS run_no")
        upkeep.overwrite_time_range(table, wide_df, build.time_range)
    return table.read()


def backfill_late_arrivals(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the training table in daily batches, backfilling samples whose matches arrive late.

    Writes `wide_table`, which records the day each row was added, `received` and `active_days`.
    """
    arrivals = Inputs(spark, source).arrivals(time_range)
    backfill = upkeep.Backfill(resolve_output_dir(spark, output_dir))
    backfill.catch_up(arrivals, upkeep.list_pending_batches(arrivals, backfill.table))
    return backfill.table.read()
