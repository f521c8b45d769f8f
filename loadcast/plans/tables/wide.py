"""Jobs that build the training table: container samples joined with host state and job history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators import joins
from loadcast.plans.inputs import Inputs, Source, Sources
from loadcast.schemas import FEATURE_CSV_CELLS
from loadcast.sources.csv_files import export_csv
from loadcast.sources.responses import get_undecodable_records
from loadcast.storage.workspace import resolve_output_dir, write_table
from loadcast.time_range import DEFAULT_RANGE, TimeRange


def wide_table(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the training table from the samples that match both a host state and a job record.

    Writes `wide_table`.
    """
    wide_df = Inputs(spark, source).wide_rows(time_range)
    return write_table(wide_df, resolve_output_dir(spark, output_dir) / "wide_table")


def wide_table_keep_unmatched(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Build the training table, keeping unmatched samples and flagging which joins matched.

    Columns from an unmatched input are null. The rows where `has_cpu`, `has_mem` and `has_job` are
    all true correspond to `wide_table`.
    """
    return joins.wide_rows_with_gaps(Inputs(spark, source).telemetry(time_range))


def wide_table_nearest_state(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    output_dir: str | None = None,
    tolerance: int = joins.CLOCK_TOLERANCE,
) -> DataFrame:
    """Build the training table, tolerating clock skew between samples and their hosts.

    Each sample joins the nearest host state within `tolerance` seconds, using the earlier state on
    ties. `clock_offset` is the sample time minus the state time; the rows where it is 0 correspond
    to `wide_table`. Writes `wide_table_nearest_state`.
    """
    telemetry = Inputs(spark, source).telemetry_around(time_range, tolerance)
    wide_df = joins.join_nearest_host_state(telemetry, tolerance)
    return write_table(
        wide_df, resolve_output_dir(spark, output_dir) / "wide_table_nearest_state"
    )


def wide_table_all_sources(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the training table enriched with cluster metrics and application JVM gauges.

    Writes `wide_table_all_sources`.
    """
    inputs = Inputs(spark, source)
    wide_df = joins.join_all_sources(
        inputs.telemetry(time_range),
        inputs.cluster_metrics(time_range),
        inputs.jvm_metrics(time_range),
    )
    return write_table(
        wide_df, resolve_output_dir(spark, output_dir) / "wide_table_all_sources"
    )


def wide_table_from_responses(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the training table directly from saved responses, parsing each body once.

    Writes `wide_table`, and `quarantine` with the bodies and rows that could not be decoded.
    """
    inputs = Inputs(
        spark, replace(Sources.of(source), metric_store=None, use_saved_responses=True)
    )
    output_path = resolve_output_dir(spark, output_dir)
    write_table(
        get_undecodable_records(inputs.parsed_responses), output_path / "quarantine"
    )
    return write_table(inputs.wide_rows(time_range), output_path / "wide_table")


def export_features_csv(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the training table as headerless CSV, in the column order that the CSV jobs expect.

    Writes the plain directory `features_csv` and returns its contents. Any previous export is
    moved to `replaced`.
    """
    features_df = (
        Inputs(spark, source).wide_rows(time_range).selectExpr(*FEATURE_CSV_CELLS)
    )
    return export_csv(
        features_df, resolve_output_dir(spark, output_dir), "features_csv"
    )
