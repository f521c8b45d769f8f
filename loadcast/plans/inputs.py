"""Single entry point for loading job inputs from any configured source."""

from __future__ import annotations

import os
from collections.abc import Collection, Iterator, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from loadcast.learning.model import Model, load_models
from loadcast.operators import cleaning, features, joins, ordering
from loadcast.schemas import (
    HOST_CPU,
    HOST_MEM,
    NODE_MANAGER,
    RECEIVED_AT,
    RESOURCE_MANAGER,
    SPARK_JVM,
    TABLE_SCHEMAS,
    Measurement,
)
from loadcast.sources import csv_files
from loadcast.sources.exports import read_export, repartition_for_parsing
from loadcast.sources.field_maps import FieldMap, select_fields
from loadcast.sources.metric_store import fetch_responses, resolve_field_names
from loadcast.sources.responses import (
    parse_responses,
    require_fields,
    explode_series,
    decode_points,
)
from loadcast.sources.settings import Sources
from loadcast.storage.paths import SharedPath
from loadcast.storage.workspace import materialize
from loadcast.streaming.feeds import read_feed, replay_tables
from loadcast.streaming.joins import StreamStaticJoin
from loadcast.time_range import TimeRange

Source = Sources | str | os.PathLike

# Names of the saved models that jobs use by default.
LIVE_CPU_MODEL = "cpu_live"
LIVE_MEM_MODEL = "mem_live"
UNTRAINED_CPU_MODEL = "cpu_start"
OUTDATED_CPU_MODEL = "cpu_old"
LOAD_CLASS_MODEL = "load_classes"

# Rows per parsing task needed to justify the task startup overhead.
RESPONSES_PER_TASK = 250
LINES_PER_TASK = 4000


class Inputs:
    """Loads job inputs as DataFrames. A time range of None disables time filtering."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self.sources = Sources.of(source)

    def export(self, table: str) -> DataFrame:
        """Read an exported table using its declared schema."""
        return self._read(table, TABLE_SCHEMAS[table])

    def points(
        self,
        measurement: Measurement,
        time_range: TimeRange | None,
        only_wanted: bool = True,
    ) -> DataFrame:
        """Return a measurement's raw points, applying its tag filter by default."""
        field_map = self.sources.fields.get(measurement.table, {})
        if store := self.sources.metric_store:
            if time_range is None:
                raise ValueError("reading from the metric store takes a time range")
            field_names = resolve_field_names(store, measurement, time_range, field_map)
            # Materialize so later actions see the same points without re-querying. The store filters
            # at nanosecond precision, so its response must not be filtered again by whole seconds.
            responses = fetch_responses(
                self.spark, store, measurement, time_range, only_wanted, field_names
            )
            return materialize(
                _decode_points(parse_responses(responses), measurement, field_names)
            )
        if self.sources.use_saved_responses:
            require_fields(
                explode_series(self.parsed_responses), measurement, field_map
            )
            points = _decode_points(self.parsed_responses, measurement, field_map)
        else:
            points = self._exported_points(measurement, time_range)
        points = cleaning.filter_by_time_range(points, time_range)
        return cleaning.wanted(points, measurement) if only_wanted else points

    def executions(self) -> DataFrame:
        """Return the job history, one row per execution. A database source is read only once."""
        if database := self.sources.job_database:
            db_fields = [
                field for field in TABLE_SCHEMAS["jobs_history"] if field != RECEIVED_AT
            ]
            field_map = self.sources.fields.get("jobs_history")
            return materialize(
                database.read(self.spark, StructType(db_fields), field_map)
            )
        return self.export("jobs_history").drop(RECEIVED_AT.name)

    def jobs(self) -> DataFrame:
        return cleaning.jobs(self.executions())

    def samples(self, time_range: TimeRange | None, *extra_columns: str) -> DataFrame:
        return cleaning.samples(self.points(NODE_MANAGER, time_range), *extra_columns)

    def host_cpu(self, time_range: TimeRange | None, *extra_columns: str) -> DataFrame:
        return cleaning.host_cpu(self.points(HOST_CPU, time_range), *extra_columns)

    def host_mem(self, time_range: TimeRange | None, *extra_columns: str) -> DataFrame:
        return cleaning.host_mem(self.points(HOST_MEM, time_range), *extra_columns)

    def cluster_metrics(self, time_range: TimeRange | None) -> DataFrame:
        return cleaning.cluster_metrics(self.points(RESOURCE_MANAGER, time_range))

    def jvm_metrics(self, time_range: TimeRange | None) -> DataFrame:
        return cleaning.jvm_metrics(self.points(SPARK_JVM, time_range))

    def telemetry(self, time_range: TimeRange | None) -> cleaning.Telemetry:
        """Return the four cleaned tables that are joined to build the training table."""
        return cleaning.Telemetry(
            self.samples(time_range),
            self.host_cpu(time_range),
            self.host_mem(time_range),
            self.jobs(),
        )

    def telemetry_around(
        self, time_range: TimeRange, seconds: int
    ) -> cleaning.Telemetry:
        """Return `telemetry`, padding the time range of the host points by `seconds`."""
        padded = time_range.widened(seconds)
        return cleaning.Telemetry(
            self.samples(time_range),
            self.host_cpu(padded),
            self.host_mem(padded),
            self.jobs(),
        )

    def arrivals(self, time_range: TimeRange | None) -> cleaning.Telemetry:
        """Return `telemetry`, including each row's arrival time."""
        if self.sources.metric_store or self.sources.job_database:
            raise ValueError("only exports record when a row was received")
        return cleaning.Telemetry(
            self.samples(time_range, RECEIVED_AT.name),
            self.host_cpu(time_range, RECEIVED_AT.name),
            self.host_mem(time_range, RECEIVED_AT.name),
            cleaning.jobs(self.export("jobs_history"), RECEIVED_AT.name),
        )

    def wide_rows(
        self, time_range: TimeRange | None, feature_columns: Collection[str] = ()
    ) -> DataFrame:
        """Build the training table; see `with_features`."""
        return self.with_features(
            joins.wide_rows(self.telemetry(time_range)), feature_columns
        )

    def with_features(
        self, wide_df: DataFrame, feature_columns: Collection[str]
    ) -> DataFrame:
        """Add the encoded user account to the training rows if `feature_columns` requires it."""
        return (
            features.encode(wide_df, self.export("user_codes"))
            if "user_code" in feature_columns
            else wide_df
        )

    def responses(self) -> DataFrame:
        """Read the saved metric store responses."""
        scan = self.export("metric_responses")
        return repartition_for_parsing(scan, scan, RESPONSES_PER_TASK)

    @cached_property
    def parsed_responses(self) -> DataFrame:
        """The saved responses, parsed once and reused across measurements."""
        return materialize(parse_responses(self.responses()))

    def feature_lines(self) -> DataFrame:
        """Read feature export lines, flagging each file's first and last line as `is_edge`."""
        scan = self._lines("feature_csv")
        return repartition_for_parsing(
            ordering.flag_boundary_rows(scan, "file_name", "line_id"),
            scan,
            LINES_PER_TASK,
        )

    def legacy_lines(self) -> DataFrame:
        """Read the lines of the legacy headerless exports."""
        scan = self._lines("legacy_csv")
        return repartition_for_parsing(scan, scan, LINES_PER_TASK)

    @property
    def models_path(self) -> str:
        return self.sources.models_path or self.sources.export_path("saved_models")

    def models(self, *names: str) -> list[Model]:
        return load_models(self.spark, self.models_path, names)

    def model(self, name: str) -> Model:
        return self.models(name)[0]

    def each_delivery(
        self, tables: Sequence[str], work_dir: SharedPath, deliveries: int
    ) -> Iterator[list[DataFrame]]:
        """Yield the streaming DataFrames for `tables` whenever new data is available.

        Yields once for live feeds, and once per delivery when replaying exports in `work_dir`.
        """
        if self.sources.feed_dir:
            live_dir = SharedPath(self.spark, self.sources.feed_dir)
            batch_bytes = self.sources.feed_batch_bytes
            fields = self.sources.fields
            yield [
                read_feed(live_dir, table, batch_bytes, fields.get(table))
                for table in tables
            ]
            return
        replay_dir = work_dir / "feeds"
        streams = [read_feed(replay_dir, table) for table in tables]
        for _ in replay_tables(
            {table: self.export(table) for table in tables}, replay_dir, deliveries
        ):
            yield streams

    def stored_partners(self, time_range: TimeRange | None) -> StreamStaticJoin:
        """Build the stream-static join that enriches container samples with host and job data."""
        cpu = self.host_cpu(time_range)
        mem = self.host_mem(time_range)
        return StreamStaticJoin(cpu, mem, self.jobs(), time_range)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        path = self.sources.export_path(table)
        if field_map := self.sources.fields.get(table):
            return select_fields(self.spark.read.parquet(path), schema, field_map, path)
        return read_export(self.spark, path, schema)

    def _exported_points(
        self, measurement: Measurement, time_range: TimeRange | None
    ) -> DataFrame:
        date_column = self.sources.date_partition
        if date_column is None or time_range is None:
            return self.export(measurement.table)
        points = self._read(
            measurement.table, measurement.schema.add(date_column, DateType())
        )
        return points.filter(time_range.touches(date_column)).drop(date_column)

    def _lines(self, table: str) -> DataFrame:
        if self.sources.csv_path is None:
            return self.export(table)
        lines = csv_files.read_lines(self.spark, self.sources.csv_path)
        indexed = ordering.index_rows(lines, csv_files.LINE_ORDER)
        return indexed.rows.selectExpr("ordinal AS line_id", "file_name", "line")


def _decode_points(
    parsed_df: DataFrame, measurement: Measurement, field_map: FieldMap
) -> DataFrame:
    return decode_points(explode_series(parsed_df), measurement, field_map).drop(
        "response_id"
    )
