"""Streaming aggregations of container samples, maintained incrementally in stored tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loadcast.operators.grouping import aggregate
from loadcast.operators.scaling import compute_moments
from loadcast.operators.upkeep import open_daily_table, keep_greatest
from loadcast.operators.usage import USAGE_EXPRS
from loadcast.schemas import CONTAINER_METRICS
from loadcast.storage.journal import record_or_validate_settings
from loadcast.storage.paths import SharedPath
from loadcast.storage.versioned import VersionedTable
from loadcast.storage.workspace import computed
from loadcast.streaming.joins import (
    MAX_DELAY,
    extract_container_samples,
    filter_on_time_points,
)
from loadcast.streaming.sinks import run_until_drained, foreach_batch_writer

WINDOW_SECONDS = 300


class HostWindowAggregator:
    """Aggregates mean and peak resource usage per host and tumbling window.

    Uses update output mode, so the latest windows are written without waiting for the watermark.
    """

    LAYOUT = """host string, window_start bigint, n_samples bigint,
        mean_cpu_pct double, max_cpu_pct double, mean_mem_mb double, max_mem_mb double"""

    def __init__(
        self,
        base_dir: SharedPath,
        seconds: int = WINDOW_SECONDS,
        max_delay: int = MAX_DELAY,
    ) -> None:
        record_or_validate_settings(base_dir, seconds=seconds, max_delay=max_delay)
        self._folder = base_dir
        self._seconds = seconds
        self._max_delay = max_delay
        schema = StructType.fromDDL(self.LAYOUT)
        deduplicate = partial(
            keep_greatest, keys=["host", "window_start"], precedence=["n_samples"]
        )
        self.table = open_daily_table(
            base_dir / "host_windows", schema, "window_start", deduplicate
        )

    def catch_up(self, points_df: DataFrame) -> None:
        """Process all new records in a stream of NodeManager data points."""
        windowed_df = aggregate(
            extract_container_samples(
                filter_on_time_points(points_df, self._max_delay), "event_time"
            ),
            ["host", f"window(event_time, '{self._seconds} seconds')"],
            "count(*) AS n_samples",
            *(
                f"{agg}({expr}) AS {agg}_{metric}"
                for metric, expr in USAGE_EXPRS.items()
                for agg in ("mean", "max")
            ),
        ).selectExpr("* EXCEPT (window)", "unix_seconds(window.start) AS window_start")
        writer = foreach_batch_writer(
            windowed_df, self._folder / "checkpoint", self._store, "update"
        )
        run_until_drained(points_df.sparkSession, writer)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed(batch_df) as updates_df:
            self.table.append(updates_df, batch_id)


class ContainerStateAggregator:
    """Tracks the latest and peak resource usage of each container.

    Arbitrarily late samples must be counted, so state can never be evicted. To avoid unbounded
    streaming state, each micro-batch appends partial aggregates that the table merges on read.
    """

    LAYOUT = """container_id string, app_id string, n_samples bigint,
        first_time bigint, last_time bigint,
        latest_cpu_pct struct<time: bigint, value: double>, peak_cpu_pct double,
        latest_mem_mb struct<time: bigint, value: double>, peak_mem_mb double"""

    # Application IDs are assigned in start order, so only a few partitions ever need compaction.
    PARTITION = (
        "nvl(try_cast(substring_index(app_id, '_', -1) AS BIGINT) div 10000 % 4096, -1)"
    )

    def __init__(self, base_dir: SharedPath) -> None:
        self._folder = base_dir
        path = base_dir / "container_states"
        schema = StructType.fromDDL(self.LAYOUT)
        self.table = VersionedTable(path, schema, self.PARTITION, self._combine)

    def catch_up(self, points_df: DataFrame) -> None:
        """Process all new records in a stream of NodeManager data points."""
        partial_aggs_df = extract_container_samples(points_df).selectExpr(
            "container_id",
            "app_id",
            "1L AS n_samples",
            "time AS first_time",
            "time AS last_time",
            *(
                f"nvl2({expr}, (time, {expr} AS value), NULL) AS latest_{metric}"
                for metric, expr in USAGE_EXPRS.items()
            ),
            *(f"{expr} AS peak_{metric}" for metric, expr in USAGE_EXPRS.items()),
        )
        writer = foreach_batch_writer(
            partial_aggs_df, self._folder / "checkpoint", self.table.append
        )
        run_until_drained(points_df.sparkSession, writer)

    def read(self) -> DataFrame:
        """Return the current state, with one row per container."""
        state_df = self.table.read()
        return state_df.selectExpr(
            *(
                f"{c}.value AS {c}" if c.startswith("latest_") else c
                for c in state_df.columns
            )
        )

    @staticmethod
    def _combine(partial_aggs_df: DataFrame) -> DataFrame:
        max_columns = [
            "last_time",
            *(
                f"{stat}_{metric}"
                for metric in USAGE_EXPRS
                for stat in ("latest", "peak")
            ),
        ]
        return aggregate(
            partial_aggs_df,
            ["container_id", "app_id"],
            "sum(n_samples) AS n_samples",
            "min(first_time) AS first_time",
            *(f"max({column}) AS {column}" for column in max_columns),
        )


class MetricMomentsAggregator:
    """Tracks count, mean and standard deviation per container metric in one row of streaming state."""

    LAYOUT = "metric string, n_rows bigint, mean double, stddev double"

    def __init__(self, base_dir: SharedPath) -> None:
        self._folder = base_dir
        self.table = VersionedTable(
            base_dir / "metric_moments", StructType.fromDDL(self.LAYOUT)
        )

    def catch_up(self, points_df: DataFrame) -> None:
        """Process all new records in a stream of NodeManager data points."""
        moments_df = compute_moments(
            extract_container_samples(points_df), CONTAINER_METRICS
        ).filter("n_rows > 0")
        writer = foreach_batch_writer(
            moments_df, self._folder / "checkpoint", self._store, "complete"
        )
        run_until_drained(points_df.sparkSession, writer)

    def _store(self, batch_df: DataFrame, _batch_id: int) -> None:
        self.table.replace(batch_df.withColumnRenamed("feature", "metric"))
