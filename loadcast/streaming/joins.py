"""Stream-static and stream-stream joins for container samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from loadcast.functions.times import arrived_within, period_start
from loadcast.operators import cleaning, joins
from loadcast.operators.grouping import aggregate, union_all
from loadcast.operators.narrowing import prune_to_samples
from loadcast.schemas import (
    CONTAINER_METRICS,
    HOST_CPU,
    HOST_MEM,
    HOST_SAMPLE_COLUMNS,
    NODE_MANAGER,
)
from loadcast.session import get_shuffle_partitions
from loadcast.storage.paths import SharedPath
from loadcast.storage.versioned import VersionedTable
from loadcast.storage.workspace import computed, materialize, temporary_scratch
from loadcast.streaming.sinks import run_until_drained, foreach_batch_writer
from loadcast.time_range import HOUR, TimeRange

# How long before or after its event time a point may arrive and still count as on time.
MAX_DELAY = HOUR
# A host runs several containers at once, so its replicated rows are still smaller than the samples.
NUM_SALTS = 4

LIVE_FEEDS = (NODE_MANAGER, HOST_CPU, HOST_MEM)


def extract_container_samples(points_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract cleaned container samples from node-manager points."""
    return cleaning.samples(cleaning.wanted(points_df, NODE_MANAGER), *extra_columns)


def filter_on_time_points(
    points_df: DataFrame, max_delay: int = MAX_DELAY
) -> DataFrame:
    """Filter to on-time points and add a watermarked `event_time` column.

    A point may be `max_delay` late after a previous one was equally early, so the watermark delay
    is just over twice that. The watermark therefore only evicts state and drops no on-time points.
    """
    on_time_df = points_df.filter(arrived_within(max_delay))
    timestamped_df = on_time_df.selectExpr("*", "timestamp_seconds(time) AS event_time")
    return timestamped_df.withWatermark("event_time", f"{2 * max_delay + 1} seconds")


@dataclass(frozen=True)
class StreamStaticJoin:
    """Joins streaming samples to host metrics and job history that are already complete.

    The join is stateless. It runs per micro-batch so that host metrics are read only for the times
    in that batch, whereas a plain stream-static join would scan the full history.
    """

    cpu: DataFrame
    mem: DataFrame
    jobs: DataFrame
    time_range: TimeRange | None = None

    def catch_up(
        self,
        points_df: DataFrame,
        checkpoint: SharedPath,
        batch_handler: Callable[[DataFrame, int], None],
    ) -> None:
        """Pass the training rows for each new batch of node-manager points to `batch_handler`."""

        def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
            with computed(cleaning.samples(batch_df)) as samples_df:
                telemetry = cleaning.Telemetry(
                    samples_df, self.cpu, self.mem, self.jobs
                )
                batch_handler(joins.wide_rows(prune_to_samples(telemetry)), batch_id)

        containers_df = cleaning.wanted(
            cleaning.filter_by_time_range(points_df, self.time_range), NODE_MANAGER
        )
        projected_df = containers_df.selectExpr(
            "time", *NODE_MANAGER.tags, *CONTAINER_METRICS
        )
        run_until_drained(
            points_df.sparkSession,
            foreach_batch_writer(projected_df, checkpoint, enrich_batch),
        )


def join_live_feeds(
    containers_df: DataFrame,
    cpu_df: DataFrame,
    mem_df: DataFrame,
    max_delay: int = MAX_DELAY,
    num_salts: int = NUM_SALTS,
    is_new_expr: str = "true",
) -> DataFrame:
    """Join the on-time points of three streams on event time and host, in any arrival order.

    Event time is part of the join key, so a buffered row is evicted once no match can arrive, and
    even the busiest host is distributed by time. A hot key occurs only when a collector floods its
    feed with duplicates of one sample. Samples are therefore salted by file name and row index
    across `num_salts` tasks, each with a replica of the host metrics. `num_salts` must not change
    for the lifetime of the stream's checkpoint.

    The inputs may also be batch DataFrames. A row is then emitted only if `is_new_expr` is true
    for at least one of its three points; see `StreamStreamJoin`.
    """
    _validate_salt_count(num_salts)
    join_keys = ["event_time", "host"]
    salt_expr = f"int(pmod(xxhash64(_metadata.file_name, _metadata.row_index), {num_salts})) AS salt"
    flag_columns = ("new_sample", "new_cpu", "new_mem")
    salted_df, cpu_df, mem_df = (
        filter_on_time_points(points_df, max_delay).selectExpr(
            "*", f"{is_new_expr} AS {flag}"
        )
        for points_df, flag in zip(
            (containers_df.selectExpr("*", salt_expr), cpu_df, mem_df), flag_columns
        )
    )
    samples_df = extract_container_samples(
        salted_df, "event_time", "salt", "new_sample"
    )
    cpu_df = cleaning.host_cpu(
        cleaning.wanted(cpu_df, HOST_CPU), "event_time", "new_cpu"
    )
    mem_df = cleaning.host_mem(
        cleaning.wanted(mem_df, HOST_MEM), "event_time", "new_mem"
    )
    # The nullability of `time` depends on which feeds are idle in a batch. Keeping it in the join
    # state would change the state schema, and Spark would then refuse to resume.
    samples_df, cpu_df, mem_df = (
        points_df.drop("time") for points_df in (samples_df, cpu_df, mem_df)
    )
    host_metrics_df = cpu_df.join(mem_df, join_keys).selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS salt"
    )
    # Heavily duplicated data looks tiny in bytes, so Spark would broadcast it or coalesce partitions.
    repartitioned_df = samples_df.repartition(
        get_shuffle_partitions(samples_df.sparkSession), *join_keys, "salt"
    )
    return (
        host_metrics_df.join(repartitioned_df.hint("merge"), [*join_keys, "salt"])
        .filter(" OR ".join(flag_columns))
        .selectExpr("*", "unix_seconds(event_time) AS time")
        .selectExpr(*HOST_SAMPLE_COLUMNS)
    )


@dataclass(frozen=True)
class StreamStreamJoin:
    """Runs `join_live_feeds` per micro-batch and appends the result to `table` exactly once.

    A native stream-stream join would keep every point of a batch in the state store until the next
    batch, however large the backlog. Instead, each batch is joined as a static table together with
    the buffered points, and only points that can still match are retained in `waiting_path`.
    """

    table: VersionedTable
    waiting_path: SharedPath
    max_delay: int = MAX_DELAY
    salts: int = NUM_SALTS

    def __post_init__(self) -> None:
        _validate_salt_count(self.salts)

    def writer(
        self, streams: Sequence[DataFrame], checkpoint: SharedPath
    ) -> DataStreamWriter:
        """Build the writer that joins `streams`, given in `LIVE_FEEDS` order."""
        incoming_df = union_all(
            cleaning.wanted(points_df, feed).selectExpr(f"'{feed.table}' AS feed", "*")
            for feed, points_df in zip(LIVE_FEEDS, streams, strict=True)
        ).filter(arrived_within(self.max_delay))
        state_table = VersionedTable(
            self.waiting_path, incoming_df.schema, period_start("time", HOUR)
        )
        return foreach_batch_writer(
            incoming_df, checkpoint, partial(self._add, state_table)
        )

    def _add(
        self, state_table: VersionedTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        new_df = batch_df.selectExpr("*", "true AS is_new")
        buffered_df = state_table.read().selectExpr("*", "false AS is_new")
        with temporary_scratch(batch_df.sparkSession):
            points_df = materialize(union_all([new_df, buffered_df]), ["feed"])
            feed_dfs = (
                points_df.filter(f"feed = '{feed.table}'") for feed in LIVE_FEEDS
            )
            # Commit the output before the state: a retried batch must see the same buffered points.
            self.table.append(
                join_live_feeds(*feed_dfs, self.max_delay, self.salts, "is_new"),
                batch_id,
            )
            retained_df, expired_partitions = points_df.filter("is_new"), []
            if (watermark := self._earliest_to_come(points_df)) is not None:
                retained_df = retained_df.filter(f"time >= {watermark}")
                expired_partitions = [
                    hour for hour in state_table.partitions if hour + HOUR <= watermark
                ]
            state_table.replace(retained_df, batch_id, expired_partitions)

    def _earliest_to_come(self, points_df: DataFrame) -> int | None:
        """Return the minimum event time of future on-time points; None until every feed has data."""
        max_times = [
            time for _, time in aggregate(points_df, ["feed"], "max(time)").collect()
        ]
        return (
            min(max_times) - 2 * self.max_delay
            if len(max_times) == len(LIVE_FEEDS)
            else None
        )


def unpunctual(feeds: dict[str, DataFrame], max_delay: int = MAX_DELAY) -> DataFrame:
    """Return the points rejected by `filter_on_time_points`, with all columns and their `feed`."""
    return union_all(
        points_df.filter(f"NOT {arrived_within(max_delay)}").selectExpr(
            f"'{name}' AS feed", "*"
        )
        for name, points_df in feeds.items()
    )


def _validate_salt_count(num_salts: int) -> None:
    if num_salts < 1:
        raise ValueError("the join takes at least one salt")
