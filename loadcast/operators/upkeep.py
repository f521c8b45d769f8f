"""Incremental table maintenance for late-arriving, redelivered and reprocessed data."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StructField, StructType

from loadcast.functions.times import (
    MICROS_PER_SECOND,
    arrived_between,
    epoch_day,
    period_start,
)
from loadcast.operators import joins
from loadcast.operators.cleaning import Telemetry
from loadcast.operators.grouping import aggregate, union_all
from loadcast.operators.narrowing import flag_bloom_matches, prune_to_samples
from loadcast.schemas import HOST_KEY, WIDE_SCHEMA
from loadcast.session import run_concurrently
from loadcast.storage.paths import SharedPath
from loadcast.storage.versioned import VersionedTable
from loadcast.storage.workspace import materialize
from loadcast.time_range import DAY, TimeRange

_ARRIVAL_DAY = "arrival_day"


def open_daily_table(
    path: SharedPath,
    schema: StructType,
    seconds_expr: str = "time",
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> VersionedTable:
    """Open a versioned table partitioned by day."""
    return VersionedTable(path, schema, epoch_day(seconds_expr), combine)


class Delivery(NamedTuple):
    """A batch of rows received between two timestamps (epoch microseconds) on the same day."""

    first: int
    last: int

    @property
    def name(self) -> str:
        """The batch ID: its last arrival time, so a partial day gets a new ID when rows arrive."""
        return str(self.last)

    @property
    def day(self) -> int:
        return self.last // (DAY * MICROS_PER_SECOND)

    def of(self, pending_df: DataFrame) -> DataFrame:
        """Select this batch from the output of `sort_into_deliveries`, using partition pruning."""
        in_batch = (
            f"{_ARRIVAL_DAY} = {self.day} AND {arrived_between(self.first, self.last)}"
        )
        return pending_df.filter(in_batch).drop(_ARRIVAL_DAY)

    def not_yet_in(self, table: VersionedTable) -> Delivery:
        """Return the part of this batch that arrived after the last batch applied to `table`."""
        if not table.applied:
            return self
        return self._replace(first=max(self.first, int(table.applied[-1]) + 1))


def sort_into_deliveries(rows: DataFrame, deliveries: Sequence[Delivery]) -> DataFrame:
    """Materialize the batches' rows, partitioned by arrival day to avoid a full scan per batch."""
    in_batches = (
        arrived_between(deliveries[0].first, deliveries[-1].last)
        if deliveries
        else "false"
    )
    day_expr = f"{epoch_day('unix_seconds(received_at)')} AS {_ARRIVAL_DAY}"
    return materialize(
        rows.filter(in_batches).selectExpr("*", day_expr), [_ARRIVAL_DAY]
    )


def list_pending_batches(
    tables: Iterable[DataFrame], target: VersionedTable
) -> list[Delivery]:
    """List one batch per arrival day, in order, skipping those already applied to `target`."""
    arrivals_df = union_all(
        df.selectExpr("unix_micros(received_at) AS at") for df in tables
    )
    daily_df = aggregate(
        arrivals_df, [period_start("at", DAY * MICROS_PER_SECOND)], "min(at)", "max(at)"
    )
    batches = sorted(Delivery(first, last) for _, first, last in daily_df.collect())
    return [batch for batch in batches if batch.name not in target.applied]


def keep_greatest(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `precedence` values (nulls rank lowest).

    Spark drops lower-ranked rows in each partition before the shuffle, so duplicates cause no skew.
    """
    order_by = ", ".join(f"{column} DESC" for column in precedence)
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return (
        rows.selectExpr("*", f"{rank_expr} AS _rank").filter("_rank = 1").drop("_rank")
    )


def overwrite_time_range(
    table: VersionedTable,
    rows: DataFrame,
    time_range: TimeRange,
    change_id: str | None = None,
) -> None:
    """Overwrite a time range of a daily table with `rows`, preserving data outside the range.

    Only the partitions for the first and last day of the range are read back.
    """
    first_day = time_range.first_second // DAY
    last_day = time_range.last_second // DAY
    replaced_days = [day for day in table.partitions if first_day <= day <= last_day]
    rows = rows.filter(time_range.holds())
    if boundary_days := {first_day, last_day} & set(replaced_days):
        rows = rows.unionByName(
            table.read(boundary_days).filter(f"NOT {time_range.holds()}")
        )
    table.replace(rows, change_id, replaced_days)


class Backfill:
    """Incrementally builds a training table, adding each row on the day its last input arrives.

    All four feeds are retained in full, since a later duplicate in any of them produces new joined
    rows. A batch reads only the day partitions it can affect, and shuffles only candidate samples
    and their matching rows. False positives add no output, as none of their rows has a new input.
    """

    SCHEMA = StructType([*WIDE_SCHEMA, StructField("added_day", DateType())])

    def __init__(self, folder: SharedPath) -> None:
        self._folder = folder
        self.table = VersionedTable(folder / "wide_table", self.SCHEMA)
        schema = StructType.fromDDL("app_id string, day bigint")
        self._active_days = VersionedTable(
            folder / "active_days", schema, None, _deduplicate
        )

    def catch_up(self, arrivals: Telemetry, deliveries: Sequence[Delivery]) -> None:
        """Apply the given batches of `arrivals` in order, appending the rows each one completes."""
        stage_feed = partial(sort_into_deliveries, deliveries=deliveries)
        pending = Telemetry(*run_concurrently(self._folder.spark, stage_feed, arrivals))
        for batch in deliveries:
            batch = batch.not_yet_in(self.table)
            if batch.first > batch.last:
                raise ValueError(
                    f"the delivery {batch.name} is older than one already applied"
                )
            self._apply(pending, batch)

    def _apply(self, pending: Telemetry, batch: Delivery) -> None:
        new = Telemetry(*map(batch.of, pending))
        is_new = arrived_between(*batch)
        stored = self._keep(pending, batch)
        flagged_df = flag_bloom_matches(
            stored.samples, union_all([new.cpu, new.mem]), HOST_KEY, "new_state"
        )
        flagged_df = flag_bloom_matches(flagged_df, new.jobs, joins.JOB_KEY, "new_job")
        candidates_df = flagged_df.filter(f"{is_new} OR new_state OR new_job").select(
            stored.samples.columns
        )
        pruned = prune_to_samples(stored._replace(samples=materialize(candidates_df)))

        arrival_cols = [f"{feed}_received_at" for feed in Telemetry._fields]
        renamed_dfs = (
            df.withColumnRenamed("received_at", column)
            for df, column in zip(pruned, arrival_cols)
        )
        wide_df = joins.wide_rows(
            Telemetry(*renamed_dfs),
            f"greatest({', '.join(arrival_cols)}) AS received_at",
        )
        added_day_expr = f"date_from_unix_date({batch.day}) AS added_day"
        self.table.append(
            wide_df.filter(is_new).selectExpr("*", added_day_expr), batch.name
        )

    def _keep(self, pending: Telemetry, batch: Delivery) -> Telemetry:
        """Store a batch and return all rows received so far for the days it affects."""
        tables, tasks = [], []
        for feed, df in pending._asdict().items():
            partition_expr = None if feed == "jobs" else epoch_day()
            table = VersionedTable(
                self._folder / "received" / feed, batch.of(df).schema, partition_expr
            )
            tables.append(table)
            tasks.append(
                partial(table.append, batch.not_yet_in(table).of(df), batch.name)
            )
        new = Telemetry(*map(batch.of, pending))
        active_days_df = new.samples.selectExpr("app_id", f"{epoch_day()} AS day")
        tasks.append(partial(self._active_days.append, active_days_df, batch.name))
        tasks.append(partial(_find_affected_days, new, self._active_days.read()))
        *_, days = run_concurrently(self._folder.spark, operator.call, tasks)
        samples, cpu, mem, jobs = tables
        return Telemetry(
            samples.read(days), cpu.read(days), mem.read(days), jobs.read()
        )


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _find_affected_days(new: Telemetry, active_days: DataFrame) -> list[int]:
    """Return the days that have new points, or existing samples with new job history."""
    job_days_df = active_days.join(new.jobs, "app_id", "left_semi").select("day")
    point_days_dfs = [df.selectExpr(f"{epoch_day()} AS day") for df in new[:3]]
    return [
        row.day
        for row in union_all([job_days_df, *point_days_dfs]).distinct().collect()
    ]
