"""Join container samples with job history and host, cluster and JVM metrics.

All joins are equi-joins, with times matched to the second. Duplicate keys multiply rows, and null
keys never match.

Every input grows with the cluster, so there are no broadcast hints; Spark chooses based on size.
Hot keys are salted. Pass the samples' hot keys as `hot` to detect them only once for a chain of
joins. Consecutive joins never use the same key, since that would prevent adaptive query execution
from splitting moderately skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from loadcast.functions.hints import prevent_inlining
from loadcast.functions.values import fill_metric_columns
from loadcast.operators.cleaning import Telemetry
from loadcast.operators.grouping import aggregate, union_all
from loadcast.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    estimate_join_hot_keys,
    estimate_hot_keys,
    profile_keys,
    skew_safe_join,
    skew_safe_anti_join,
    with_hash_salt_seed,
    with_salt_seed,
)
from loadcast.schemas import CLUSTER_METRICS, HOST_KEY, JVM_METRICS, WIDE_COLUMNS
from loadcast.storage.sizes import is_small
from loadcast.storage.workspace import materialize

JOB_KEY = ("app_id",)
JVM_KEY = ("time", "app_id")

# Maximum clock skew, in seconds, between two collectors on the same host.
CLOCK_TOLERANCE = 2


class TelemetryHotKeys(NamedTuple):
    """Hot keys for each `Telemetry` table, and whether samples may be heavily duplicated."""

    samples: HotKeys = NO_HOT_KEYS
    cpu: HotKeys = NO_HOT_KEYS
    mem: HotKeys = NO_HOT_KEYS
    jobs: HotKeys = NO_HOT_KEYS
    may_be_flooded: bool = True


def profile_telemetry(
    telemetry: Telemetry, *extra_sample_keys: Sequence[str]
) -> tuple[dict[str, int], TelemetryHotKeys]:
    """Compute row counts and hot keys for all four tables in one pass over their join keys."""
    join_keys = (
        [JOB_KEY, HOST_KEY, *extra_sample_keys],
        [HOST_KEY],
        [HOST_KEY],
        [JOB_KEY],
    )
    counts, hot, (may_have_many_duplicates, *_) = zip(
        *profile_keys(*zip(telemetry, join_keys))
    )
    return dict(zip(telemetry._fields, counts)), TelemetryHotKeys(
        *hot, may_have_many_duplicates
    )


def join_host_metrics(cpu: DataFrame, mem: DataFrame, how: str = "inner") -> DataFrame:
    """Join CPU and memory metrics on host and time."""
    return skew_safe_join(cpu, mem, HOST_KEY, how)


def with_host_state(
    samples: DataFrame,
    cpu: DataFrame,
    mem: DataFrame,
    how: str = "inner",
    hot: TelemetryHotKeys | None = None,
) -> DataFrame:
    """Join samples with host state. A left join also matches CPU-only or memory-only states."""
    hot = hot or TelemetryHotKeys(
        *(estimate_hot_keys(df, HOST_KEY) for df in (samples, cpu, mem))
    )
    states_df = skew_safe_join(cpu, mem, HOST_KEY, how, hot.cpu, hot.mem)
    if how == "left":
        states_df = union_all(
            [states_df, skew_safe_anti_join(mem, cpu, HOST_KEY, hot.mem)]
        )
    state_hot_keys = estimate_join_hot_keys(hot.cpu, hot.mem)
    return skew_safe_join(
        samples, states_df, HOST_KEY, how, hot.samples, state_hot_keys
    )


def with_jobs(
    samples: DataFrame,
    jobs: DataFrame,
    how: str = "inner",
    hot: HotKeys | None = None,
    job_hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join each sample with its application's job history."""
    hot = estimate_hot_keys(samples, JOB_KEY) if hot is None else hot
    # Prevent the join's inferred null filter from extracting the application ID a second time.
    samples = samples.selectExpr(
        "* EXCEPT (app_id)", f"{prevent_inlining('app_id')} AS app_id"
    )
    return skew_safe_join(samples, jobs, JOB_KEY, how, hot, job_hot_keys)


def with_cluster_metrics(
    samples: DataFrame,
    cluster: DataFrame,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join samples with their host's scheduler metrics, using -1 for unmatched left-join rows."""
    joined_df = skew_safe_join(samples, cluster, HOST_KEY, how, hot)
    return joined_df.selectExpr(*samples.columns, *fill_metric_columns(CLUSTER_METRICS))


def with_jvm_metrics(
    samples: DataFrame, jvm: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Left-join samples with their application's JVM gauges, filling missing values with zero."""
    joined_df = skew_safe_join(samples, jvm, JVM_KEY, "left", hot)
    return joined_df.selectExpr(*samples.columns, *fill_metric_columns(JVM_METRICS, 0))


def wide_rows(
    telemetry: Telemetry, *extra_columns: str, hot: TelemetryHotKeys | None = None
) -> DataFrame:
    """Build the training table by inner-joining samples with host state and job history."""
    joined_df = _join_all(
        telemetry, "inner", hot or _find_telemetry_hot_keys(telemetry)
    )
    return joined_df.selectExpr(*WIDE_COLUMNS, *extra_columns)


def wide_rows_with_gaps(telemetry: Telemetry) -> DataFrame:
    """Build the training table with left joins, flagging which sources matched each sample."""
    samples, *right_dfs = telemetry
    flags = ("has_cpu", "has_mem", "has_job")
    cpu, mem, jobs = (
        df.selectExpr("*", f"true AS {flag}") for df, flag in zip(right_dfs, flags)
    )
    joined_df = _join_all(
        Telemetry(samples, cpu, mem, jobs), "left", _find_telemetry_hot_keys(telemetry)
    )
    return joined_df.selectExpr(
        *WIDE_COLUMNS, *(f"{flag} IS NOT NULL AS {flag}" for flag in flags)
    )


def join_all_sources(
    telemetry: Telemetry, cluster: DataFrame, jvm: DataFrame
) -> DataFrame:
    """Build the training table and left-join cluster and JVM metrics onto it."""
    hot = _find_telemetry_hot_keys(telemetry, JVM_KEY)
    with_jvm_df = with_jvm_metrics(_join_all(telemetry, "inner", hot), jvm, hot.samples)
    joined_df = with_cluster_metrics(with_jvm_df, cluster, "left", hot.samples)
    return joined_df.selectExpr(*WIDE_COLUMNS, *CLUSTER_METRICS, *JVM_METRICS)


def join_nearest_host_state(telemetry: Telemetry, tolerance: int) -> DataFrame:
    """Build the training table using each sample's nearest host state, and add `clock_offset`.

    Host metrics are aligned to the timestamps of their matching samples, so the much larger
    samples table goes through the same two equi-joins as in `wide_rows`.
    """
    sample_keys_df = telemetry.samples.selectExpr(*HOST_KEY).distinct()
    offsets_df = compute_clock_offsets(telemetry.cpu, telemetry.mem, tolerance).join(
        sample_keys_df, list(HOST_KEY)
    )
    shifts_df = materialize(
        offsets_df.selectExpr("time - clock_offset AS time", "host", "clock_offset")
    )

    def align_to_samples(metrics_df: DataFrame) -> DataFrame:
        joined_df = skew_safe_join(
            metrics_df, shifts_df, HOST_KEY, hot_right=NO_HOT_KEYS
        )
        return materialize(
            joined_df.selectExpr("* EXCEPT (time)", "time + clock_offset AS time")
        )

    cpu = align_to_samples(telemetry.cpu)
    mem = align_to_samples(telemetry.mem).drop("clock_offset")
    return wide_rows(telemetry._replace(cpu=cpu, mem=mem), "clock_offset")


def compute_clock_offsets(cpu: DataFrame, mem: DataFrame, tolerance: int) -> DataFrame:
    """Compute `clock_offset` for each host and second within `tolerance` of a complete host state.

    The offset is that second minus the time of the nearest state. Ties go to the earlier state.
    """
    if tolerance < 0:
        raise ValueError("the tolerance cannot be negative")
    reports_df = union_all(
        [
            cpu.selectExpr(*HOST_KEY, "true AS in_cpu"),
            mem.selectExpr(*HOST_KEY, "true AS in_mem"),
        ]
    )
    states_df = aggregate(
        reports_df, HOST_KEY, "any(in_cpu) AND any(in_mem) AS complete"
    )
    shifts_expr = f"explode(sequence(-{tolerance}, {tolerance})) AS shift"
    return aggregate(
        states_df.filter("complete").selectExpr("*", shifts_expr),
        ["time + shift AS time", "host"],
        "min_by(shift, 2 * abs(shift) - int(shift > 0)) AS clock_offset",
    )


def _find_telemetry_hot_keys(
    telemetry: Telemetry, *extra_sample_keys: Sequence[str]
) -> TelemetryHotKeys:
    if all(map(is_small, telemetry)):
        return TelemetryHotKeys()
    return profile_telemetry(telemetry, *extra_sample_keys)[1]


def _join_all(telemetry: Telemetry, how: str, hot: TelemetryHotKeys) -> DataFrame:
    samples, cpu, mem, jobs = telemetry
    if hot.samples:
        samples = (
            with_salt_seed(samples)
            if hot.may_be_flooded
            else with_hash_salt_seed(samples)
        )
    with_history_df = with_jobs(samples, jobs, how, hot.samples, hot.jobs)
    if hot.jobs:
        # Hot keys in the job history fan out the samples, which can create new hot keys.
        hot = hot._replace(samples=estimate_hot_keys(with_history_df, HOST_KEY))
    return with_host_state(with_history_df, cpu, mem, how, hot)
