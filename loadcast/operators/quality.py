"""Data quality metrics for telemetry, including rows dropped while building the training table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from loadcast.functions.times import period_start
from loadcast.functions.values import (
    array_of,
    is_measured,
    null_if_missing,
    text_literal,
)
from loadcast.operators.cleaning import Telemetry
from loadcast.operators.grouping import aggregate, union_all
from loadcast.operators.joins import CLOCK_TOLERANCE, JOB_KEY, compute_clock_offsets
from loadcast.operators.scaling import stddev_expr
from loadcast.operators.skew import NO_HOT_KEYS, skew_safe_join
from loadcast.schemas import CPU_LABEL, HOST_KEY
from loadcast.storage.workspace import create_small_dataframe
from loadcast.time_range import DAY


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name and row count as `stage` and `n_rows`."""
    return union_all(
        df.selectExpr(f"{text_literal(stage)} AS stage", "count(*) AS n_rows")
        for stage, df in tables.items()
    )


def compute_daily_coverage(
    measurements: Mapping[str, DataFrame], *count_exprs: str
) -> DataFrame:
    """Compute the given counts and the first and last time per measurement and day with data."""
    day_expr = f"{period_start('time', DAY)} AS day_start"
    time_exprs = ("min(time) AS first_time", "max(time) AS last_time")
    return union_all(
        aggregate(
            df,
            [f"{text_literal(name)} AS measurement", day_expr],
            *count_exprs,
            *time_exprs,
        )
        for name, df in measurements.items()
    )


def count_join_stages(telemetry: Telemetry) -> DataFrame:
    """Count the rows in the three measurements, after each join and in each split.

    Join cardinality is the product of both sides' counts per key, summed over all keys, so the
    joined rows never need to be built.
    """
    job_counts_df = aggregate(telemetry.jobs, JOB_KEY, "count(*) AS executions")
    samples_df = skew_safe_join(
        telemetry.samples, job_counts_df, JOB_KEY, "left", hot_right=NO_HOT_KEYS
    )
    combined_df = union_all(
        [
            telemetry.cpu.selectExpr(*HOST_KEY, "1L AS cpu"),
            telemetry.mem.selectExpr(*HOST_KEY, "1L AS mem"),
            samples_df.selectExpr(
                *HOST_KEY, "1L AS containers", "executions", CPU_LABEL
            ),
        ]
    )
    key_counts_df = aggregate(
        combined_df,
        HOST_KEY,
        "sum(cpu) AS cpu",
        "sum(mem) AS mem",
        "sum(containers) AS containers",
        "sum(executions) AS with_job",
        f"sum(executions) FILTER (WHERE {is_measured(CPU_LABEL)}) AS with_job_and_label",
        "if(host IS NULL, 0, sum(cpu) * sum(mem)) AS states",
    )
    labelled_count = "sum(states * with_job_and_label)"
    stage_exprs = {
        "cpu": "sum(cpu)",
        "mem": "sum(mem)",
        "containers": "sum(containers)",
        "cpu_mem": "sum(states)",
        "host_containers": "sum(states * containers)",
        "wide": "sum(states * with_job)",
        "labelled": labelled_count,
        "train": f"{labelled_count} div 2",
        "test": f"{labelled_count} - {labelled_count} div 2",
    }
    entries_expr = array_of(
        f"struct('{stage}' AS stage, coalesce({count_expr}, 0) AS n_rows)"
        for stage, count_expr in stage_exprs.items()
    )
    return key_counts_df.selectExpr(f"{entries_expr} AS entries").selectExpr(
        "inline(entries)"
    )


def join_outcomes(telemetry: Telemetry, tolerance: int = CLOCK_TOLERANCE) -> DataFrame:
    """Count each host's samples that reach the training table, and those dropped by reason."""
    known_apps_df = telemetry.jobs.selectExpr(
        "app_id", "true AS has_history"
    ).distinct()
    samples_df = skew_safe_join(
        telemetry.samples, known_apps_df, JOB_KEY, "left", hot_right=NO_HOT_KEYS
    )
    job_outcomes_expr = """map(
        'bad_id', count(*) - count(app_id),
        'no_history', count(app_id) - count(has_history),
        'joined', count(has_history)
    )"""
    outcome_expr = """CASE
        WHEN host IS NULL THEN 'no_host'
        WHEN job_outcome = 'bad_id' OR clock_offset = 0 THEN job_outcome
        WHEN clock_offset IS NULL THEN 'no_host_state'
        ELSE 'clock_offset'
    END"""
    outcomes_df = (
        aggregate(samples_df, HOST_KEY, f"{job_outcomes_expr} AS by_job")
        .join(
            compute_clock_offsets(telemetry.cpu, telemetry.mem, tolerance),
            list(HOST_KEY),
            "left",
        )
        .selectExpr(
            "host", "clock_offset", "explode(by_job) AS (job_outcome, n_samples)"
        )
        .filter("n_samples > 0")
    )
    return aggregate(
        outcomes_df,
        ["host", f"{outcome_expr} AS outcome"],
        "sum(n_samples) AS n_samples",
    )


def find_reporting_gaps(
    feeds: Mapping[str, DataFrame], max_silence: int, until: int
) -> DataFrame:
    """Return one row for each reporting gap longer than `max_silence` seconds, per feed and host.

    Such a gap cannot fit within a time bucket of that length, so only each bucket's first and last
    timestamps are shuffled and compared, regardless of how often a host reports. The trailing gap
    is measured up to `until`.
    """
    if max_silence < 1:
        raise ValueError("max_silence is at least one second")
    reports_df = union_all(
        df.filter("host IS NOT NULL").selectExpr(
            f"{text_literal(feed)} AS feed", *HOST_KEY
        )
        for feed, df in feeds.items()
    )
    buckets_df = aggregate(
        reports_df,
        ["feed", "host", period_start("time", max_silence)],
        "min(time) AS first_time",
        "max(time) AS last_time",
    )
    next_time_expr = (
        "lead(first_time) OVER (PARTITION BY feed, host ORDER BY first_time)"
    )
    return (
        buckets_df.selectExpr(
            "feed", "host", "last_time", f"{next_time_expr} AS next_time"
        )
        .selectExpr("*", f"coalesce(next_time, {until}) - last_time AS silent_seconds")
        .filter(f"silent_seconds > {max_silence}")
    )


def profile_missing_values(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Count null and -1 values per metric and day, with the min and max of the remaining values."""
    entries_expr = array_of(f"""struct(
            '{metric}' AS metric,
            day_start,
            count(*) AS n_rows,
            count_if({metric} IS NULL) AS n_null,
            count_if(NOT {is_measured(metric)}) AS n_minus_one,
            min({null_if_missing(metric)}) AS min_value,
            max({null_if_missing(metric)}) AS max_value)""" for metric in metrics)
    with_day_df = df.selectExpr("*", f"{period_start('time', DAY)} AS day_start")
    return aggregate(
        with_day_df, ["day_start"], f"{entries_expr} AS entries"
    ).selectExpr("inline(entries)")


def compute_correlations(
    df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Compute Pearson's correlation for each feature-target pair, skipping rows missing either."""
    pairs = [
        (pair_id, *pair) for pair_id, pair in enumerate(product(features, targets))
    ]
    values_expr = array_of(
        f"struct({pair_id} AS pair, double({feature}) AS x, double({target}) AS y)"
        for pair_id, feature, target in pairs
    )
    correlations_df = aggregate(
        df.selectExpr(f"inline({values_expr})").filter(
            f"{is_measured('x')} AND {is_measured('y')}"
        ),
        ["pair"],
        "count(*) AS n_rows",
        f"try_divide(covar_pop(x, y), {stddev_expr('x')} * {stddev_expr('y')}) AS correlation",
    )
    pairs_df = create_small_dataframe(
        df.sparkSession, pairs, "pair int, feature string, target string"
    )
    return pairs_df.join(correlations_df, "pair", "left").selectExpr(
        "feature", "target", "coalesce(n_rows, 0) AS n_rows", "correlation"
    )
