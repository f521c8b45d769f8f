"""CPU and memory usage aggregations for containers, applications, jobs and hosts.

Every rollup pre-aggregates before the shuffle, so a busy host or application is not a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadcast.functions.times import period_start
from loadcast.functions.values import null_if_missing
from loadcast.operators.grouping import aggregate, union_all
from loadcast.operators.skew import NO_HOT_KEYS, skew_safe_join
from loadcast.schemas import CPU_LABEL, GRANT_COLUMNS, JOB_COLUMNS, LABELS, MEM_LABEL
from loadcast.time_range import HOUR

# Maps each usage metric's output column suffix to the SQL expression for its value.
USAGE_EXPRS = {
    "cpu_pct": null_if_missing(CPU_LABEL),
    "mem_mb": null_if_missing(MEM_LABEL),
}
PCT_PER_CORE = 100

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Quantiles are exact up to this many values; above that, rank error is at most about 0.1 percent.
QUANTILE_SKETCH_SIZE = 4000
# Distinct counts are exact up to 2 ** 14 values; above that, the standard error is 0.8 percent.
SKETCH_BITS = 14

_HOUR_START = f"{period_start('time', HOUR)} AS hour_start"


def aggregate_application_usage(
    samples_df: DataFrame, executions_df: DataFrame
) -> DataFrame:
    """Aggregate samples to one row per application and join its latest execution."""
    per_container_df = aggregate(
        samples_df,
        ["app_id", "container_id", "host"],
        "count(*) AS n_samples",
        "min(time) AS first_time",
        "max(time) AS last_time",
        *(
            f"{agg}({expr}) AS {agg}_{metric}"
            for metric, expr in USAGE_EXPRS.items()
            for agg in ("sum", "count", "max")
        ),
    )
    per_app_df = aggregate(
        per_container_df.filter("app_id IS NOT NULL"),
        ["app_id"],
        "sum(n_samples) AS n_samples",
        "count(DISTINCT container_id) AS n_containers",
        "count(DISTINCT host) AS n_hosts",
        "min(first_time) AS first_time",
        "max(last_time) AS last_time",
        "try_divide(sum(sum_cpu_pct), sum(count_cpu_pct)) AS mean_cpu_pct",
        "max(max_cpu_pct) AS max_cpu_pct",
        "try_divide(sum(sum_mem_mb), sum(count_mem_mb)) AS mean_mem_mb",
        "max(max_mem_mb) AS max_mem_mb",
    )
    latest_expr = f"max_by(struct({', '.join(JOB_COLUMNS)}), execution_id) AS job"
    jobs_df = aggregate(executions_df, ["app_id"], latest_expr).selectExpr(
        "app_id", "job.*"
    )
    return per_app_df.join(jobs_df, "app_id", "left")


def with_prior_run_averages(runs_df: DataFrame) -> DataFrame:
    """Add to each run the average usage of its job's runs that ended before it started.

    Expects materialized output of `aggregate_application_usage`. Adds `n_earlier` and the mean of
    the prior runs' means. Runs are pre-aggregated per second, so even the busiest job's running
    total has at most one row per second of the time range.
    """
    join_keys = ["job_id", "first_time"]
    mean_cols = [f"mean_{metric}" for metric in USAGE_EXPRS]
    ended_df = runs_df.selectExpr(
        "job_id", "last_time + 1 AS first_time", "1 AS ended", *mean_cols
    )
    per_second_df = aggregate(
        union_all([ended_df, runs_df.select(join_keys)]),
        join_keys,
        "count(ended) AS ended",
        *(
            f"{agg}(mean_{metric}) AS {agg}_{metric}"
            for metric in USAGE_EXPRS
            for agg in ("sum", "count")
        ),
    )
    running_sum = "sum({}) OVER (PARTITION BY job_id ORDER BY first_time)".format
    totals_df = per_second_df.selectExpr(
        *join_keys,
        f"{running_sum('ended')} AS n_earlier",
        *(
            f"try_divide({running_sum(f'sum_{metric}')}, {running_sum(f'count_{metric}')}) AS predicted_{metric}"
            for metric in USAGE_EXPRS
        ),
    )
    return skew_safe_join(runs_df, totals_df, join_keys, hot_right=NO_HOT_KEYS)


def aggregate_hourly_host_load(
    samples_df: DataFrame, cpu_df: DataFrame, mem_df: DataFrame
) -> DataFrame:
    """Aggregate host and container metrics to one row per host and hour."""

    def aggregate_hourly(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return aggregate(
            df.filter("host IS NOT NULL"), ["host", _HOUR_START], *agg_exprs
        )

    containers_df = aggregate_hourly(
        samples_df,
        "count(*) AS n_samples",
        "count(DISTINCT container_id) AS n_containers",
        *(
            f"avg({expr}) AS mean_container_{metric}"
            for metric, expr in USAGE_EXPRS.items()
        ),
    )
    join_keys = ["host", "hour_start"]
    return (
        aggregate_hourly(cpu_df, f"avg({null_if_missing('cpu_m14')}) AS mean_user_pct")
        .join(
            aggregate_hourly(
                mem_df, f"min({null_if_missing('mem_m3')}) AS min_available_pct"
            ),
            join_keys,
            "full",
        )
        .join(containers_df, join_keys, "full")
        .fillna(0, ["n_samples", "n_containers"])
    )


def estimate_job_usage_quantiles(
    samples_df: DataFrame, jobs_df: DataFrame
) -> DataFrame:
    """Estimate usage quantiles across each job's executions, with one row per job and metric.

    Per-application sketches are built map-side, and only sketches are joined to the job history.
    """
    per_app_df = aggregate(
        samples_df,
        ["app_id"],
        *(
            f"kll_sketch_agg_double({null_if_missing(x)}, {QUANTILE_SKETCH_SIZE}) AS {x}"
            for x in LABELS
        ),
    )
    sketches_df = _with_job_ids(per_app_df, jobs_df).unpivot(
        "job_id", LABELS, "metric", "sketch"
    )
    merge_expr = f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"
    return (
        aggregate(sketches_df, ["job_id", "metric"], merge_expr)
        .selectExpr("*", "kll_sketch_get_n_double(sketch) AS n_values")
        .filter("n_values > 0")
        .selectExpr(
            "* EXCEPT (sketch)",
            *(
                f"kll_sketch_get_quantile_double(sketch, {q}D) AS {alias}"
                for alias, q in QUANTILES.items()
            ),
        )
    )


def recommend_allocations(
    samples_df: DataFrame, jobs_df: DataFrame, headroom_pct: int, mem_step_mb: int
) -> DataFrame:
    """Recommend the smallest allocation that covers peak container usage plus headroom.

    Returns one row per job and current allocation size. Samples are pre-aggregated per application
    and allocation before the join with the job history.
    """
    if headroom_pct < 0 or mem_step_mb < 1:
        raise ValueError("headroom_pct is at least 0 and mem_step_mb at least 1")

    def required_units_expr(peak_col: str, unit_size: int) -> str:
        units_expr = f"ceil({peak_col} * {100 + headroom_pct} / {100 * unit_size})"
        return f"if({peak_col} IS NULL, NULL, greatest(1, {units_expr}))"

    per_app_df = aggregate(
        samples_df,
        ["app_id", *GRANT_COLUMNS],
        "count(DISTINCT container_id) AS n_containers",
        *(f"max({expr}) AS peak_{metric}" for metric, expr in USAGE_EXPRS.items()),
    )
    per_job_df = aggregate(
        _with_job_ids(per_app_df, jobs_df),
        ["job_id", *GRANT_COLUMNS],
        "sum(n_containers) AS n_containers",
        *(f"max(peak_{metric}) AS peak_{metric}" for metric in USAGE_EXPRS),
    )
    return per_job_df.selectExpr(
        "*",
        f"{required_units_expr('peak_cpu_pct', PCT_PER_CORE)} AS recommended_vcores",
        f"try_multiply({required_units_expr('peak_mem_mb', mem_step_mb)}, {mem_step_mb}) AS recommended_mem_mb",
    )


def estimate_hourly_activity(samples_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct containers, applications and hosts per hour.

    A theta sketch depends only on the set of values, so duplicates and row order have no effect.
    """
    columns_by_alias = {
        "n_containers": "container_id",
        "n_apps": "app_id",
        "n_hosts": "host",
    }
    # The sketch ignores empty strings, so append a suffix to count them like any other value.
    estimate_exprs = (
        f"theta_sketch_estimate(theta_sketch_agg(concat({column}, '.'), {SKETCH_BITS})) AS {alias}"
        for alias, column in columns_by_alias.items()
    )
    return aggregate(
        samples_df, [_HOUR_START], "count(*) AS n_samples", *estimate_exprs
    )


def _with_job_ids(per_app_df: DataFrame, jobs_df: DataFrame) -> DataFrame:
    """Join each row to every distinct job ID that the history lists for its application."""
    return per_app_df.join(jobs_df.select("app_id", "job_id").distinct(), "app_id")
