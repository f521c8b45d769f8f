"""Approximate reports match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

from loadcast.operators import usage
from loadcast.plans import load_expected_sql
from loadcast.plans.reports.usage import (
    approx_active_containers,
    approx_usage_quantiles,
)
from tests.comparison import to_sorted_rows, run_sql

SAMPLES = f"({load_expected_sql('all_samples')})"


def assert_approx_quantiles(estimates, sorted_values) -> None:
    n = len(sorted_values)
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert min_rank - (0.01 * n + 1) <= quantile * n <= max_rank + (0.01 * n + 1)


def test_per_job_quantiles_are_within_error_bounds(spark, odd_dir):
    exact = run_sql(
        odd_dir,
        f"""SELECT job_id, metric, list(value ORDER BY value)
            FROM (FROM {SAMPLES} UNPIVOT (value FOR metric IN (cpu_avg_pct, mem_avg_mb)))
            JOIN (SELECT DISTINCT app_id, job_id FROM jobs_history) USING (app_id)
            WHERE value <> -1 GROUP BY ALL""",
    )
    actual = to_sorted_rows(approx_usage_quantiles(spark, odd_dir))
    for row, (job_id, metric, sorted_values) in zip(
        actual, to_sorted_rows(exact), strict=True
    ):
        assert row[:3] == (job_id, metric, len(sorted_values))
        assert_approx_quantiles(row[3:], sorted_values)


def test_quantiles_are_within_error_bounds_when_job_exceeds_sketch_size(spark):
    value = "double(id * 7919 % 300007)"
    samples_df = spark.range(0, 300_007, 1, 11).selectExpr(
        "'app' AS app_id", f"{value} AS cpu_avg_pct", "-1D AS mem_avg_mb"
    )
    jobs_df = spark.range(2).selectExpr("'app' AS app_id", "7L AS job_id")
    [row] = to_sorted_rows(usage.estimate_job_usage_quantiles(samples_df, jobs_df))
    assert row[:3] == (7, "cpu_avg_pct", 300_007)
    assert_approx_quantiles(row[3:], range(300_007))


def test_small_distinct_counts_are_exact(spark, odd_dir):
    exact = run_sql(
        odd_dir,
        f"""SELECT time // 3600 * 3600, count(*), count(DISTINCT container_id),
                   count(DISTINCT app_id), count(DISTINCT host)
            FROM {SAMPLES} GROUP BY ALL""",
    )
    assert to_sorted_rows(approx_active_containers(spark, odd_dir)) == to_sorted_rows(
        exact
    )


def test_large_distinct_counts_are_within_error_bounds_and_ignore_duplicates(spark):
    def estimate_distinct_counts(n_rows: int, n_partitions: int) -> tuple:
        samples_df = spark.range(0, n_rows, 1, n_partitions).selectExpr(
            "0L AS time",
            "string(id % 200000) AS container_id",
            "string(id % 25000) AS app_id",
            "string(NULL) AS host",
        )
        return to_sorted_rows(usage.estimate_hourly_activity(samples_df))[0][2:]

    n_containers, n_applications, n_hosts = estimate_distinct_counts(200_000, 1)
    assert (
        abs(n_containers / 200_000 - 1) < 0.05
        and abs(n_applications / 25_000 - 1) < 0.05
    )
    assert n_hosts == 0
    assert estimate_distinct_counts(500_000, 7) == (
        n_containers,
        n_applications,
        n_hosts,
    )
