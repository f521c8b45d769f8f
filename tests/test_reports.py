"""Small, hand-computed test cases for jobs that are otherwise checked against reference SQL."""

import math

import pytest

from loadcast.plans.examples.scaling import normalize_fixed
from loadcast.plans.models.scoring import l2_normalize
from loadcast.plans.reports.usage import (
    app_utilization,
    host_hourly_load,
    predict_from_earlier_runs,
)
from loadcast.plans.tables.joins import join_driver_jvm
from loadcast.plans.tables.wide import wide_table_all_sources
from loadcast.plans.telemetry.responses import response_layout_drift
from loadcast.time_range import HOUR
from tests import tables
from tests.comparison import to_sorted_rows
from tests.tables import (
    APP,
    HOST,
    T0,
    cpu,
    make_csv_file_rows,
    make_csv_line,
    job,
    mem,
    make_point,
    sample,
)


@pytest.fixture
def with_gauges(make_tables) -> str:
    """Write two samples; only the first has matching JVM and cluster metrics, each with one null."""
    times = (T0, T0 + 1)
    return make_tables(
        nodemanager=list(map(sample, times)),
        host_cpu=list(map(cpu, times)),
        host_mem=list(map(mem, times)),
        jobs_history=[job(1)],
        spark_driver=[
            make_point(T0, app_id=APP, service="driver", source="jvm", sp_m8=5.0),
            make_point(
                T0 + 1, app_id=APP, service="executor-1", source="jvm", sp_m8=9.0
            ),
        ],
        resourcemanager=[
            make_point(
                hostname=HOST, service="yarn", source="ClusterMetrics", rm_m32=7.0
            )
        ],
    )


def test_fills_null_gauges_with_minus_one_and_unmatched_rows_with_zero(
    spark, with_gauges
):
    result = join_driver_jvm(spark, with_gauges).select("time", "sp_m8", "sp_m17")
    assert to_sorted_rows(result) == [(T0, 5, -1), (T0 + 1, 0, 0)]


def test_all_sources_fill_cluster_metrics_and_gauges_differently(spark, with_gauges):
    result = wide_table_all_sources(spark, with_gauges)
    result = result.select("time", "rm_m32", "rm_m42", "sp_m8", "sp_m17")
    assert to_sorted_rows(result) == [(T0, 7, -1, 5, -1), (T0 + 1, -1, -1, 0, 0)]


def test_schema_drift_counts_reordered_and_missing_fields(spark, make_tables):
    baseline = tables.series("mem", ["time", "a", "b", "c"], [T0, 1, 2, 3])
    drifted = tables.series("mem", ["time", "b", "new", "c"], [T0], [T0])
    responses = tables.responses(tables.body(drifted), tables.body(baseline, baseline))
    assert to_sorted_rows(
        response_layout_drift(spark, make_tables(metric_responses=responses))
    ) == [
        ("mem", "time,a,b,c", 2, 2, 2, True, 0, 0),
        ("mem", "time,b,new,c", 1, 2, 1, False, 1, 1),
    ]


def test_app_utilization_skips_missing_values_and_uses_latest_job(spark, make_tables):
    other_container = {
        "source": f"{tables.CONTAINER}9",
        "hostname": None,
        "mem_avg_mb": None,
    }
    samples = [sample(cpu_avg_pct=10.0)] * 2
    samples += [
        sample(T0 + 5, cpu_avg_pct=usage, **other_container) for usage in (40.0, -1.0)
    ]
    data_dir = make_tables(
        nodemanager=samples, jobs_history=[job(2, job_id=8), job(1, job_id=9)]
    )
    assert to_sorted_rows(app_utilization(spark, data_dir)) == [
        (APP, 4, 2, 1, T0, T0 + 5, 20, 40, 400.25, 400.25, 8, 1024, 1, 60000)
    ]


def test_hourly_load_includes_every_hour_from_any_source(spark, make_tables):
    data_dir = make_tables(
        nodemanager=[sample(cpu_avg_pct=10.0), sample(T0 + HOUR - 1, cpu_avg_pct=30.0)],
        host_cpu=[
            *(cpu(cpu_m14=usage) for usage in (2.0, 4.0, -1.0)),
            cpu(cpu="cpu0", cpu_m14=99.0),
        ],
        host_mem=[mem(T0 + HOUR, mem_m3=free) for free in (50.0, 30.0, None)],
    )
    assert to_sorted_rows(host_hourly_load(spark, data_dir)) == [
        (HOST, T0, 3, None, 2, 1, 20, 400.25),
        (HOST, T0 + HOUR, None, 30, 0, 0, None, None),
    ]


def test_predictions_use_only_completed_runs_of_same_job(spark, make_tables):
    runs = {
        1: [(0, 10), (5, 10), (9, 10)],
        2: [(9, 40)],
        3: [(10, -1)],
        4: [(11, 1)],
        5: [(20, 7)],
    }
    data_dir = make_tables(
        nodemanager=[
            sample(
                T0 + second, source=f"container_1_{run}_01_1", cpu_avg_pct=float(usage)
            )
            for run, points in runs.items()
            for second, usage in points
        ],
        jobs_history=[
            job(run, app_id=f"application_1_{run}", job_id=run // 5) for run in runs
        ],
    )
    result = predict_from_earlier_runs(spark, data_dir).orderBy("app_id")
    predictions = [(row.n_earlier, row.predicted_cpu_pct) for row in result.collect()]
    assert predictions == [(0, None), (0, None), (2, 25), (3, 25), (0, None)]


def test_l2_normalize_scales_active_units_equally_across_identical_rows(
    spark, make_tables
):
    data_dir = make_tables(
        feature_csv=make_csv_file_rows("a.csv", *[make_csv_line()] * 15)
    )
    rows = l2_normalize(spark, data_dir).collect()
    assert sorted(row.line_id for row in rows) == list(range(2, 12))
    nonzero = [value for row in rows for value in row.normalized if value]
    assert len(nonzero) >= 10 and nonzero == pytest.approx(
        [1 / math.sqrt(10)] * len(nonzero)
    )


def test_fixed_normalization_maps_each_mean_to_its_offset(spark, make_tables):
    line = make_csv_line(cpu_m7="50", cpu_m8="0.5")
    actual = to_sorted_rows(
        normalize_fixed(
            spark, make_tables(feature_csv=make_csv_file_rows("a", "", line, ""))
        )
    )
    assert [(preset, features[:2]) for _, preset, features in actual] == [
        ("metrics", pytest.approx([5, -160.5116], abs=1e-4)),
        ("notebook", pytest.approx([128.3085, 0.5], abs=1e-4)),
    ]
