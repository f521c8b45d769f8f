"""Stored tables stay right when deliveries repeat, overlap, grow or come out of order."""

import pyarrow.parquet as pq
import pytest

from loadcast import TimeRange
from loadcast.operators import joins, narrowing, skew, upkeep
from loadcast.operators.cleaning import Telemetry
from loadcast.plans import discover_jobs
from loadcast.plans.inputs import Inputs
from loadcast.plans.streams.enrichment import incremental_wide_table
from loadcast.plans.tables.upkeep import (
    DEFAULT_BUILDS,
    backfill_late_arrivals,
    extract_metric_range,
    upsert_container_points,
    upsert_wide_table_range,
)
from loadcast.time_range import DAY, HOUR
from tests.comparison import assert_same_rows, expected, to_sorted_rows
from tests.tables import T0, cpu, job, mem, sample


def test_order_of_deliveries_does_not_change_the_stored_points(
    spark, make_tables, tmp_path
):
    original = sample()
    corrected = sample(delay=DAY, cpu_avg_pct=None)
    for delivery in (corrected, original, corrected):
        stored = upsert_container_points(
            spark, make_tables(nodemanager=[delivery]), str(tmp_path)
        )
    assert [row.cpu_avg_pct for row in stored.collect()] == [None]


def test_repeating_the_last_build_changes_nothing(spark, odd_dir):
    result = upsert_wide_table_range(
        spark, odd_dir, [*DEFAULT_BUILDS, DEFAULT_BUILDS[-1]]
    )
    assert_same_rows(result, expected(odd_dir, "upsert_wide_table_range"))


def test_build_from_earlier_arrivals_copes_with_hot_keys(
    spark, make_tables, monkeypatch
):
    monkeypatch.setattr(joins, "is_small", lambda rows: False)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    tables = make_tables(
        nodemanager=[sample()] * 20,
        host_cpu=[cpu()],
        host_mem=[mem()],
        jobs_history=[job(1)],
    )
    result = upsert_wide_table_range(spark, tables)
    assert result.count() == 20
    assert_same_rows(result, expected(tables, "upsert_wide_table_range"))


def test_range_is_emptied_by_a_build_without_rows_and_its_bounds_stay(spark, folder):
    times = spark.range(0, 3 * DAY, DAY // 2).toDF("time")
    table = upkeep.open_daily_table(folder, times.schema)
    table.append(times, "all")
    upkeep.overwrite_time_range(
        table, times.limit(0), TimeRange.between_seconds(0, 2 * DAY + DAY // 2)
    )
    assert to_sorted_rows(table.read()) == [(0,), (2 * DAY + DAY // 2,)]


def test_overlapping_extracts_store_each_point_once(spark, make_tables, tmp_path):
    tables = make_tables(nodemanager=[sample(T0 + n) for n in range(10)])
    for start, end in ((0, 6), (3, 9)):
        span = TimeRange.between_seconds(T0 + start, T0 + end)
        stored = extract_metric_range(spark, tables, span, str(tmp_path))
    assert to_sorted_rows(stored) == [("nodemanager", T0, 8, T0 + 1, T0 + 8)]


@pytest.mark.parametrize("name", ["upsert_container_points", "backfill_late_arrivals"])
def test_day_that_was_still_under_way_is_continued(spark, make_tables, tmp_path, name):
    morning = {"nodemanager": [sample()], "host_cpu": [cpu()], "host_mem": [mem()]}
    morning["jobs_history"] = [job(1)]
    evening = morning | {
        "nodemanager": [sample(), sample(delay=DAY - 1, cpu_avg_pct=7.0)]
    }
    for rows in (morning, evening):
        tables = make_tables(**rows)
        result = discover_jobs()[name](spark, tables, output_dir=str(tmp_path))
        assert_same_rows(result, expected(tables, name))


def test_backfill_refuses_a_delivery_out_of_order(spark, make_tables, folder):
    arrivals = Inputs(spark, make_tables()).arrivals(None)
    upkeep.Backfill(folder).catch_up(arrivals, [upkeep.Delivery(20, 29)])
    with pytest.raises(ValueError, match="older than one already applied"):
        upkeep.Backfill(folder).catch_up(arrivals, [upkeep.Delivery(10, 19)])


def test_time_spans_leave_out_the_longest_gaps(spark):
    times = spark.range(1).selectExpr(
        f"explode(array(5, 9, {2 * HOUR}, {DAY}, NULL)) AS time"
    )
    spans = [
        (span.first_second, span.last_second)
        for span in narrowing.compute_covering_ranges(times, 2)
    ]
    assert spans == [(5, 2 * HOUR), (DAY, DAY)]


def test_keys_too_many_to_broadcast_still_narrow_partners_in_place(
    spark, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(narrowing, "is_small", lambda rows: False)
    keys = ("id % 10 AS time", "string(id div 10) AS host", "string(id) AS app_id")
    points = spark.range(0, 1000, 1, 5).selectExpr(
        *keys, "spark_partition_id() AS read_in"
    )
    samples = points.filter("int(host) % 20 = 0")
    _, *partners = narrowing.prune_to_samples(
        Telemetry(samples, points, points, points)
    )
    for rows in partners:
        placed = rows.selectExpr("time", "host", "app_id", "spark_partition_id()")
        assert to_sorted_rows(placed) == to_sorted_rows(samples)


def test_an_overfull_filter_still_flags_every_match(spark, monkeypatch):
    monkeypatch.setattr(narrowing, "FILTER_WORDS", 4)
    flagged = narrowing.flag_bloom_matches(
        spark.range(1000), spark.range(0, 1000, 10), ["id"], "found"
    )
    assert set(range(0, 1000, 10)) <= {
        row.id for row in flagged.filter("found").collect()
    }


@pytest.mark.parametrize("build", [incremental_wide_table, backfill_late_arrivals])
def test_a_late_sample_brings_only_its_own_partners_into_the_join(
    spark, make_tables, monkeypatch, build
):
    times = [*range(T0, T0 + 2 * DAY, HOUR), T0 + 3 * DAY]
    tables = make_tables(
        nodemanager=[*map(sample, times), sample(T0 + DAY, delay=2 * DAY)],
        host_cpu=[*map(cpu, times), *(cpu(time, host="idle") for time in times)],
        host_mem=list(map(mem, times)),
        jobs_history=[job(1), job(2, app_id="application_1_1")],
    )
    joined_sizes, wide_rows = [], joins.wide_rows

    def measuring(telemetry, *columns):
        joined_sizes.append([rows.count() for rows in telemetry])
        return wide_rows(telemetry, *columns)

    monkeypatch.setattr(joins, "wide_rows", measuring)
    assert_same_rows(build(spark, tables), expected(tables, build.__name__))
    assert joined_sizes[-1] == [2, 2, 2, 1]


@pytest.mark.parametrize(
    ("name", "table", "options"),
    [
        ("stream_container_state", "container_states", {"deliveries": 20}),
        ("stream_host_windows", "host_windows", {"deliveries": 10}),
        ("upsert_container_points", "container_points", {}),
    ],
)
def test_a_delivery_writes_only_the_rows_that_it_touches(
    spark, make_tables, tmp_path, name, table, options
):
    samples = [
        sample(T0 + n * HOUR, source=f"container_1_1_01_{n}", delay=DAY * (n % 10 == 0))
        for n in range(60)
    ]
    tables = make_tables(nodemanager=samples * 2)
    result = discover_jobs()[name](spark, tables, str(tmp_path), **options)
    assert_same_rows(result, expected(tables, name))
    written = sum(
        pq.read_metadata(file).num_rows
        for file in (tmp_path / table).rglob("*.parquet")
    )
    assert written == result.count()
