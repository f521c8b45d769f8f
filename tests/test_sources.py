import base64
import csv
import io
import json
import re
import urllib.parse
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadcast import JobDatabase, MetricStore, Sources, TimeRange
from loadcast.plans.examples.exports import features_notebook, scan_csv
from loadcast.plans.inputs import Inputs
from loadcast.plans.tables.wide import (
    export_features_csv,
    wide_table,
    wide_table_from_responses,
)
from loadcast.plans.telemetry.responses import validate_responses
from loadcast.plans.telemetry.scans import scan_jobs_history, scan_metrics
from loadcast.schemas import HOST_MEM, SPARK_JVM
from loadcast.sources.exports import MissingColumnsError
from loadcast.sources.metric_store import MetricStoreError, build_points_query
from loadcast.time_range import DAY, NANOS_PER_SECOND
from tests import odd_rows
from tests.comparison import assert_same_rows, expected, to_sorted_rows
from tests.tables import (
    HOST,
    T0,
    body,
    cpu,
    make_csv_file_rows,
    make_csv_line,
    job,
    mem,
    responses,
    sample,
    series,
)

# Dummy credentials, used only in tests.
USER, PASSWORD = "reader", "not-a-real-password"


def test_columns_are_selected_by_name(spark, tmp_path):
    row = {"new_field": 7, **dict(reversed(mem().items()))}
    pq.write_table(pa.Table.from_pylist([row]), tmp_path / "host_mem.parquet")
    assert to_sorted_rows(scan_metrics(spark, tmp_path)) == [(T0, HOST, 60.0, 65536.0)]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    table = pa.Table.from_pylist([mem()]).drop_columns("mem_m3")
    pq.write_table(table, tmp_path / "host_mem.parquet")
    with pytest.raises(MissingColumnsError, match=r"host_mem\.parquet lacks .* mem_m3"):
        scan_metrics(spark, tmp_path)


def test_reads_partitioned_export_from_path_with_special_characters(spark, tmp_path):
    export_dir = tmp_path / "my données 100%"
    pq.write_to_dataset(
        pa.Table.from_pylist([mem()]), export_dir / "host_mem.parquet", ["host"]
    )
    assert to_sorted_rows(scan_metrics(spark, export_dir)) == [
        (T0, HOST, 60.0, 65536.0)
    ]


def test_date_partitions_outside_time_range_are_pruned(spark, tmp_path):
    rows = [mem(T0, day="2017-08-04"), mem(T0 + DAY - 1, day="2017-08-04")]
    pq.write_to_dataset(
        pa.Table.from_pylist(rows), tmp_path / "host_mem.parquet", ["day"]
    )
    (tmp_path / "host_mem.parquet" / "day=2017-08-05").mkdir()
    next_day = pa.Table.from_pylist(
        [mem(T0, host="misfiled, so that reading it would show")]
    )
    pq.write_table(
        next_day, tmp_path / "host_mem.parquet" / "day=2017-08-05" / "0.parquet"
    )
    one_day = TimeRange.between_seconds(T0 - 1, T0 + DAY)
    result = scan_metrics(spark, Sources(str(tmp_path), date_partition="day"), one_day)
    assert to_sorted_rows(result) == [
        (T0, HOST, 60.0, 65536.0),
        (T0 + DAY - 1, HOST, 60.0, 65536.0),
    ]


def test_empty_directory_and_empty_range_preserve_schema(spark, tmp_path, small_dir):
    (tmp_path / "host_mem.parquet").mkdir()
    for result in (
        scan_metrics(spark, tmp_path),
        scan_metrics(spark, small_dir, TimeRange(9, 2)),
    ):
        assert result.isEmpty()
        assert result.dtypes == scan_metrics(spark, small_dir).dtypes


def test_saved_responses_can_be_used_as_job_source(spark, odd_dir):
    result = wide_table(spark, Sources(odd_dir, use_saved_responses=True))
    assert_same_rows(result, expected(odd_dir, "wide_table_from_responses"))


def make_fake_store(times_ns: list[int], **overrides) -> MetricStore:
    """Return a MetricStore with stubbed HTTP calls that serves one `mem` point per timestamp."""
    auth_header = "Basic " + base64.b64encode(f"{USER}:{PASSWORD}".encode()).decode()

    def fake_urlopen(request, timeout):
        params = dict(
            urllib.parse.parse_qsl(urllib.parse.urlsplit(request.full_url).query)
        )
        if (
            request.get_header("Authorization") != auth_header
            or params["db"] != "telegraf"
        ):
            return io.BytesIO(b'{"error": "authorization failed"}')
        start, end = map(int, re.findall(r"time [<>] (\d+)", params["q"]))
        rows = [[t // 10**9, str(t), 1.5] for t in times_ns if start < t < end]
        page_size, pages = int(params["chunk_size"]), []
        for offset in range(0, len(rows), page_size):
            page_series = {"name": "mem", "columns": ["time", "host", "mem_m3"]}
            page_series["values"] = rows[offset : offset + page_size]
            pages.append(
                {"series": [page_series], "partial": offset + page_size < len(rows)}
            )
        return io.BytesIO(
            "\n".join(json.dumps({"results": [p]}) for p in pages or [{}]).encode()
        )

    return MetricStore(
        **{"user": USER, "password": PASSWORD, "open_url": fake_urlopen} | overrides
    )


def test_sliced_and_paginated_metric_store_read_has_no_gaps_or_duplicates(spark):
    times_ns = [
        second * NANOS_PER_SECOND + offset
        for second in range(95, 135)
        for offset in (-1, 0, 1)
    ]
    store = make_fake_store(times_ns, slice_seconds=10, page_size=7, connections=3)
    time_range = TimeRange.between_seconds(100, 150)
    result = scan_metrics(spark, Sources(metric_store=store), time_range)
    expected_rows = [
        (t // NANOS_PER_SECOND, str(t), 1.5, None)
        for t in times_ns
        if time_range.start_ns < t < time_range.end_ns
    ]
    assert to_sorted_rows(result) == expected_rows


def test_unauthorized_and_truncated_responses_raise():
    with pytest.raises(MetricStoreError, match="authorization failed"):
        list(
            make_fake_store([], password=USER).pages(
                "telegraf", "time > 0 AND time < 9"
            )
        )
    truncated = io.BytesIO(b'{"results": [{"partial": true}]}\n')
    with pytest.raises(MetricStoreError, match="before its last page"):
        list(MetricStore(open_url=lambda *_, **__: truncated).pages("telegraf", "any"))


def test_points_query_pushes_down_projection_and_filters():
    assert build_points_query(HOST_MEM, TimeRange(1, 2), True) == (
        'SELECT "host", "mem_m3", "mem_total_mb" FROM "mem" WHERE time > 1 AND time < 2'
    )
    assert '"source" =~ /jvm/' in build_points_query(SPARK_JVM, TimeRange(1, 2), True)
    assert "=~" not in build_points_query(SPARK_JVM, TimeRange(1, 2), False)


def test_repr_omits_passwords():
    database = JobDatabase("jdbc:mysql://db.test/cluster", USER, PASSWORD)
    assert PASSWORD not in repr(
        Sources(metric_store=make_fake_store([]), job_database=database)
    )


def test_partitioned_jdbc_read_matches_export(spark, small_dir):
    # Derby ships with Spark and runs in memory in the same JVM, so it needs no network port.
    url = "jdbc:derby:memory:history"
    exported_df = scan_jobs_history(spark, small_dir).filter("app_id IS NOT NULL")
    uppercase_df = exported_df.toDF(*map(str.upper, exported_df.columns))
    uppercase_df.write.jdbc(
        f"{url};create=true", "jobs_history", properties={"user": USER}
    )
    database = JobDatabase(url, USER, PASSWORD, connections=3)
    result = scan_jobs_history(spark, Sources(job_database=database))
    partitioned_df = database.read(spark, exported_df.schema)
    assert partitioned_df.selectExpr("spark_partition_id()").distinct().count() == 3
    assert_same_rows(result, exported_df.toArrow())


def test_responses_are_classified_and_invalid_ones_quarantined(
    spark, make_tables, tmp_path
):
    valid_body = body(series("mem", ["time"], [T0], ["x"], [T0, 1]))
    bodies = [None, body(error="busy"), "{}", valid_body, *odd_rows.MALFORMED_BODIES]
    tables = make_tables(metric_responses=responses(*bodies, first_id=0))
    result = to_sorted_rows(validate_responses(spark, tables, str(tmp_path)))
    assert [row[1] for row in result[:3]] == ["missing", "error", "empty"]
    assert result[3] == (3, "ok", 1, 3, 1)
    assert {row[1:] for row in result[4:]} == {("malformed", 0, 0, 0)}
    quarantined = {
        n: text for n, _, text in to_sorted_rows(pq.read_table(tmp_path / "quarantine"))
    }
    assert quarantined == {n: text for n, text in enumerate(bodies) if n not in (2, 3)}


def test_invalid_response_rows_are_quarantined(spark, make_tables, tmp_path):
    bodies = responses("<html>", body(series("mem", ["time"], [T0], ["x"], [T0, 1])))
    wide_table_from_responses(
        spark, make_tables(metric_responses=bodies), output_dir=str(tmp_path)
    )
    assert to_sorted_rows(pq.read_table(tmp_path / "quarantine")) == [
        (1, None, None, "malformed", "<html>"),
        (2, 0, 1, "bad_time", '["x"]'),
        (2, 0, 2, "wrong_width", f'["{T0}","1"]'),
    ]


def test_every_csv_line_is_accepted_or_quarantined_with_reason(
    spark, make_tables, tmp_path
):
    lines = [
        "header",
        make_csv_line(),
        "a,b",
        make_csv_line(job_id="nan"),
        make_csv_line(mem_avg_mb="-1"),
        "cut",
    ]
    tables = make_tables(feature_csv=make_csv_file_rows("a.csv", *lines))
    assert [
        row.line_id for row in features_notebook(spark, tables, str(tmp_path)).collect()
    ] == [2]
    reasons = {
        1: "edge",
        3: "wrong_width",
        4: "not_numeric",
        5: "unlabelled",
        6: "edge",
    }
    assert to_sorted_rows(pq.read_table(tmp_path / "quarantine")) == [
        ("a.csv", line_id, reason, lines[line_id - 1])
        for line_id, reason in reasons.items()
    ]


def test_line_order_is_preserved_across_input_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    contents = {
        name: [f"{name},{n}" for n in range(size)]
        for name, size in [("a", 600), ("b", 9)]
    }
    for name, lines in contents.items():
        (tmp_path / f"{name}.csv").write_text("\r\n".join(lines))
    result = to_sorted_rows(
        Inputs(spark, Sources(csv_path=f"{tmp_path}/*.csv")).legacy_lines()
    )
    assert [line for _, _, line in result] == contents["a"] + contents["b"]


def test_second_export_replaces_first_and_is_readable_by_csv_jobs(
    spark, make_tables, folder
):
    def run_export(n_samples: int):
        tables = make_tables(
            nodemanager=[sample()] * n_samples,
            host_cpu=[cpu(user_name=' a,"b"')],
            host_mem=[mem()],
            jobs_history=[job(1, am_memory=None)],
        )
        return export_features_csv(spark, tables, output_dir=str(folder))

    run_export(9)
    second_export = run_export(5)
    csv_dir = str(folder / "features_csv")
    lines = [
        line
        for path in Path(csv_dir).rglob("*.csv")
        for line in path.read_text().splitlines()
    ]
    assert second_export.count() == spark.read.csv(csv_dir).count() == 5
    assert [record[5] for record in csv.reader(lines)] == [' a,"b"'] * 5
    assert spark.read.csv(str(folder / "replaced" / "*")).count() == 9
    assert lines[0].startswith(f'{T0},80.0,1.0,4.0,15.0," a,""b""",60.0,')
    assert lines[0].endswith(",700,,1,60000")
    parsed_rows = scan_csv(
        spark, Sources(csv_path=str(folder / "features_csv"))
    ).collect()
    assert [(row.user_name, row.am_memory) for row in parsed_rows] == [
        (' a,"b"', None)
    ] * 3
