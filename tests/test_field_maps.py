"""Sources with custom field names produce the same training table through a field mapping."""

import io
import json
import re
import urllib.parse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from loadcast import JobDatabase, MetricStore, Sources, TimeRange
from loadcast.plans.streams.enrichment import incremental_wide_table
from loadcast.plans.tables.wide import wide_table
from loadcast.plans.telemetry.projections import project_host_mem
from loadcast.plans.telemetry.scans import scan_metrics
from loadcast.schemas import MEASUREMENTS
from loadcast.sources.exports import MissingColumnsError
from tests.comparison import assert_same_rows, expected
from tests.tables import T0, body, cpu, job, mem, responses, sample, series

MINUTE = TimeRange.between_seconds(T0, T0 + 60)
ROWS = {
    "nodemanager": [
        sample(T0 + 1),
        sample(T0 + 1, nm_m39=None),
        sample(T0 + 1, source="Jvm"),
    ],
    "host_cpu": [cpu(T0 + 1), cpu(T0 + 1, cpu="cpu0")],
    "host_mem": [mem(T0 + 1), mem(T0 + 1, mem_m3=1.0)],
    "jobs_history": [job(1)],
}
# Realistic collector field names; `get_source_field_name` generates the rest.
SOURCE_FIELD_NAMES = {
    "time": "time",
    "cpu_avg_pct": "PCpuUsagePercentAvgPercents",
    "mem_m3": "mem.free %",
}
UNCOLLECTED_COLUMNS = ("received_at", "mem_total_mb")


def their_name(column: str) -> str:
    return SOURCE_FIELD_NAMES.get(column, f"X_{column.upper()}")


def get_collected_columns(table: str) -> list[str]:
    return [column for column in ROWS[table][0] if column not in UNCOLLECTED_COLUMNS]


def make_source_table(table: str) -> pa.Table:
    canonical_table = pa.Table.from_pylist(ROWS[table]).select(
        get_collected_columns(table)
    )
    return canonical_table.rename_columns(
        list(map(their_name, canonical_table.column_names))
    )


@pytest.fixture(params=["name", "position"])
def fields(request) -> dict:
    return {
        table: {
            column: their_name(column) if request.param == "name" else position
            for position, column in enumerate(get_collected_columns(table))
        }
        for table in ROWS
    }


@pytest.fixture
def wanted(make_tables) -> pa.Table:
    return expected(make_tables(**ROWS), "wide_table")


@pytest.fixture
def exports(tmp_path) -> str:
    """Export the four tables, and also write the measurements as saved metric store responses."""
    response_bodies = []
    for table in ROWS:
        source_table = make_source_table(table)
        pq.write_table(source_table, tmp_path / f"{table}.parquet")
        if table in MEASUREMENTS:
            values = (list(row.values()) for row in source_table.to_pylist())
            response_bodies.append(
                body(
                    series(
                        MEASUREMENTS[table].series, source_table.column_names, *values
                    )
                )
            )
    pq.write_table(
        pa.Table.from_pylist(responses(*response_bodies)),
        tmp_path / "metric_responses.parquet",
    )
    return str(tmp_path)


def make_fake_store() -> MetricStore:
    """Build an in-memory metric store. Like a real store, it returns nulls for unknown fields."""
    points = {
        m.series: make_source_table(t).to_pylist()
        for t, m in MEASUREMENTS.items()
        if t in ROWS
    }

    def fake_open_url(request, timeout):
        query = dict(
            urllib.parse.parse_qsl(urllib.parse.urlsplit(request.full_url).query)
        )["q"]
        select_list, name = re.match(r'SELECT (.*) FROM "(\w+)"', query).groups()
        rows = points[name]
        filters = re.findall(r'"([^"]+)" =~ /(.*?)/', query)
        columns = (
            list(rows[0])
            if select_list == "*"
            else ["time", *json.loads(f"[{select_list}]")]
        )
        filtered_rows = (
            row
            for row in rows
            if all(text in row.get(tag, "") for tag, text in filters)
        )
        result_series = {
            "name": name,
            "columns": columns,
            "values": [[*map(r.get, columns)] for r in filtered_rows],
        }
        return io.BytesIO(
            json.dumps({"results": [{"series": [result_series]}]}).encode()
        )

    return MetricStore(open_url=fake_open_url, connections=1)


@pytest.mark.parametrize("from_responses", [False, True])
def test_field_map_applies_to_exports_and_saved_responses(
    spark, exports, fields, wanted, from_responses
):
    sources = Sources(exports, use_saved_responses=from_responses, fields=fields)
    assert len(wanted) == 4
    assert_same_rows(wide_table(spark, sources, MINUTE), wanted)


def test_field_map_applies_to_metric_store_and_job_database(
    spark, tmp_path, fields, wanted
):
    # Derby ships with Spark and runs inside its JVM, in memory and without a port.
    url = f"jdbc:derby:memory:{tmp_path.name}"
    history_df = spark.createDataFrame(make_source_table("jobs_history"))
    history_df.write.jdbc(f"{url};create=true", "jobs_history")
    database = JobDatabase(url, key=their_name("execution_id"))
    sources = Sources(
        metric_store=make_fake_store(), job_database=database, fields=fields
    )
    assert_same_rows(wide_table(spark, sources, MINUTE), wanted)


def test_field_map_applies_to_live_feed(spark, tmp_path, exports, fields, wanted):
    feed_dir = tmp_path / "feeds" / "nodemanager"
    feed_dir.mkdir(parents=True)
    sources = Sources(exports, feed_dir=str(feed_dir.parent), fields=fields)
    points = make_source_table("nodemanager")
    for batch_id, batch in enumerate([points[:1], points[1:]]):
        pq.write_table(batch, feed_dir / f"{batch_id}.parquet")
        result = incremental_wide_table(spark, sources, MINUTE, str(tmp_path / "out"))
    assert_same_rows(result, wanted)


@pytest.mark.parametrize("field", ["no_such_field", 99])
@pytest.mark.parametrize(
    "kind", [{}, {"use_saved_responses": True}, {"metric_store": make_fake_store()}]
)
def test_mapped_field_missing_from_source_raises_clear_error(
    spark, exports, field, kind
):
    sources = Sources(
        exports, fields={"host_mem": {"host": 1, "mem_m3": field}}, **kind
    )
    with pytest.raises(
        MissingColumnsError, match=f"lacks the field {field!r}, mapped to mem_m3"
    ):
        project_host_mem(spark, sources, MINUTE)


def test_unmapped_column_fails_only_jobs_that_require_it(spark, exports, fields):
    assert project_host_mem(spark, Sources(exports, fields=fields), MINUTE).count() == 2
    with pytest.raises(PySparkException, match="has no field for mem_total_mb"):
        scan_metrics(spark, Sources(exports, fields=fields), MINUTE).collect()


def test_rejects_mapping_for_unknown_column():
    with pytest.raises(ValueError, match="no column host_mem.free"):
        Sources(fields={"host_mem": {"free": 3}})
