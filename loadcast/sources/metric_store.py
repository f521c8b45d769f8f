"""Read from a live metric store through the InfluxDB 1.x query API."""

from __future__ import annotations

import base64
import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadcast.schemas import Measurement
from loadcast.sources.exports import require_columns
from loadcast.sources.field_maps import FieldMap, resolve_field_positions
from loadcast.storage.workspace import create_small_dataframe
from loadcast.time_range import TimeRange


class MetricStoreError(RuntimeError):
    """Raised when the store rejects a query or returns a truncated response."""


@dataclass(frozen=True)
class MetricStore:
    """Connection settings and load limits for the metric store.

    A time range is queried in slices of `slice_seconds`, by at most `connections` concurrent tasks.
    Each response is streamed in pages of `page_size` points, so no offsets are needed and no task
    holds more than a page. `open_url` sends the request; override it to add a proxy or certificates.
    """

    url: str = "http://localhost:8086"
    user: str | None = None
    password: str = field(default="", repr=False)
    slice_seconds: int = 600
    page_size: int = 10000
    connections: int = 16
    timeout_seconds: float = 300
    open_url: Callable = field(default=urllib.request.urlopen, repr=False)

    def pages(self, database: str, query: str) -> Iterator[str]:
        """Run a query and yield the JSON body of each response page."""
        params = {
            "db": database,
            "q": query,
            "epoch": "s",
            "chunked": "true",
            "chunk_size": self.page_size,
        }
        query_url = f"{self.url.rstrip('/')}/query?{urllib.parse.urlencode(params)}"
        request = urllib.request.Request(query_url)
        if self.user is not None:
            token = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
            request.add_unredirected_header("Authorization", f"Basic {token}")
        has_more_pages = True
        with self.open_url(request, timeout=self.timeout_seconds) as response:
            for line in filter(bytes.strip, response):
                page = json.loads(line)
                for result in page.get("results", [page]):
                    if result.get("error") is not None:
                        raise MetricStoreError(f"{query}: {result['error']}")
                    has_more_pages = result.get("partial", False)
                    yield json.dumps(result)
        if has_more_pages:
            raise MetricStoreError(f"{query}: the answer ended before its last page")


def resolve_field_names(
    store: MetricStore,
    measurement: Measurement,
    time_range: TimeRange,
    field_map: FieldMap,
) -> dict[str, str]:
    """Resolve mapped columns to the store's field names by fetching one point with all fields.

    A missing field raises an error here; querying it directly would silently return nulls.
    """
    if not field_map:
        return {}
    query = f"SELECT * FROM {_quote_identifier(measurement.series)} WHERE {_time_range_predicate(time_range)} LIMIT 1"
    pages = map(json.loads, store.pages(measurement.database, query))
    series_columns = [
        series["columns"] for page in pages for series in page.get("series") or ()
    ]
    if not series_columns:
        return {}
    source_name = f"measurement {measurement.series}"
    require_columns(
        series_columns[0], measurement.wanted.keys() - field_map.keys(), source_name
    )
    positions = resolve_field_positions(
        field_map, list(field_map), series_columns[0], source_name
    )
    return {
        column: series_columns[0][position] for column, position in positions.items()
    }


def build_points_query(
    measurement: Measurement,
    time_range: TimeRange,
    apply_tag_filters: bool,
    field_names: Mapping[str, str] | None = None,
) -> str:
    """Build the query for a measurement's declared fields, pushing filters down to the store."""
    columns = (*measurement.tags, *measurement.metrics)
    fields = {
        column: _quote_identifier((field_names or {}).get(column, column))
        for column in columns
    }
    conditions = [_time_range_predicate(time_range)]
    if apply_tag_filters:
        conditions += [
            f"{fields[tag]} =~ /{pattern}/"
            for tag, pattern in measurement.wanted.items()
        ]
    select_list = ", ".join(dict.fromkeys(fields.values()))
    return f"SELECT {select_list} FROM {_quote_identifier(measurement.series)} WHERE {' AND '.join(conditions)}"


def fetch_responses(
    spark: SparkSession,
    store: MetricStore,
    measurement: Measurement,
    time_range: TimeRange,
    apply_tag_filters: bool = False,
    field_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the store's responses as a DataFrame. Executors refetch them on every evaluation."""
    database = measurement.database
    queries = [
        (build_points_query(measurement, time_slice, apply_tag_filters, field_names),)
        for time_slice in time_range.slices(store.slice_seconds)
    ]

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query in batch["query"].to_pylist():
                for body in store.pages(database, query):
                    yield pa.record_batch({"db": [database], "body": [body]})

    return (
        create_small_dataframe(spark, queries, "query string")
        .repartition(store.connections)
        .mapInArrow(fetch_partition, "db string, body string")
        .selectExpr(
            "monotonically_increasing_id() AS response_id", "*", "now() AS received_at"
        )
    )


def _time_range_predicate(time_range: TimeRange) -> str:
    return f"time > {time_range.start_ns} AND time < {time_range.end_ns}"


def _quote_identifier(name: str) -> str:
    return json.dumps(name, ensure_ascii=False)
