"""Joins and data quality checks for the series in parsed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadcast.operators import cleaning
from loadcast.operators.grouping import aggregate
from loadcast.schemas import HOST_CPU, HOST_KEY, HOST_MEM
from loadcast.sources.responses import point_time_expr, explode_series, decode_points
from loadcast.storage.workspace import materialize


def join_host_series(parsed_df: DataFrame) -> DataFrame:
    """Join each response's first two series on time and host, if they are host CPU and memory."""
    names_expr = "sort_array(slice(series.name, 1, 2))"
    host_responses_df = parsed_df.filter(
        f"{names_expr} = array('{HOST_CPU.series}', '{HOST_MEM.series}')"
    )
    series_df = materialize(explode_series(host_responses_df).filter("series_no < 2"))
    cpu_df = cleaning.host_cpu(decode_points(series_df, HOST_CPU), "response_id")
    mem_df = cleaning.host_mem(decode_points(series_df, HOST_MEM), "response_id")
    return cpu_df.join(mem_df, ["response_id", *HOST_KEY])


def count_response_contents(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each response's status and its series, row and point counts, without a shuffle."""
    points_expr = f"filter(s.values, cells -> {point_time_expr('s.columns', 'cells')} IS NOT NULL)"
    return parsed_df.selectExpr(
        "response_id",
        "status",
        "bigint(size(series)) AS n_series",
        "aggregate(series, 0L, (n, s) -> n + size(s.values)) AS n_rows",
        f"aggregate(series, 0L, (n, s) -> n + size({points_expr})) AS n_points",
        *passthrough_cols,
    )


def detect_schema_drift(series_df: DataFrame) -> DataFrame:
    """Return one row per measurement and column layout, compared with its most common layout."""
    layouts_df = aggregate(
        series_df,
        ["name AS measurement", "array_join(columns, ',') AS layout"],
        "count(*) AS n_series",
        "sum(size(values)) AS n_rows",
        "min(response_id) AS first_response_id",
        "min(columns) AS names",
    )
    frequency_window = "(PARTITION BY measurement ORDER BY n_series DESC, layout)"
    ranked_df = layouts_df.selectExpr(
        "*",
        f"row_number() OVER {frequency_window} = 1 AS is_usual",
        f"first_value(names) OVER {frequency_window} AS usual",
    )
    is_moved = "array_position(names, name) NOT IN (0, array_position(usual, name))"
    return ranked_df.selectExpr(
        "* EXCEPT (names, usual)",
        f"size(filter(array_distinct(usual), name -> {is_moved})) AS n_moved",
        "size(array_except(usual, names)) AS n_missing",
    )
