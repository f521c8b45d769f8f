"""Aggregations that collect each group's rows into sorted arrays, one row per group.

A Spark row cannot exceed 2 GB. An oversized group raises an error with its key before it is
collected, rather than running the executor out of memory. It takes many millions of duplicate rows
to reach this limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadcast.functions.times import period_start
from loadcast.functions.values import array_of
from loadcast.operators.grouping import aggregate
from loadcast.schemas import CONTAINER_METRICS, CPU_LABEL, HOST_KEY, MEM_LABEL
from loadcast.time_range import DAY

MAX_ROW_BYTES = 2**31 - 1

# In-row size of one time series point and of one sample, excluding its container id.
_POINT_BYTES, _SAMPLE_BYTES = 41, 104


def collect_daily_series(df: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Collect CPU and memory usage into time-ordered arrays per tag combination and day."""
    with_day_df = df.selectExpr("*", f"{period_start('time', DAY)} AS day_start")
    point_expr = f"struct(time, {CPU_LABEL}, {MEM_LABEL})"
    return collect_sorted(
        with_day_df, [*tags, "day_start"], point_expr, str(_POINT_BYTES)
    ).selectExpr(
        *tags,
        "day_start",
        "items.time AS times",
        f"items.{CPU_LABEL} AS cpu_values",
        f"items.{MEM_LABEL} AS mem_values",
    )


def concatenate_samples(samples: DataFrame) -> DataFrame:
    """Return one row per host and second with its container ids and their flattened metrics."""
    sample_expr = f"struct(container_id, {array_of(CONTAINER_METRICS)} AS metrics)"
    size_expr = f"{_SAMPLE_BYTES} + octet_length(container_id)"
    return collect_sorted(samples, HOST_KEY, sample_expr, size_expr).selectExpr(
        *HOST_KEY,
        "items.container_id AS container_ids",
        "flatten(items.metrics) AS metrics",
    )


def collect_sorted(
    df: DataFrame, keys: Sequence[str], item_expr: str, size_expr: str
) -> DataFrame:
    """Group by `keys` and collect `item_expr` into an ascending `items` array.

    Null keys are grouped like any other value. `size_expr` gives each item's size in bytes; the
    size check and the aggregation share one shuffle.
    """
    keys_sql = ", ".join(keys)
    exceeds_limit = f"sum({size_expr}) OVER (PARTITION BY {keys_sql}) > {MAX_ROW_BYTES}"
    error_expr = f"raise_error('the group ' || to_json(struct({keys_sql})) || ' is too large for one row')"
    validated_df = df.selectExpr(
        *keys, f"if({exceeds_limit}, {error_expr}, {item_expr}) AS item"
    )
    return aggregate(validated_df, keys, "sort_array(collect_list(item)) AS items")
