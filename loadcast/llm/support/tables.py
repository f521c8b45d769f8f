"""Helpers for joining results back to an input DataFrame with arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)

BROADCAST_BYTES = 64 * 2**20
# Estimated size of a row with a few numeric columns in a join's hash table.
ROW_BYTES = 96


def fits_broadcast(df: DataFrame, payload_bytes: Column | int = 0) -> bool:
    """Return whether a materialized DataFrame's estimated size is within `BROADCAST_BYTES`.

    `payload_bytes` is the size of a row's strings and arrays.
    """
    estimated_bytes = df.agg(F.sum(lit(ROW_BYTES) + payload_bytes)).first()[0]
    return (estimated_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame fits; otherwise Spark shuffles it."""
    return broadcast(df) if fits_broadcast(df, payload_bytes) else df


def document_key() -> dict[str, Column]:
    """Return a composite key (id, text hash) that distinguishes documents with duplicate ids."""
    return {"doc_id": col("doc_id").cast("long"), "text_key": xxhash64("text")}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in a `select`."""
    return [column.alias(name) for name, column in columns.items()]


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with any column in `df`."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_{prefix}{suffix}") not in existing
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda uses it for every element."""
    return transform(array(value), body)[0]


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join `df` to `table`, adding or replacing columns computed from the matching row.

    `keys` maps the unique key columns of `table` to expressions on `df`; matching is null-safe.
    `build_columns` receives the matching row as a struct, which is null if there is no match.

    Keys are computed before the join, so text that is needed only for its hash is not shuffled.
    """
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "partner")
    keyed = df.withColumn(key_col, struct(*alias_columns(keys)))
    match = col(match_col)
    conditions = [col(key_col)[field].eqNullSafe(match[field]) for field in keys]
    joined = keyed.join(table.select(struct("*").alias(match_col)), conditions, "left")
    return joined.withColumns(build_columns(match)).drop(key_col, match_col)
