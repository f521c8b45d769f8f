"""Feeds: landing directories that continuously receive Parquet files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from loadcast.operators.grouping import union_all
from loadcast.schemas import TABLE_SCHEMAS
from loadcast.session import run_concurrently
from loadcast.sources.exports import repartition_for_parsing
from loadcast.sources.field_maps import FieldMap, select_fields
from loadcast.storage.journal import CommitLog
from loadcast.storage.paths import SharedPath

NUM_DELIVERIES = 3
ROWS_PER_TASK = 40_000


def read_feed(
    feed_dir: SharedPath,
    table: str,
    batch_bytes: int | None = None,
    field_map: FieldMap | None = None,
) -> DataFrame:
    """Stream files recursively from `<feed_dir>/<table>` using the table's declared schema.

    With `batch_bytes`, a backlog is processed in micro-batches of that size, oldest files first.
    A `field_map` is resolved against the existing files, so at least one must be present.
    """
    (feed_dir / table).make_folder()
    path = str(feed_dir / table)
    declared_schema = TABLE_SCHEMAS[table]
    reader = feed_dir.spark.readStream.option("recursiveFileLookup", True)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if not field_map:
        return reader.schema(declared_schema).parquet(path)
    source_schema = feed_dir.spark.read.parquet(path, recursiveFileLookup=True).schema
    return select_fields(
        reader.schema(source_schema).parquet(path), declared_schema, field_map, path
    )


def replay_tables(
    tables: Mapping[str, DataFrame],
    feed_dir: SharedPath,
    deliveries: int = NUM_DELIVERIES,
) -> Iterator[int]:
    """Replay Parquet tables into feeds in `received_at` order, yielding after each delivery.

    Rows are unchanged. Each delivery covers the same arrival-time window in every table, so the
    feeds stay in sync. An interrupted replay resumes from the delivery that was in progress.
    """
    if deliveries < 1:
        raise ValueError("a replay has at least one delivery")
    commit_log = CommitLog(feed_dir / "_replay")
    if commit_log.latest is None:
        commit_log.record(_split_into_deliveries(tables, feed_dir, deliveries))
    for delivery_id in range(
        commit_log.latest["next"], commit_log.latest["deliveries"]
    ):
        for table in tables:
            staged_path = (
                feed_dir
                / commit_log.latest["waiting"]
                / table
                / f"delivery={delivery_id}"
            )
            if staged_path.exists():
                (feed_dir / table).make_folder()
                staged_path.move_to(feed_dir / table / f"delivery-{delivery_id}")
        yield delivery_id
        commit_log.record({**commit_log.latest, "next": delivery_id + 1})


def _split_into_deliveries(
    tables: Mapping[str, DataFrame], feed_dir: SharedPath, deliveries: int
) -> dict:
    arrival_expr = "unix_seconds(received_at)"
    arrivals_df = union_all(df.select("received_at") for df in tables.values())
    min_time, max_time = arrivals_df.selectExpr(
        f"nvl(min({arrival_expr}), 0)", f"nvl(max({arrival_expr}), 0)"
    ).first()
    delivery_expr = f"({arrival_expr} - {min_time}) * {deliveries} div {max_time - min_time + 1} AS delivery"
    staging_dir_name = f"_waiting-{uuid.uuid4().hex}"

    def stage_table(table: str) -> None:
        output_df = repartition_for_parsing(
            tables[table], tables[table], ROWS_PER_TASK
        ).selectExpr("*", delivery_expr)
        output_df.write.parquet(
            str(feed_dir / staging_dir_name / table), partitionBy="delivery"
        )

    run_concurrently(feed_dir.spark, stage_table, tables)
    return {"waiting": staging_dir_name, "deliveries": deliveries, "next": 0}
