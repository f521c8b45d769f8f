"""Build streaming writers and run them until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loadcast.session import (
    SHUFFLE_PARTITIONS_KEY,
    changed_settings,
    get_shuffle_partitions,
)
from loadcast.storage.paths import SharedPath


def foreach_batch_writer(
    stream_df: DataFrame,
    checkpoint: SharedPath,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that passes each batch and its ID (stable across retries) to the handler."""
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", str(checkpoint)
    )
    return writer.foreachBatch(batch_handler)


def parquet_writer(
    stream_df: DataFrame, checkpoint: SharedPath, path: SharedPath
) -> DataStreamWriter:
    """Build a writer that appends each row to a Parquet table exactly once."""
    options = {"checkpointLocation": str(checkpoint), "path": str(path)}
    return stream_df.writeStream.format("parquet").options(**options)


def run_until_drained(
    spark: SparkSession, *writers: DataStreamWriter
) -> list[StreamingQuery]:
    """Run the writers concurrently until no input remains. If one fails, all are stopped."""
    settings = {
        SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark)),
        # No output here waits on a watermark, so state eviction can be deferred to the next delivery.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    with ExitStack() as stack:
        queries = []
        with changed_settings(spark, settings):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
                stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
    return queries
