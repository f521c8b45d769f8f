"""Per-worker caching for objects that are expensive to build and speed up as they warm up."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def cache_per_worker(
    spark: SparkSession, factory: Callable, **arguments: Any
) -> Callable[[], Any]:
    """Return a getter for tasks that lazily builds `factory(**arguments)` once per worker process.

    The instance is cached inside a broadcast value, which Spark retains in each Python worker
    across tasks. Results must not depend on state left in the instance by earlier calls.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_create() -> Any:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(**broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create
