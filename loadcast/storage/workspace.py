"""Output and scratch directories for a job run."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadcast.storage.paths import SharedPath

log = logging.getLogger(__name__)

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

# Holds the directory of the innermost `temporary_scratch` block. As a Spark local property it is
# thread-local, and is inherited by the streams and concurrent jobs started from that thread.
_SCRATCH_PROPERTY = "loadcast.scratch"


def get_shared_dir(spark: SparkSession) -> SharedPath:
    """Return the directory that all executors can access and that survives executor loss."""
    sc = spark.sparkContext
    if location := spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir():
        return SharedPath(spark, location)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadcast-"))
    return SharedPath(spark, sc.getCheckpointDir())


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> SharedPath:
    """Return a job's output directory, defaulting to a new path under the shared directory."""
    if output_dir is not None:
        return SharedPath(spark, output_dir)
    default_dir = get_shared_dir(spark) / f"loadcast-output-{uuid.uuid4().hex}"
    log.info("writing results to %s", default_dir)
    return default_dir


def resolve_model_dir(spark: SparkSession, output_dir: str | None) -> SharedPath:
    """Resolve a training job's output directory, raising if it already contains a model."""
    model_dir = resolve_output_dir(spark, output_dir)
    if (model_dir / "model").exists():
        raise FileExistsError(
            f"{model_dir} holds a model already; give this run a folder of its own"
        )
    return model_dir


def new_scratch_dir(spark: SparkSession) -> SharedPath:
    """Return a unique directory path for an intermediate table."""
    active_scratch_dir = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    parent = (
        SharedPath(spark, active_scratch_dir)
        if active_scratch_dir
        else get_shared_dir(spark) / "loadcast-scratch"
    )
    return parent / uuid.uuid4().hex


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a temporary directory that is deleted on exit.

    A job's result may still depend on these tables, so write it out before the block ends. Jobs
    running concurrently in other threads are unaffected.
    """
    sc = spark.sparkContext
    previous_scratch_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    with get_shared_dir(spark).temporary_child("loadcast-scratch-") as scratch_dir:
        sc.setLocalProperty(_SCRATCH_PROPERTY, str(scratch_dir))
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_PROPERTY, previous_scratch_dir)


def write_table(
    rows: DataFrame, path: SharedPath, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back, failing if the table already exists."""
    rows.write.parquet(
        str(path), mode="errorifexists", partitionBy=list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as a table in the shared directory.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts the result only if it is small.
    """
    return write_table(rows, new_scratch_dir(rows.sparkSession), partition_by)


@contextmanager
def computed(batch: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a batch for reuse within the block, which also gives Spark its actual size.

    The batch is evaluated even if unused, because Spark only commits streaming state on evaluation.
    """
    batch.persist()
    try:
        batch.write.save(format="noop", mode="append")
        yield batch
    finally:
        batch.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, such as a model or a loss curve."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)
