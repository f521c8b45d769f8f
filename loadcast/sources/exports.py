"""Parquet exports of the input tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadcast.storage.sizes import read_parquet_metadata


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    available: Collection[str], required: Iterable[str], source_name: str
) -> None:
    """Raise `MissingColumnsError`, naming the source and columns, if any required are missing."""
    available_lower = {name.lower() for name in available}
    if missing := [name for name in required if name.lower() not in available_lower]:
        raise MissingColumnsError(
            f"{source_name} lacks the column(s) {', '.join(missing)}"
        )


def read_export(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Read a Parquet file or directory with `schema`. An empty directory yields no rows.

    Missing columns raise an error unless listed in `optional`. Spark would otherwise fill them with
    nulls, which are indistinguishable from unreported metrics.
    """
    scan_df = spark.read.schema(schema).parquet(path)
    if metadata := read_parquet_metadata(scan_df):
        required = [name for name in schema.names if name not in optional]
        require_columns(metadata.columns, required, path)
    return scan_df.to(schema)


def repartition_for_parsing(
    df: DataFrame, scan_df: DataFrame, rows_per_task: int
) -> DataFrame:
    """Repartition `df` before expensive parsing if its Parquet scan would leave most cores idle.

    Scan parallelism is limited by the number of row groups. The shuffle is skipped if there are
    enough row groups to use at least half of the cores.
    """
    if metadata := read_parquet_metadata(scan_df):
        num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(num_cores, metadata.estimated_rows // rows_per_task)
        if num_partitions > 2 * metadata.estimated_row_groups:
            return df.repartition(num_partitions)
    return df
