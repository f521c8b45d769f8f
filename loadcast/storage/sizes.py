"""Table size estimates and metadata that do not require running a Spark job."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame

SMALL_BYTES = 8 * 2**20


def is_small(rows: DataFrame) -> bool:
    """Check whether Spark's size estimate, also used to plan broadcasts, is at most `SMALL_BYTES`."""
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= SMALL_BYTES
    )


@dataclass(frozen=True)
class ParquetMetadata:
    """The columns and size estimates of a Parquet table, inferred from its first file."""

    columns: frozenset[str]
    estimated_rows: int
    estimated_row_groups: int


def read_parquet_metadata(scan_df: DataFrame) -> ParquetMetadata | None:
    """Read the footer of a Parquet scan's first file, or return None if it has no files."""
    files = scan_df._jdf.inputFiles()
    if not (n_files := len(files)):
        return None
    spark, first_file = scan_df.sparkSession, files[0]
    uri_cls, path_cls, reader_cls = (
        getattr(spark._jvm, name)
        for name in (
            "java.net.URI",
            "org.apache.hadoop.fs.Path",
            "org.apache.parquet.hadoop.ParquetFileReader",
        )
    )
    with closing(
        reader_cls.open(spark._jsc.hadoopConfiguration(), path_cls(uri_cls(first_file)))
    ) as reader:
        schema = reader.getFileMetaData().getSchema()
        data_columns = [
            schema.getFieldName(index) for index in range(schema.getFieldCount())
        ]
        partition_columns = [
            part.split("=")[0] for part in first_file.split("/") if "=" in part
        ]
        return ParquetMetadata(
            columns=frozenset(data_columns + partition_columns),
            estimated_rows=n_files * reader.getRecordCount(),
            estimated_row_groups=n_files * reader.getRowGroups().size(),
        )
